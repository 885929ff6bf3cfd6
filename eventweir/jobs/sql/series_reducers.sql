SELECT metric, series, utc::DATE AS day, count(*) AS samples, arg_max(value, utc) AS latest_value,
       max(value) AS max_value, avg(value) AS mean_value, sum(value) AS sum_value
FROM {{named_readings}} GROUP BY ALL
