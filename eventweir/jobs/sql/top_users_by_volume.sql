SELECT user_id, (row_number() OVER (ORDER BY sum(size) DESC, user_id))::INT AS place, count(*) AS records,
       sum(size)::BIGINT AS total_bytes, avg(size) AS mean_bytes
FROM {{user_records}} GROUP BY user_id QUALIFY place <= 20
