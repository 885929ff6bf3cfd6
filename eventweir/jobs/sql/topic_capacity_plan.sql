WITH loads AS (
    SELECT make_timestamp(epoch_us(appended_at))::DATE AS day, coalesce(strlen(payload), 0) AS size,
           count(*) OVER in_second AS in_topic, sum(coalesce(strlen(payload), 0)) OVER in_second AS bytes,
           count(*) OVER (PARTITION BY epoch_us(appended_at) // 1000000, partition_id) AS in_partition
    FROM topic_records WINDOW in_second AS (PARTITION BY epoch_us(appended_at) // 1000000)
), days AS (
    SELECT day, count(*) AS records, sum(size)::BIGINT AS payload_bytes, count(*) / 86400 AS mean_records_per_second,
           max(in_topic) AS peak_records_per_second, max(in_partition) AS peak_partition_records_per_second,
           max(bytes)::BIGINT AS peak_bytes_per_second
    FROM loads GROUP BY day
)
SELECT *, (SELECT sum(payload_bytes)::BIGINT FROM days held WHERE days.day - held.day BETWEEN 0 AND 6) AS retained_bytes
FROM days
