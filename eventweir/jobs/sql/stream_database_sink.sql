SELECT event_type, count(event_id) AS events, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(source_dc) AS with_dc, count(source_region) AS with_region,
       count(event_count) AS count_rows, coalesce(sum(event_count), 0)::BIGINT AS count_total
FROM (FROM {{storable_records}} WHERE copy_no = 1 UNION ALL BY NAME FROM {{stream_counts_upsert}})
GROUP BY event_type
