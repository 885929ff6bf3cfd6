SELECT make_timestamp(epoch_us(appended_at))::DATE AS day, count(*) AS rows_before, count(*) AS rows_after,
       count(*) FILTER (source_region IS NULL AND source_dc IS NOT NULL) AS backfilled,
       count(*) FILTER (source_region IS NULL AND source_dc IS NULL) AS still_null,
       count(*) FILTER (source_region <> source_dc) AS conflicts
FROM topic_records GROUP BY ALL
