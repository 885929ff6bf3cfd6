SELECT event_id, strlen(payload) AS size_bytes, CASE WHEN size_bytes < 102400 THEN payload END AS inline_payload,
       CASE WHEN size_bytes >= 102400 THEN 'blob:sha256:' || sha256(payload) END AS blob_url,
       md5(payload) AS restored_md5
FROM raw_events
