SELECT service, instance, make_timestamp(started) AS started_at, make_timestamp(detected) AS detected_at,
       make_timestamp(restored) AS restored_at
FROM {{outages}}
