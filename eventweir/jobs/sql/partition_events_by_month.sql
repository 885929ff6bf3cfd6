SELECT CASE WHEN occurred_at BETWEEN 0 AND 253402300799999 THEN strftime(epoch_ms(occurred_at), '%Y-%m')
            ELSE 'invalid' END AS event_month,
       count(*) AS events, sum(strlen(payload))::BIGINT AS payload_bytes,
       min(occurred_at) AS min_occurred_at, max(occurred_at) AS max_occurred_at
FROM raw_events GROUP BY ALL
