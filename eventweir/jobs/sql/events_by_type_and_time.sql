SELECT lookup, event_id, event_type, occurred_at, payload
FROM raw_events, (VALUES ('by_type', 'refund_issued', NULL, NULL),
                         ('by_time', NULL, TIMESTAMP '2025-01-31 23:00:00', TIMESTAMP '2025-02-01 01:00:00'),
                         ('by_both', 'purchase', TIMESTAMP '2025-01-24', TIMESTAMP '2025-01-29')
                 ) lookups(lookup, wanted_type, since, until)
WHERE (wanted_type IS NULL OR event_type = wanted_type)
  AND (since IS NULL OR occurred_at >= epoch_ms(since) AND occurred_at < epoch_ms(until))
