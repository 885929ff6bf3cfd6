WITH accepted AS (
    SELECT *, CASE WHEN custom_processor = 'purchaseEnrichment' AND json_type(content, '$.currency') = 'VARCHAR'
                   THEN upper(content ->> '$.currency') END AS currency
    FROM {{judged_requests}} WHERE status = 202
)
SELECT event_id, request_id, topic, event_type, occurred_at,
       CASE WHEN currency IS NULL THEN payload
            ELSE json_merge_patch(content, json_object('currency', currency))::VARCHAR END AS payload,
       currency
FROM accepted
