WITH payments AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS content,
           CASE WHEN json_type(content, '$.currency') = 'VARCHAR' THEN content ->> '$.currency' END AS sent
    FROM raw_events JOIN {{types_in_force}} ON name = event_type AND custom_processor = 'purchaseEnrichment'
)
SELECT event_id, event_type,
       CASE WHEN upper(sent) <> sent THEN json_merge_patch(content, json_object('currency', upper(sent)))::VARCHAR
            ELSE payload END AS payload,
       upper(sent) AS currency, coalesce(upper(sent) <> sent, false) AS changed, content IS NULL AS is_broken
FROM payments
