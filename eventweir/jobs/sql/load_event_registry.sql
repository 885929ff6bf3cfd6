WITH rules AS (
    SELECT name, generate_subscripts(payload_validation, 1) AS rule_no, unnest(payload_validation) AS rule
    FROM {{types_in_force}}
)
SELECT t.name, coalesce(rule_no, 0)::INT AS rule_no, topic, rule.field,
       CASE WHEN rule_no IS NOT NULL THEN coalesce(rule.required, false) END AS required,
       CASE WHEN rule.max_length > 0 THEN rule.max_length END AS max_length,
       CASE WHEN custom_processor = 'purchaseEnrichment' THEN custom_processor END AS processor
FROM {{types_in_force}} t LEFT JOIN rules r ON r.name = t.name AND rule.field IS NOT NULL
