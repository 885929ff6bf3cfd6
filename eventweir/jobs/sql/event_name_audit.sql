SELECT name, (SELECT count(*) FROM topic_records WHERE event_type = name) AS records,
       regexp_full_match(name, '[a-z0-9_]+') AS snake_case, starts_with(name, 'event_') AS redundant_prefix,
       EXISTS (FROM event_owners o WHERE o.name = names.name) AS catalogued,
       snake_case AND NOT redundant_prefix AND EXISTS (FROM event_owners o WHERE o.name = names.name) AS compliant
FROM (SELECT name FROM event_types UNION SELECT name FROM event_owners UNION SELECT event_type FROM topic_records) names
WHERE name IS NOT NULL
