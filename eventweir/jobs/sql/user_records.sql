-- The records whose payload names a user.
SELECT partition_id, record_offset, strlen(content) AS size, content ->> '$.user_id' AS user_id
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS content FROM topic_records)
WHERE json_type(content, '$.user_id') = 'VARCHAR'
