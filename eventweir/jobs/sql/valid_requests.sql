-- The requests that count for service levels.
SELECT *, status_code >= 500 AS is_bad FROM {{dated_requests}}
WHERE service IS NOT NULL AND (status_code BETWEEN 200 AND 299 OR status_code >= 500)
