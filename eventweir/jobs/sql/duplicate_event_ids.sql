SELECT event_id, count(*) AS copies, count(DISTINCT (event_type, occurred_at, payload)) AS variants,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM topic_records WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
