-- The events that survive deduplication, among all of them and among those of the shop's types alone.
WITH RECURSIVE copies AS (
    SELECT *, row_number() OVER (PARTITION BY scope, event_id ORDER BY arrival) AS copy_no
    FROM {{arrived_events}}, (VALUES ('all'), ('shop')) scopes(scope)
    WHERE scope = 'all' OR event_type IN ('page_view', 'purchase')
), walk(scope, event_id, copy_no, kept, kept_times) AS (
    SELECT scope, event_id, copy_no, true, [occurred_at] FROM copies WHERE copy_no = 1
    UNION ALL
    SELECT c.scope, c.event_id, c.copy_no,
           len([t FOR t IN kept_times IF t BETWEEN occurred_at - 86400000 AND occurred_at]) = 0 AS stays,
           CASE WHEN stays THEN list_append(kept_times, occurred_at) ELSE kept_times END
    FROM walk w JOIN copies c ON c.scope = w.scope AND c.event_id = w.event_id AND c.copy_no = w.copy_no + 1
)
SELECT copies.* EXCLUDE (copy_no) FROM copies JOIN walk USING (scope, event_id, copy_no) WHERE kept
