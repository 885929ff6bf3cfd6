WITH RECURSIVE edges AS {{service_call_graph}}, reach(origin, service) AS (
    SELECT DISTINCT service, service FROM trace_spans WHERE service IS NOT NULL
    UNION SELECT origin, callee FROM reach JOIN edges ON caller = service
), grouped AS (
    SELECT r.service, min(back.service) AS group_name, count(back.service) > 1 AS in_cycle, count(*) - 1 AS dependents
    FROM reach r LEFT JOIN reach back ON back.origin = r.service AND back.service = r.origin GROUP BY 1
), group_edges AS (
    SELECT DISTINCT a.group_name AS upper_group, b.group_name AS lower_group
    FROM edges JOIN grouped a ON a.service = caller JOIN grouped b ON b.service = callee
    WHERE a.group_name <> b.group_name
), heights(group_name, height) AS (
    SELECT group_name, 1 FROM grouped
    UNION SELECT upper_group, height + 1 FROM heights JOIN group_edges ON lower_group = group_name
)
SELECT service, group_name, in_cycle, max(height) AS migration_order, dependents
FROM grouped JOIN heights USING (group_name) GROUP BY ALL
