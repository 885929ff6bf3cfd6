WITH owners AS (
    SELECT * FROM event_owners WHERE name IS NOT NULL QUALIFY entry_no = max(entry_no) OVER (PARTITION BY name)
), drifted AS (
    SELECT name, CASE WHEN o.entry_no IS NULL THEN 'registry_only' ELSE 'catalogue_only' END AS side, topic, owner_team
    FROM {{types_in_force}} t FULL JOIN owners o USING (name)
    WHERE t.entry_no IS NULL OR o.entry_no IS NULL
)
SELECT *, (SELECT count(*) FROM raw_events WHERE event_type = name) AS stored_events FROM drifted
