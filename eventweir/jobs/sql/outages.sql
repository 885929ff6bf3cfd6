-- Each run of zeros in a health series, with its times in epoch microseconds.
WITH readings AS {{linked_readings}}, runs AS (
    SELECT service, instance, labels, us AS started, lead(us) OVER (PARTITION BY labels ORDER BY us) AS next_started,
           (SELECT min(us) FROM readings r
            WHERE r.metric = s.metric AND r.labels = s.labels AND r.us > s.us AND r.value <> 0) AS restored
    FROM readings s WHERE metric = 'server_up' AND value = 0 AND earlier IS DISTINCT FROM 0
)
SELECT *, (SELECT min(us) FROM readings r
           WHERE metric = 'alert_firing' AND r.labels = runs.labels AND value > 0
             AND us >= started AND (restored IS NULL OR us < restored)) AS detected
FROM runs
