-- One finite value per instant of each series, with the value before it and the labels in use.
SELECT *, lag(value) OVER (PARTITION BY metric, labels ORDER BY us) AS earlier,
       coalesce([l.value FOR l IN labels IF l.name = 'code'][1], '') AS code,
       coalesce([l.value FOR l IN labels IF l.name = 'entrypoint'][1], '') AS entrypoint,
       coalesce([l.value FOR l IN labels IF l.name = 'instance'][1], '') AS instance,
       coalesce([l.value FOR l IN labels IF l.name = 'le'][1], '') AS le,
       coalesce([l.value FOR l IN labels IF l.name = 'service'][1], '') AS service
FROM (SELECT metric, labels, epoch_us(scraped_at) AS us, max(sample_value) AS value
      FROM metric_samples WHERE isfinite(sample_value) GROUP BY ALL)
