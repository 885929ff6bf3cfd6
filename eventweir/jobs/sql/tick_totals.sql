-- The sum of each metric's current values at each tick.
WITH instants AS (
    SELECT metric, labels, epoch_us(scraped_at) AS us, max(sample_value) FILTER (isfinite(sample_value)) AS value
    FROM metric_samples GROUP BY ALL
), latest AS (
    SELECT *, make_timestamp(((us + 14999999) // 15000000 + later) * 15000000) AS tick
    FROM instants, range(20) shifts(later)
    QUALIFY us = max(us) OVER (PARTITION BY metric, labels, tick)
)
SELECT metric, tick, sum(value) AS total FROM latest WHERE value IS NOT NULL GROUP BY ALL
