-- One finite value per instant of each series, the series written as text.
SELECT metric, array_to_string([concat(l.name, '=', l.value) FOR l IN labels], ',') AS series,
       make_timestamp(epoch_us(scraped_at)) AS utc, max(sample_value) AS value
FROM metric_samples WHERE isfinite(sample_value) GROUP BY ALL
