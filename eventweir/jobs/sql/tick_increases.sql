-- Each counter increase at the two ticks whose 30 seconds hold it.
SELECT *, CASE WHEN value < earlier THEN value ELSE value - earlier END AS increase,
       make_timestamp(((us + 14999999) // 15000000 + later) * 15000000) AS tick
FROM {{linked_readings}}, (VALUES (0), (1)) shifts(later) WHERE earlier IS NOT NULL
