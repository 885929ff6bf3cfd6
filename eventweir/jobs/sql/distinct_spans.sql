-- Each span once, with its end.
SELECT DISTINCT *, start_us + duration_us AS end_us FROM trace_spans
