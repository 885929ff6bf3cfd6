WITH parsed AS (
    SELECT file_id, regexp_extract(line_text, '^([^ ]+) (\d+(?:\.\d+)?)% (\d+(?:\.\d+)?)(B|KiB|MiB|GiB) / [^ ]+$',
                                   ['container', 'cpu', 'used', 'unit']) AS found
    FROM log_lines WHERE kind = 'resources'
), peaks AS (
    SELECT file_id, found.container, count(*) AS samples, max(found.cpu::DOUBLE) AS peak_cpu_pct,
           max(found.used::DOUBLE * 1024 ^ (list_position(['B', 'KiB', 'MiB', 'GiB'], found.unit) - 3))
               AS peak_memory_mib
    FROM parsed WHERE found.container <> '' GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY file_id ORDER BY peak_cpu_pct DESC, container))::INT AS cpu_rank FROM peaks
