"""DuckDB reference query for the ``alarms.ingest_text_lines`` job."""

from quayside.jobs.archive_sql import run_no

DISTINCT_LINES = f"""
SELECT line AS line_text, min(run_no) AS run_no
FROM (
    SELECT unnest(regexp_split_to_array(line_text || chr(10), '\\r\\n|\\r|\\n')[:-2]) AS line,
           {run_no("landed_at")} AS run_no
    FROM alarm_lines
)
GROUP BY line
"""
