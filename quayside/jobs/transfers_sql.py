"""DuckDB reference queries for the expected output of the file transfer jobs."""

from quayside.jobs.archive_sql import run_no

DISTINCT_CONTENTS = f"""
SELECT sha256(file_text) AS content_sha256, strlen(file_text) AS n_bytes,
       min({run_no("landed_at")}) AS run_no
FROM (SELECT * FROM order_files UNION ALL SELECT * FROM meter_files)
WHERE file_text <> ''
GROUP BY file_text
"""

FETCHED_FILES = f"""
SELECT file_id, CASE WHEN copied THEN {run_no("modified_at")} END AS run_no,
       CASE WHEN copied THEN 'copied' WHEN modified_at < TIMESTAMP '2024-05-01' THEN 'missed'
            ELSE 'waiting' END AS status,
       CASE WHEN copied THEN strlen(file_text) END AS n_bytes
FROM (
    SELECT *, modified_at >= TIMESTAMP '1970-01-01'
              AND greatest(modified_at, landed_at) < TIMESTAMP '2024-05-01'
              AND {run_no("landed_at")} <= {run_no("modified_at")} AS copied
    FROM meter_files
)
"""
