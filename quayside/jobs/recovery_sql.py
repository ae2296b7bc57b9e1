"""DuckDB reference queries for the expected output of the recovery scenarios."""

from quayside.jobs.readings_sql import FIRST_ARRIVALS, KEY, VALUE_COLUMNS

_KEY_NOT_NULL = "obs_time IS NOT NULL AND sensor_id IS NOT NULL AND station IS NOT NULL"

BASELINE_READINGS = f"""
SELECT _seq, {KEY}, measured, quality, run_no FROM ({FIRST_ARRIVALS}) WHERE {_KEY_NOT_NULL}
"""

COPIES_AFTER_CHECKPOINT_LOSS = f"""
SELECT {KEY}, CASE WHEN run_no < 3 THEN 1 ELSE 2 END AS first_run,
       CASE WHEN run_no < 3 AND NOT ({_KEY_NOT_NULL}) THEN 2 ELSE 1 END::BIGINT AS n_stored
FROM ({FIRST_ARRIVALS})
"""

RELOADED_READINGS = (
    f"SELECT _seq, {KEY}, {VALUE_COLUMNS}, run_no FROM ({FIRST_ARRIVALS})"
)
