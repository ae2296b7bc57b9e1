"""DuckDB reference queries for the jobs that ingest readings through batch handlers."""

from quayside.jobs.readings_sql import (
    ARRIVAL_RANK,
    READINGS_WITH_RUN_NO,
    DISTINCT_VERSIONS,
    FIRST_ARRIVALS,
    KEY,
    NORMALIZED_STATION,
    USABLE_VALUE,
    VALUE_COLUMNS,
)

_NULL_KEY = "obs_time IS NULL OR sensor_id IS NULL OR station IS NULL"

ROUTED_READINGS = f"""
SELECT _seq, {KEY}, measured, quality,
       CASE quality WHEN 0 THEN 'target' WHEN 1 THEN 'estimates' ELSE 'review' END AS destination,
       run_no
FROM ({FIRST_ARRIVALS})
"""

CORRECTED_READINGS = f"""
SELECT {KEY}, {VALUE_COLUMNS}, _seq, count(*) OVER (PARTITION BY {KEY}) AS n_versions,
       min(run_no) OVER (PARTITION BY {KEY}) AS inserted_run, run_no AS updated_run
FROM ({DISTINCT_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY _landed_at DESC, _seq DESC) = 1
"""

DAILY_TOTALS = f"""
SELECT station, obs_time::DATE AS obs_day, count(*) AS n_readings, count({USABLE_VALUE}) AS n_usable,
       min({USABLE_VALUE}) AS min_measured, max({USABLE_VALUE}) AS max_measured,
       avg({USABLE_VALUE}) AS mean_measured, max(run_no) AS last_run
FROM ({FIRST_ARRIVALS})
GROUP BY station, obs_day
"""

_REJECTION_REASON = f"""
CASE WHEN {_NULL_KEY} THEN 'null_key'
     WHEN station NOT IN (SELECT station FROM stations) THEN 'unknown_station'
     WHEN obs_time > _landed_at THEN 'future_time'
     WHEN {USABLE_VALUE} IS NULL THEN 'bad_value' END
"""

VALIDATION_OUTCOMES = f"""
WITH checked AS (SELECT *, {_REJECTION_REASON} AS reason FROM ({READINGS_WITH_RUN_NO}))
SELECT _seq, run_no, reason AS outcome FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT _seq, run_no, CASE WHEN {ARRIVAL_RANK} = 1 THEN 'stored' ELSE 'duplicate' END
FROM checked WHERE reason IS NULL
"""

RELEASED_READINGS = f"""
WITH checked AS (SELECT *, ({_REJECTION_REASON}) IS NOT NULL AS was_refused FROM readings),
mended AS (SELECT * REPLACE ({NORMALIZED_STATION} AS station) FROM checked),
stored AS (
    SELECT * FROM mended WHERE ({_REJECTION_REASON}) IS NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY was_refused, _landed_at, _seq) = 1
)
SELECT station, count(*) AS n_stored, count(*) FILTER (was_refused) AS n_released
FROM stored GROUP BY station
"""

FILE_LEDGER = f"""
SELECT run_no, _file, count(*) AS n_rows, count(*) FILTER (arrival_no = 1) AS n_inserted,
       count(*) FILTER (first_run < run_no) AS n_already_stored,
       count(*) FILTER (first_run = run_no AND arrival_no > 1) AS n_repeated,
       count(*) FILTER ({_NULL_KEY}) AS n_null_key
FROM (
    SELECT *, {ARRIVAL_RANK} AS arrival_no, min(run_no) OVER (PARTITION BY {KEY}) AS first_run
    FROM ({READINGS_WITH_RUN_NO})
)
GROUP BY run_no, _file
"""

STATION_STATUS = """
SELECT station, count(*) AS n_rows, count(DISTINCT _file) AS n_files,
       count(*) FILTER (_landed_at > obs_time + INTERVAL 24 HOUR) AS n_late,
       max(_landed_at) AS last_landed_at,
       max(obs_time) FILTER (obs_time <= _landed_at) AS newest_obs,
       max(_landed_at) + INTERVAL 72 HOUR < (SELECT max(_landed_at) FROM readings) AS is_silent
FROM readings
GROUP BY station
"""

RECALLED_READINGS = f"""
SELECT _seq, obs_time, sensor_id, station, measured, if(is_covered, 2, quality) AS quality,
       if(run_no < 3, 1, 3) AS run_no
FROM (
    SELECT *, run_no < 3 AND EXISTS (
        SELECT * FROM inspections AS visit
        WHERE NOT passed AND visit.sensor_id = stored.sensor_id
          AND obs_time >= local_clock - INTERVAL 7 DAY AND obs_time < local_clock
    ) AS is_covered
    FROM ({FIRST_ARRIVALS}) AS stored
)
WHERE (is_covered AND quality IN (1, 3)) IS NOT TRUE
"""
