"""DuckDB reference queries for the expected output of the readings jobs."""

from quayside.jobs.archive_sql import run_no

KEY = "obs_time, sensor_id, station"
VALUE_COLUMNS = "measured, quality, remark"
USABLE_VALUE = "CASE WHEN isfinite(measured) AND measured <> -9999 THEN measured END"
ARRIVAL_RANK = f"row_number() OVER (PARTITION BY {KEY} ORDER BY _landed_at, _seq)"
NORMALIZED_STATION = "translate(trim(station, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

READINGS_WITH_RUN_NO = f"SELECT *, {run_no('_landed_at')} AS run_no FROM readings"

FIRST_ARRIVALS = f"""
SELECT {KEY}, {VALUE_COLUMNS}, _seq, _file, _landed_at, run_no FROM ({READINGS_WITH_RUN_NO}) QUALIFY {ARRIVAL_RANK} = 1
"""

DISTINCT_VERSIONS = f"""
SELECT * FROM ({READINGS_WITH_RUN_NO})
QUALIFY row_number() OVER (PARTITION BY {KEY}, {VALUE_COLUMNS} ORDER BY _landed_at, _seq) = 1
"""

ENRICHED_READINGS = f"""
SELECT _seq, obs_time, sensor_id, r.station, measured, s.station IS NOT NULL AS known,
       station_name, area, obs_time + to_minutes(utc_offset_min) AS local_time
FROM (SELECT *, {NORMALIZED_STATION} AS code FROM ({FIRST_ARRIVALS})) r
LEFT JOIN stations s ON s.station = r.code
"""

CALIBRATED_READINGS = f"""
WITH gains AS (
    SELECT sensor_id, changed_at, change_id, CASE WHEN op <> 'D' THEN gain END AS gain
    FROM sensor_changes
    QUALIFY row_number() OVER (PARTITION BY sensor_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT _seq, r.sensor_id, obs_time, change_id, gain, {USABLE_VALUE} * gain::DOUBLE AS calibrated
FROM ({FIRST_ARRIVALS}) r
ASOF LEFT JOIN gains g ON r.sensor_id = g.sensor_id AND r.obs_time >= g.changed_at
"""

DAILY_PARTITIONS = f"""
SELECT obs_day, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors,
       min(run_no) AS first_run, max(run_no) AS last_run,
       count(*) FILTER (run_no > earliest) AS n_added_later
FROM (
    SELECT *, obs_time::DATE AS obs_day, min(run_no) OVER (PARTITION BY obs_time::DATE) AS earliest
    FROM ({FIRST_ARRIVALS})
)
GROUP BY obs_day
"""

CURATED_READINGS = f"""
SELECT {KEY}, measured, quality, _seq, run_no
FROM (SELECT * REPLACE ({NORMALIZED_STATION} AS station) FROM ({DISTINCT_VERSIONS}))
WHERE obs_time IS NOT NULL AND sensor_id IS NOT NULL AND station <> '' AND {USABLE_VALUE} IS NOT NULL
QUALIFY {ARRIVAL_RANK} = 1
"""

MERGED_READINGS = f"""
SELECT _seq, {KEY}, measured, quality, run_no = 3 AS inserted
FROM ({READINGS_WITH_RUN_NO}) b
WHERE run_no < 3 OR NOT EXISTS (
    SELECT 1 FROM ({READINGS_WITH_RUN_NO}) t
    WHERE t.run_no < 3 AND t.obs_time = b.obs_time AND t.sensor_id = b.sensor_id
      AND t.station = b.station
)
"""
