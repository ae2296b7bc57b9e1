"""DuckDB reference queries for the expected output of the sensor jobs."""

from quayside.jobs.archive_sql import run_no

_SNAPSHOT_COLUMNS = "station, model, unit, gain, active"

DISTINCT_SNAPSHOT_ROWS = f"""
SELECT *, {run_no("_exported_on")} AS run_no
FROM sensor_snapshots
QUALIFY row_number() OVER (PARTITION BY sensor_id, {_SNAPSHOT_COLUMNS} ORDER BY run_no, _exported_on DESC) = 1
"""

SYNCED_REGISTRY = f"""
SELECT sensor_id, {_SNAPSHOT_COLUMNS}, min(_exported_on) OVER (PARTITION BY sensor_id) AS first_listed,
       _exported_on AS last_listed, _exported_on < max(_exported_on) OVER () AS is_deleted
FROM sensor_snapshots
WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id
    ORDER BY _exported_on DESC, gain DESC, station DESC, model DESC, unit DESC, active DESC
) = 1
"""

SNAPSHOT_DIFFS = f"""
WITH states AS (
    SELECT sensor_id, _exported_on AS exported_on, dense_rank() OVER (ORDER BY _exported_on) AS nr,
           list_sort(list(DISTINCT ({_SNAPSHOT_COLUMNS}))) AS state, max(gain) AS gain
    FROM sensor_snapshots WHERE sensor_id IS NOT NULL GROUP BY sensor_id, _exported_on
)
SELECT coalesce(n.sensor_id, o.sensor_id) AS sensor_id, calendar.exported_on,
       CASE WHEN o.state IS NULL THEN 'added' WHEN n.state IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.gain AS old_gain, n.gain AS new_gain
FROM states o
FULL JOIN states n ON n.sensor_id = o.sensor_id AND n.nr = o.nr + 1
JOIN (SELECT DISTINCT nr, exported_on FROM states) calendar
  ON calendar.nr = coalesce(n.nr, o.nr + 1)
WHERE o.state IS DISTINCT FROM n.state
"""

CURRENT_SENSORS = """
SELECT sensor_id, station, gain, changed_at, change_id
FROM sensor_changes
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'D'
"""

SENSOR_HISTORY = """
WITH steps AS (
    SELECT sensor_id, changed_at, CASE WHEN op <> 'D' THEN {'s': station, 'g': gain} END AS state
    FROM sensor_changes
    QUALIFY row_number() OVER (PARTITION BY sensor_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM steps
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sensor_id ORDER BY changed_at)
)
SELECT sensor_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY sensor_id ORDER BY changed_at) AS valid_to,
       state.s AS station, state.g AS gain, valid_to IS NULL AS is_current
FROM turns
QUALIFY state IS NOT NULL
"""

DISTINCT_CHANGES = "SELECT DISTINCT * FROM sensor_changes"

FIRST_PLACEMENTS = """
SELECT * FROM (
    SELECT sensor_id, station, gain, if(_exported_on < DATE '2024-02-01', 1, 3) AS run_no,
           'sensor_snapshots' AS source_table
    FROM sensor_snapshots
    UNION ALL
    SELECT sensor_id, station, gain, if(published_at < TIMESTAMP '2024-03-01', 2, 4),
           'sensor_changes'
    FROM sensor_changes
)
WHERE sensor_id IS NOT NULL AND station IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, station ORDER BY run_no, gain DESC) = 1
"""

SENSORS_AFTER_EACH_RUN = """
SELECT run_no, sensor_id, station, gain, change_id
FROM sensor_changes
JOIN (VALUES (1, '2024-02-01'), (2, '2024-03-01'), (3, 'infinity')) AS runs(run_no, clock)
    ON published_at < clock::TIMESTAMP
WINDOW latest AS (PARTITION BY run_no, sensor_id ORDER BY changed_at DESC, change_id DESC)
QUALIFY op <> 'D' AND row_number() OVER latest = 1
"""
