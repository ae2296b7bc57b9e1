"""DuckDB reference queries for the backfill jobs that produce exact results."""

_REQUESTS = """
SELECT *, step_minutes * 60000000::BIGINT AS step,
       CASE WHEN start_at IS NULL OR end_at IS NULL OR step_minutes IS NULL THEN 'missing'
            WHEN end_at <= start_at THEN 'range' WHEN step_minutes <= 0 THEN 'step' END AS problem
FROM backfill_requests
"""

_CHUNKS = f"""
SELECT request_id, sensor_id, chunk_index,
       start_at + to_microseconds(chunk_index * step) AS chunk_start,
       least(chunk_start + to_microseconds(step), end_at) AS chunk_end
FROM (
    SELECT *, unnest(range((epoch_us(end_at) - epoch_us(start_at) - 1) // step + 1)) AS chunk_index
    FROM ({_REQUESTS}) WHERE problem IS NULL
)
"""

REQUESTED_CHUNKS = f"""
SELECT request_id, chunk_index, chunk_start, chunk_end, NULL AS problem FROM ({_CHUNKS})
UNION ALL
SELECT request_id, NULL, NULL, NULL, problem FROM ({_REQUESTS}) WHERE problem IS NOT NULL
"""

REQUEST_COVERAGE = f"""
SELECT request_id, chunk_index, chunk_start, chunk_end, count(obs_time) AS n_rows,
       count(DISTINCT obs_time) AS n_times
FROM ({_CHUNKS}) c
LEFT JOIN readings r
  ON r.sensor_id = c.sensor_id AND obs_time >= chunk_start AND obs_time < chunk_end
GROUP BY ALL
"""

MERGED_REQUESTS = f"""
WITH valid AS (SELECT * FROM ({_REQUESTS}) WHERE problem IS NULL),
openings AS (
    SELECT DISTINCT sensor_id, start_at AS period_start FROM valid v
    WHERE NOT EXISTS (
        SELECT 1 FROM valid e
        WHERE e.sensor_id = v.sensor_id AND e.start_at < v.start_at AND e.end_at >= v.start_at
    )
)
SELECT v.sensor_id, period_start, max(end_at) AS period_end, count(*) AS n_requests,
       min(step_minutes) AS step_minutes,
       (epoch_us(max(end_at)) - epoch_us(period_start) - 1) // min(step) + 1 AS n_chunks
FROM valid v ASOF JOIN openings o ON v.sensor_id = o.sensor_id AND v.start_at >= o.period_start
GROUP BY v.sensor_id, period_start
"""

REQUESTED_READINGS = f"""
SELECT _seq, r.sensor_id, obs_time, period_start, period_end
FROM readings r
JOIN ({MERGED_REQUESTS}) p
  ON r.sensor_id = p.sensor_id AND obs_time >= period_start AND obs_time < period_end
"""

CHUNK_CONTENTS = """
SELECT chunk_index, chunk_start, chunk_end, count(obs_time) AS n_rows,
       count(DISTINCT sensor_id) AS n_sensors, min(obs_time) AS first_obs, max(obs_time) AS last_obs
FROM (
    SELECT (row_number() OVER (ORDER BY chunk_start) - 1)::INT AS chunk_index, chunk_start,
           least(chunk_start + INTERVAL 5 DAY, TIMESTAMP '2024-05-01') AS chunk_end
    FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-05-01', INTERVAL 5 DAY) t(chunk_start)
)
LEFT JOIN readings ON obs_time >= chunk_start AND obs_time < chunk_end
GROUP BY ALL
"""

RESUMED_BACKFILL = """
SELECT _seq, obs_time, measured, chunk_index,
       CASE chunk_index WHEN 0 THEN 3 WHEN 1 THEN 1 ELSE 2 END AS attempt
FROM (
    SELECT *, ((obs_time::DATE - DATE '2024-01-01') // 30)::INT AS chunk_index
    FROM readings WHERE obs_time >= TIMESTAMP '2024-01-01' AND obs_time < TIMESTAMP '2024-05-01'
)
WHERE chunk_index <> 1 OR _landed_at < TIMESTAMP '2024-03-10'
"""

REPAIRED_CHUNKS = """
SELECT ((obs_time::DATE - DATE '2024-01-01') // 5)::INT AS chunk_index,
       count(*) FILTER (_landed_at < TIMESTAMP '2024-03-10') AS n_before, count(*) AS n_after,
       n_before <> n_after AS reloaded
FROM readings WHERE obs_time >= TIMESTAMP '2024-01-01' AND obs_time < TIMESTAMP '2024-05-01'
GROUP BY chunk_index
"""

SENSOR_GAPS = """
SELECT sensor_id, day + 1 AS gap_start,
       lead(day) OVER (PARTITION BY sensor_id ORDER BY day) AS gap_end,
       (gap_end - gap_start)::INT AS n_days, ceil(n_days / 5)::INT AS n_chunks
FROM (
    SELECT DISTINCT sensor_id, obs_time::DATE AS day FROM readings
    WHERE sensor_id IS NOT NULL AND obs_time BETWEEN TIMESTAMP '2024-01-01' AND _landed_at
)
QUALIFY n_days > 0
"""

_ROWS_IN_CHUNK = "(SELECT count(*) FROM times WHERE t >= low AND t < high)"
_IS_OVERSIZED = f"""
high - low > 3600000000 AND {_ROWS_IN_CHUNK} > (SELECT ceil(count(*) / 100) FROM times)
"""

BISECTED_CHUNKS = f"""
WITH RECURSIVE times AS (
    SELECT epoch_us(obs_time) AS t FROM readings
    WHERE obs_time >= TIMESTAMP '2023-01-01' AND obs_time < TIMESTAMP '2024-05-01'
),
tree(low, high, depth) AS (
    SELECT epoch_us(day), epoch_us(least(day + INTERVAL 30 DAY, TIMESTAMP '2024-05-01')), 0
    FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-05-01', INTERVAL 30 DAY) days(day)
    UNION ALL
    SELECT unnest([low, (low + high) // 2]), unnest([(low + high) // 2, high]), depth + 1
    FROM tree WHERE {_IS_OVERSIZED}
)
SELECT make_timestamp(low) AS chunk_start, make_timestamp(high) AS chunk_end, depth,
       {_ROWS_IN_CHUNK} AS n_rows
FROM tree WHERE NOT ({_IS_OVERSIZED})
"""
