"""DuckDB reference queries for the extract jobs."""

SIMULATED_EXTRACTS = """
SELECT run_no, _seq, _landed_at, last_load, this_load
FROM (VALUES (1, TIMESTAMP '1970-01-01', TIMESTAMP '2024-01-20'),
             (2, TIMESTAMP '2024-01-20', TIMESTAMP '2024-02-01'),
             (3, TIMESTAMP '2024-01-20', TIMESTAMP '2024-02-10'),
             (4, TIMESTAMP '2024-01-20', TIMESTAMP '2024-03-01'),
             (5, TIMESTAMP '2024-03-01', TIMESTAMP '2024-05-01')) runs(run_no, last_load, this_load)
JOIN readings ON _landed_at >= last_load AND _landed_at < this_load
"""

LOOKBACK_OUTCOMES = """
SELECT _seq, min(run) AS run_no, count(run)::INT AS n_extracts,
       CASE WHEN count(run) = 0 THEN 'missed' WHEN obs_time < min(mark) THEN 'lookback'
            ELSE 'in_window' END AS status
FROM readings
LEFT JOIN (VALUES (1, TIMESTAMP '1970-01-01', TIMESTAMP '2024-02-01'),
                  (2, TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-01'),
                  (3, TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-01'),
                  (4, TIMESTAMP '2024-04-01', TIMESTAMP '2024-05-01')) runs(run, mark, clock)
  ON _landed_at < clock AND obs_time >= mark - INTERVAL 7 DAY AND obs_time < clock
GROUP BY _seq, obs_time
"""

LOGGED_WINDOWS = """
WITH windows AS (
    SELECT run_id, station, confirmed, date_trunc('second', started_at) AS this_load,
           coalesce(last_value(CASE WHEN confirmed THEN this_load END IGNORE NULLS) OVER (
               PARTITION BY station ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), TIMESTAMP '1970-01-01') AS last_load
    FROM load_runs
)
SELECT run_id, w.station, last_load, this_load, if(confirmed, this_load, last_load) AS mark_after,
       count(_seq) AS n_rows
FROM windows w
LEFT JOIN readings r ON r.station = w.station AND _landed_at >= last_load AND _landed_at < this_load
GROUP BY ALL
"""

CAUGHT_UP_CHUNKS = """
WITH marks AS (
    SELECT s.station,
           coalesce(date_trunc('second', arg_max(started_at, run_id)), TIMESTAMP '2024-01-01')
               AS mark
    FROM stations s LEFT JOIN load_runs l ON l.station = s.station AND confirmed
    GROUP BY s.station
),
chunks AS (
    SELECT station, unnest(starts) AS chunk_start, generate_subscripts(starts, 1) - 1 AS nr
    FROM (SELECT station, range(mark, TIMESTAMP '2024-05-01', INTERVAL 5 DAY) AS starts FROM marks)
)
SELECT c.station, nr::INT AS chunk_index, chunk_start,
       least(chunk_start + INTERVAL 5 DAY, TIMESTAMP '2024-05-01') AS chunk_end,
       count(_seq) AS n_rows, count(DISTINCT _file) AS n_files
FROM chunks c
LEFT JOIN readings r
  ON r.station = c.station AND _landed_at >= chunk_start
 AND _landed_at < least(chunk_start + INTERVAL 5 DAY, TIMESTAMP '2024-05-01')
GROUP BY ALL
"""
