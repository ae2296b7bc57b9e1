"""DuckDB reference queries for the readings reports that produce exact results."""

from quayside.jobs.readings_sql import FIRST_ARRIVALS, KEY, VALUE_COLUMNS

LATEST_READINGS = f"""
SELECT sensor_id, station, obs_time, {VALUE_COLUMNS}, _seq, _landed_at
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, station ORDER BY obs_time DESC NULLS LAST, _landed_at DESC, _seq DESC
) = 1
"""

DUPLICATE_COUNTS = f"""
SELECT min(_seq) AS min_seq, {KEY}, {VALUE_COLUMNS}, count(*) AS n_copies,
       count(DISTINCT _file) AS n_files
FROM readings
GROUP BY {KEY}, {VALUE_COLUMNS}
"""

DROPPED_CORRECTIONS = f"""
SELECT * FROM (
    SELECT r._seq, k._seq AS kept_seq, r.obs_time, r.sensor_id, r.station,
           k.measured AS kept_measured, r.measured AS dropped_measured,
           if(r.measured IS DISTINCT FROM k.measured, ['measured'], [])
           || if(r.quality IS DISTINCT FROM k.quality, ['quality'], [])
           || if(r.remark IS DISTINCT FROM k.remark, ['remark'], []) AS changed_columns
    FROM readings r
    JOIN ({FIRST_ARRIVALS}) k
      ON r.obs_time IS NOT DISTINCT FROM k.obs_time AND r.station IS NOT DISTINCT FROM k.station
     AND r.sensor_id IS NOT DISTINCT FROM k.sensor_id
)
WHERE len(changed_columns) > 0
"""

UNREGISTERED_KEYS = """
SELECT sensor_id, station, count(*) AS n_rows, min(_landed_at) AS first_landed_at,
       max(_landed_at) AS last_landed_at
FROM readings ANTI JOIN sensor_snapshots USING (sensor_id, station)
GROUP BY sensor_id, station
"""

MINIMAL_KEYS = f"""
WITH counts AS (
    SELECT 63 - left_out AS members, count(*) AS n_distinct
    FROM (SELECT grouping({KEY}, {VALUE_COLUMNS}) AS left_out
          FROM readings GROUP BY CUBE ({KEY}, {VALUE_COLUMNS}))
    GROUP BY left_out
),
sets AS (
    SELECT members, coalesce(n_distinct, 0) AS n_distinct,
           coalesce(max(n_distinct) OVER (), 0) AS n_distinct_rows
    FROM range(1, 64) t(members) LEFT JOIN counts USING (members)
),
good AS (SELECT * FROM sets WHERE 10 * n_distinct >= 9 * n_distinct_rows)
SELECT array_to_string([string_split('{KEY}, {VALUE_COLUMNS}', ', ')[i + 1] FOR i IN range(6)
                        IF members & (32 >> i) > 0], ',') AS key_columns,
       bit_count(members)::INT AS n_columns, n_distinct, n_distinct_rows
FROM good g
WHERE NOT EXISTS (
    SELECT 1 FROM good s WHERE s.members <> g.members AND s.members & g.members = s.members
)
"""

DAILY_VOLUME_SCORES = """
WITH counted AS (
    SELECT station, _landed_at::DATE - DATE '2024-01-01' AS x, count(*) AS n
    FROM readings WHERE station IS NOT NULL GROUP BY ALL
),
volumes AS (
    SELECT station, x, coalesce(n, 0) AS n
    FROM (SELECT station, unnest(range(91)) AS x FROM (SELECT DISTINCT station FROM counted))
    LEFT JOIN counted USING (station, x)
),
fitted AS (
    SELECT *, regr_intercept(n, x) FILTER (x < 60) OVER same_station
              + x * regr_slope(n, x) FILTER (x < 60) OVER same_station AS line
    FROM volumes WINDOW same_station AS (PARTITION BY station)
)
SELECT station, DATE '2024-01-01' + x::INT AS landed_day, n AS n_rows,
       greatest(line, 1) AS expected_rows, spread,
       abs(n - greatest(line, 1)) > 3 * spread + 0.5 AS is_unusual
FROM fitted
JOIN (SELECT station, greatest(sqrt(avg((n - line) ** 2)), 1) AS spread
      FROM fitted WHERE x < 60 GROUP BY station) USING (station)
WHERE x >= 60
"""
