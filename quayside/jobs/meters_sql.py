"""DuckDB reference queries for the meter jobs."""

from quayside.jobs.archive_sql import (
    strict_cast_sql,
    delimited_files_sql,
    delimited_records_sql,
    field,
)

_FILES = delimited_files_sql("meter_files", ";")
_RECORDS = delimited_records_sql("meter_files", ";")
_EXPECTED_COLUMNS = "['meter_id', 'read_on', 'kwh', 'pulses', 'tariff']"
_TYPES = ("int", "bigint", "double", "date")

_TYPED_RECORDS = f"""
SELECT file_id, run_no, meter_id, read_on, kwh, pulses, tariff,
       [f FOR f IN named IF f.text <> '' AND CASE f.name
            WHEN 'meter_id' THEN meter_id IS NULL WHEN 'read_on' THEN read_on IS NULL
            WHEN 'kwh' THEN kwh IS NULL WHEN 'pulses' THEN pulses IS NULL
            ELSE f.name <> 'tariff' END] AS misfits
FROM (
    SELECT file_id, run_no, {field("meter_id", "bigint")} AS meter_id,
           {field("read_on", "date")} AS read_on, {field("kwh", "double")} AS kwh,
           {field("pulses", "int")} AS pulses, {field("tariff")} AS tariff,
           [{{'name': coalesce(header[i + 1], '_c' || i), 'text': fields[i + 1]}}
            FOR i IN range(len(fields))] AS named
    FROM ({_RECORDS})
)
"""

# One row per header name and record; a file with no records yields its header names with null text.
_CELLS = f"""
SELECT run_no, name, nullif(fields[list_position(header, name)], '') AS text
FROM (SELECT *, unnest(header) AS name
      FROM (SELECT run_no, header, unnest(list_append(records, NULL)) AS fields FROM ({_FILES})))
"""

_INFERRED_TYPE = "CASE WHEN count(text) = 0 THEN 'string' {} ELSE 'string' END".format(
    " ".join(
        f"WHEN count({strict_cast_sql('text', t)}) = count(text) THEN '{t}'"
        for t in _TYPES
    )
)
_TYPED_VALUE = "CASE kind {} WHEN 'string' THEN text END".format(
    " ".join(
        f"WHEN '{t}' THEN ({strict_cast_sql('text', t)} + 0)::VARCHAR" for t in _TYPES
    )
)

RESCUED_VALUES = f"""
SELECT file_id, meter_id, read_on, kwh, pulses, tariff,
       list_sort([f.name || '=' || f.text FOR f IN misfits]) AS rescued
FROM ({_TYPED_RECORDS})
"""

STORED_METER_DAYS = f"""
SELECT meter_id, read_on, kwh, pulses, tariff,
       CASE WHEN len(misfits) > 0 THEN to_json(map_from_entries(misfits))::VARCHAR END AS _rescued,
       run_no
FROM ({_TYPED_RECORDS})
QUALIFY row_number() OVER (
    PARTITION BY meter_id, read_on
    ORDER BY run_no, kwh DESC, pulses DESC, tariff DESC, _rescued DESC
) = 1
"""

WIDENED_RECORDS = f"""
SELECT file_id, meter_id, read_on, coalesce(kwh, new_kwh) AS kwh,
       coalesce(pulses, new_pulses) AS pulses, coalesce(tariff, new_tariff) AS tariff, firmware,
       (len(misfits) - (kwh IS NULL AND new_kwh IS NOT NULL)::INT - (new_pulses IS NOT NULL)::INT
        - (tariff IS NULL AND new_tariff IS NOT NULL)::INT - (firmware IS NOT NULL)::INT)::INT
           AS n_still_rescued
FROM (
    SELECT *, rescued['firmware'] AS firmware, rescued['Tariff'] AS new_tariff,
           replace(coalesce(rescued['kwh'], rescued['energy_kwh']), ',', '.') AS energy,
           {strict_cast_sql("energy", "double")} AS new_kwh,
           {strict_cast_sql("rescued['pulses']", "bigint")} AS new_pulses
    FROM (SELECT *, map_from_entries(misfits) AS rescued FROM ({_TYPED_RECORDS}))
)
"""

SCHEMA_DRIFT = f"""
WITH cells AS ({_CELLS}),
pinned AS (SELECT name, {_INFERRED_TYPE} AS kind FROM cells WHERE run_no = 1 GROUP BY name)
SELECT name AS column_name, kind AS pinned_type, {_INFERRED_TYPE} AS fresh_type,
       count(text) AS n_values, count(text) - count({_TYPED_VALUE}) AS n_misfits
FROM cells LEFT JOIN pinned USING (name)
GROUP BY name, kind
"""

# Must follow a ``deciding`` CTE that selects the cells used for schema inference.
_KEY_PROFILE = f"""
pinned AS (
    SELECT name, {_INFERRED_TYPE} AS kind FROM deciding
    WHERE NOT starts_with(name, '_') GROUP BY name
),
texts AS (
    SELECT record_no, name, kind, nullif(fields[list_position(header, name)], '') AS text
    FROM (SELECT row_number() OVER () AS record_no, * FROM ({_RECORDS})), pinned
),
stored AS (
    SELECT DISTINCT map(list(name ORDER BY name), list({_TYPED_VALUE} ORDER BY name)) AS record
    FROM texts GROUP BY record_no
)
SELECT name AS source_name, kind AS stored_type, count(record) AS n_rows,
       count(record[name]) AS n_filled, count(DISTINCT record[name]) AS n_distinct
FROM pinned LEFT JOIN stored ON true
GROUP BY name, kind
"""

INFERRED_KEY_PROFILE = f"""
WITH deciding AS (SELECT * FROM ({_CELLS}) QUALIFY run_no = min(run_no) OVER ()),
{_KEY_PROFILE}
"""

EVOLVED_KEY_PROFILE = f"""
WITH deciding AS (SELECT * FROM ({_CELLS}) QUALIFY run_no = min(run_no) OVER (PARTITION BY name)),
{_KEY_PROFILE}
"""

HEADER_DRIFT = f"""
SELECT file_id, [n FOR n IN {_EXPECTED_COLUMNS} IF NOT list_contains(header, n)] AS missing_columns,
       [n FOR n IN header IF NOT list_contains({_EXPECTED_COLUMNS}, n)] AS extra_columns,
       [n FOR n IN header IF list_contains({_EXPECTED_COLUMNS}, n)]
           <> [n FOR n IN {_EXPECTED_COLUMNS} IF list_contains(header, n)] AS reordered,
       len(records) AS n_records, len([r FOR r IN records IF len(r) <> len(header)]) AS n_ragged
FROM ({_FILES})
"""

SCHEDULED_TARIFFS = f"""
WITH runs AS (
    SELECT run_no, mark::TIMESTAMP AS mark, clock::TIMESTAMP AS clock,
           after::TIMESTAMP AS mark_after
    FROM (VALUES (1, '1970-01-01', '2024-02-01', '2024-02-01'),
                 (2, '2024-02-01', '2024-03-01', '2024-02-01'),
                 (3, '2024-02-01', '2024-03-15', '2024-03-15'),
                 (4, '2024-03-15', '2024-05-01', '2024-05-01')) AS t(run_no, mark, clock, after)
), stored AS (
    SELECT meter_id, read_on, kwh, pulses, tariff, min(runs.run_no) AS first_run
    FROM ({_TYPED_RECORDS}) JOIN meter_files USING (file_id)
    JOIN runs ON landed_at < clock AND modified_at >= mark AND modified_at < clock
    GROUP BY ALL
)
SELECT run_no, tariff, count(*) AS n_rows, count(DISTINCT meter_id) AS n_meters,
       sum(kwh) AS total_kwh, mark_after
FROM runs JOIN stored ON first_run <= run_no
GROUP BY ALL
"""
