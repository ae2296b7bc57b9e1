"""DuckDB reference queries for the publishing jobs."""

from quayside.jobs.orders_sql import ORDER_RECORDS

_TEXT_COLUMNS = {
    "inspections": ["station", "report"],
    "readings": ["station", "remark", "_file"],
    "sensor_snapshots": ["station", "model", "unit"],
}

BILLED_INSPECTIONS = """
SELECT inspection_id, passed, fee::DOUBLE AS fee, crew::INT AS crew,
       local_clock::DATE AS local_clock, left(report, 8000) AS report, left(station, 7) AS station
FROM inspections
"""

ORDERS_PER_STATION = f"""
SELECT stage, Station AS station, count(*) AS n_records, count(DISTINCT Order_Id) AS n_orders,
       sum(Qty)::BIGINT AS total_qty, max(ship_date) AS last_ship_date
FROM (SELECT *, unnest(if(run_no < 3, [1, 2], [2])) AS stage FROM ({ORDER_RECORDS}))
GROUP BY stage, Station
"""

SERVING_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INT AS ordinal,
           CASE type WHEN 'DOUBLE' THEN 'FLOAT' WHEN 'VARCHAR' THEN 'VARCHAR(1000)'
                     WHEN 'INTEGER' THEN 'INT' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'DATETIME2(3)'
                     WHEN 'DATE' THEN 'DATE' ELSE 'varchar(1000)' END AS serving_type,
           serving_type = 'varchar(1000)' AS is_fallback
    FROM pragma_table_info('{table}')
    """ for table in _TEXT_COLUMNS)

TEXT_OVERFLOW = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(n) AS n_values,
           max(n)::INT AS max_length, count(*) FILTER (n > 1000) AS n_over,
           coalesce(sum(n - 1000) FILTER (n > 1000), 0)::BIGINT AS chars_lost
    FROM (SELECT length({column}) AS n FROM {table})
    """ for table, columns in _TEXT_COLUMNS.items() for column in columns)

LOSSLESS_TYPES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, name AS column_name,
           CASE WHEN type IN ('SMALLINT', 'BIGINT', 'DATE') OR type LIKE 'DECIMAL%' THEN type
                WHEN type = 'BOOLEAN' THEN 'BIT' WHEN type = 'INTEGER' THEN 'INT'
                WHEN type = 'FLOAT' THEN 'REAL' WHEN type = 'DOUBLE' THEN 'FLOAT'
                WHEN type = 'TIMESTAMP WITH TIME ZONE' THEN 'DATETIME2(6)'
                WHEN type = 'BLOB' THEN 'VARBINARY(MAX)'
                WHEN longest <= 50 THEN 'VARCHAR(50)' WHEN longest <= 250 THEN 'VARCHAR(250)'
                WHEN longest <= 1000 THEN 'VARCHAR(1000)' WHEN longest <= 8000 THEN 'VARCHAR(8000)'
                ELSE 'VARCHAR(MAX)' END AS sql_type
    FROM pragma_table_info('{table}')
    JOIN (
        UNPIVOT (SELECT ifnull(max(length(to_json(COLUMNS('.*')) ->> '$')), 0) AS "\\0"
                 FROM {table})
        ON COLUMNS(*) INTO NAME name VALUE longest
    ) USING (name)
    """ for table in _TEXT_COLUMNS)
