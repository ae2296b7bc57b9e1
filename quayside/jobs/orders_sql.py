"""DuckDB reference queries for the order jobs."""

from quayside.jobs.archive_sql import delimited_files_sql, delimited_records_sql, field

_COLUMNS = "Order_Id, Station, ship_date, Qty, PriceUnit, Note"

ORDER_RECORDS = f"""
SELECT file_id, file_path, run_no, {field("Order Id", "bigint")} AS Order_Id,
       {field("Station")} AS Station, {field("ship-date", "date")} AS ship_date,
       {field("Qty #", "int")} AS Qty, {field("Price/Unit %", "double")} AS PriceUnit,
       {field("Note.")} AS Note, {field("_source")} AS _source
FROM ({delimited_records_sql("order_files", ",")})
"""

TYPED_RECORDS = f"SELECT file_id, {_COLUMNS}, _source FROM ({ORDER_RECORDS})"

VERSIONS_READ = f"""
SELECT file_path, run_no, file_id, len(records) AS n_records
FROM ({delimited_files_sql("order_files", ",")})
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY run_no, landed_at DESC, file_id DESC) = 1
"""

STORED_ORDERS = f"""
SELECT {_COLUMNS}, _source, run_no
FROM ({ORDER_RECORDS})
WHERE file_id IN (SELECT file_id FROM ({VERSIONS_READ}))
QUALIFY row_number() OVER (
    PARTITION BY Order_Id
    ORDER BY run_no, Station DESC, ship_date DESC, Qty DESC, PriceUnit DESC, Note DESC, _source DESC
) = 1
"""

PRICED_LINES = f"""
SELECT {_COLUMNS}, timezone('UTC', load_day::TIMESTAMP) AS etl_createat,
       Qty * PriceUnit AS Line_Total, (load_day - ship_date)::INT AS days_since
FROM (
    SELECT {_COLUMNS},
           [DATE '2024-02-01', DATE '2024-03-01', DATE '2024-05-01'][min(run_no)] AS load_day
    FROM ({ORDER_RECORDS}) WHERE Qty > 0 GROUP BY {_COLUMNS}
)
"""

LATEST_VERSION_RECORDS = f"""
SELECT file_path, file_id, {_COLUMNS}
FROM ({ORDER_RECORDS})
WHERE file_id IN (SELECT arg_max(file_id, (landed_at, file_id)) FROM order_files GROUP BY file_path)
"""
