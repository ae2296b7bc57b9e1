"""Publish views to an external SQL service for reporting tools that cannot connect to Spark."""

from __future__ import annotations

import uuid

from quayside.serving.views import ServingView
from quayside.sources.database import Database


def register_external_view(
    view: ServingView,
    database: Database,
    name: str,
    call_sql: str,
    mount_point: str = "",
) -> None:
    """Register the view in a SQL service that reads the files directly. No data is copied.

    ``call_sql`` is the service-specific statement, such as ``{call define_view(?, ?, ?, ?)}``.
    Its bind parameters are the view name, the path relative to ``mount_point``, the file format,
    and the column definitions as ``with(name TYPE, ...)``.
    """
    view.check()
    columns = ", ".join(
        f"{database.quote(c)} {dtype.upper()}" for c, dtype in view.schema.items()
    )
    path = view.path.removeprefix(mount_point)
    database.execute(
        call_sql, parameters=[name, path, view.data_format, f"with({columns})"]
    )


def publish_copy(
    view: ServingView, database: Database, name: str, n_connections: int = 8
) -> str:
    """Copy the data to a new database table and create or replace the view ``name`` over it.

    Use this for services that cannot read the files directly. The executors load the table, and a
    task retried after its commit would insert duplicates, so the row count is validated first. On
    a mismatch, the existing view is left in place.

    Returns the new table's name. The database owner must clean up tables from earlier calls.
    """
    df = view.read()
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    database.write(df, table, n_connections)
    n_copied = database.read(f"(SELECT COUNT(*) AS n FROM {table}) copied").first()[0]
    if n_copied != (n_rows := df.count()):
        raise RuntimeError(
            f"{table} holds {n_copied} rows instead of {n_rows}; publish again"
        )
    columns = ", ".join(map(database.quote, view.schema))
    drop_statements = [f"DROP VIEW {name}"] if database.has(name) else []
    database.execute(
        *drop_statements, f"CREATE VIEW {name} AS SELECT {columns} FROM {table}"
    )
    return table
