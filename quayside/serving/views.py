"""Typed SQL views over stored files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.functions.conversion import convert_sql
from quayside.functions.delimited import (
    field_at_sql,
    split_fields_sql,
    header_index_sql,
    split_records_sql,
)
from quayside.functions.quoting import (
    quote_identifier,
    quote_identifiers,
    literal,
    type_sql,
)
from quayside.serving.audit import lossless_types
from quayside.serving.types import (
    OverflowMode,
    cast_sql,
    to_serving_schema,
    to_spark_type,
)
from quayside.sinks.table import Table
from quayside.sources.landing import DelimitedFiles
from quayside.sources.schema import as_schema, source_name

CsvLayout = Literal["drifting", "fixed", "lines"]


class ServingView:
    """A view that applies a serving schema to the files at ``path``.

    ``schema`` maps each served column, in order, to its SQL type. It is derived from the stored
    schema by default; assign to it to override the columns, their order and their types.

    Args:
        data_format: ``"csv"``, where columns are resolved from each file's header, or a
            self-describing format.
        layout: How the CSV files are structured. ``"drifting"`` allows headers to differ between
            files; each file is read whole, which fails above 2 GB. ``"fixed"`` requires a shared
            header and streams the queried columns through Spark's CSV reader, with no size limit;
            a queried column in a different position raises an error. ``"lines"`` also assumes
            there are no multiline fields, so large files can be split across tasks.
        stored_schema: Schema of the CSV files. Inferred by default.
        delimiter: Field delimiter for CSV files.
        overflow: Whether strings that exceed their type's length raise an error or are truncated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        data_format: str = "parquet",
        *,
        stored_schema: StructType | str | None = None,
        delimiter: str = ",",
        layout: CsvLayout = "drifting",
        overflow: OverflowMode = "error",
    ) -> None:
        if layout not in get_args(CsvLayout):
            raise ValueError(
                f"layout must be one of {get_args(CsvLayout)}, not {layout!r}"
            )
        self.spark = spark
        self.path = path
        self.data_format = data_format.lower()
        self._delimiter = delimiter
        self._layout = layout
        self._overflow = overflow
        self.stored_schema = as_schema(stored_schema) if stored_schema else self._open()

    @cached_property
    def schema(self) -> Mapping[str, str]:
        return to_serving_schema(self.stored_schema)

    def keep_stored_types(self) -> ServingView:
        """Serve every column with its stored type, for clients that support Spark types."""
        self.schema = {
            field.name: type_sql(field.dataType) for field in self.stored_schema
        }
        self.schema |= {
            name: "real" for name, dtype in self.schema.items() if dtype == "float"
        }
        return self

    def fit_to_data(self) -> ServingView:
        """Serve every column with a SQL type that is lossless for the current data."""
        self.schema = dict(lossless_types(self.keep_stored_types().read()).collect())
        return self

    def publish(self, name: str, *, temporary: bool = False) -> None:
        """Create or replace the view ``name``, which may be qualified by a database.

        No data is copied. The view stores only its query, so it reflects newly arrived files and
        all subsequent inserts, updates and deletes in tables created by this library.
        """
        view_type = "TEMPORARY VIEW" if temporary else "VIEW"
        quoted_name = ".".join(quote_identifiers(name.split(".")))
        self.spark.sql(
            f"CREATE OR REPLACE {view_type} {quoted_name} AS {self.query_sql()}"
        )

    def read(self) -> DataFrame:
        """Return the data with the serving schema applied, without registering a view."""
        if self.data_format == "csv":
            return self.spark.sql(self.query_sql())
        return self._table().read().selectExpr(*self._columns_sql())

    def check(self) -> None:
        """Validate that the serving schema is non-empty and references only stored columns."""
        if not self.schema:
            raise ValueError("a view needs at least one column")
        if unknown := [
            name for name in self.schema if name not in self.stored_schema.names
        ]:
            raise ValueError(f"{self.path} has no columns {unknown}")

    def query_sql(self) -> str:
        return f"SELECT {', '.join(self._columns_sql())} FROM {self._source_sql()}"

    def _columns_sql(self) -> list[str]:
        self.check()
        return [
            f"{self._value_sql(name)} AS {quote_identifier(name)}"
            for name in self.schema
        ]

    def _table(self) -> Table:
        return Table(self.spark, self.path, data_format=self.data_format)

    def _open(self) -> StructType:
        if self.data_format == "csv":
            reader = self.spark.read.option("recursiveFileLookup", True)
            return DelimitedFiles(self._delimiter).infer_schema(reader, self.path)
        return self._table().read().schema

    def _value_sql(self, name: str) -> str:
        field = self.stored_schema[name]
        sql_type = self.schema[name]
        if self.data_format != "csv":
            return cast_sql(
                quote_identifier(name), field.dataType, sql_type, self._overflow
            )
        target_type = to_spark_type(sql_type)
        default_index = self.stored_schema.names.index(name)
        if self._layout == "drifting":
            expr = field_at_sql(
                "__fields",
                header_index_sql("__header", source_name(field), default_index),
            )
        else:
            expr = f"nullif({quote_identifier(source_name(field))}, '')"
        return cast_sql(
            convert_sql(expr, target_type), target_type, sql_type, self._overflow
        )

    def _source_sql(self) -> str:
        if self.data_format != "csv":
            return self._table().source_sql()
        delimiter = self._delimiter
        if self._layout != "drifting":
            return f"""csv.{quote_identifier(self.path)} WITH (
                recursiveFileLookup = true, header = true, enforceSchema = false,
                sep = {literal(delimiter)}, `escape` = '"', multiLine = {self._layout == "fixed"}
            )"""
        return f"""(
            SELECT __header, {split_fields_sql("record", delimiter)} AS __fields
            FROM (
                SELECT {split_fields_sql("get(records, 0)", delimiter)} AS __header, records
                FROM (
                    SELECT {split_records_sql("value", delimiter)} AS records
                    FROM text.{quote_identifier(self.path)}
                    WITH (recursiveFileLookup = true, wholetext = true)
                )
            )
            LATERAL VIEW explode(slice(records, 2, size(records))) AS record
        )"""
