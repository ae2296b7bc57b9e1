"""Track deliveries to a landing folder, where each delivery is one complete subfolder.

A file stream looks up each file again for its batch and on restart, and tracks it indefinitely.
A delivery stream pays that cost for just one small record per delivery, regardless of file count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.landing import LANDING_OPTIONS, read_seen_files
from quayside.storage import (
    META_FOLDER,
    Journal,
    escape_glob,
    exists,
    make_directory,
    subpath,
)

_RECORD_SCHEMA = "delivery string"


class DeliveryLog:
    """Log of the committed subfolders of ``landing``. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, landing: str) -> None:
        self._spark = spark
        self._landing = landing
        self._journal = Journal(spark, subpath(landing, META_FOLDER, "deliveries"))

    @contextmanager
    def receiving(self) -> Iterator[str]:
        """Yield a new folder to write to. Commit it as a delivery only if the block succeeds."""
        delivery_id = uuid.uuid4().hex
        folder = subpath(self._landing, delivery_id)
        make_directory(self._spark, folder)
        yield folder
        self._journal.append({"delivery": delivery_id})

    def has_any(self) -> bool:
        return self._journal.latest() is not None

    def stream(self) -> DataFrame:
        """Stream each delivery record once, in its own micro-batch, oldest first."""
        reader = self._spark.readStream.options(**LANDING_OPTIONS, maxFilesPerTrigger=1)
        return reader.json(
            escape_glob(self._journal.folder), _RECORD_SCHEMA, mode="FAILFAST"
        )

    def folders(self, records: DataFrame) -> list[str]:
        """Return the folder path of each delivery record, glob-escaped for Spark's readers."""
        return [
            escape_glob(subpath(self._landing, row.delivery))
            for row in records.collect()
        ]

    def waiting(self, checkpoint: str) -> list[str]:
        """Return the folders not yet consumed by the stream with this checkpoint, oldest first."""
        records = self._spark.read.json(
            escape_glob(self._journal.folder), _RECORD_SCHEMA
        )
        records = records.select("delivery", "_metadata.file_name")
        if exists(self._spark, subpath(checkpoint, "sources")):
            # Use a sort-merge join: a broadcast allocates a memory page of tens of megabytes
            # even for a few rows.
            seen_files = read_seen_files(self._spark, checkpoint).hint("merge")
            join_condition = F.col("file_name") == F.substring_index("path", "/", -1)
            records = records.join(seen_files, join_condition, "left_anti")
        return self.folders(records.orderBy("file_name"))
