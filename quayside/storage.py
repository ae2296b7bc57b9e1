"""Manage directories and small metadata records on the cluster's file system.

Table data never passes through this module, only schemas, load markers and lists of completed work.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Spark's readers skip names that start with an underscore, so metadata can be stored inside a table.
META_FOLDER = "_meta"


def subpath(folder: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?{,}\[\]]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority resolved by the cluster."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory shared by all executors."""
    return subpath(
        _get_checkpoint_dir(spark), "quayside", f"{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory in shared storage and delete it on exit."""
    folder = new_scratch_path(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so the result survives executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Journal:
    """An append-only log of versioned JSON records in a directory; the latest is the current one.

    Writes are atomic, and earlier versions are retained as history. Only one writer at a time is
    supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._file_system, self._location = _get_fs_and_path(spark, folder)
        self._records = _path(spark, subpath(escape_glob(folder), "[0-9]*.json"))
        self._last_seen: tuple[int, Any] = 0, None

    def latest(self) -> Any | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        version = self._last_number()
        if version != self._last_seen[0]:
            stream = self._file_system.open(self._record_path(version))
            try:
                self._last_seen = version, json.loads(stream.readAllBytes())
            finally:
                stream.close()
        return self._last_seen[1]

    def append(self, record: Any) -> None:
        """Commit ``record`` as the latest version."""
        temp_path = self._location.suffix(f"/.{uuid.uuid4().hex}")
        final_path = self._record_path(self._last_number() + 1)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self._file_system.exists(final_path) or not self._file_system.rename(
            temp_path, final_path
        ):
            raise OSError(
                f"another writer saved a record in {self.folder} at the same time"
            )

    def _record_path(self, version: int) -> Any:
        return self._location.suffix(f"/{version:010d}.json")

    def _last_number(self) -> int:
        """Return the latest version, probing forward from the cached one or else listing files."""
        version = self._last_seen[0]
        if version == 0:
            sorted_statuses = self._file_system.globStatus(self._records)
            return (
                int(sorted_statuses[-1].getPath().getName()[:10])
                if sorted_statuses
                else 0
            )
        while self._file_system.exists(self._record_path(version + 1)):
            version += 1
        return version


def _path(spark: SparkSession, path: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()
