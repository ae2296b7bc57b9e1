"""Write whole files with explicit file names, which Spark's writers do not support."""

from __future__ import annotations

import os
import posixpath
import shutil
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import EPOCH, micros_between, timestamp_ntz_literal
from quayside.session import unless_set
from quayside.storage import make_directory, materialize, qualify_path

# Matches absolute paths, path traversal, and path segments that Spark's readers skip as hidden.
_UNSAFE_NAME_PATTERN = r"(^|/)([._/]|\z)"
_COPY_BYTES = 8 << 20
# Content is sent to Python in chunks; an Arrow batch is flushed once it reaches the chunk size.
_CHUNK_BYTES = 2 << 20
_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_CHUNK_BYTES)
}


def put_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to ``folder/name``, byte for byte, on the executors.

    Instead of ``content``, a ``copy_of`` column may give the fully qualified path of a source
    file. It is streamed a few megabytes at a time, so there is no size limit.

    Each file is written atomically, and task retries are idempotent. On a local filesystem, an
    optional ``modified_at`` column (UTC) sets the file's modification time.
    """
    with unless_set(files.sparkSession, _ARROW_BATCH_SETTINGS):
        _write_on_executors(files, folder).write.save(format="noop", mode="append")


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write files like :func:`put_files` and return a materialized manifest.

    The manifest has one row per file, with ``n_bytes`` in place of its content.
    """
    with unless_set(files.sparkSession, _ARROW_BATCH_SETTINGS):
        return materialize(_write_on_executors(files, folder), "receipts")


def _write_on_executors(files: DataFrame, folder: str) -> DataFrame:
    spark = files.sparkSession
    make_directory(spark, folder)
    folder = qualify_path(spark, folder)
    is_local = folder.startswith("file:")
    source_col = "content" if "content" in files.columns else "copy_of"
    manifest_schema = (
        files.drop(source_col).withColumn("n_bytes", F.lit(0).cast("bigint")).schema
    )
    passthrough_cols = manifest_schema.names[:-1]

    # These closures do not depend on this package, so it need not be installed on the executors.
    def resolve_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
        scheme, _, location = path.partition(":")
        if scheme == "file":
            return pyarrow.fs.LocalFileSystem(), location
        scheme = "s3" if scheme == "s3a" else scheme
        return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (target_fs, root), resolve_path_cached = resolve_path(folder), lru_cache(
            resolve_path
        )

        def open_source(value: pa.BinaryScalar) -> pa.NativeFile:
            if source_col == "content":
                return pa.BufferReader(value.as_buffer())
            parent, name = posixpath.split(value.as_py().decode())
            source_fs, parent = resolve_path_cached(parent)
            return source_fs.open_input_stream(
                posixpath.join(parent, name), compression=None
            )

        output_stream = None
        for batch in batches:
            sizes, is_last_mask = [], batch["__is_last"]
            chunks = zip(
                batch["name"],
                batch[source_col],
                batch["__micros"],
                is_last_mask.to_pylist(),
            )
            for name, value, mtime_micros, is_last in chunks:
                if output_stream is None:
                    path = posixpath.join(root, name.as_py())
                    temp_path = posixpath.join(
                        posixpath.dirname(path), f".{uuid.uuid4().hex}"
                    )
                    target_fs.create_dir(posixpath.dirname(path))
                    output_stream = target_fs.open_output_stream(temp_path, None)
                with open_source(value) as source:
                    shutil.copyfileobj(source, output_stream, _COPY_BYTES)
                if is_last:
                    sizes.append(output_stream.tell())
                    output_stream.close()
                    if is_local and mtime_micros.is_valid:
                        os.utime(temp_path, ns=(mtime_micros.as_py() * 1000,) * 2)
                    target_fs.move(temp_path, path)
                    output_stream = None
            written_files = batch.select(passthrough_cols).filter(is_last_mask)
            yield written_files.append_column("n_bytes", pa.array(sizes, pa.int64()))

    name = F.col("name")
    name_error = F.raise_error(
        F.concat(F.lit("not a visible name inside the folder: "), name)
    )
    has_mtime = "modified_at" in files.columns
    mtime_micros = (
        micros_between(timestamp_ntz_literal(EPOCH), F.col("modified_at"))
        if has_mtime
        else F.lit(None)
    )
    validated_df = files.withColumns(
        {
            "name": F.when(name.rlike(_UNSAFE_NAME_PATTERN), name_error).otherwise(
                name
            ),
            source_col: F.col(source_col).cast("binary"),
            "__micros": mtime_micros.cast("bigint"),
            "__is_last": F.lit(True),
        }
    )
    chunks_df = (
        _split_into_chunks(validated_df) if source_col == "content" else validated_df
    )
    return chunks_df.mapInArrow(write_batches, manifest_schema.toNullable())


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Explode ``content`` into consecutive rows, one per chunk and at least one per file."""
    offset = F.col("__start")
    length = F.length("content")
    offsets = F.sequence(
        F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(_CHUNK_BYTES)
    )
    return files.withColumn("__start", F.explode(offsets)).withColumns(
        {
            "__is_last": length - offset <= _CHUNK_BYTES,
            "content": F.substring("content", offset + 1, _CHUNK_BYTES),
        }
    )
