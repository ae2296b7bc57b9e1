"""Parse records from delimited files that are too large for a single task.

Spark splits a file into blocks at line boundaries, so a task cannot tell whether its first line
continues a quoted field. However, a line's effect on the quote state depends only on that line: it
may *reset* the state to "closed", and it may then *flip* it. The same holds for a segment of
consecutive lines. A first pass collects these state transitions, which are enough to identify the
lines of each multiline record. Only those lines are shuffled.

A gzipped file is a single block, so its task knows the quote state and one pass is enough.

The output matches that of parsing the file without splitting it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.functions.delimited import (
    BYTE_ORDER_MARK,
    ends_in_quotes_sql,
    split_fields_sql,
    header_names_sql,
)
from quayside.operators.joins import lookup_join, screen
from quayside.sources.delimited import (
    FIELDS,
    HEADER_COLUMN,
    PATH_COLUMN,
    POSITION_COLUMN,
    split_records,
)
from quayside.storage import materialize

# Maximum lines per segment, which bounds the size of each group and its list of transitions.
_PIECE_LINES = 1 << 16
_CUT_BYTES = 1 << 20
_IS_RECORD = r"value NOT IN ('', '\r')"
_BLOCKS_CHANGED_ERROR = (
    "a file's blocks changed between two passes; set spark.sql.files.minPartitionNum"
)


def with_line_positions(text: DataFrame) -> DataFrame:
    """Add the file path, block offset and line ID to LF-delimited lines from Spark's text source.

    ``line`` IDs are globally unique and consecutive within a block.
    """
    return text.selectExpr(
        f"_metadata.file_path AS {PATH_COLUMN}",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value",
    )


def parse_records_single_pass(
    lines: DataFrame, delimiter: str, *, keep_empty: bool = False, spread: bool = False
) -> DataFrame:
    """Like :func:`parse_records_from_lines`, for files that are each read in order by one task.

    Files are split at record boundaries into chunks that each include the header. With ``spread``,
    the chunks are repartitioned so that parsing uses all cores.
    """
    chunk_bytes = _CUT_BYTES
    columns = [PATH_COLUMN, "cut", "value"]
    bom = BYTE_ORDER_MARK.encode()

    # These closures reference nothing else in this package, so executors do not need it installed.
    def build_chunk(path: str, chunk_id: int, buffer: list[bytes]) -> pa.RecordBatch:
        # The line reader already strips a BOM; prepend one so the parser does not strip a second.
        return pa.record_batch(
            [[path], [chunk_id], [bom + b"\n".join(buffer)]], columns
        )

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*(c.to_numpy(False) for c in b.columns)) for b in batches
        )
        for path, file_rows in groupby(rows, key=itemgetter(0)):
            header = None
            buffer = []
            n_bytes = 0
            in_quotes = False
            chunk_ids = count()
            for _, line, open_if_closed, open_if_open in file_rows:
                if n_bytes >= chunk_bytes and header and not in_quotes:
                    yield build_chunk(path, next(chunk_ids), buffer)
                    buffer, n_bytes = [*header], 0
                buffer.append(line)
                n_bytes += len(line) + 1
                in_quotes = open_if_open if in_quotes else open_if_closed
                if not (header or in_quotes) and line not in (b"", b"\r"):
                    header = [*buffer]
            yield build_chunk(path, next(chunk_ids), buffer)

    annotated_lines = lines.select(
        PATH_COLUMN, F.col("value").cast("binary"), *_quote_states_after_line(delimiter)
    )
    chunks = annotated_lines.mapInArrow(
        split_into_chunks, f"{PATH_COLUMN} string, cut bigint, value binary"
    )
    if spread:
        chunks = chunks.repartition(
            lines.sparkSession.sparkContext.defaultParallelism, PATH_COLUMN, "cut"
        )
    text_chunks = chunks.withColumn("value", F.col("value").cast("string"))
    records = split_records(
        text_chunks, delimiter, "value", keep_empty=keep_empty, numbered=True
    )
    return records.withColumn(
        POSITION_COLUMN, F.shiftleft("cut", 32) + F.col(POSITION_COLUMN)
    ).drop("cut")


def parse_records_from_lines(
    lines: DataFrame, delimiter: str, *, keep_empty: bool = False
) -> DataFrame:
    """Return one row per record, with ``PATH_COLUMN``, ``HEADER_COLUMN`` and ``FIELDS``.

    ``POSITION_COLUMN`` increases monotonically within a file. With ``keep_empty``, each header also
    produces a row with null fields.

    Both passes must see the same blocks, or the job fails. Spark sizes blocks by the number of
    cores available at the time, unless ``spark.sql.files.minPartitionNum`` is set.
    """
    segments = materialize(_summarize_segments(lines, delimiter), "pieces")
    blocks = materialize(_summarize_blocks(segments), "blocks")
    has_multiline_records, has_multiline_header = blocks.selectExpr(
        "any(has_flips)", "any(header.flips)"
    ).first()

    records = _with_headers(lines, blocks)
    if has_multiline_records:
        parts = materialize(_find_multiline_parts(segments), "parts")
        candidate_lines, single_line_records = screen(records, parts, ["line"])
        merged_records = _merge_multiline_records(candidate_lines, parts)
        records = single_line_records.unionByName(merged_records)
        if has_multiline_header:
            records = _with_multiline_headers(records, merged_records, delimiter)

    is_header = F.expr("line <=> header.line")
    return records.filter(F.expr(_IS_RECORD) & (~is_header | keep_empty)).select(
        PATH_COLUMN,
        POSITION_COLUMN,
        F.col("header.names").alias(HEADER_COLUMN),
        F.when(
            ~is_header,
            F.expr(split_fields_sql(_strip_trailing_cr_sql("value"), delimiter)),
        ).alias(FIELDS),
    )


def _quote_states_after_line(delimiter: str) -> tuple[Column, Column]:
    """Return whether a line ends inside quotes, for a closed and an open initial quote state."""
    has_quote = F.col("value").contains('"')
    if_closed = F.expr(ends_in_quotes_sql("value", delimiter))
    if_open = F.expr(ends_in_quotes_sql("""'"' || value""", delimiter))
    return (has_quote & if_closed).alias("if_closed"), (~has_quote | if_open).alias(
        "if_open"
    )


def _summarize_segments(lines: DataFrame, delimiter: str) -> DataFrame:
    """Return each segment's net ``resets`` and ``flips``, transitions (``notes``) and first record."""
    open_if_closed, open_if_open = _quote_states_after_line(delimiter)
    flips_since_reset = (
        "filter(notes, note -> note.flips AND note.line >= coalesce(last_reset, 0))"
    )
    first_record = F.struct(
        "block",
        F.col("head_line").alias("line"),
        F.expr(ends_in_quotes_sql("head_text", delimiter)).alias("flips"),
        F.expr(header_names_sql(_strip_trailing_cr_sql("head_text"), delimiter)).alias(
            "names"
        ),
    )
    return (
        lines.withColumns(
            {"has_quote": F.col("value").contains('"'), "flips": open_if_closed}
        )
        .withColumn("resets", F.col("flips") == open_if_open)
        .groupBy(PATH_COLUMN, "block", F.expr(f"line div {_PIECE_LINES}"))
        .agg(
            F.expr("min(line) AS first_line"),
            F.expr("max(line) AS last_line"),
            F.expr("max(line) FILTER (WHERE has_quote) AS last_quote"),
            F.expr("max(line) FILTER (WHERE resets) AS last_reset"),
            F.expr("any(flips) AS has_flips"),
            F.expr(
                "collect_list((line, flips, resets)) FILTER (WHERE flips OR resets) AS notes"
            ),
            F.expr(f"min(line) FILTER (WHERE {_IS_RECORD}) AS head_line"),
            F.expr(f"min_by(value, line) FILTER (WHERE {_IS_RECORD}) AS head_text"),
        )
        .select(
            *(
                PATH_COLUMN,
                "block",
                "first_line",
                "last_line",
                "last_quote",
                "has_flips",
            ),
            F.expr("last_reset IS NOT NULL AS resets"),
            F.expr(f"size({flips_since_reset}) % 2 = 1 AS flips"),
            # In a segment without flips, only the first reset can change the quote state.
            F.expr(
                "if(has_flips, notes, array_compact(array(array_min(notes)))) AS notes"
            ),
            F.when(F.col("head_line").isNotNull(), first_record).alias("head"),
        )
    )


def _summarize_blocks(segments: DataFrame) -> DataFrame:
    return segments.groupBy(PATH_COLUMN, "block").agg(
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        F.bool_or("has_flips").alias("has_flips"),
        F.min(F.min("head")).over(Window.partitionBy(PATH_COLUMN)).alias("header"),
    )


def _with_headers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add a ``header`` column, parsed from only the first line of each file's first record."""
    is_within_block = F.col("line").between(F.col("first_line"), F.col("last_line"))
    value = F.when(is_within_block, F.col("value")).otherwise(
        F.raise_error(_BLOCKS_CHANGED_ERROR)
    )
    joined = lines.join(blocks, [PATH_COLUMN, "block"], "left")
    position = F.expr(f"block + line - first_line AS {POSITION_COLUMN}")
    return joined.select(PATH_COLUMN, position, "line", "header", value.alias("value"))


def _find_multiline_parts(segments: DataFrame) -> DataFrame:
    """Map each ``line`` of a multiline record to ``start``, the record's first line."""
    segment_columns = [PATH_COLUMN, "block", "first_line", "last_line", "last_quote"]
    file_window = Window.partitionBy(PATH_COLUMN).orderBy("block", "first_line")
    segment_window = Window.partitionBy("first_line").orderBy("line")

    # Encode each segment's initial quote state as a synthetic transition on the preceding line.
    initial_states = _with_quote_state(segments, file_window).selectExpr(
        *segment_columns,
        "first_line - 1 AS line",
        "starts_open AS flips",
        "true AS resets",
    )
    transitions = _with_quote_state(
        initial_states.union(segments.select(*segment_columns, F.inline("notes"))),
        segment_window,
    )
    starts_record = F.expr("flips AND NOT starts_open AND line >= first_line")
    line_ranges = transitions.withColumns(
        {
            "start": F.max(F.when(starts_record, F.struct("block", "line"))).over(
                segment_window
            ),
            "since": F.when(starts_record, F.col("line")).otherwise(F.col("line") + 1),
            "until": F.coalesce(F.lead("line").over(segment_window), "last_line"),
        }
    )

    last_quote = F.expr("if(last_quote IS NULL, NULL, (block, last_quote AS line))")
    segment_context = line_ranges.groupBy(*segment_columns).agg(
        F.max(F.max("start"))
        .over(_preceding_rows_window(file_window))
        .alias("earlier_start"),
        F.max(last_quote).over(Window.partitionBy(PATH_COLUMN)).alias("final_quote"),
    )
    return (
        line_ranges.filter("if(resets, flips, starts_open != flips) AND since <= until")
        .join(
            segment_context.select("first_line", "earlier_start", "final_quote"),
            "first_line",
        )
        .withColumn("line", F.explode(F.sequence("since", "until")))
        # Treat an unclosed quote as a literal character.
        .filter("(block, line) <= final_quote")
        .select("line", F.coalesce("start.line", "earlier_start.line").alias("start"))
    )


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``starts_open`` to lines or segments: true if the flip count since the last reset is odd."""
    n_flips = F.count_if("flips").over(_preceding_rows_window(window))
    n_flips_before_reset = F.max(F.when(F.col("resets"), F.col("n_flips"))).over(
        _preceding_rows_window(window)
    )
    starts_open = (F.col("n_flips") - F.zeroifnull(n_flips_before_reset)) % 2 == 1
    return transitions.withColumn("n_flips", n_flips).withColumn(
        "starts_open", starts_open
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _merge_multiline_records(lines: DataFrame, parts: DataFrame) -> DataFrame:
    sorted_values = F.sort_array(F.collect_list("part"))["value"]
    return (
        lines.join(parts, "line", "left")
        .withColumn("part", F.struct(POSITION_COLUMN, "value"))
        .withColumn("line", F.coalesce("start", "line"))
        .groupBy("line", PATH_COLUMN, "header")
        .agg(
            F.min(POSITION_COLUMN).alias(POSITION_COLUMN),
            F.array_join(sorted_values, "\n").alias("value"),
        )
    )


def _with_multiline_headers(
    records: DataFrame, merged_records: DataFrame, delimiter: str
) -> DataFrame:
    names = F.expr(header_names_sql(_strip_trailing_cr_sql("value"), delimiter)).alias(
        "whole"
    )
    headers = materialize(
        merged_records.filter("line = header.line").select(PATH_COLUMN, names),
        "headers",
    )
    header = F.col("header").withField("names", F.coalesce("whole", "header.names"))
    return lookup_join(records, headers, [PATH_COLUMN]).withColumn("header", header)


def _strip_trailing_cr_sql(line: str) -> str:
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
