"""Version metadata that tracks which directories contain a table's current rows.

Overwriting files in place loses data if a job fails midway, and breaks concurrent readers. Instead,
each change goes to a new directory with its own write ID, and every partition it replaces is then
pointed at that ID. The table's original unversioned files are treated as write 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

WRITE_ID_COLUMN = "_write"
# Spark's directory name for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
VERSIONS_TYPE = (
    "struct<layout: int, first: bigint, last: bigint, since: map<string, bigint>, "
    "abandoned: array<bigint>>"
)


@dataclass(frozen=True)
class TableVersions:
    """The version pointers that define a table snapshot.

    Attributes:
        layout: Number of rewrites that changed the schema. Each has its own data directory.
        first: Earliest visible write ID, unless overridden for a partition by ``since``.
        last: Latest committed write ID.
        since: Maps each overwritten partition to the ID of the write that last replaced it.
        abandoned: IDs of writes that were started but never committed.
        token: Most recently committed idempotency token.
    """

    layout: int = 0
    first: int = 0
    last: int = 0
    since: Mapping[str, int] = field(default_factory=dict)
    abandoned: Sequence[int] = ()
    token: str | None = None

    @property
    def folder(self) -> str:
        """The data directory name, hidden so Spark's readers do not mix stale and current rows."""
        return f"_data{self.layout}"

    def after(
        self,
        write_id: int,
        replaced_partitions: Iterable[str] | None,
        token: str | None,
    ) -> TableVersions:
        """Return the version pointers after committing ``write_id``.

        If ``replaced_partitions`` is ``None``, the write replaces the entire table.
        """
        updated = replace(self, last=write_id, token=token or self.token)
        if replaced_partitions is None:
            return replace(updated, first=write_id, since={}, abandoned=())
        since = {**self.since, **dict.fromkeys(replaced_partitions, write_id)}
        return replace(
            updated,
            since=since,
            abandoned=[*self.abandoned, *range(self.last + 1, write_id)],
        )


def partition_sql(column_exprs: Iterable[str]) -> str:
    """Build the SQL for a row's partition name from its partition column expressions."""
    string_exprs = [
        f"nullif(string({expr}), '{NULL_PARTITION}')" for expr in column_exprs
    ]
    return (
        " || '/' || ".join(f"coalesce(url_encode({expr}), '')" for expr in string_exprs)
        or "''"
    )


def is_current_sql(versions: str, partition: str, write_id: str) -> str:
    """Build a SQL predicate matching a partition's visible writes, used for partition pruning."""
    min_write_id = f"coalesce({versions}.since[{partition}], {versions}.first)"
    is_committed = f"NOT array_contains({versions}.abandoned, {write_id})"
    return f"{write_id} >= {min_write_id} AND {write_id} <= {versions}.last AND {is_committed}"
