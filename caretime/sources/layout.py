"""The storage layout of a table and the merge-on-read query over its folders."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from caretime.operators.joins import can_broadcast

# The partition column of month-partitioned tables.
MONTH = "partition_month"


@dataclass
class TableWrite:
    """A data folder and an optional folder of delete keys that apply to earlier writes.

    In a month-partitioned table, ``key_months`` lists the partitions that the delete keys affect,
    and ``replaced_months`` lists this write's partitions that have since been replaced. Merging
    writes produces a write in the next higher ``tier``.
    """

    rows: str
    keys: str | None = None
    n_keys: int = 0
    key_months: list[str] = field(default_factory=list)
    replaced_months: list[str] = field(default_factory=list)
    tier: int = 0


@dataclass
class TableLayout:
    """A table's schema and its ordered writes: the base, followed by the patches."""

    name: str
    schema: dict
    file_format: str = "parquet"
    by_month_of: str | None = None
    key_columns: list[str] = field(default_factory=list)
    writes: list[TableWrite] = field(default_factory=list)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()

    @property
    def folders(self) -> list[str]:
        return [
            folder
            for write in self.writes
            for folder in (write.rows, write.keys)
            if folder
        ]

    def query(
        self, source_sql: Callable[[str], str], months: Collection[str] | None = None
    ) -> str:
        """Build the SQL query for the current rows, optionally restricted to ``months``.

        ``source_sql`` maps a folder to a SQL relation. Only partitions affected by a later patch
        are anti-joined with its delete keys.
        """
        columns = ", ".join(f"`{name}`" for name in self.columns.names)
        join_condition = " AND ".join(
            f"own.`{key}` <=> newer.`{key}`" for key in self.key_columns
        )
        subqueries = []
        for index, write in enumerate(self.writes):
            later_patches = [
                patch for patch in self.writes[index + 1 :] if patch.n_keys
            ]
            month_filter, is_patched = "true", "true"
            if months is not None:
                later_patches = [
                    p for p in later_patches if not set(months).isdisjoint(p.key_months)
                ]
                month_filter = _build_month_filter(months)
            if self.by_month_of:
                month_filter += f" AND NOT {_build_month_filter(write.replaced_months)}"
                is_patched = _build_month_filter(
                    {m for p in later_patches for m in p.key_months}
                )

            rows_sql = (
                f"SELECT {columns} FROM {source_sql(write.rows)} WHERE {month_filter}"
            )
            subqueries.append(
                f"{rows_sql} AND NOT {is_patched}" if later_patches else rows_sql
            )
            if later_patches:
                keys_sql = " UNION ALL ".join(
                    f"SELECT * FROM {source_sql(p.keys)}" for p in later_patches
                )
                hint = "/*+ BROADCAST(newer) */" * can_broadcast(
                    sum(p.n_keys for p in later_patches)
                )
                subqueries.append(
                    f"SELECT {hint} * FROM ({rows_sql} AND {is_patched}) AS own "
                    f"ANTI JOIN ({keys_sql}) AS newer ON {join_condition}"
                )
        return " UNION ALL ".join(subqueries)


def _build_month_filter(months: Collection[str]) -> str:
    dates = ", ".join(f"DATE '{month}'" for month in sorted(months))
    return f"({MONTH} IN ({dates}))" if months else "false"
