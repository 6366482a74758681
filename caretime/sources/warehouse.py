"""Table storage with atomic commits.

Spark writes every result to a new folder. A manifest, updated only afterwards, records which
folders make up each table. An interrupted job therefore leaves the previous table versions
readable, and no file is ever overwritten.
"""

import copy
import dataclasses
from collections import ChainMap
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, lit
from pyspark.sql.types import DateType, StructType

from caretime.functions.clock import truncate_to_month
from caretime.operators.joins import broadcast_if_small, null_safe_join, union_all
from caretime.session import run_concurrently, create_scratch_folder, tuned
from caretime.sources.files import ScratchFolder, SharedFolder
from caretime.sources.layout import MONTH, TableLayout, TableWrite
from caretime.sources.manifest import Manifest


class Warehouse:
    """The tables under one root folder, written by one application at a time.

    An update writes only a patch of new rows and delete keys, which is merged on read. Every
    ``merge_every`` patches in the same tier are merged into one, so the patch count grows
    logarithmically. The base is rewritten only by ``compact``. If ``root`` is omitted, the tables
    are stored in a new folder in the shared scratch space.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, merge_every: int = 6
    ):
        self.spark = spark
        self.root = root or create_scratch_folder(spark, "warehouse").location
        self._merge_every = merge_every
        self._manifest = Manifest(SharedFolder(spark, f"{self.root}/_manifests"))
        self._pending: ChainMap[str, Any] | None = None
        self._own_folders: dict[str, ScratchFolder] = {}

    def __contains__(self, name: str) -> bool:
        return self.note(f"table/{name}") is not None

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, month: date | None = None) -> DataFrame:
        """Read a table's current snapshot, or a single ``month`` of a month-partitioned table."""
        if month:
            return self._read(
                self._monthly_table(name), [month.replace(day=1).isoformat()]
            )
        return self._read(self._table(name))

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``, scanning only the relevant partitions.

        ``keys`` should be materialized.
        """
        table = self._table(name)
        n_keys, months = _count_keys(table, keys)
        df = self._read(table, months if table.by_month_of else None)
        return null_safe_join(
            df, broadcast_if_small(keys, n_keys), keys.columns, "left_semi"
        )

    def names(self) -> list[str]:
        """List the names of the committed tables."""
        return list(_iter_table_names(self._manifest.read()))

    def create_views(self) -> None:
        """Register the current snapshot of every committed table as a temporary view."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def keep_in_catalog(self, schema: str, names: Iterable[str]) -> None:
        """Register tables as persistent views in a catalog schema, refreshed on every change.

        The views are plain SQL over Parquet folders, so they can be queried without this library.
        """
        schema_location = SharedFolder(self.spark, f"{self.root}/_catalog").uri
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {schema_location!r}"
        )
        self.set_note("catalog", {"schema": schema, "tables": list(names)})
        self._refresh_catalog(self.names())

    def folders(self, name: str) -> list[str]:
        """List the folders in the table's current snapshot, excluding superseded ones."""
        return [f"{self.root}/{folder}" for folder in self._table(name).folders]

    def replace(
        self,
        name: str,
        df: DataFrame,
        by_month_of: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Replace a table in full, optionally partitioned by the month of a non-null date column.

        No sort is needed if ``df`` already has the ``MONTH`` column and is ordered by it.
        """
        table = TableLayout(
            name, df.drop(MONTH).schema.jsonValue(), file_format, by_month_of
        )
        table.writes.append(TableWrite(self._write(table, df)))
        self._record(table)

    def replace_month(self, name: str, df: DataFrame, month: date) -> None:
        """Replace one month's partition with its rows from ``df``, leaving the others unchanged."""
        table = self._monthly_table(name)
        month = month.replace(day=1)
        folder = self._write_more(
            table, df.filter(truncate_to_month(table.by_month_of) == month)
        )
        for write in table.writes:
            write.replaced_months = sorted({*write.replaced_months, month.isoformat()})
        self._add_patch(table, TableWrite(folder))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if name not in self:
            self.replace(name, df)
            return
        table = self._table(name)
        self._add_patch(table, TableWrite(self._write_more(table, df)))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        replacing: DataFrame,
        by_month_of: str | None = None,
    ) -> None:
        """Delete the existing rows that match the keys in ``replacing``, then insert ``df``.

        A missing table is created with ``replace``. For a month-partitioned table, the keys must
        include its date column.
        """
        if name not in self:
            self.replace(name, df, by_month_of)
            return
        table = self._table(name)
        key_columns = sorted(replacing.columns)
        if table.key_columns not in ([], key_columns):
            raise ValueError(
                f"{name} is updated by {table.key_columns}, not by {key_columns}"
            )
        table.key_columns = key_columns
        self._add_patch(
            table, self._write_patch(table, df, replacing.select(key_columns))
        )

    def compact(self, name: str) -> None:
        """Rewrite a table as one plain folder, which any tool can read."""
        table = self._table(name)
        self.replace(name, self._read(table), table.by_month_of, table.file_format)

    def forget(self, name: str) -> None:
        """Drop a table from the manifest if it exists, without deleting its files."""
        if name in self:
            self.set_note(f"table/{name}", None)

    def discard_history(self, name: str) -> list[str]:
        """Delete a table's superseded folders written by this instance; return those remaining.

        Folders from earlier runs are left for the warehouse owner to delete.
        """
        if self._pending is not None:
            raise RuntimeError(
                "History cannot be discarded before a transaction is published."
            )
        children = SharedFolder(self.spark, f"{self.root}/{name}").names()
        obsolete = {f"{name}/{child}" for child in children}.difference(
            self._table(name).folders
        )
        for folder in obsolete & self._own_folders.keys():
            self._own_folders[folder].remove()
        return sorted(
            f"{self.root}/{folder}" for folder in obsolete - self._own_folders.keys()
        )

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value from the manifest, such as a job's progress."""
        entries = (
            self._pending if key in (self._pending or {}) else self._manifest.read()
        )
        return copy.deepcopy(entries.get(key, default))

    def set_note(self, key: str, value: Any) -> None:
        self._publish({key: value})

    @contextmanager
    def transaction(self) -> Iterator["Warehouse"]:
        """Yield a warehouse that reads its own writes and commits them atomically on success."""
        txn = copy.copy(self)
        txn._pending = ChainMap({}, self._pending if self._pending is not None else {})
        with tuned(self.spark):
            yield txn
        self._publish(txn._pending.maps[0])

    def _publish(self, changes: dict[str, Any]) -> None:
        if self._pending is not None:
            self._pending.update(changes)
        elif changes:
            self._manifest.update(changes)
            self._refresh_catalog(_iter_table_names(changes))

    def _refresh_catalog(self, changed_tables: Iterable[str]) -> None:
        catalog = self.note("catalog", {"tables": []})
        for name in set(changed_tables).intersection(catalog["tables"]):
            table = self._table(name)
            query = table.query(
                lambda folder, table=table: self._source_in_sql(table, folder)
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {catalog['schema']}.`{name}` AS {query}"
            )

    def _source_in_sql(self, table: TableLayout, folder: str) -> str:
        data_folder = SharedFolder(self.spark, f"{self.root}/{folder}")
        if data_folder.last_name("part*"):
            return f"{table.file_format}.`{data_folder.uri}`"
        # An empty partitioned write has no files to infer the schema from.
        schema = _get_storage_schema(table, folder)
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        )
        return f"(SELECT {', '.join(null_columns)} WHERE false)"

    def _table(self, name: str) -> TableLayout:
        entry = self.note(f"table/{name}")
        if entry is None:
            raise KeyError(f"{self.root} has no table {name}")
        return TableLayout(
            **entry | {"writes": [TableWrite(**write) for write in entry["writes"]]}
        )

    def _monthly_table(self, name: str) -> TableLayout:
        table = self._table(name)
        if not table.by_month_of:
            raise ValueError(f"{name} is not kept by month")
        return table

    def _record(self, table: TableLayout) -> None:
        self.set_note(f"table/{table.name}", dataclasses.asdict(table))

    def _read(
        self, table: TableLayout, months: Collection[str] | None = None
    ) -> DataFrame:
        if len(table.writes) == 1 and months is None:
            return self._scan(table, table.writes[0].rows).drop(MONTH)
        scans = {
            f"f{i}": self._scan(table, folder) for i, folder in enumerate(table.folders)
        }
        query = table.query(
            lambda folder: f"{{f{table.folders.index(folder)}}}", months
        )
        return self.spark.sql(query, **scans)

    def _scan(self, table: TableLayout, folder: str) -> DataFrame:
        schema = _get_storage_schema(table, folder)
        return self.spark.read.load(f"{self.root}/{folder}", table.file_format, schema)

    def _add_patch(self, table: TableLayout, patch: TableWrite) -> None:
        table.writes.append(patch)
        tier_patches = [write for write in table.writes[1:] if write.tier == patch.tier]
        if len(tier_patches) < self._merge_every:
            self._record(table)
            return
        df = self._read(dataclasses.replace(table, writes=tier_patches))
        if key_dfs := [
            self._scan(table, write.keys) for write in tier_patches if write.n_keys
        ]:
            merged = self._write_patch(table, df, union_all(key_dfs).distinct())
        else:
            merged = TableWrite(self._write_more(table, df))
        del table.writes[-len(tier_patches) :]
        self._add_patch(table, dataclasses.replace(merged, tier=patch.tier + 1))

    def _write_patch(
        self, table: TableLayout, df: DataFrame, keys: DataFrame
    ) -> TableWrite:
        keys_layout = TableLayout(
            table.name, keys.schema.jsonValue(), table.file_format
        )
        rows_folder, keys_folder, (n_keys, months) = run_concurrently(
            self.spark,
            lambda: self._write_more(table, df),
            lambda: self._write(keys_layout, keys),
            lambda: _count_keys(table, keys),
        )
        return TableWrite(rows_folder, keys_folder, n_keys, months)

    def _write_more(self, table: TableLayout, df: DataFrame) -> str:
        return self._write(table, df.select(*table.columns.names).to(table.columns))

    def _write(self, table: TableLayout, df: DataFrame) -> str:
        if table.by_month_of and MONTH not in df.columns:
            # Rebalance so each task does not write to every month; Spark still splits large months.
            df = df.withColumn(MONTH, truncate_to_month(table.by_month_of)).hint(
                "rebalance", MONTH
            )
        target = ScratchFolder(self.spark, f"{self.root}/{table.name}", "write")
        folder = f"{table.name}/{target.name}"
        self._own_folders[folder] = target
        partition_columns = [MONTH] if table.by_month_of else None
        with tuned(df.sparkSession):
            df.write.save(
                target.location, table.file_format, partitionBy=partition_columns
            )
        return folder


def _iter_table_names(entries: dict[str, Any]) -> Iterator[str]:
    for key, entry in entries.items():
        if key.startswith("table/") and entry is not None:
            yield key.removeprefix("table/")


def _get_storage_schema(table: TableLayout, folder: str) -> StructType:
    if any(folder == write.keys for write in table.writes):
        return StructType([table.columns[key] for key in table.key_columns])
    return table.columns.add(MONTH, DateType()) if table.by_month_of else table.columns


def _count_keys(table: TableLayout, keys: DataFrame) -> tuple[int, list[str]]:
    """Return the key count and, for a month-partitioned table, the months that the keys fall in."""
    month = truncate_to_month(table.by_month_of) if table.by_month_of else lit(None)
    return tuple(keys.agg(count("*"), collect_set(month.cast("string"))).first())
