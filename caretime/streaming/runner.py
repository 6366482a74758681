"""Write streams to warehouse tables, applying each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caretime.session import materialize, short_lived_copies, tuned
from caretime.sources.warehouse import Warehouse

# Late rows must never be dropped, so no watermark evicts state. RocksDB keeps it on disk instead.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys`` (default: all columns), however late duplicates arrive.

    Unlike its batch form, streaming ``dropDuplicates`` shuffles every duplicate. Each task
    therefore deduplicates locally first, so that a heavily repeated row does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            groups = pyarrow.table(batch).group_by(
                batch.column_names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        list(keys) or df.columns
    )


def start_stream(
    name: str,
    df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Warehouse, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a stream with the trigger interval ``every``, or ``availableNow`` if unset.

    The writes made by ``process_batch`` are committed atomically with the batch ID. A batch that
    Spark replays after a failure is therefore either applied in full or skipped.
    """
    progress_key = f"stream/{name}"

    @short_lived_copies()
    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be evaluated, or Spark would not commit its state.
        batch_df = materialize(batch_df, read_with=warehouse.spark)
        if batch_id > warehouse.note(progress_key, -1):
            with warehouse.transaction() as txn:
                process_batch(txn, batch_df)
                txn.set_note(progress_key, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A streaming query keeps the configuration that it was started with.
    with tuned(warehouse.spark, _ROCKSDB_STATE_CONFIG):
        return (
            df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
            .trigger(**trigger)
            .foreachBatch(process_batch_once)
            .start()
        )


def compute_updated_totals(
    warehouse: Warehouse, table_name: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``deltas``, which must have one row per key, plus the stored totals for those keys."""
    deltas = materialize(deltas)
    if table_name not in warehouse:
        return deltas
    measure_columns = [column for column in deltas.columns if column not in keys]
    stored_totals = warehouse.lookup(table_name, deltas.select(*keys))
    grouped = stored_totals.unionByName(deltas).groupBy(*keys)
    return materialize(
        grouped.agg(*(F.sum(name).alias(name) for name in measure_columns))
    )
