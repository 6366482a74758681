"""Running numpy code over a DataFrame's Arrow batches in bounded memory."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 2 << 20


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Let Python workers import this package from where it lies, if it is not installed."""
    environment = spark.sparkContext.environment
    folders = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, folders)))


def map_batches(
    rows: DataFrame, step: Callable[..., Iterable[Sequence]], schema: str, *args
) -> DataFrame:
    """Run ``step(batches, *args)`` in every task. It yields the result's columns in batches."""
    add_package_to_worker_path(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in step((batch for batch in batches if batch.num_rows), *args):
            arrays = [
                pa.array(column, kind) for column, kind in zip(columns, fields.types)
            ]
            yield pa.record_batch(arrays, schema=fields)

    run.__name__ = step.__name__
    return rows.mapInArrow(run, schema)


def split_batches_by_size(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about 2 MB of a binary column, plus at most one long value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, stop in find_run_bounds(
            (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rejoin sorted batches so that no group of equal integer keys is divided.

    Each batch comes with the ``runs`` of its groups. The caller must have bounded their size.
    """
    unfinished = None
    for batch in batches:
        if unfinished is not None:
            batch = pa.concat_batches([unfinished, batch])
        groups = find_run_bounds(*(batch[key].to_numpy() for key in keys))
        unfinished = batch.slice(groups[-1, 0])
        if len(groups) > 1:
            yield batch.slice(0, groups[-1, 0]), groups[:-1]
    if unfinished is not None:
        yield unfinished, np.array([[0, unfinished.num_rows]])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """A row (start, stop) for each run of positions in which no column changes."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    edges = np.flatnonzero(is_edge)
    return np.column_stack([edges[:-1], edges[1:]])


def to_matrix(lists: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """A column of equally long lists as one row each."""
    values = pc.list_flatten(lists).to_numpy()
    return values.astype(dtype, copy=False).reshape(len(lists), -1)
