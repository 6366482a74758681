"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from caretime.session import materialize, short_lived_copies, tuned

LOW_RESOURCE_CONF = {
    # Every step materializes its result, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending an Arrow batch to Python keeps several copies of it in memory, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stored(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to materialize its result and clean up its intermediate files.

    The result is written to the cluster's shared directory, so it survives executor loss.
    """

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        with tuned(
            df.sparkSession, LOW_RESOURCE_CONF
        ), short_lived_copies() as outer_context:
            return outer_context.run(materialize, compute(*args, **kwargs))

    return wrapper


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
