"""Validation and deduplication of embeddings for similarity search and comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall

from caretime.llm.frames import stored


@stored
def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid ``vector`` per ``vec_id``.

    Drops rows with a null ID, and vectors that are null, all zero, or contain a null or non-finite
    component. Dimensions may differ. Duplicate IDs keep the lexicographically smallest vector.
    """
    is_float32 = dict(embeddings.dtypes).get("embedding") == "array<float>"
    vector = col("embedding") if is_float32 else col("embedding").cast("array<double>")
    valid_vectors = embeddings.select(
        col("vec_id").cast("long"), vector.alias("vector")
    ).filter(
        col("vec_id").isNotNull()
        & forall("vector", lambda value: F.abs(value) < float("inf"))
        & exists("vector", lambda value: value != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
