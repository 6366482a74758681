"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the source table directory.
Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from caretime.llm.minhash_dedup import MinHash, drop_near_duplicates
from caretime.llm.mixing import repeat_copies, word_count
from caretime.llm.packing import pack_documents
from caretime.llm.queries import (
    TOKENIZER,
    read_table,
    build_standard_mix,
    build_toxicity_chain,
)
from caretime.llm.substring_dedup import remove_repeats
from caretime.llm.tokenizing import BroadcastTokenizer
from caretime.llm.toxicity import drop_toxic
from caretime.session import materialize

# Sized for 50 three-letter words, so a typical 50-word passage is well above the threshold.
_PASSAGE_BYTES = 200


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in ``sf_dir``.

    Each row is classified on its full text only. Rows with null text have no words and are kept.
    """
    return drop_toxic(docs, build_toxicity_chain(spark, sf_dir), ["toxic"])


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster.

    Documents are linked when they share 80% of their five-word shingles. Duplicate rows are kept
    once. Rows with no words or no id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages from the text and recompute ``n_chars``, keeping every row.

    Null text stays null, and fully duplicated text becomes an empty string.
    """
    deduplicated_df = remove_repeats(docs, _PASSAGE_BYTES)
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    A null source is treated as a separate source, null text counts as zero words, and rows with
    the same id are sampled together.
    """
    nested_df = docs.select("doc_id", "source", "text", struct("*").alias("row"))
    return repeat_copies(build_standard_mix(nested_df, word_count())).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return token id chunks with their positions in 1,024-token sequences.

    Each copy of a document is packed independently. Null text yields only the end token id.
    """
    return pack_documents(docs, BroadcastTokenizer(spark, TOKENIZER), capacity=1024)


STAGES = [
    ("toxicity", filter_toxic),
    ("minhash_near_dedup", filter_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
