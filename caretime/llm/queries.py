"""Jobs that run the corpus operators on a folder of ``documents``, ``labels`` and ``embeddings``.

For operators that produce text, files or token ids, the job reports sizes and checksums.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    expr,
    inline_outer,
    length,
    lit,
    sha2,
    struct,
)

from caretime.llm import neighbours, token_files, toxicity
from caretime.llm.embedding_dedup import near_duplicate_vectors
from caretime.llm.frames import text_bytes
from caretime.llm.licenses import with_license_findings
from caretime.llm.minhash_dedup import MinHash, near_duplicate_classes
from caretime.llm.mixing import mix_sources, word_count
from caretime.llm.packing import pack_documents
from caretime.llm.sharding import assign_shards
from caretime.llm.substring_dedup import bytes_outside_spans, with_repeated_spans
from caretime.llm.tokenizing import BroadcastTokenizer
from caretime.session import materialize, create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"

_RECORD_OVERHEAD = 16


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the source folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def build_toxicity_chain(spark: SparkSession, source: str) -> toxicity.ClassifierChain:
    """Train a classifier chain on two labels: first ``junk`` (low quality), then ``toxic``."""
    labels = read_table(spark, source, "labels").withColumn("junk", 1 - col("quality"))
    return toxicity.train_classifier_chain(
        read_table(spark, source, "documents"), labels, ["junk", "toxic"]
    )


def build_standard_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Mix sources with weights 3, 1, 2, 3, ..., a 150% corpus budget and at most two passes."""

    def assign_weights(source_names: Sequence[str | None]) -> dict[str | None, int]:
        return dict(zip(source_names, cycle([3, 1, 2])))

    return mix_sources(
        docs, array("source"), size, assign_weights, budget=1.5, max_passes=2
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's links and connected component at a cosine threshold of 0.9."""
    return near_duplicate_vectors(
        read_table(spark, source, "embeddings"), min_cosine=0.9
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, and its source's target."""
    docs = read_table(spark, source, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    return build_standard_mix(doc_sizes, col("size")).selectExpr(
        "doc_id",
        "size",
        "draws[0].source_size AS source_size",
        "draws[0].target AS target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per license notice, or one with a null ``license`` if a document has none."""
    scanned_docs = with_license_findings(read_table(spark, source, "documents"))
    findings = scanned_docs.select("doc_id", inline_outer("findings"))
    return findings.withColumns(
        {column: array_join(column, " ") for column in ("missing", "added")}
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's classifier chain probabilities and predicted ``toxic`` label."""
    docs = read_table(spark, source, "documents")
    return toxicity.with_probabilities(
        docs, build_toxicity_chain(spark, source)
    ).selectExpr(
        "doc_id",
        "probabilities.junk AS junk_probability",
        "probabilities.toxic AS toxic_probability",
        "probabilities.toxic >= 0.5 AS toxic",
    )


def minhash_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's connected component at 80% similarity of four-word shingles."""
    docs = read_table(spark, source, "documents")
    return near_duplicate_classes(docs, MinHash(shingle_words=4, min_percent=80))


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, source, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search(index, embeddings.filter("vec_id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's duplicate spans of at least 400 bytes and hash the remaining text."""
    docs_with_spans = with_repeated_spans(
        read_table(spark, source, "documents"), min_bytes=400
    )
    return docs_with_spans.select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        expr("aggregate(spans, 0L, (n, span) -> n + span.stop - span.start)").alias(
            "n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        sha2(bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, source: str, n_shards: int = 40) -> DataFrame:
    """Assign documents to shards of similar byte size, sorting identical texts together."""
    records = read_table(spark, source, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("long") + _RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    sort_key = struct("text_crc32", "size", "doc_id")
    sharded_df = assign_shards(records, sort_key, col("size"), n_shards)
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def token_file_contents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer: str = TOKENIZER,
) -> DataFrame:
    """Write the corpus as token files, read them back and return one row per document."""
    scratch = None if target else create_scratch_folder(spark, "tokens")
    output_dir = target or scratch.location
    docs = read_table(spark, source, "documents")
    token_files.write_token_files(
        docs, BroadcastTokenizer(spark, tokenizer), output_dir
    )
    if scratch:
        scratch.remove_on_exit()
    tokens_df = token_files.read_token_files(spark, output_dir).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    offsets_df = token_files.with_corpus_offset(tokens_df.drop("token_ids"), output_dir)
    return offsets_df.select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_pieces(
    spark: SparkSession, source: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    docs = read_table(spark, source, "documents")
    pieces = pack_documents(docs, BroadcastTokenizer(spark, tokenizer), capacity=1024)
    return pieces.withColumn("ids_crc32", crc32("token_ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
