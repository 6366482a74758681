"""Helpers for building small test corpora. All texts are synthetic."""

from functools import cache
from os import environ
from pathlib import Path
from random import Random

import pyarrow.parquet as parquet
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from caretime.llm import tiles
from caretime.llm.queries import TOKENIZER
from caretime.session import materialize

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "a",
    "anchor",
    "block",
    "chunk",
    "copy",
    "count",
    "digest",
    "fold",
    "group",
    "key",
)
CONFLICTING_COLUMNS += (
    "length",
    "node",
    "pattern",
    "range",
    "record",
    "root",
    "row",
    "size",
    "start",
)
CONFLICTING_COLUMNS += ("stretches", "text_key", "turn", "vector")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÄÖ ü 🎈 出張",
    "a\x00b \x1c c d   e  ",
    "x" * 3000,
]


def generate_text(seed, n_words):
    rng = Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sö", "ta", "vé", "wi", "zu"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def create_documents_df(spark, rows, extra_columns_ddl=""):
    schema = f"doc_id long, text string{extra_columns_ddl}"
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).repartition(2)
    )


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return with_conflicting_columns(df.repartition(2))


def preserves_other_columns(result_df):
    return result_df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        ("theirs",) * len(CONFLICTING_COLUMNS)
    ]


def capture_member_counts(monkeypatch):
    """Patch ``tiles.materialize`` to append each group member table's row count to the returned list."""
    counts = []

    def materialize_and_count(df):
        df = materialize(df)
        counts.append(df.count())
        return df

    monkeypatch.setattr(tiles, "materialize", materialize_and_count)
    return counts


def read_column_by_id(source_dir, table_name, column):
    arrow_table = parquet.read_table(f"{source_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@cache
def tokenizer(file=TOKENIZER):
    return Tokenizer.from_file(str(Path(environ["TOKENIZER_DIR"], file)))


def token_ids(text, file=TOKENIZER):
    return [*tokenizer(file).encode(text or "", add_special_tokens=False).ids, 0]
