"""Tests for the toxicity classifier chain. The insults and threats are made-up words."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, substring

from caretime.llm import queries, toxicity
from caretime.llm.toxicity import drop_toxic, train_classifier_chain, with_probabilities
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_other_columns,
    generate_text,
    with_conflicting_columns,
)

CATEGORIES = ["insult", "threat", "toxic"]


def labels(spark, rows):
    schema = "doc_id long, insult int, threat int, toxic int"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


@pytest.fixture(scope="module")
def chain(spark):
    """Train with null ``toxic`` labels for ``blargh``, so only chaining can flag it as toxic."""
    rng, texts, label_rows = Random(1), [], []
    for n in range(900):
        insult = rng.choice(
            ["", "", "", "", "blargh", f"{rng.choice('bcdfghjlmp')}rumpf"]
        )
        threat = rng.choice(["", "", "", "", f"smashy{rng.randrange(999)}"])
        toxic = None if insult == "blargh" else int(bool(insult or threat))
        texts.append((n, f"{generate_text(n, 15)} {insult} {threat}"))
        label_rows.append((n, int(bool(insult)), int(bool(threat)), toxic))
    edge_case_labels = [
        (None, 1, 1, 1),
        (5000, 1, 1, 1),
        (1000, 0, 0, 0),
        (1001, None, None, None),
    ]
    docs = create_documents_df(
        spark, [*texts, *texts[:9], *enumerate(EDGE_CASE_TEXTS, 1000)]
    )
    return train_classifier_chain(
        docs, labels(spark, label_rows * 2 + edge_case_labels), CATEGORIES
    )


def test_later_categories_learn_from_earlier_probabilities(chain):
    def predict_categories(text):
        return [name for name, p in chain.predict(text.encode()).items() if p > 0.5]

    assert "blargh" not in chain.links[-1].features
    assert predict_categories("You BLARGH!") == ["insult", "toxic"]
    assert predict_categories("smashyness") == ["threat", "toxic"]
    assert predict_categories(generate_text(-1, 15)) == []


def test_drop_toxic_scores_full_text_and_keeps_clean_and_edge_case_rows(spark, chain):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(-2, 40)),
        *[(20, "word " * 200_000)] * 2,
    ]
    docs = create_documents_df(spark, [*clean_rows, (21, "word " * 200_000 + "blargh")])
    result = drop_toxic(docs, chain, ["toxic"])
    assert_same_rows(result.select("doc_id", "text"), clean_rows)
    assert preserves_other_columns(result)
    assert drop_toxic(docs.limit(0), chain, CATEGORIES).isEmpty()


def test_overfitted_category_gets_low_downstream_weight(spark):
    rng = Random(2)
    random_labels = [rng.randrange(2) for _ in range(300)]
    random_texts = [
        " ".join(map(str, rng.sample(range(20_000), 1000))) for _ in random_labels
    ]
    docs = create_documents_df(spark, enumerate(random_texts))
    labels_df = labels(
        spark, [(n, label, 0, label) for n, label in enumerate(random_labels)]
    )
    insult_model, toxic_model = train_classifier_chain(
        docs, labels_df, ["insult", "toxic"]
    ).links
    assert len(insult_model.features) > 20 and toxic_model.earlier[0] < 1


def train_toxic_chain(spark, examples):
    docs = create_documents_df(spark, enumerate(text for text, _ in examples))
    labels_df = labels(
        spark, [(n, 0, 0, toxic) for n, (_, toxic) in enumerate(examples)]
    )
    return train_classifier_chain(docs, labels_df, ["toxic"])


def count_toxic(chain, texts):
    return sum(chain.predict(text.encode())["toxic"] > 0.5 for text in texts)


def test_learns_all_predictive_words_in_large_vocabulary(spark):
    insults = list(map("".join, product("bcdfghjklmn", repeat=3)))[:1100]
    examples = [(f"{word} {n}", 1) for word in insults for n in range(6)]
    examples += [(f"{n} {n % 6}", 0) for n in range(13_000)]
    assert count_toxic(train_toxic_chain(spark, examples), insults) == len(insults)


@pytest.mark.parametrize("label", [0, 1])
def test_near_duplicates_of_long_text_count_once(spark, label):
    insults = [f"{letter}rumpf" for letter in "bcdfghjlmp"]
    examples = [(f"{generate_text(n, 15)} {insults[n % 10]}", 1) for n in range(100)]
    examples += [(generate_text(n, 15), 0) for n in range(100, 600)]
    near_duplicates = [(f"{generate_text(-1, 3000)} {n}", label) for n in range(300)]
    chain_with_duplicates = train_toxic_chain(spark, examples + near_duplicates)
    assert count_toxic(chain_with_duplicates, insults) == len(insults)
    assert (
        count_toxic(
            chain_with_duplicates, [generate_text(n, 15) for n in range(600, 700)]
        )
        == 0
    )
    baseline = train_toxic_chain(spark, examples + near_duplicates[:1])
    assert chain_with_duplicates.links[0].features == pytest.approx(
        baseline.links[0].features
    )


def test_learns_distinguishing_word_from_near_duplicates_with_different_labels(spark):
    pairs = product(range(40), [0, 1])
    examples = [
        (generate_text(n, 100) + " blargh" * toxic, toxic) for n, toxic in pairs
    ]
    chain = train_toxic_chain(spark, examples)
    assert (
        count_toxic(chain, ["blargh"]) == 1
        and count_toxic(chain, [generate_text(0, 100)]) == 0
    )


@pytest.mark.parametrize("n_examples, n_bytes", [(200, 2), (33_000, 4)])
def test_fit_receives_complete_posting_list_in_compact_dtype(
    spark, monkeypatch, n_examples, n_bytes
):
    calls, original_fit = [], toxicity._fit
    monkeypatch.setattr(
        toxicity, "_fit", lambda *args: calls.append(args) or original_fit(*args)
    )
    docs = create_documents_df(
        spark, [(n, f"{n:x}" + " zug" * (n % 2)) for n in range(n_examples)]
    )
    labels_df = labels(spark, [(n, 0, 0, n % 2) for n in range(n_examples)])
    chain = train_classifier_chain(docs, labels_df, ["toxic"], max_examples=n_examples)
    [(_, [postings], target, *_)] = calls
    assert postings.tolist() == np.flatnonzero(target).tolist()
    assert postings.nbytes == n_bytes * n_examples // 2
    assert count_toxic(chain, ["zug"]) == 1


def test_empty_training_set_predicts_non_toxic(spark):
    chain = train_classifier_chain(
        create_documents_df(spark, []), labels(spark, []), CATEGORIES
    )
    assert max(chain.predict(b"blargh").values()) < 0.05


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sources):
    data_dir = sources["largest"]
    docs, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    docs = docs.withColumn(
        "held_out", pmod(F.hash(substring("text", 1, 40)), lit(4)) == 0
    )
    chain = train_classifier_chain(
        docs.filter("NOT held_out"), labels_df, ["quality", "toxic"]
    )
    scored = with_probabilities(
        docs.filter("held_out").join(labels_df, "doc_id"), chain
    )
    outcomes = scored.selectExpr(
        "probabilities.toxic > 0.5", "toxic = 1", "quality = 1"
    )
    predicted, toxic, high_quality = np.array(collect_rows(outcomes)).T
    # Low-quality documents keep their toxic label even if corruption removed every offensive word.
    assert (
        predicted[toxic & high_quality].mean() > 0.85
        and predicted[~toxic].mean() < 0.01
    )


def test_scores_every_sample_document(spark, sources):
    result = queries.toxicity_scores(spark, sources["sample"])
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,junk_probability:double,toxic_probability:double,toxic:boolean>"
    )
    docs = queries.read_table(spark, sources["sample"], "documents")
    assert_same_rows(result.dropna().select("doc_id"), docs.select("doc_id"))
