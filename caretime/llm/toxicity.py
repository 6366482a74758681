"""Toxicity classification using a classifier chain (Read et al., 2011).

Categories are predicted sequentially by sparse logistic regression models. Each model uses binary
word and prefix features, plus the predicted probabilities of the preceding categories. Training
uses out-of-fold probabilities, so later models do not give them more weight than their accuracy on
unseen text justifies.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from caretime.llm.batches import (
    Batches,
    map_batches,
    add_package_to_worker_path,
    split_batches_by_size,
)
from caretime.llm.frames import (
    LOW_RESOURCE_CONF,
    document_id,
    text_bytes,
    unique_column_name,
)
from caretime.llm.minhash_dedup import near_duplicate_classes
from caretime.session import materialize, short_lived_copies, tuned

_WORD = re.compile(r"\w+")
_STEM_LENGTHS = (4, 6)
_MIN_GAIN = 0.002
# G-test critical value at p = 0.001: an uninformative feature exceeds it 0.1% of the time.
_MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class CategoryClassifier:
    """Model for one category, with weights for text features and preceding probabilities."""

    category: str
    bias: float
    features: dict[str, float]
    earlier: tuple[float, ...]


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers, in prediction order."""

    links: tuple[CategoryClassifier, ...]

    def predict(self, text: bytes) -> dict[str, float]:
        """Predict the probability of each category from the full text."""
        features = sorted(extract_features(text) & self._vocabulary)
        probabilities: dict[str, float] = {}
        for model in self.links:
            score = model.bias + sum(
                model.features.get(feature, 0.0) for feature in features
            )
            score += sum(
                weight * p for weight, p in zip(model.earlier, probabilities.values())
            )
            probabilities[model.category] = float(_sigmoid(score))
        return probabilities

    @cached_property
    def _vocabulary(self) -> set[str]:
        return {feature for model in self.links for feature in model.features}


def extract_features(text: bytes) -> set[str]:
    """Return the distinct words in a text, plus their prefixes as approximate stems."""
    words = set(_WORD.findall(text.decode(errors="replace").casefold()))
    return words.union(
        *([f"{w[:n]}-" for w in words if len(w) >= n] for n in _STEM_LENGTHS)
    )


def train_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    n_folds: int = 3,
    penalty: float = 0.5,
) -> ClassifierChain:
    """Train a classifier chain on ``labels``, which has ``doc_id`` and a 0/1 column per category.

    Training uses the full text of up to ``max_examples`` labelled documents, sampled by ID hash.
    Identical texts are deduplicated, with conflicting labels resolved to 1. Each near-duplicate
    cluster contributes one example per distinct label combination. A null label excludes the row
    from that category only, and a category with no labels gets a low probability. Feature counts
    are computed in Spark, each model is fitted on all features that pass the G-test, and the L1
    ``penalty`` removes redundant ones.
    """
    with tuned(docs.sparkSession, LOW_RESOURCE_CONF), short_lived_copies():
        sampled = materialize(
            _select_training_examples(docs, labels, categories, max_examples)
        )
        examples = _deduplicate_examples(sampled, n_folds)
        ids, folds, targets = _collect_example_metadata(examples, len(categories))
        row_type = "short" if len(ids) <= 1 << 15 else "int"
        schema = f"row {row_type}, fold int, labels array<int>, features array<string>"
        occurrences = map_batches(examples, _with_features, schema, ids)
        occurrences = occurrences.withColumn("feature", explode("features")).drop(
            "features"
        )

        selected = materialize(
            _select_significant_features(occurrences, folds, targets, n_folds)
        )
        postings = occurrences.join(
            broadcast(selected), "feature", "left_semi"
        ).groupBy("feature")
        postings = postings.agg(sort_array(collect_list("row"))).toArrow()
        features_by_model = _group_features_by_model(selected)

    rows_by_feature = {
        name.as_py(): rows.values.to_numpy() for name, rows in zip(*postings.columns)
    }
    models, chain_probs = [], np.empty((len(ids), 0))
    for position, category in enumerate(categories):
        target = targets[:, position]
        out_of_fold_probs = np.zeros(len(ids))
        # Fold n_folds is empty, so holding it out trains the final model on all rows. The last
        # category has no downstream model and needs no out-of-fold predictions.
        is_last = position == len(categories) - 1
        for holdout_fold in [n_folds] if is_last else range(n_folds + 1):
            feature_names = features_by_model[position, holdout_fold]
            train_mask = ~np.isnan(target) & (folds != holdout_fold)
            columns = [rows_by_feature[name] for name in feature_names]
            bias, dense_weights, sparse_weights, scores = _fit(
                chain_probs, columns, target, train_mask, penalty
            )
            out_of_fold_probs[folds == holdout_fold] = _sigmoid(
                scores[folds == holdout_fold]
            )
        weights = {
            name: weight
            for name, weight in zip(feature_names, sparse_weights)
            if weight
        }
        models.append(CategoryClassifier(category, bias, weights, tuple(dense_weights)))
        chain_probs = np.column_stack([chain_probs, out_of_fold_probs])
    return ClassifierChain(tuple(models))


def with_probabilities(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``probabilities`` struct with one field per category. Rows are scored independently."""
    return docs.withColumn("probabilities", _predict_probabilities(docs, chain))


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Keep only documents that score below ``threshold`` in all of the given categories."""
    scores_col = unique_column_name(docs, "probabilities")
    max_score = array_max(
        array(*(col(scores_col)[category] for category in categories))
    )
    scored = docs.withColumn(scores_col, _predict_probabilities(docs, chain))
    return scored.where(max_score < threshold).drop(scores_col)


def _predict_probabilities(docs: DataFrame, chain: ClassifierChain) -> Column:
    add_package_to_worker_path(docs.sparkSession)
    result_type = pa.struct([(model.category, pa.float64()) for model in chain.links])

    @arrow_udf(from_arrow_type(result_type))
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([chain.predict(text.as_py()) for text in texts], result_type)

    return predict(text_bytes())


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], limit: int
) -> DataFrame:
    def merge_labels(columns: Sequence[Column]) -> Column:
        return array(*map(F.max, columns)).alias("labels")

    label_cols = [
        (col(category).cast("double") > 0).cast("int") for category in categories
    ]
    labelled = labels.groupBy(document_id()).agg(merge_labels(label_cols))
    labelled = labelled.where(exists("labels", isnotnull))
    sampled = labelled.join(docs.select(document_id()), "doc_id", "left_semi")
    sampled = sampled.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    return (
        docs.select(document_id(), text_bytes())
        .join(broadcast(sampled), "doc_id")
        .groupBy("text")
        .agg(
            merge_labels(
                [col("labels")[position] for position in range(len(categories))]
            )
        )
        .withColumn("example", xxhash64("text"))
    )


def _deduplicate_examples(examples: DataFrame, n_folds: int) -> DataFrame:
    """Keep one example per near-duplicate cluster and label set, assigning ``fold`` by cluster.

    Near-duplicates with different labels are all kept, because the few words that differ between
    them explain the difference in labels.
    """
    clusters = near_duplicate_classes(examples.selectExpr("example AS doc_id", "text"))
    representatives = (
        examples.join(clusters.withColumnRenamed("doc_id", "example"), "example")
        .groupBy("component_id", "labels")
        .agg(F.min("example").alias("example"))
        .select("example", pmod("component_id", lit(n_folds)).cast("int").alias("fold"))
    )
    return examples.join(broadcast(materialize(representatives)), "example")


def _collect_example_metadata(
    examples: DataFrame, n_categories: int
) -> tuple[np.ndarray, ...]:
    """Collect example IDs, folds and labels to the driver as arrays sorted by ID."""
    rows = sorted(
        examples.select("example", "fold", "labels").collect(), key=itemgetter(0)
    )
    return (
        np.array([row.example for row in rows], np.int64),
        np.array([row.fold for row in rows], int),
        np.array([row.labels for row in rows], float).reshape(-1, n_categories),
    )


def _with_features(batches: Batches, ids: np.ndarray) -> Iterator[tuple]:
    """Extract features, keying each example by its index in ``ids`` (much smaller than the ID)."""
    for batch in split_batches_by_size(batches, "text"):
        features = [list(extract_features(text)) for text in batch["text"].to_pylist()]
        row_indices = np.searchsorted(ids, batch["example"].to_numpy())
        yield row_indices, batch["fold"], batch["labels"], features


def _group_features_by_model(selected: DataFrame) -> dict[tuple[int, int], list[str]]:
    """Group features by chain position and holdout fold, sorted by descending G statistic."""
    ranked = selected.toArrow().sort_by(
        [("evidence", "descending"), ("feature", "ascending")]
    )
    columns = (ranked[name].to_pylist() for name in ("position", "left_out", "feature"))
    features_by_model = defaultdict(list)
    for position, holdout_fold, feature in zip(*columns):
        features_by_model[position, holdout_fold].append(feature)
    return features_by_model


def _select_significant_features(
    occurrences: DataFrame, folds: np.ndarray, targets: np.ndarray, n_folds: int
) -> DataFrame:
    """Select features by G-test per category (``position``) and holdout fold (``left_out``)."""

    def count_labels(position: int, holdout_fold: int) -> Column:
        fields = {"position": lit(position), "left_out": lit(holdout_fold)}
        for label, name in enumerate(["no", "yes"]):
            is_counted = (col("labels")[position] == label) & (
                col("fold") != holdout_fold
            )
            class_total = np.sum(
                (targets[:, position] == label) & (folds != holdout_fold)
            )
            fields |= {name: count_if(is_counted), f"all_{name}": lit(int(class_total))}
        return struct(*(value.alias(name) for name, value in fields.items()))

    count_exprs = starmap(
        count_labels, product(range(targets.shape[1]), range(n_folds + 1))
    )
    feature_counts = (
        occurrences.groupBy("feature")
        .agg(count("*").alias("n_examples"), array(*count_exprs).alias("models"))
        .where("n_examples > 1")
        .select("feature", inline("models"))
    )
    g_statistic = 2 * (
        _log_likelihood("yes", "no")
        + _log_likelihood("all_yes - yes", "all_no - no")
        - _log_likelihood("all_yes", "all_no")
    )
    scored = feature_counts.select(
        "position", "left_out", "feature", g_statistic.alias("evidence")
    )
    return scored.where(col("evidence") > _MIN_G_STATISTIC)


def _log_likelihood(positive_expr: str, negative_expr: str) -> Column:
    """Return the log-likelihood of positive and negative counts at their observed proportions."""
    counts = expr(positive_expr), expr(negative_expr)
    return sum(when(n > 0, n * log(n / sum(counts))).otherwise(0) for n in counts)


def _fit(
    dense: np.ndarray,
    sparse: list,
    target: np.ndarray,
    learns: np.ndarray,
    penalty: float,
) -> tuple[float, list[float], list[float], np.ndarray]:
    """Fit an L1-regularized logistic regression by coordinate descent.

    Returns the bias, dense weights, sparse weights and logits for all rows. Each ``sparse`` column
    lists the row indices where it is 1. ``learns`` is a boolean mask of the training rows.
    Iteration stops when a full pass barely reduces the penalized loss.
    """
    train_rows = np.flatnonzero(learns)
    means = dense[train_rows].sum(axis=0) / max(len(train_rows), 1)
    columns = [
        (train_rows, 1.0),
        *((train_rows, values) for values in (dense[train_rows] - means).T),
    ]
    columns += [(rows[learns[rows]], 1.0) for rows in sparse]
    noise_thresholds = [
        _noise_threshold(target[rows]) for rows, _ in columns[1 + len(means) :]
    ]
    l1_penalties = penalty * np.array(
        [0, *[1] * len(means), *np.add(1, noise_thresholds)]
    )

    weights, loss = np.zeros(len(columns)), np.inf
    weights[0] = np.log(
        (target[train_rows].sum() + 0.01) / ((1 - target[train_rows]).sum() + 1)
    )
    scores = np.full(len(target), weights[0])
    errors = _sigmoid(scores) - target
    while True:
        for column, ((rows, values), l1_penalty) in enumerate(
            zip(columns, l1_penalties)
        ):
            rows = rows.astype(np.intp)
            gradient = (errors[rows] * values).sum()
            if weights[column] or abs(gradient) > l1_penalty:
                abs_errors = np.abs(errors[rows])
                hessian = (abs_errors * (1 - abs_errors) * values**2).sum() + 1e-3
                unpenalized = weights[column] - gradient / hessian
                soft_thresholded = np.sign(unpenalized) * max(
                    abs(unpenalized) - l1_penalty / hessian, 0
                )
                step = min(max(soft_thresholded - weights[column], -1), 1)
                weights[column] += step
                scores[rows] += step * values
                errors[rows] = _sigmoid(scores[rows]) - target[rows]
        log_loss = (np.logaddexp(0, scores) - target * scores)[train_rows].sum()
        prev_loss = loss
        loss = log_loss + l1_penalties @ np.abs(weights)
        if prev_loss - loss <= _MIN_GAIN * (loss + 1):
            break

    dense_weights, sparse_weights = np.split(weights[1:], [len(means)])
    bias = float(weights[0] - means @ dense_weights)
    scores = bias + dense @ dense_weights
    for rows, weight in zip(sparse, sparse_weights):
        scores[rows] += weight
    return bias, dense_weights.tolist(), sparse_weights.tolist(), scores


def _noise_threshold(labels: np.ndarray) -> float:
    """Return the standard deviation of the label sum, which a feature must exceed to be kept."""
    return np.sqrt(len(labels) * labels.var()) if len(labels) else 0.0


def _sigmoid(scores):
    return 0.5 + 0.5 * np.tanh(0.5 * scores)
