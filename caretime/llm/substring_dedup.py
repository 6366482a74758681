"""Exact substring deduplication using suffix arrays.

A single corpus-wide suffix array would require shuffling every suffix. Instead, each window of
``min_bytes`` gets an anchor (minimizer), the minimum hash of its shorter substrings, so identical
windows have the same anchor. Consecutive windows with the same anchor form a segment. A segment
whose anchor occurs only once contains no duplicates. The other segments are deduplicated, counted
and partitioned by anchor, and each task builds suffix arrays over its partition. Adjacent suffixes
with a common prefix of ``min_bytes`` are duplicates.

A skewed anchor from a frequent passage has too many distinct segments for one array and is split
across several. Each array resolves its local duplicates and emits every distinct window once. Those
are searched recursively with longer anchors, up to the full window, so array sizes stay bounded and
no duplicate is missed. Texts and segments are identified by 128-bit digests.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    format_string,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from caretime.llm.batches import (
    Batches,
    map_batches,
    find_run_bounds,
    split_batches_by_size,
    align_batches_to_groups,
)
from caretime.llm.frames import stored, text_bytes, unique_column_name
from caretime.llm.suffix_array import compute_lcp_array, build_suffix_array
from caretime.operators.joins import null_safe_join, with_group_aggregates
from caretime.session import materialize, task_count_for

_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_WINDOW_BATCH_SIZE = 32_768


def with_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, array_bytes: int = 1 << 17
) -> DataFrame:
    """Add ``spans``, the sorted maximal duplicate byte ranges (``start``, ``stop``) of each text.

    A byte is a duplicate if it lies in a window of ``min_bytes`` that also occurs elsewhere, in the
    same row or another. All occurrences are marked, including the first. Rows count separately
    regardless of id, so duplicate rows count as duplicate text. Null text has no spans. Each suffix
    array covers up to twice ``array_bytes``.
    """
    join_key = unique_column_name(docs, "text_key")
    spans_df = _find_repeated_spans(docs, min_bytes, array_bytes).toDF(
        join_key, "spans"
    )
    joined_df = (
        docs.drop("spans")
        .withColumn(join_key, _text_key())
        .join(spans_df, join_key, "left")
    )
    return joined_df.withColumn("spans", coalesce("spans", array())).drop(join_key)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, array_bytes: int = 1 << 17
) -> DataFrame:
    """Remove duplicate spans from ``text``, preserving all rows and columns.

    Partially covered characters are removed entirely. Nulls stay null; other text may become empty.
    """
    join_key = unique_column_name(docs, "text_key")
    spans_col = unique_column_name(docs, "spans")
    spans_df = _find_repeated_spans(docs, min_bytes, array_bytes).toDF(
        join_key, spans_col
    )
    joined_df = docs.withColumn(join_key, _text_key()).join(spans_df, join_key, "left")
    deduplicated_text = _remove_spans(
        spans_col, "string", lambda data: data.decode(errors="ignore")
    )
    return joined_df.withColumn("text", coalesce(deduplicated_text, "text")).drop(
        join_key, spans_col
    )


def bytes_outside_spans() -> Column:
    """Return the bytes of ``text`` that are not covered by ``spans``."""
    return coalesce(_remove_spans("spans", "binary", bytes), text_bytes())


def _remove_spans(
    spans_col: str, result_type: str, convert: Callable[[bytes], bytes | str]
) -> Column:
    """Remove the spans from each text. Texts without spans stay in the JVM and yield null."""

    def strip_spans(text: bytes, spans: list[dict]) -> bytes | str:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "stop")),
            len(text),
        ]
        return convert(
            b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
        )

    @arrow_udf(result_type)
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists)
        results = [
            strip_spans(text.as_py(), spans.as_py()) if text.is_valid else None
            for text, spans in rows
        ]
        return pa.array(results, result_type)

    return strip_spans_udf(when(size(spans_col) > 0, text_bytes()), spans_col)


def _text_key() -> Column:
    """Hash the id and text into a join key. Including the id avoids skew from duplicate texts."""
    id_and_text = concat(format_string("%s:", "doc_id").cast("binary"), text_bytes())
    return unhex(substring(sha2(id_and_text, 256), 1, 32))


@stored
def _find_repeated_spans(docs: DataFrame, window: int, array_bytes: int) -> DataFrame:
    texts = docs.select(_text_key().alias("key"), text_bytes())
    covered_ranges = _find_covered_ranges(
        texts, window, window - window // 3, array_bytes
    )
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        covered_ranges.withColumn("opens", col("start") > prev_max_stop)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("key", "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "range"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("range")).alias("spans"))
    )


@stored
def _find_covered_ranges(
    texts: DataFrame, window: int, choices: int, array_bytes: int
) -> DataFrame:
    """Return the byte ranges (``key``, ``start``, ``stop``) covered by duplicate windows.

    ``choices`` is the number of candidate anchor substrings per window.
    """
    occurrences = _find_shared_segments(texts, window, choices)
    segments = _deduplicate_segments(
        occurrences, texts, array_bytes if choices > 1 else None
    )
    partitioned_df = segments.repartition(
        task_count_for(texts), "array"
    ).sortWithinPartitions("array")
    schema = "key binary, start int, stop int, unsettled binary"
    search_results = materialize(
        map_batches(partitioned_df, _search, schema, window, array_bytes)
    )

    duplicate_ranges = search_results.filter("unsettled IS NULL").drop("unsettled")
    unresolved_parts = search_results.filter("unsettled IS NOT NULL")
    if not unresolved_parts.isEmpty():
        unresolved_parts = unresolved_parts.withColumn(
            "part", expr("concat(key, binary(':' || start))")
        )
        part_texts = unresolved_parts.selectExpr("part AS key", "unsettled AS text")
        part_ranges = _find_covered_ranges(
            part_texts, window, max(choices // 16, 1), array_bytes
        )
        duplicate_ranges = duplicate_ranges.union(
            _map_ranges_to_texts(part_ranges, unresolved_parts)
        )
    return _map_ranges_to_texts(
        duplicate_ranges, occurrences.withColumnRenamed("digest", "part")
    ).distinct()


def _map_ranges_to_texts(ranges: DataFrame, parts: DataFrame) -> DataFrame:
    """Map part-relative ranges to each text (``key``) that contains the ``part`` at ``start``."""
    joined_df = parts.join(ranges.toDF("part", "begins", "ends"), "part")
    return joined_df.selectExpr(
        "key", "start + begins AS start", "start + ends AS stop"
    )


@stored
def _find_shared_segments(texts: DataFrame, window: int, choices: int) -> DataFrame:
    schema = (
        "key binary, start int, length int, digest binary, anchor long, recurs boolean"
    )
    segments = materialize(map_batches(texts, _cut, schema, window, choices))
    is_shared = expr("count(*) > 1 OR any(recurs) AS is_shared")
    shared_anchors = segments.groupBy("anchor").agg(is_shared).filter("is_shared")
    return null_safe_join(
        segments.drop("recurs"), shared_anchors, ["anchor"], "left_semi"
    )


def _deduplicate_segments(
    occurrences: DataFrame, texts: DataFrame, max_bytes: int | None
) -> DataFrame:
    """Return each distinct segment with its bytes, read from one source text, and its ``array``.

    Anchors with more than ``max_bytes`` are split across several arrays and flagged ``is_divided``.
    """
    segments = occurrences.groupBy("digest", "anchor", "length").agg(
        count("*").alias("copies"), F.min(struct("key", "start")).alias("first")
    )
    n_arrays = coalesce(ceil(F.sum("length") / lit(max_bytes)), lit(1))
    segments = with_group_aggregates(segments, ["anchor"], n_arrays=n_arrays)
    array_id = xxhash64("anchor", pmod(xxhash64("digest"), "n_arrays"))
    request = struct(
        "first.start", "length", "digest", "copies", array_id, col("n_arrays") > 1
    )
    requests = segments.groupBy("first.key").agg(
        collect_list(request).alias("requests")
    )
    schema = "text binary, digest binary, copies long, array long, is_divided boolean"
    return map_batches(texts.join(requests, "key"), _fetch, schema).distinct()


def _cut(batches: Batches, window: int, choices: int) -> Iterator[tuple]:
    """Emit one row per segment, setting ``recurs`` if its anchor repeats within the segment."""
    for batch in split_batches_by_size(batches, "text"):
        texts = batch["text"].to_pylist()
        buffer, text_ends = b"".join(texts), np.cumsum(list(map(len, texts)))
        if len(buffer) < window:
            continue
        text_starts = np.append(0, text_ends[:-1])
        anchors, window_recurs = _compute_anchors(
            np.frombuffer(buffer, np.uint8), window, choices
        )

        is_boundary = np.zeros(len(buffer) + 1, bool)
        is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
        is_boundary[text_starts] = is_boundary[
            np.maximum(text_ends - window + 1, 0)
        ] = True
        boundaries = np.flatnonzero(is_boundary[: len(anchors) + 1])
        for run in np.flatnonzero(np.diff(boundaries) > choices):
            is_boundary[boundaries[run] : boundaries[run + 1] : choices] = True
        boundaries = np.flatnonzero(is_boundary[: len(anchors) + 1])

        row_indices = np.searchsorted(text_ends, boundaries[:-1], "right")
        within_text = boundaries[:-1] + window <= text_ends[row_indices]
        segment_recurs = np.logical_or.reduceat(window_recurs, boundaries[:-1])[
            within_text
        ]
        row_indices = row_indices[within_text]
        starts = boundaries[:-1][within_text]
        stops = boundaries[1:][within_text] + window - 1
        segment_ranges = zip(starts.tolist(), stops.tolist())
        yield (
            batch["key"].take(row_indices),
            starts - text_starts[row_indices],
            stops - starts,
            [
                xxhash.xxh3_128_digest(buffer[start:stop])
                for start, stop in segment_ranges
            ],
            anchors[starts].view(np.int64),
            segment_recurs,
        )


def _compute_anchors(
    text: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor, and whether it starts the window and recurs in the next one."""
    anchors = np.empty(len(text) - window + 1, np.uint64)
    is_at_start = np.empty(len(anchors), bool)
    for start in range(0, len(anchors), _WINDOW_BATCH_SIZE):
        batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
        values = text[start : batch_slice.stop + window - 1].astype(np.uint64)
        hashes = _sliding_reduce(values, window - choices + 1, _hash_pairs)
        anchors[batch_slice] = min_hashes = _sliding_reduce(hashes, choices, np.minimum)
        is_at_start[batch_slice] = hashes[: len(min_hashes)] == min_hashes
    return anchors, is_at_start & np.append(anchors[1:] == anchors[:-1], False)


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * _ODD_MULTIPLIER
    hashes ^= hashes >> 29
    hashes += right
    hashes *= _ODD_MULTIPLIER
    return hashes


def _fetch(batches: Batches) -> Iterator[tuple]:
    for batch in split_batches_by_size(batches, "text"):
        starts, lengths, *metadata = batch["requests"].flatten().flatten()
        texts = np.array(batch["text"].to_pylist(), object)
        source_texts = np.repeat(texts, batch["requests"].value_lengths().to_numpy())
        slices = zip(
            source_texts, starts.to_numpy().tolist(), lengths.to_numpy().tolist()
        )
        yield [
            text[start : start + length] for text, start, length in slices
        ], *metadata


def _search(batches: Batches, window: int, array_bytes: int) -> Iterator[tuple]:
    """Yield duplicate ranges, plus the ranges and bytes that need comparing across arrays."""
    for batch, array_bounds in align_batches_to_groups(batches, "array"):
        offsets = np.cumsum([0, *map(len, batch["text"].to_pylist())])
        for start, stop in find_run_bounds(offsets[array_bounds[:, 0]] // array_bytes):
            segments = batch[array_bounds[start, 0] : array_bounds[stop - 1, 1]]
            yield from _search_suffix_array(segments, window)


def _search_suffix_array(segments: pa.RecordBatch, window: int) -> Iterator[tuple]:
    texts = segments["text"].to_pylist()
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    segment_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    # A suffix whose window crosses into the next segment does not count as an occurrence.
    is_valid_window = np.arange(len(buffer)) + window <= offsets[segment_ids + 1]
    weights = segments["copies"].to_numpy()[segment_ids] * is_valid_window

    suffix_array = build_suffix_array(buffer, window)
    group_starts = np.flatnonzero(
        compute_lcp_array(buffer, suffix_array, window) < window
    )
    has_duplicates = np.add.reduceat(weights[suffix_array], group_starts) > 1
    is_duplicate, is_first = np.zeros((2, len(buffer) + 1), bool)
    is_duplicate[suffix_array] = np.repeat(
        has_duplicates, np.diff(group_starts, append=len(suffix_array))
    )
    is_first[
        np.minimum.reduceat(
            np.where(is_valid_window[suffix_array], suffix_array, len(buffer)),
            group_starts,
        )
    ] = True

    def extract_ranges(mask: np.ndarray, with_bytes: bool) -> tuple:
        run_bounds = find_run_bounds(mask, segment_ids)
        starts, stops = (run_bounds[mask[run_bounds[:, 0]]] + [0, window - 1]).T
        row_indices = segment_ids[starts]
        content = [
            buffer[start:stop].tobytes() if with_bytes else None
            for start, stop in zip(starts, stops)
        ]
        digests = segments["digest"].take(row_indices)
        return (
            digests,
            starts - offsets[row_indices],
            stops - offsets[row_indices],
            content,
        )

    is_divided = segments["is_divided"].to_numpy(zero_copy_only=False)
    yield extract_ranges(is_duplicate[:-1] & is_valid_window, with_bytes=False)
    if is_divided.any():
        yield extract_ranges(is_first[:-1] & is_divided[segment_ids], with_bytes=True)
