"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_component_roots(ids, edges):
    roots = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def shingles(text, shingle_size):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def cluster_by_jaccard(texts, shingle_size, threshold_percent=80):
    """Cluster a dict of texts by all-pairs Jaccard similarity.

    Return (doc_id, n_shingles, component_id, kept) rows.
    """
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    roots = find_component_roots(sets, edges)
    return [
        (doc_id, len(sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sets
    ]


def find_repeated_spans(texts, window):
    """Return each text's repeated spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(t[i : i + window]) for t in encoded for i in range(len(t) - window + 1)
    )
    results = []
    for text in encoded:
        repeated_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if hash_counts[hash(text[start : start + window])] > 1:
                repeated_mask[start : start + window] = True
        spans, position = [], 0
        for is_repeated, run in groupby(repeated_mask.tolist()):
            start = position
            position = position + len(list(run))
            spans += [(start, position)] * is_repeated
        results.append(
            (tuple(spans), np.frombuffer(text, np.uint8)[~repeated_mask].tobytes())
        )
    return results


def filter_valid_vectors(vectors):
    arrays = {key: np.array(values, float) for key, values in vectors.items() if values}
    return {
        key: row for key, row in arrays.items() if np.isfinite(row).all() and row.any()
    }


def cluster_by_cosine(vectors, threshold=0.9):
    """Cluster a dict of vectors by all-pairs cosine similarity.

    Return (vec_id, n_links, component_id, kept) rows.
    """
    valid_vectors = filter_valid_vectors(vectors)
    ids = np.array(list(valid_vectors))
    normalized = np.array([v / np.linalg.norm(v) for v in valid_vectors.values()])
    edges = ids[
        np.argwhere(np.triu(normalized @ normalized.T >= threshold, 1))
    ].tolist()
    degree = Counter(node for edge in edges for node in edge)
    roots = find_component_roots(vectors, edges)
    return [(key, degree[key], roots[key], roots[key] == key) for key in vectors]


def find_nearest_neighbours(vectors, query_ids, k):
    """Return the top-k (id, inner product) pairs for each valid query, excluding self-matches."""
    valid_vectors = filter_valid_vectors(vectors)
    ids = list(valid_vectors)
    matrix = np.array(list(valid_vectors.values()))
    neighbours = {}
    for query_id in valid_vectors.keys() & set(query_ids):
        scored = zip(ids, (matrix * valid_vectors[query_id]).sum(axis=1))
        candidates = (pair for pair in scored if pair[0] != query_id)
        neighbours[query_id] = sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[
            :k
        ]
    return neighbours
