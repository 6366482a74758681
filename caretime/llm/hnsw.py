"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2016).

Similarity is the inner product. Inserts and searches run in batches so that every step is
vectorized.
"""

from dataclasses import dataclass

import numpy as np

_NO_NODE = -1
_EXPANSION_BATCH_SIZE = 8
_VISITED_BYTES = 1 << 25


@dataclass
class Graph:
    """HNSW graph over randomly ordered nodes; layer ``n`` holds the first ``layer_sizes[n]``.

    ``neighbours`` is a flattened adjacency list, stored layer by layer from the base up, with a
    fixed number of slots per node and -1 in unused slots. Each node's last slot links to the next
    node, which guarantees that every node is reachable.
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Insert vectors in batches, linking each bidirectionally to ``degree // 2`` nodes."""
        sizes = [len(vectors)]
        while sizes[-1] > 1:
            sizes.append(-(-sizes[-1] // max(degree // 2, 2)))
        graph = cls(
            vectors,
            np.array(sizes),
            np.full(sum(sizes) * (degree + 1), _NO_NODE, np.int32),
        )
        layers = graph._layers()

        start = 1
        for level in reversed(range(len(sizes))):
            while start < sizes[level]:
                batch = np.arange(
                    start, min(start + min(start, graph._at_once()), sizes[level])
                )
                nearest = np.zeros((len(batch), 1), np.int32)
                for layer_idx, layer in reversed(list(enumerate(layers))):
                    nearest = graph._walk(
                        layer, vectors[batch], nearest, 1 if layer_idx > level else beam
                    )
                    if layer_idx <= level:
                        graph._insert(layer[:, :-1], batch, nearest, beam)
                start += len(batch)
        for layer in layers:
            next_nodes = np.roll(np.arange(len(layer)), -1)
            layer[layer == next_nodes[:, None]] = _NO_NODE
            layer[:, -1] = next_nodes
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found per query, best first (all nodes if fewer exist)."""
        base, *upper_layers = self._layers()
        results = []
        for start in range(0, len(queries), self._at_once()):
            batch = queries[start : start + self._at_once()]
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(upper_layers):
                entry_points = self._walk(layer, batch, entry_points, 1)
            results.append(self._walk(base, batch, entry_points, min(beam, len(base))))
        return np.concatenate(results)

    def _layers(self) -> list[np.ndarray]:
        adjacency = self.neighbours.reshape(self.layer_sizes.sum(), -1)
        return np.split(adjacency, np.cumsum(self.layer_sizes)[:-1])

    def _at_once(self) -> int:
        return int(np.clip(_VISITED_BYTES // len(self.vectors), 1, 256))

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, scores)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a beam search on one layer until every node in the beam has been expanded."""
        best = np.full((len(queries), beam), _NO_NODE, np.int32)
        best[:, : entry_points.shape[1]] = entry_points
        scores = self._scores(queries, best)
        pending = best != _NO_NODE
        # The extra column is a sentinel, indexed by the -1 in unused slots.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NODE] = visited[np.arange(len(queries))[:, None], best] = True

        while len(active := np.flatnonzero(pending.any(axis=1))):
            row_starts = active[:, None] * visited.shape[1]
            active_queries = queries[active]
            nodes = [best[active]]
            node_scores = [scores[active]]
            to_expand = np.argsort(~pending[active], axis=1, kind="stable")[
                :, :_EXPANSION_BATCH_SIZE
            ]
            for beam_idx in to_expand.T:
                neighbours = layer.take(best[active, beam_idx], axis=0)
                is_new = pending[active, beam_idx, None] & ~visited.take(
                    row_starts + neighbours
                )
                neighbours = np.where(is_new, neighbours, _NO_NODE)
                visited.put(row_starts + neighbours, True)
                pending[active, beam_idx] = False
                nodes.append(neighbours)
                node_scores.append(self._scores(active_queries, neighbours))
            unexpanded = np.hstack([pending[active], np.hstack(nodes[1:]) != _NO_NODE])
            nodes = np.hstack(nodes)
            node_scores = np.hstack(node_scores)
            merged = _select_top_k(node_scores, nodes, unexpanded, limit=beam)
            scores[active], best[active], pending[active] = merged
        return best

    def _insert(
        self, adjacency: np.ndarray, batch: np.ndarray, nearest: np.ndarray, beam: int
    ) -> None:
        degree = adjacency.shape[1]
        earlier = np.where(batch[:, None] > batch, batch, _NO_NODE)
        earlier_scores = np.where(
            earlier == _NO_NODE, -np.inf, self.vectors[batch] @ self.vectors[batch].T
        )
        scores = np.hstack([self._scores(self.vectors[batch], nearest), earlier_scores])
        _, candidates = _select_top_k(scores, np.hstack([nearest, earlier]), limit=beam)
        selected = self._diverse(batch, candidates)[:, : degree // 2]
        adjacency[batch, : selected.shape[1]] = selected

        sources, ranks = np.nonzero(selected != _NO_NODE)
        by_target = np.lexsort((ranks, selected[sources, ranks]))
        targets, first_idx, row = np.unique(
            selected[sources, ranks][by_target], True, True
        )
        col = np.arange(len(row)) - first_idx[row]
        backlinks = np.full((len(targets), col.max() + 1), _NO_NODE, np.int32)
        backlinks[row, col] = batch[sources[by_target]]
        merged = -np.sort(
            -np.hstack([adjacency[targets], backlinks[:, : degree // 2]]), axis=1
        )
        overfull = np.flatnonzero(merged[:, degree] != _NO_NODE)
        for rows in np.array_split(overfull, len(overfull) // 256 + 1):
            merged[rows] = self._diverse(targets[rows], merged[rows])
        adjacency[targets] = merged[:, :degree]

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Rank by similarity, demoting candidates closer to a selected one than to the node."""
        scores, candidates = _select_top_k(
            self._scores(self.vectors[nodes], candidates), candidates
        )
        vectors = self.vectors.take(candidates, axis=0)
        dominates = np.triu(
            vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :], 1
        )
        pruned = candidates == _NO_NODE
        for rank in range(candidates.shape[1]):
            pruned |= dominates[:, rank] & ~pruned[:, rank, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable"), 1
        )


def _select_top_k(
    scores: np.ndarray, *arrays: np.ndarray, limit: int | None = None
) -> list:
    row_starts = np.arange(len(scores))[:, None] * scores.shape[1]
    order = row_starts + np.argsort(-scores, axis=1)[:, :limit]
    return [values.take(order) for values in (scores, *arrays)]
