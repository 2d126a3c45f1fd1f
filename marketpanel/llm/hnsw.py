"""Per-shard hierarchical navigable small world (HNSW) graph (Malkov and Yashunin, 2018).

Nodes are numbered from the top layer down, so each layer holds a prefix of the node ids and all
neighbour lists fit in one flat array. Insertions and searches are batched.
"""

import numpy as np

from marketpanel.llm.arrays import lengths_to_offsets, concat_ranges, runs

_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 4
_EMPTY_SENTINEL = np.iinfo(np.int64).max


class Graph:
    """Graph for maximum inner product search over ``vectors``, which must be in random order.

    A node has up to ``degree`` neighbours per layer, and twice as many in the base layer. Unused
    slots in ``neighbours`` hold -1.
    """

    def __init__(
        self, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self._degree = degree
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] >= 2 * degree:
            shapes.append((shapes[-1][0] // degree, degree))
        offsets = lengths_to_offsets(
            [num_nodes * max_degree for num_nodes, max_degree in shapes]
        )
        self.neighbours = (
            np.full(offsets[-1], -1, np.int32) if neighbours is None else neighbours
        )
        self._layers = [
            self.neighbours[start:stop].reshape(shape)
            for start, stop, shape in zip(offsets, offsets[1:], shapes)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        graph, num_inserted = cls(vectors, degree), 1
        while num_inserted < len(vectors):
            level_end = min(
                len(layer) for layer in graph._layers if len(layer) > num_inserted
            )
            stop = min(
                num_inserted + min(num_inserted // 4 + 1, _BATCH_SIZE), level_end
            )
            graph._insert(np.arange(num_inserted, stop), beam_width)
            num_inserted = stop
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` nearest nodes found per query, nearest first, padded with -1."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        # Use the first nodes as extra entry points so a search can escape a tight cluster.
        seed_nodes = np.arange(min(beam_width, len(self._vectors)))
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nearest = np.zeros((len(batch), 1), np.int64)
            for layer in self._layers[:0:-1]:
                nearest = self._walk(layer, batch, nearest, _EXPANSION_BATCH_SIZE)
            entry_points = np.hstack([nearest, np.tile(seed_nodes, (len(batch), 1))])
            results.append(self._walk(self._layers[0], batch, entry_points, beam_width))
        return np.vstack(results)

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        batch = self._vectors[nodes]
        # Nodes in this batch are not reachable through the graph yet, so compare them directly.
        pairwise_similarity = batch @ batch.T
        np.fill_diagonal(pairwise_similarity, -np.inf)
        peers = nodes[
            np.argsort(-pairwise_similarity, axis=1)[
                :, : min(self._degree, len(nodes) - 1)
            ]
        ]
        nearest = np.zeros((len(nodes), 1), np.int64)
        for layer in reversed(self._layers):
            in_layer = nodes[0] < len(layer)
            nearest = self._walk(
                layer, batch, nearest, beam_width if in_layer else _EXPANSION_BATCH_SIZE
            )
            if in_layer:
                selected = self._diverse(
                    nodes, np.hstack([nearest, peers]), self._degree
                )
                layer[nodes, : selected.shape[1]] = selected
                self._link_back(layer, nodes, selected)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search of one layer until every node in each beam has been expanded.

        Beam entries are packed as ``distance << 32 | node << 1 | expanded`` to sort by distance.
        """
        beams = np.full((len(queries), beam_width), _EMPTY_SENTINEL)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            candidates = np.sort(candidates, axis=1)
            is_new = ~visited[active[:, None], candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            query_ids = active.repeat(is_new.sum(axis=1))
            nodes = candidates[is_new]
            visited[query_ids, nodes] = True
            similarity = np.einsum(
                "ij,ij->i", queries.take(query_ids, 0), self._vectors.take(nodes, 0)
            )
            bits = (-similarity).view(np.int32)
            new_entries = np.full(candidates.shape, _EMPTY_SENTINEL)
            new_entries[is_new] = (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(
                np.int64
            ) << 32 | nodes << 1
            merged = np.sort(np.hstack([beams[active], new_entries]), axis=1)[
                :, :beam_width
            ]

            unexpanded = merged & 1 == 0
            rank = unexpanded.cumsum(axis=1)
            row, column = np.nonzero(unexpanded & (rank <= _EXPANSION_BATCH_SIZE))
            merged[row, column] |= 1
            beams[active] = merged
            candidates = np.full(
                (len(active), _EXPANSION_BATCH_SIZE, layer.shape[1]), -1, np.int32
            )
            candidates[row, rank[row, column] - 1] = layer[
                (merged[row, column] & 0xFFFFFFFF) >> 1
            ]
            unfinished = rank[:, -1] > 0
            active, candidates = (
                active[unfinished],
                candidates.reshape(len(active), -1)[unfinished],
            )
        return np.where(beams == _EMPTY_SENTINEL, -1, (beams & 0xFFFFFFFF) >> 1)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select the nearest candidates, deferring any closer to a selected one than to the node."""
        rows = np.arange(len(nodes))
        vectors = self._vectors[candidates]
        similarity = (vectors @ self._vectors[nodes, :, None])[:, :, 0]
        similarity[candidates < 0] = -np.inf
        pairwise_similarity = vectors @ vectors.transpose(0, 2, 1)
        eligible_scores = similarity.copy()
        selected = np.zeros(candidates.shape, bool)
        for _ in range(max_degree):
            best = eligible_scores.argmax(axis=1)
            selected[rows, best] |= eligible_scores[rows, best] > -np.inf
            eligible_scores[pairwise_similarity[rows, best] > similarity] = -np.inf
            eligible_scores[rows, best] = -np.inf
        order = np.argsort(np.where(selected, -np.inf, -similarity), axis=1)
        return np.take_along_axis(candidates, order[:, :max_degree], axis=1)

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        targets = selected[selected >= 0]
        sources = nodes.repeat((selected >= 0).sum(axis=1))
        order = np.argsort(targets, kind="stable")
        starts, counts = runs(targets[order])
        max_degree = layer.shape[1]
        # Bucket targets by their number of new edges to reduce padding.
        buckets = np.ceil(np.log2(counts) / 2)
        for bucket in np.unique(buckets):
            edge_starts = starts[buckets == bucket]
            edge_counts = counts[buckets == bucket]
            target_ids = targets[order[edge_starts]]
            incoming = np.full((len(target_ids), edge_counts.max()), -1)
            incoming[np.arange(edge_counts.max()) < edge_counts[:, None]] = sources[
                order[concat_ranges(edge_starts, edge_counts)]
            ]
            merged = -np.sort(-np.hstack([layer[target_ids], incoming]), axis=1)
            overflow = merged[:, max_degree] >= 0
            layer[target_ids] = merged[:, :max_degree]
            layer[target_ids[overflow]] = self._diverse(
                target_ids[overflow], merged[overflow], max_degree
            )
