"""A navigable small-world graph over one shard of unit vectors, built and searched in batches with numpy."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np

_BATCH = 512


class SmallWorldGraph:
    """Layers of neighbour lists; each layer holds about a sixteenth of the one below.

    Vectors join in batches. A batch looks for its neighbours in the graph so far and,
    exhaustively, among itself, which is what lets all steps run on whole arrays.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 16, beam: int = 48, seed: int = 5):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(vectors)
        rng = np.random.default_rng(seed)
        levels = np.minimum((-np.log(rng.random(n) + 1e-12) / np.log(degree)).astype(int), 6)
        order = np.argsort(-levels, kind="stable")  # The top layers come first and give every batch its way in.
        self.entry = int(order[0]) if n else -1
        self.layers = [
            np.full((n, 2 * degree if level == 0 else degree), -1, np.int32)
            for level in range(levels.max() + 1 if n else 0)
        ]
        joined = np.zeros(n, bool)
        for at in range(0, n, _BATCH):
            rows = order[at : at + _BATCH]
            start = np.full((len(rows), 1), self.entry)
            for level in reversed(range(len(self.layers))):
                mine = levels[rows] >= level
                found = np.full((len(rows), beam), -1, np.int64)
                if joined.any():
                    width = beam if mine.any() else 4
                    got = self._beam(self.vectors[rows], start, level, width)[0]
                    found[:, : got.shape[1]] = got
                    start = np.where(got[:, :4] >= 0, got[:, :4], start[:, :1])
                if mine.any():
                    self._link(rows[mine], found[mine], level)
            joined[rows] = True

    def _link(self, rows: np.ndarray, found: np.ndarray, level: int) -> None:
        own = self.vectors[rows] @ self.vectors[rows].T
        np.fill_diagonal(own, -2)
        near = np.argsort(-own, axis=1)[:, : min(found.shape[1], max(0, len(rows) - 1))]
        links = self._spread(rows, np.concatenate([found, rows[near]], axis=1), self.layers[level].shape[1] // 2)
        self.layers[level][rows, : links.shape[1]] = links
        back, node = np.nonzero(links >= 0)
        target, new = links[back, node], rows[back]
        touched, place = np.unique(target, return_inverse=True)
        sims = np.einsum("ij,ij->i", self.vectors[target], self.vectors[new])
        by = np.lexsort((-sims, place))
        rank = np.arange(len(by)) - np.searchsorted(place[by], place[by])
        few = rank < self.layers[level].shape[1]
        extra = np.full((len(touched), self.layers[level].shape[1]), -1, np.int64)
        extra[place[by][few], rank[few]] = new[by][few]
        both = np.concatenate([self.layers[level][touched], extra], axis=1)
        kept = self._spread(touched, both, self.layers[level].shape[1])
        self.layers[level][touched] = -1
        self.layers[level][touched, : kept.shape[1]] = kept

    def _spread(self, rows: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` best of the candidates, first those nearer to the row than to any better one.

        Otherwise a group of near copies would keep only itself as neighbours, and nothing would lead there or away.
        """
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[found == rows[:, None]] = -1
        points = self.vectors[found]
        sims = np.where(found >= 0, np.einsum("bkd,bd->bk", points, self.vectors[rows]), -9)
        by = np.argsort(-sims, axis=1)[:, : 3 * most]
        found, sims = np.take_along_axis(found, by, 1), np.take_along_axis(sims, by, 1)
        points = self.vectors[found]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            blocked = (chosen[:, :k] & (between[:, k, :k] > sims[:, k, None])).any(axis=1)
            chosen[:, k] = ~blocked & (found[:, k] >= 0)
        rank = np.argsort(~chosen * 2 + (found < 0), axis=1, kind="stable")[:, :most]
        return np.take_along_axis(found, rank, 1)

    def _beam(self, queries: np.ndarray, start: np.ndarray, level: int, width: int):
        """For each query the ``width`` nearest nodes found, nearest first, with their similarities (none: -1)."""
        links, n = self.layers[level], len(queries)
        seen = np.zeros((n, len(self.vectors)), bool)
        start = np.sort(start, axis=1)
        start[:, 1:][start[:, 1:] == start[:, :-1]] = -1
        ids = np.full((n, width), -1, np.int64)
        ids[:, : start.shape[1]] = start[:, :width]
        sims = np.where(ids >= 0, np.einsum("bkd,bd->bk", self.vectors[ids], queries), -9).astype(np.float32)
        np.put_along_axis(seen, np.maximum(ids, ids.max(axis=1, keepdims=True) * (ids < 0)), True, 1)
        done = ids < 0
        live = np.arange(n)
        while len(live):
            now = np.where(done[live], -9, sims[live])
            best = np.argpartition(-now, min(3, width - 1), axis=1)[:, : min(4, width)]
            good = np.take_along_axis(now, best, 1) > -9
            done[live[:, None], best] = True
            open_ = good.any(axis=1)
            live, best, good = live[open_], best[open_], good[open_]
            if not len(live):
                break
            nodes = links[ids[live[:, None], best]]
            nodes = np.sort(np.where(good[:, :, None], nodes, -1).reshape(len(live), -1), axis=1)
            fresh = (nodes >= 0) & ~seen[live[:, None], nodes]
            fresh[:, 1:] &= nodes[:, 1:] != nodes[:, :-1]
            row, col = np.nonzero(fresh)
            node = nodes[row, col]
            seen[live[row], node] = True
            near = np.full(nodes.shape, -9, np.float32)
            near[row, col] = np.einsum("ij,ij->i", self.vectors[node], queries[live[row]])
            all_sims = np.concatenate([sims[live], near], axis=1)
            top = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
            sims[live] = np.take_along_axis(all_sims, top, 1)
            ids[live] = np.take_along_axis(np.concatenate([ids[live], nodes], axis=1), top, 1)
            done[live] = np.take_along_axis(np.concatenate([done[live], near == -9], axis=1), top, 1)
        by = np.argsort(-sims, axis=1)
        sims = np.take_along_axis(sims, by, 1)
        return np.where(sims > -9, np.take_along_axis(ids, by, 1), -1), sims

    def within(self, queries: np.ndarray, least: float, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query, node, similarity) of the pairs found with a similarity of ``least`` or more, a batch of queries at a time.

        A beam search finds each query's surroundings. Where it comes back with near nodes only, there may
        be more: from there on the neighbours of all near nodes are followed, so a large group of near
        copies is found whole with any beam. A beam as wide as the graph compares everything.
        """
        for at in range(0, len(queries) if len(self.vectors) else 0, _BATCH):
            part = np.ascontiguousarray(queries[at : at + _BATCH], np.float32)
            if width >= len(self.vectors):
                sims = part @ self.vectors.T
                query, node = np.nonzero(sims >= least)
                yield query + at, node, sims[query, node]
                continue
            start = np.full((len(part), 1), self.entry)
            for level in reversed(range(1, len(self.layers))):
                got = self._beam(part, start, level, 4)[0]
                start = np.where(got >= 0, got, got[:, :1])
            ids, sims = self._beam(part, start, 0, max(4, width))
            near = (sims >= least) & (ids >= 0)
            full = near.all(axis=1)
            query, col = np.nonzero(near & ~full[:, None])
            yield query + at, ids[query, col], sims[query, col]
            for query, node, found in self._follow(part[full], np.unique(ids[full]), least):
                yield np.flatnonzero(full)[query] + at, node, found

    def _follow(self, queries: np.ndarray, nodes: np.ndarray, least: float):
        """Compare all ``queries`` with ``nodes``, then with the neighbours of those near to any query, and so on."""
        seen = np.zeros(len(self.vectors), bool)
        while len(nodes):
            seen[nodes] = True
            sims = queries @ self.vectors[nodes].T
            near = sims >= least
            query, col = np.nonzero(near)
            yield query, nodes[col], sims[query, col]
            nodes = np.unique(self.layers[0][nodes[near.any(axis=0)]])
            nodes = nodes[nodes >= 0]
            nodes = nodes[~seen[nodes]]

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, vectors=self.vectors, entry=self.entry, **{f"layer{i}": x for i, x in enumerate(self.layers)})
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> SmallWorldGraph:
        graph, parts = cls.__new__(cls), np.load(io.BytesIO(data))
        graph.vectors, graph.entry = parts["vectors"], int(parts["entry"])
        graph.layers = [parts[f"layer{i}"] for i in range(len(parts.files) - 2)]
        return graph
