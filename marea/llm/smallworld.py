"""Hierarchical navigable small-world graphs over unit vectors, in numpy.

Insertions and searches run for many vectors at once: each step follows the
best open neighbours of a whole batch of beams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FOLLOWED = 4  # neighbours that a beam follows per step
_PAIRS = 1 << 22  # pairs that are held at a time


class SmallWorld:
    """`degree` neighbours per vector in the upper layers, twice as many at the bottom."""

    def __init__(self, vectors: np.ndarray, degree: int = 12, beam: int = 48, seed: int = 3):
        self.vectors = vectors.astype(np.float32)
        self.beam = beam
        count = len(vectors)
        rng = np.random.default_rng(seed)
        heights = np.floor(-np.log(rng.random(count)) / np.log(degree)).astype(int)
        self.order = np.lexsort((rng.random(count), -heights))  # upper layers first
        self.layers: list[np.ndarray] = []
        top = int(heights.max(initial=0))
        for height in range(top, -1, -1):
            self._build(self.order[:int((heights >= height).sum())], degree if height else 2 * degree)

    def _build(self, members: np.ndarray, degree: int) -> None:
        """Adds a layer below the ones there are."""
        upper = list(self.layers)
        links = np.full((len(self.vectors), degree), -1, dtype=np.int64)
        self.layers.append(links)
        done = 0
        while done < len(members):
            batch = members[done:done + min(1000, max(100, done))]
            near = self.vectors[batch] @ self.vectors[batch].T
            np.fill_diagonal(near, -np.inf)
            width = min(degree, len(batch) - 1)
            peers = np.argsort(-near, axis=1)[:, :width]
            candidates, sims = batch[peers], np.take_along_axis(near, peers, axis=1)
            if done:
                found, found_sims = self._descend(self.vectors[batch], [*upper, links], self.beam, members[:1])
                candidates, sims = np.hstack([candidates, found]), np.hstack([sims, found_sims])
            links[batch] = self._spread(candidates, sims, degree)
            self._link_back(links, batch, degree)
            done += len(batch)

    def _spread(self, candidates: np.ndarray, sims: np.ndarray, degree: int) -> np.ndarray:
        """Picks neighbours in different directions: a candidate is passed over
        when it is closer to one already picked than to the vector itself.
        Places left over go to the closest of the others."""
        order = np.argsort(-sims, axis=1, kind="stable")[:, :4 * degree]
        candidates, sims = np.take_along_axis(candidates, order, 1), np.take_along_axis(sims, order, 1)
        usable = (candidates >= 0) & np.isfinite(sims)
        out = np.full((len(candidates), degree), -1, dtype=np.int64)
        for first in range(0, len(candidates), 256):
            part = slice(first, first + 256)
            vectors = self.vectors[candidates[part]]
            between = vectors @ vectors.transpose(0, 2, 1)
            picked = np.zeros(usable[part].shape, dtype=bool)
            for k in range(picked.shape[1]):
                blocked = (picked & (between[:, k] > sims[part, k, None])).any(axis=1)
                picked[:, k] = usable[part, k] & ~blocked & (picked.sum(axis=1) < degree)
            rank = np.argsort(np.where(picked, 0, np.where(usable[part], 1, 2)), axis=1, kind="stable")[:, :degree]
            chosen = np.where(np.take_along_axis(usable[part], rank, 1), np.take_along_axis(candidates[part], rank, 1), -1)
            out[part, :chosen.shape[1]] = chosen
        return out

    def _link_back(self, links: np.ndarray, batch: np.ndarray, degree: int) -> None:
        source, target = np.repeat(batch, degree), links[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(target):
            return
        sims = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-sims, target))
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        width = 2 * degree
        fresh = np.full((len(nodes), width), -1, dtype=np.int64)
        near = place < width
        fresh[np.repeat(np.arange(len(nodes)), counts)[near], place[near]] = source[near]
        fresh[(fresh[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -1
        candidates = np.hstack([links[nodes], fresh])
        sims = np.einsum("ij,ikj->ik", self.vectors[nodes], self.vectors[candidates])
        links[nodes] = self._spread(candidates, np.where(candidates >= 0, sims, -np.inf), degree)

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray], beam: int, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = np.repeat(entry[:1, None], len(queries), axis=0)
        for links in layers[:-1]:
            start = self._walk(queries, links, start, 4)[0]
        return self._walk(queries, layers[-1], start, beam)

    def _walk(self, queries: np.ndarray, links: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The `beam` closest vectors found from `start`, closest first."""
        size = int(np.clip((1 << 25) // max(1, len(self.vectors)), 16, 1024))
        parts = [self._walk_part(queries[i:i + size], links, start[i:i + size], beam) for i in range(0, len(queries), size)]
        return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])

    def _walk_part(self, queries, links, start, beam):
        count = len(queries)
        seen = np.zeros((count, len(self.vectors) + 1), dtype=bool)  # the last place stands for "none"
        seen[:, -1] = True
        ids = np.full((count, beam), -1, dtype=np.int64)
        sims = np.full((count, beam), -np.inf, dtype=np.float32)
        open_ = np.zeros((count, beam), dtype=bool)
        rows, fresh = np.arange(count), start
        while len(rows):
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh[seen[rows[:, None], fresh]] = -1
            seen[rows[:, None], fresh] = True
            near = np.einsum("ij,ikj->ik", queries[rows], self.vectors[fresh])
            near[fresh < 0] = -np.inf
            all_sims = np.hstack([sims[rows], near])
            best = np.argsort(-all_sims, axis=1)[:, :beam]
            sims[rows] = np.take_along_axis(all_sims, best, 1)
            ids[rows] = np.take_along_axis(np.hstack([ids[rows], fresh]), best, 1)
            open_[rows] = np.take_along_axis(np.hstack([open_[rows], fresh >= 0]), best, 1)
            followed = open_[rows] & (np.cumsum(open_[rows], axis=1) <= _FOLLOWED)
            going = followed.any(axis=1)
            rows, followed = rows[going], followed[going]
            if not len(rows):
                break
            open_[rows] &= ~followed
            places = np.argsort(~followed, axis=1, kind="stable")[:, :_FOLLOWED]
            nodes = np.where(np.take_along_axis(followed, places, 1), np.take_along_axis(ids[rows], places, 1), -1)
            fresh = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(rows), -1)
        return ids, sims

    def within(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) pairs found with a similarity of `least` or more."""
        parts = [(query, hit) for query, hit, _ in self.parts_within(queries, least)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.arange(0), np.arange(0))

    def parts_within(self, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The pairs of `within` and their similarities, in parts of bounded
        size. All pairs of a query come in one part. A query whose beam is full
        of such vectors is compared with every vector."""
        queries = queries.astype(np.float32)
        crowded = [np.arange(0)]
        size = max(1, _PAIRS // self.beam)
        for rows in (np.arange(i, min(i + size, len(queries))) for i in range(0, len(queries), size)):
            ids, sims = self._descend(queries[rows], self.layers, self.beam, self.order)
            hit = (sims >= least) & (ids >= 0)
            full = hit.all(axis=1) & (self.beam < len(self.vectors))
            row, place = np.nonzero(hit & ~full[:, None])
            yield rows[row], ids[row, place], sims[row, place]
            crowded.append(rows[full])
        left = np.concatenate(crowded)
        size = max(1, _PAIRS // max(1, len(self.vectors)))
        for rows in (left[i:i + size] for i in range(0, len(left), size)):
            sims = queries[rows] @ self.vectors.T
            row, hit = np.nonzero(sims >= least)
            yield rows[row], hit, sims[row, hit]
