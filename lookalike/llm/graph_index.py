"""Hierarchical navigable small-world graphs in numpy, built and searched for many vectors at once."""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Vectors searched together, which bounds the table of places already seen.
BATCH = 512
#: Places of the beam whose neighbours are looked at in one step.
STEP = 4
#: Queries whose matches are followed together, and places that they are compared with at once.
CREW = 64
BLOCK = 1 << 13


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


@dataclass
class SmallWorld:
    """Unit vectors and, per layer from the bottom, each vector's neighbours (-1: none)."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    entry: np.ndarray  # where searches start
    beam: int

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = 16, beam: int = 64, seed: int = 1) -> SmallWorld:
        """Insert the unit ``vectors`` in growing batches, each linked by a search of the graph so far."""
        n = len(vectors)
        level = np.minimum((-np.log(np.random.default_rng(seed).uniform(1e-9, 1, n)) / np.log(links)).astype(int), 6)
        level = np.sort(level)[::-1]  # higher ones first, so that every layer has an entry
        top = int(level[0]) if n else 0
        layers = [np.full((int((level >= k).sum()), 2 * links if k == 0 else links), -1, np.int32) for k in range(top + 1)]
        graph = cls(vectors, layers, np.arange(min(1, n)), beam)
        done = 1
        while done < n:
            more = np.arange(done, min(n, done + max(1, min(done, BATCH))))
            near = np.zeros((len(more), 1), np.int64)
            for k in range(top, -1, -1):
                members = min(done, len(layers[k]))
                if not members:
                    continue
                near, _ = graph._search(vectors[more], k, near, beam, members)
                fits = more < len(layers[k])
                if fits.any():
                    graph._link(k, more[fits], near[fits])
            done = more[-1] + 1
        if n:
            graph._adopt()
        return graph

    def _adopt(self) -> None:
        """Give each vector that no other one links to a place behind its nearest neighbour."""
        table = self.layers[0]
        linked = np.zeros(len(table), bool)
        linked[table[table >= 0]] = True
        spare = np.full((len(table), 1), -1, np.int32)
        for orphan in np.flatnonzero(~linked[1:]) + 1:
            host = table[orphan, 0]
            while spare[host, 0] >= 0:
                host = spare[host, 0]
            if host != orphan:
                spare[host, 0] = orphan
        self.layers[0] = np.hstack([table, spare])

    def _pick(self, center: np.ndarray, found: np.ndarray, width: int) -> np.ndarray:
        """Neighbours for each centre: near ones that are nearer to it than to a neighbour already picked."""
        ok = (found >= 0) & (found != center[:, None])
        points = self.vectors[np.where(ok, found, 0)]
        near = np.where(ok, np.einsum("bkd,bd->bk", points, self.vectors[center]), -2)
        order = np.argsort(-near, axis=1, kind="stable")
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        points = np.take_along_axis(points, order[..., None], 1)
        again = np.zeros(found.shape, bool)
        between = points @ points.transpose(0, 2, 1)
        picked = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            again[:, k] = (found[:, :k] == found[:, k : k + 1]).any(1)
            blocked = (picked[:, :k] & (between[:, k, :k] > near[:, k : k + 1])).any(1)
            picked[:, k] = (near[:, k] > -2) & ~again[:, k] & ~blocked & (picked.sum(1) < width)
        # Places that are left go to the nearest of the others, which keeps tight groups connected.
        rank = np.where(picked, 0, 1) + np.where((near > -2) & ~again, 0, 2)
        order = np.argsort(rank, axis=1, kind="stable")[:, :width]
        chosen = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(found, order, 1), -1)
        return np.pad(chosen, ((0, 0), (0, width - chosen.shape[1])), constant_values=-1)

    def _link(self, layer: int, new: np.ndarray, found: np.ndarray) -> None:
        table = self.layers[layer]
        inside = self.vectors[new] @ self.vectors[new].T
        others = new[np.argsort(-inside, axis=1, kind="stable")[:, 1 : 1 + min(8, len(new) - 1)]]
        half = table.shape[1] // 2
        table[new, :half] = self._pick(new, np.hstack([found, others]), half)
        source, target = np.repeat(new, table.shape[1]), table[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        back, first, counts = np.unique(target, return_index=True, return_counts=True)
        incoming = np.full((len(back), min(int(counts.max()), 64)), -1, np.int64)
        place = np.arange(len(target)) - np.repeat(first, counts)
        row = np.repeat(np.arange(len(back)), counts)
        fits = place < incoming.shape[1]
        incoming[row[fits], place[fits]] = source[fits]
        for a in range(0, len(back), BATCH):
            part = back[a : a + BATCH]
            table[part] = self._pick(part, np.hstack([table[part], incoming[a : a + BATCH]]), table.shape[1])

    def _search(self, queries: np.ndarray, layer: int, near: np.ndarray, beam: int, members: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` places of a layer that a search from ``near`` finds for each query, best first."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), members + 1), bool)  # the last column takes what isn't there
        seen[:, -1] = True
        table = self.layers[layer]
        best = np.full((len(queries), beam), members, np.int64)
        score = np.full((len(queries), beam), -2, np.float32)
        open_ = np.zeros((len(queries), beam), bool)
        fresh = np.where((near >= 0) & (near < members), near, members)
        while True:
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = members
            fresh[seen[rows, fresh]] = members
            seen[rows, fresh] = True
            use = fresh < members
            close = np.full(fresh.shape, -2, np.float32)
            row, column = np.nonzero(use)
            close[row, column] = np.einsum("kd,kd->k", self.vectors[fresh[row, column]], queries[row])
            best, score, open_ = np.hstack([best, fresh]), np.hstack([score, close]), np.hstack([open_, use])
            order = np.argsort(-score, axis=1, kind="stable")[:, :beam]
            best, score, open_ = (np.take_along_axis(x, order, 1) for x in (best, score, open_))
            if not open_.any():
                return np.where(best < members, best, -1), score
            next_ = np.argsort(~open_, axis=1, kind="stable")[:, :STEP]
            fresh = np.where(np.take_along_axis(open_, next_, 1)[..., None], table[np.take_along_axis(best, next_, 1) % len(table)], -1)
            np.put_along_axis(open_, next_, False, 1)
            fresh = fresh.reshape(len(queries), -1)
            fresh = np.where((fresh >= 0) & (fresh < members), fresh, members)

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, vectors=self.vectors, entry=self.entry, beam=self.beam, **{f"layer{k}": x for k, x in enumerate(self.layers)})
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> SmallWorld:
        with np.load(io.BytesIO(data)) as x:
            return cls(x["vectors"], [x[f"layer{k}"] for k in range(len(x.files) - 3)], x["entry"], int(x["beam"]))

    def search(self, queries: np.ndarray, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the vectors found nearest to each unit query, best first; -1 where there are no more."""
        near = np.tile(self.entry.astype(np.int64), (len(queries), 1))
        for layer in range(len(self.layers) - 1, 0, -1):
            near, _ = self._search(queries, layer, near, 4, len(self.layers[layer]))
        return self._search(queries, 0, near, beam or self.beam, len(self.vectors))

    def within(self, queries: np.ndarray, least: float) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Queries, places and their cosines, in blocks that hold each pair found with a cosine of at least ``least`` once.

        Behind the beam, the neighbours of every match are followed until no new
        match turns up, however many there are. A beam as wide as the graph
        compares all places without a search.
        """
        table, every = self.layers[0], self.beam >= len(self.vectors)
        found, score = (None, None) if every else self.search(queries)
        for a in range(0, len(queries), CREW):
            crew = slice(a, a + CREW)
            todo = np.arange(len(self.vectors)) if every else np.unique(found[crew][(found[crew] >= 0) & (score[crew] >= least)])
            seen = np.full(len(self.vectors), every)
            seen[todo] = True
            while len(todo):
                block, todo = todo[:BLOCK], todo[BLOCK:]
                near = queries[crew] @ self.vectors[block].T
                yield crew, block, near
                if not every:
                    next_ = table[block[(near >= least).any(0)]].ravel()
                    next_ = next_[next_ >= 0]
                    next_ = np.unique(next_[~seen[next_]])
                    seen[next_] = True
                    todo = np.concatenate([todo, next_])

    def audit(self, least: float, recall: float = 0.995, queries: int = 256, seed: int = 2) -> float:
        """Double the beam until pairs at the threshold are found; return the recall reached.

        Where a wider beam would look at as many places as there are, it takes
        in the whole graph, and nothing is missed.

        Each query is a vector of the graph turned away until their cosine is
        ``least``, the hardest pair to find, and is compared with all vectors.
        """
        draw = np.random.default_rng(seed)
        chosen = self.vectors[draw.choice(len(self.vectors), min(queries, len(self.vectors)), replace=False)]
        side = draw.normal(size=chosen.shape)
        side -= np.einsum("kd,kd->k", side, chosen)[:, None] * chosen
        length = np.linalg.norm(side, axis=1, keepdims=True)
        least += 1e-4
        turned = unit(chosen * least + np.sqrt(1 - least**2) * side / np.where(length > 1e-6, length, 1)).astype(np.float32)
        true = turned @ self.vectors.T >= least - 2e-4
        while True:
            hits = np.zeros_like(true)
            for crew, place, near in self.within(turned, least - 2e-4):
                hits[crew, place] = near >= least - 2e-4
            reached = (hits & true).sum() / max(1, true.sum())
            if reached >= recall or self.beam >= len(self.vectors):
                return float(reached)
            self.beam *= 2
            if self.beam * self.layers[0].shape[1] >= len(self.vectors):
                self.beam = len(self.vectors)
