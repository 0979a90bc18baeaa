"""A hierarchical navigable small-world graph over the directions of unit vectors, in numpy.

Vectors closer to a node than half the wanted angle join it as members and need no node of
their own: members of one node are then surely within the angle of each other. Groups of
copies thus cost one node. Nodes are added in blocks; the nodes near a block's vectors are
searched for all of them at once, level by level, and each is linked to near nodes that lie in
different directions.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np

#: Links chosen for a new node, and kept at most by any node.
LINKS, MOST_LINKS = 16, 32
BUILD_BEAM = 48
BLOCK = 256
#: Nodes of each beam that are followed in one step.
FOLLOWED = 4
#: Vectors searched by brute force in an audit, and the share of near nodes that must be found.
AUDIT_ROWS, AUDIT_RECALL = 256, 0.995
#: Allowance for rounding, in cosine for single precision and in radians for double.
SINGLE_MARGIN, ANGLE_MARGIN = 1e-5, 1e-6


def _top(values: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` greatest values of each row, greatest first."""
    if k < values.shape[1]:
        places = np.argpartition(-values, k - 1, axis=1)[:, :k]
        return np.take_along_axis(places, np.argsort(-np.take_along_axis(values, places, 1), axis=1, kind="stable"), 1)
    return np.argsort(-values, axis=1, kind="stable")


class SmallWorld:
    """``vectors`` are the rows of unit length, ``node_of`` tells the node of each, ``rows`` each node's own row."""

    def __init__(self, vectors: np.ndarray, cosine: float, seed: int = 1):
        """Builds the graph and sets its beam width by audits."""
        self.vectors, self.angle = vectors, float(np.arccos(cosine))
        self.node_of = np.full(len(vectors), -1)
        self.rows = np.zeros(0, np.int64)
        n_levels = 1 + int(np.log(max(len(vectors), 1)) / np.log(LINKS))
        drawn = -np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(LINKS)
        self._levels = np.minimum(drawn.astype(np.int64), n_levels - 1)
        self._nodes = np.zeros((0, vectors.shape[1]), np.float32)
        self.links = [np.zeros((0, MOST_LINKS), np.int32) for _ in range(n_levels)]
        for start in range(0, len(vectors), BLOCK):
            self._add(np.arange(start, min(start + BLOCK, len(vectors))))
        self._measure()
        self.width = BUILD_BEAM
        while self.width < len(self.rows) and self.recall(seed) < AUDIT_RECALL:
            self.width *= 2

    def _measure(self) -> None:
        """Sorts the rows by node and finds how far each node's members reach."""
        self.order = np.argsort(self.node_of, kind="stable")
        self.sizes = np.bincount(self.node_of, minlength=len(self.rows))
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        near = np.einsum("ij,ij->i", self.vectors, self.vectors[self.rows[self.node_of]]) if len(self.rows) else np.zeros(0)
        self.reach = np.zeros(len(self.rows))
        np.maximum.at(self.reach, self.node_of, np.arccos(np.clip(near, -1, 1)))
        self.reach[self.sizes == 1] = 0.0
        limit = self.angle + self.reach.max(initial=0.0)
        self.limit = np.cos(min(limit, np.pi)) - SINGLE_MARGIN

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, vectors=self.vectors, node_of=self.node_of, rows=self.rows, links=np.array(self.links), facts=[self.angle, self.width])
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> SmallWorld:
        graph = cls.__new__(cls)
        with np.load(io.BytesIO(data)) as kept:
            graph.vectors, graph.node_of, graph.rows = kept["vectors"], kept["node_of"], kept["rows"]
            graph.links, (angle, width) = list(kept["links"]), kept["facts"]
        graph.angle, graph.width = float(angle), int(width)
        graph._nodes = graph.vectors[graph.rows].astype(np.float32)
        graph._measure()
        return graph

    # ------------------------------------------------------------ building

    def _add(self, rows: np.ndarray) -> None:
        """Adds rows as members of near nodes or as new nodes."""
        queries = self.vectors[rows].astype(np.float32)
        near_cosine = np.cos(self.angle / 2) + SINGLE_MARGIN
        found = self._descend(queries, BUILD_BEAM) if len(self.rows) else []
        if found:
            ids, cosines = found[-1]
            joins = cosines[:, 0] >= near_cosine
            self.node_of[rows[joins]] = ids[joins, 0]
            rows, queries = rows[~joins], queries[~joins]
            found = [(i[~joins], c[~joins]) for i, c in found]
        among = queries @ queries.T
        new = np.zeros(len(rows), bool)
        for i in range(len(rows)):
            near = np.where(new, among[i], -2.0)
            best = int(near.argmax())
            new[i] = near[best] < near_cosine
            self.node_of[rows[i]] = len(self.rows) + new[: i if new[i] else best].sum()
        self._link(rows[new], queries[new], [(i[new], c[new]) for i, c in found], among[np.ix_(new, new)])

    def _link(self, rows: np.ndarray, queries: np.ndarray, found: list, among: np.ndarray) -> None:
        first = len(self.rows)
        if not len(rows):
            return
        levels = self._levels[rows]
        if not first:
            levels[0] = len(self.links) - 1  # every search begins here
        ids = first + np.arange(len(rows))
        self.rows, self._nodes = np.r_[self.rows, rows], np.vstack([self._nodes, queries])
        among = among.copy()
        np.fill_diagonal(among, -np.inf)
        for level in range(len(self.links)):
            self.links[level] = np.vstack([self.links[level], np.full((len(rows), MOST_LINKS), -1, np.int32)])
            here = np.flatnonzero(levels >= level)
            if not len(here):
                continue
            inner = among[np.ix_(here, here)]
            best = _top(inner, min(LINKS, len(here)))
            near, cosines = ids[here][best], np.take_along_axis(inner, best, 1)
            if found:
                older, older_cosines = found[len(self.links) - 1 - level]
                near, cosines = np.hstack([older[here], near]), np.hstack([older_cosines[here], cosines])
            chosen = self._diverse(near, cosines, LINKS)
            self.links[level][ids[here], :LINKS] = chosen
            self._link_back(level, ids[here], chosen)

    def _diverse(self, near: np.ndarray, cosines: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` of each row's candidates: first those nearer to it than to any chosen one, then the nearest."""
        order = np.argsort(-cosines, axis=1, kind="stable")
        near, cosines = np.take_along_axis(near, order, 1), np.take_along_axis(cosines, order, 1)
        near = np.where(np.isfinite(cosines), near, -1)
        vectors = self._nodes[near]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(near.shape, bool)
        for j in range(near.shape[1]):
            chosen[:, j] = (near[:, j] >= 0) & ~(chosen & (between[:, j] > cosines[:, j : j + 1])).any(axis=1)
        rank = np.argsort(np.where(near < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :count]
        picked = np.take_along_axis(near, rank, 1)
        return np.pad(picked, ((0, 0), (0, count - picked.shape[1])), constant_values=-1)

    def _link_back(self, level: int, ids: np.ndarray, chosen: np.ndarray) -> None:
        """Links the chosen nodes to the new ones; nodes with too many links choose again."""
        sources, targets = np.repeat(ids, chosen.shape[1]), chosen.ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        cosines = np.einsum("ij,ij->i", self._nodes[sources], self._nodes[targets])
        order = np.lexsort((-cosines, targets))
        sources, targets = sources[order], targets[order]
        nodes, starts, counts = np.unique(targets, return_index=True, return_counts=True)
        place = np.arange(len(targets)) - np.repeat(starts, counts)
        kept = place < MOST_LINKS
        added = np.full((len(nodes), MOST_LINKS), -1)
        added[np.repeat(np.arange(len(nodes)), counts)[kept], place[kept]] = sources[kept]
        everyone = -np.sort(-np.hstack([self.links[level][nodes], added]), axis=1)
        everyone[:, 1:][everyone[:, 1:] == everyone[:, :-1]] = -1
        full = (everyone >= 0).sum(axis=1) > MOST_LINKS
        result = -np.sort(-everyone, axis=1)[:, :MOST_LINKS]
        if full.any():
            near = everyone[full]
            cosines = (self._nodes[near] @ self._nodes[nodes[full]][:, :, None])[:, :, 0]
            result[full] = self._diverse(near, np.where(near < 0, -np.inf, cosines), MOST_LINKS)
        self.links[level][nodes] = result

    # ----------------------------------------------------------- searching

    def _descend(self, queries: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The nodes near each query and their cosines, nearest first, by level from the top one down."""
        found, entries = [], np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(self.links))):
            found.append(self._beam(queries, self.links[level], entries, width if level == 0 else BUILD_BEAM))
            entries = found[-1][0][:, :FOLLOWED]
        return found

    def _beam(self, queries: np.ndarray, links: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        ids, cosines = np.full((n, width), -1), np.full((n, width), -np.inf, np.float32)
        is_open = np.zeros((n, width), bool)
        seen = np.zeros((n, len(links) + 1), bool)
        seen[:, -1] = True  # -1 stands for no node
        active, fresh = np.arange(n), entries
        while len(active):
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh[seen[active[:, None], fresh]] = -1
            seen[active[:, None], fresh] = True
            near = np.full(fresh.shape, -np.inf, np.float32)
            row, place = np.nonzero(fresh >= 0)
            near[row, place] = np.einsum("ij,ij->i", self._nodes[fresh[row, place]], queries[active[row]])
            all_near = np.hstack([cosines[active], near])
            best = _top(all_near, width)
            ids[active] = np.take_along_axis(np.hstack([ids[active], fresh]), best, 1)
            cosines[active] = all_near = np.take_along_axis(all_near, best, 1)
            waiting = np.take_along_axis(np.hstack([is_open[active], fresh >= 0]), best, 1)
            # The beam is in order, so the first open nodes are the nearest ones.
            follow = waiting & (np.cumsum(waiting, axis=1) <= FOLLOWED)
            is_open[active] = waiting & ~follow
            going = follow.any(axis=1)
            active, follow = active[going], follow[going]
            places = np.argsort(~follow, axis=1, kind="stable")[:, :FOLLOWED]
            nodes = np.full((len(active), FOLLOWED), -1)
            nodes[:, : places.shape[1]] = np.where(
                np.take_along_axis(follow, places, 1), np.take_along_axis(ids[active], places, 1), -1
            )
            fresh = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), FOLLOWED * links.shape[1])
        return ids, cosines

    def near_nodes(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, node) pairs whose members may lie within the angle.

        A beam that ends with such a node is searched again with more width, at last among all nodes.
        """
        for start in range(0, len(queries), BLOCK):
            left = np.arange(start, min(start + BLOCK, len(queries)))
            width = self.width
            while len(left) and width < len(self.rows):
                ids, cosines = self._descend(queries[left].astype(np.float32), width)[-1]
                ended = cosines[:, -1] < self.limit
                row, place = np.nonzero((cosines >= self.limit) & ended[:, None])
                yield left[row], ids[row, place]
                left, width = left[~ended], 4 * width
            if len(left) and len(self.rows):
                row, node = np.nonzero(queries[left].astype(np.float32) @ self._nodes.T >= self.limit)
                yield left[row], node

    def recall(self, seed: int) -> float:
        """The share of near nodes that a search finds, for a bounded sample of rows."""
        rows = np.random.default_rng(seed).permutation(len(self.vectors))[:AUDIT_ROWS]
        queries = self.vectors[rows]
        wanted = int((queries.astype(np.float32) @ self._nodes.T >= self.limit).sum())
        return sum(len(node) for _, node in self.near_nodes(queries)) / max(wanted, 1)
