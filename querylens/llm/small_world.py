"""Hierarchical navigable small-world graphs over unit vectors.

A graph has layers: the lowest holds every vector, each higher one a random
sixteenth of the one below.  A search walks greedily down the layers and ends with
a beam on the lowest.  From there it follows links for as long as they lead to
vectors within the wanted similarity, so a large group of near copies is found
whole, whatever the beam.

How wide the beam has to be depends on the vectors.  An audit asks for known ones:
vectors of the graph, turned away until they are only just similar enough.  The
beam is doubled until nearly all of them are found again.

All searches of a block take their steps together, as numpy operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Links that a vector chooses, and those that it keeps at most.
CHOSEN, KEPT = 12, 24
#: Share of a layer's vectors that also stand in the next one.
THINNING = 16
#: Beam while the graph is built, and the first one that the audit tries.
BUILD_BEAM, FIRST_BEAM = 48, 32
#: Known vectors that an audit asks for, and the share of them that it must find.
AUDITED, RECALL = 256, 0.98
#: Searches that take their steps together.
TOGETHER = 512


class Graph(NamedTuple):
    """Vectors in an order in which every layer is a beginning of the next, and each layer's links (-1: none)."""

    vectors: np.ndarray
    links: list[np.ndarray]
    beam: int = FIRST_BEAM


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores in each row, best first."""
    k = min(k, scores.shape[1])
    at = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < scores.shape[1] else np.broadcast_to(np.arange(k), scores.shape)
    return np.take_along_axis(at, np.argsort(-np.take_along_axis(scores, at, 1), axis=1), 1)


def _walk(vectors: np.ndarray, links: np.ndarray, asked: np.ndarray, ids: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Beam search on one layer from the vectors ``ids`` (a row per search).

    Returns the ids found, their similarities (both best first) and which vectors each search has seen.
    """
    n = len(asked)
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for "no link"
    seen[:, -1] = True
    seen[rows, ids] = True
    near = np.einsum("qkd,qd->qk", vectors[ids], asked)
    fresh = np.ones(ids.shape, bool)
    while True:
        score = np.where(fresh, near, -np.inf)
        best = _top(score, 4)
        open_ = np.take_along_axis(score, best, 1) > -np.inf
        going = np.flatnonzero(open_.any(1))
        if not len(going):
            return ids, near, seen
        best, open_ = best[going], open_[going]
        fresh[going[:, None], best] = False
        more = links[ids[going[:, None], best]]
        more[~open_] = -1
        more = np.sort(more.reshape(len(going), -1), axis=1)
        more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
        more[seen[going[:, None], more]] = -1
        seen[going[:, None], more] = True
        at = np.nonzero(more >= 0)
        found = np.full(more.shape, -np.inf, np.float32)
        found[at] = np.einsum("nd,nd->n", vectors[more[at]], asked[going[at[0]]])
        pad = max(0, beam - ids.shape[1])
        if pad:
            ids, near, fresh = (np.pad(x, ((0, 0), (0, pad)), constant_values=v) for x, v in ((ids, 0), (near, -np.inf), (fresh, False)))
        all_ids, all_near, all_fresh = np.hstack([ids[going], more]), np.hstack([near[going], found]), np.hstack([fresh[going], found > -np.inf])
        keep = _top(all_near, ids.shape[1])
        ids[going], near[going], fresh[going] = (np.take_along_axis(x, keep, 1) for x in (all_ids, all_near, all_fresh))


def _descend(vectors: np.ndarray, links: list[np.ndarray], asked: np.ndarray) -> np.ndarray:
    """The vector of the second lowest layer at which each greedy walk ends."""
    ids = np.zeros((len(asked), 1), np.int64)
    for layer in reversed(links[1:]):
        ids = _walk(vectors, layer, asked, ids, 4)[0][:, :1]
    return ids


def _choose(vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates (best first): those nearer to the row's own vector than to any chosen one, then the nearest others."""
    between = np.matmul(vectors[ids], vectors[ids].transpose(0, 2, 1))
    valid = np.isfinite(near) & (ids != own[:, None])
    chosen, closest = np.zeros(ids.shape, bool), np.full(ids.shape, -np.inf)
    for k in range(ids.shape[1]):
        take = valid[:, k] & (near[:, k] > closest[:, k]) & (chosen.sum(1) < most)
        chosen[take, k] = True
        closest[take] = np.maximum(closest[take], between[take, k])
    rank = np.where(chosen, 2, np.where(valid, 1, 0)) * 4.0 + np.where(valid, near, 0)
    order = _top(rank, most)
    return np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(ids, order, 1), -1)


def _link(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Give the new vectors their links, and the vectors at the other ends links back."""
    links[new, : chosen.shape[1]] = chosen
    at, _ = np.nonzero(chosen >= 0)
    target, source = chosen[chosen >= 0], new[at]
    order = np.lexsort((-np.einsum("nd,nd->n", vectors[target], vectors[source]), target))
    target, source = target[order], source[order]
    touched, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    added = np.full((len(touched), KEPT), -1)
    near_enough = place < KEPT
    added[np.repeat(np.arange(len(touched)), counts)[near_enough], place[near_enough]] = source[near_enough]
    for a in range(0, len(touched), TOGETHER):
        own = touched[a : a + TOGETHER]
        ids = np.sort(np.hstack([links[own], added[a : a + TOGETHER]]), axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        near = np.where(ids >= 0, np.einsum("qkd,qd->qk", vectors[ids], vectors[own]), -np.inf)
        order = _top(near, ids.shape[1])
        links[own] = _choose(vectors, own, np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1), KEPT)


def build_graph(vectors: np.ndarray, seed: int = 0) -> Graph:
    """A graph over unit vectors, which should come in random order."""
    n, sizes = len(vectors), [len(vectors)]
    while sizes[-1] > THINNING:
        sizes.append(-(-sizes[-1] // THINNING))
    links: list[np.ndarray] = []
    for size in reversed(sizes):
        layer = np.full((size, KEPT), -1)
        done = 0
        while done < size:  # as many new vectors at a time as are linked already
            new = np.arange(done, min(size, done + max(64, min(done, TOGETHER))))
            near = vectors[new] @ vectors[new].T
            near[np.arange(len(new)), np.arange(len(new))] = -np.inf
            best = _top(near, BUILD_BEAM)
            ids, near = new[best], np.take_along_axis(near, best, 1)
            if done:
                start = np.minimum(_descend(vectors, [layer, *links], vectors[new]), done - 1) if links else np.zeros((len(new), 1), np.int64)
                old, old_near, _ = _walk(vectors, layer, vectors[new], start, BUILD_BEAM)
                ids, near = np.hstack([ids, old]), np.hstack([near, old_near])
                best = _top(near, BUILD_BEAM)
                ids, near = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
            _link(vectors, layer, new, _choose(vectors, new, ids, near, CHOSEN))
            done += len(new)
        links.insert(0, layer)
    return Graph(vectors, links)


def search(graph: Graph, asked: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs found of a position in ``asked`` and a vector of the graph that reach ``similarity``."""
    pairs = [np.zeros((2, 0), np.int64)]
    for a in range(0, len(asked), TOGETHER):
        part = asked[a : a + TOGETHER]
        ids, near, seen = _walk(graph.vectors, graph.links[0], part, _descend(graph.vectors, graph.links, part), graph.beam)
        row, column = np.nonzero(near >= similarity)
        row, node = row, ids[row, column]
        seen[:, :-1] = False
        seen[row, node] = True
        while len(row):  # on along the links, while they lead to similar vectors
            pairs.append(np.stack([row + a, node]))
            more = graph.links[0][node]
            row, node = np.repeat(row, more.shape[1]), more.ravel()
            new = ~seen[row, node]
            key = np.unique(row[new] * len(graph.vectors) + node[new])
            row, node = key // len(graph.vectors), key % len(graph.vectors)
            seen[row, node] = True
            close = np.einsum("nd,nd->n", graph.vectors[node], part[row]) >= similarity
            row, node = row[close], node[close]
    return tuple(np.concatenate(pairs, axis=1))


def audit(graph: Graph, similarity: float, seed: int = 1) -> Graph:
    """``graph`` with a beam wide enough to find vectors that are only just similar."""
    random = np.random.default_rng(seed)
    n, width = graph.vectors.shape
    known = random.choice(n, min(n, AUDITED), replace=False)
    away = random.normal(size=(len(known), width))
    away -= np.einsum("nd,nd->n", away, graph.vectors[known])[:, None] * graph.vectors[known]
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    least = min(1.0, similarity + 1e-4)
    asked = (least * graph.vectors[known] + np.sqrt(1 - least**2) * away).astype(np.float32)
    while True:
        row, node = search(graph, asked, similarity)
        if np.count_nonzero(known[row] == node) >= RECALL * len(known) or graph.beam >= n:
            return graph
        graph = graph._replace(beam=2 * graph.beam)
