"""Cover trees that find the rows of highest inner product within a window, exactly.

Each point gets one more component, so that all have the length of the longest one.  A
query has 0 there.  Inner products with it are then a matter of angles alone, and a
node's covering angle bounds those of everything below it.
"""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

import numpy as np

#: By how much the covering angle shrinks from one level to the next.
RATIO = 0.93
#: Points of a leaf, at most.
LEAF_POINTS = 64
#: Children with fewer points are put together.
_FEW = 8
_SAME = 1e-6  # angles below this are rounding errors


class CoverTree(NamedTuple):
    """Nodes from the root down.  A node's range is that of its children, or of a leaf's points."""

    points: np.ndarray  # integers
    ids: np.ndarray
    kinds: np.ndarray  # label of each point, as an index into labels
    labels: list[str]
    centres: np.ndarray  # of each node
    angles: np.ndarray  # covering angle of each node
    leaf: np.ndarray
    ranges: np.ndarray
    length: float  # of the longest point


def _split(members: np.ndarray, units: np.ndarray, cover: float) -> list[tuple[np.ndarray, int, float]]:
    """Groups of ``members`` within ``cover`` of a centre each, centres being further apart: members, centre, covering angle."""
    centre, rest, groups, few = members[0], members, [], []
    if cover < _SAME:
        few, rest = [members], members[:0]
    while len(rest):
        cosine = units[rest] @ units[rest[0]]
        near = cosine >= np.cos(cover)
        near[0] = True
        if near.sum() < _FEW:
            few.append(rest[near])
        else:
            groups.append((rest[near], rest[0], np.arccos(np.clip(cosine[near].min(), -1, 1))))
        rest = rest[~near]
    few = np.concatenate(few) if few else rest
    for part in (few[i : i + LEAF_POINTS] for i in range(0, len(few), LEAF_POINTS)):
        groups.append((part, centre, np.arccos(np.clip(units[part] @ units[centre], -1, 1)).max()))
    return groups


def build_tree(points: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> CoverTree:
    """A cover tree of at least one point (rows of integers)."""
    x = points.astype(np.float64)
    squares = (x * x).sum(1)
    length = float(np.sqrt(squares.max()))
    units = np.c_[x, np.sqrt(squares.max() - squares)] / length if length else np.c_[x, np.ones(len(x))]
    everything = np.arange(len(x))
    nodes = [(0, np.pi)]
    waiting, ranges, leaf, order = deque([(everything, np.pi)]), [], [], []
    while waiting:
        members, angle = waiting.popleft()
        leaf.append(len(members) <= LEAF_POINTS)
        if leaf[-1]:
            ranges.append((len(order), len(order) + len(members)))
            order.extend(members.tolist())
            continue
        groups = _split(members, units, angle * RATIO)
        ranges.append((len(nodes), len(nodes) + len(groups)))
        nodes += [(centre, cover) for _, centre, cover in groups]
        waiting.extend((part, cover) for part, _, cover in groups)
    centres, angles = zip(*nodes)
    names, kinds = np.unique(labels, return_inverse=True)
    return CoverTree(points[order], ids[order], kinds[order], names.tolist(), x[list(centres)], np.array(angles), np.array(leaf), np.array(ranges), length)


def _bounds(tree: CoverTree, queries: np.ndarray, reach: np.ndarray, bottom: np.ndarray, top: np.ndarray) -> np.ndarray:
    """The highest product that each query (row) can have below each node (column), down from the root.

    It is -inf if everything below the node lies outside ``bottom..top``.
    """
    bounds = np.full((len(queries), len(tree.leaf)), -np.inf)
    bounds[:, 0] = top
    slack = reach * 1e-9 + 1
    for node in np.flatnonzero(~tree.leaf):  # parents come before their children
        rows = np.flatnonzero(bounds[:, node] > -np.inf)
        a, b = tree.ranges[node]
        limit, more = reach[rows, None], slack[rows, None]
        angle = np.arccos(np.clip(queries[rows] @ tree.centres[a:b].T / np.maximum(limit, 1e-300), -1, 1))
        upper = limit * np.cos(np.maximum(angle - tree.angles[a:b], 0)) + more
        lower = limit * np.cos(np.minimum(angle + tree.angles[a:b], np.pi)) - more
        within = (upper >= bottom[rows, None]) & (lower <= top[rows, None])
        bounds[rows, a:b] = np.where(within, np.minimum(upper, top[rows, None]), -np.inf)
    return bounds


def search(tree: CoverTree, queries: np.ndarray, own: np.ndarray, kinds: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each query ``i`` and window ``low[i, j]..high[i, j]``: the ``k`` highest inner products in it.

    Returns arrays of query, window, id and product.  Each query visits its leaves from
    the highest bound down, until no bound reaches what it has already found.  Of equal
    products the smallest ids count.  ``own`` are ids that a query leaves out.  With
    ``same``, only points of the query's kind are found, otherwise only those of others.
    """
    width, windows = tree.points.shape[1], low.shape[1]
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    reach = lengths * tree.length
    queries = np.pad(queries[:, :width], ((0, 0), (0, max(0, width - queries.shape[1]))))
    number = np.float64 if reach.max(initial=0) < 2**52 else np.int64  # doubles are exact, and much faster, up to there
    points, queries = tree.points.astype(number), queries.astype(number)
    floor = np.where(low <= high, low, np.iinfo(np.int64).max).astype(number)  # what a further point has to reach
    last = np.full(floor.shape, np.iinfo(np.int64).max)  # and the id that it has to be below if it just reaches that

    leaves = np.flatnonzero(tree.leaf)
    bounds = _bounds(tree, queries.astype(np.float64), reach, floor.min(1), high.max(1))[:, leaves]
    order = np.argsort(-bounds, axis=1, kind="stable")
    found = (np.zeros(0, np.int64), np.zeros(0, number), np.zeros(0, np.int64))
    begin, step = 0, 1
    while begin < len(leaves):
        chosen = order[:, begin : begin + step]
        at = np.take_along_axis(bounds, chosen, 1)
        rows, columns = np.nonzero((at >= floor.min(1)[:, None]) & (at > -np.inf))
        if not len(rows):
            break
        which = chosen[rows, columns]
        by_leaf = np.argsort(which, kind="stable")
        edges = np.flatnonzero(np.r_[True, np.diff(which[by_leaf]) > 0, True])
        new = [found]
        for i, j in zip(edges, edges[1:]):
            group = rows[by_leaf[i:j]]
            a, b = tree.ranges[leaves[which[by_leaf[i]]]]
            scores, ids = (queries[group] @ points[a:b].T)[:, None], tree.ids[a:b]
            usable = ((tree.kinds[a:b] == kinds[group, None]) == same) & (ids != own[group, None])
            least = floor[group][:, :, None]
            fits = usable[:, None] & (scores >= least) & (scores <= high[group][:, :, None])
            fits &= (scores > least) | (ids < last[group][:, :, None])
            query, window, point = np.nonzero(fits)
            new.append((group[query] * windows + window, -scores[query, 0, point], ids[point]))
        key, score, ids = map(np.concatenate, zip(*new))
        best = np.lexsort((ids, score, key))
        key = key[best]
        nth = np.arange(len(key)) - np.searchsorted(key, key)
        best, key, nth = best[nth < k], key[nth < k], nth[nth < k]
        found = key, score[best], ids[best]
        full = nth == k - 1
        floor.ravel()[key[full]], last.ravel()[key[full]] = -found[1][full], found[2][full]
        begin, step = begin + step, 2 * step
    return found[0] // windows, found[0] % windows, found[2], (-found[1]).astype(np.int64)
