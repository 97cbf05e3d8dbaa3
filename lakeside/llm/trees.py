"""Histogram decision trees: fitted on small tables, kept as flat arrays, applied with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """Node k sends a row left if its `feature` is at most `threshold`; a leaf is its own child and has a `value`."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray


def bin_edges(x: np.ndarray, bins: int = 64) -> list[np.ndarray]:
    """Split points for each column: midpoints between neighbouring values or quantiles."""
    edges = []
    for column in x.T:
        values = np.unique(column)
        if len(values) > bins:
            values = np.unique(np.quantile(column, np.linspace(0, 1, bins + 1), method="nearest"))
        edges.append((values[1:] + values[:-1]) / 2)
    return edges


def grow(
    binned: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, curve: np.ndarray, depth: int, least: float, calm: float
) -> Tree:
    """A tree that takes a Newton step against `slope` and `curve`, first and second derivatives of a loss.

    Level by level, each node takes the split with the largest gain over sums
    of the derivatives per histogram bin. `least` is the smallest sum of
    `curve` in a leaf, `calm` draws leaves to zero.
    """
    bins = max((len(e) for e in edges), default=0) + 1
    node = np.zeros(len(slope), np.int64)
    feature, threshold, children, value = [0], [np.inf], [[0, 0]], [-slope.sum() / (curve.sum() + calm)]
    level = [0]
    for _ in range(depth):
        following = []
        for at in level:
            rows = np.flatnonzero(node == at)
            best = (1e-9, None)
            for f in range(binned.shape[1]):
                g = np.bincount(binned[rows, f], slope[rows], bins).cumsum()[:-1]
                h = np.bincount(binned[rows, f], curve[rows], bins).cumsum()[:-1]
                rest_g, rest_h = slope[rows].sum() - g, curve[rows].sum() - h
                gain = g**2 / (h + calm) + rest_g**2 / (rest_h + calm) - (g + rest_g) ** 2 / (h + rest_h + calm)
                gain[(h < least) | (rest_h < least)] = 0
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), (f, int(gain.argmax())))
            if best[1] is None:
                continue
            f, cut = best[1]
            left = len(feature)
            feature[at], threshold[at], children[at] = f, edges[f][cut], [left, left + 1]
            right = binned[rows, f] > cut
            for side, own in enumerate((rows[~right], rows[right])):
                node[own] = left + side
                feature.append(0)
                threshold.append(np.inf)
                children.append([left + side] * 2)
                value.append(-slope[own].sum() / (curve[own].sum() + calm))
                following.append(left + side)
        level = following
    return Tree(np.array(feature), np.array(threshold), np.array(children), np.array(value))


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], 1)


def apply(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row of `x` reaches; all rows take a step at a time."""
    at = np.zeros(len(x), np.int64)
    rows = np.arange(len(x))
    while True:
        following = tree.children[at, (x[rows, tree.feature[at]] > tree.threshold[at]).astype(np.int64)]
        if (following == at).all():
            return tree.value[at]
        at = following


class Boosted(NamedTuple):
    start: float
    trees: list[Tree]


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2, least: float = 1.0) -> Boosted:
    """Boosted trees for the probability that `y` is 1."""
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    edges = bin_edges(x) if len(x) else []
    places = binned(x, edges) if len(x) else x
    total, trees = np.full(len(y), start), []
    for _ in range(rounds if len(np.unique(y)) > 1 else 0):
        p = 1 / (1 + np.exp(-total))
        tree = grow(places, edges, p - y, p * (1 - p), depth, least, 1.0)
        tree = tree._replace(value=tree.value * rate)
        total += apply(tree, x)
        trees.append(tree)
    return Boosted(start, trees)


def probability(model: Boosted, x: np.ndarray) -> np.ndarray:
    total = np.full(len(x), model.start)
    for tree in model.trees:
        total += apply(tree, x)
    return 1 / (1 + np.exp(-total))
