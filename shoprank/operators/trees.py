"""Regression trees over a table of cells.

When each feature is sorted into a few bins, rows in the same bins are alike to a tree. A training table of any
length then comes down to its cells, the combinations of bins that occur: how many rows a cell has and
what their labels add up to. Trees grow from these sums alone, many side by side. All of them are
grown over the same cells but with weights of their own, so that one model leaves out a fold, and
another is fitted on a sample with replacement.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

#: Bins of each feature.
BINS = 32
#: Nodes with at least so many cells on average are searched bin by bin, others by sorting their cells.
CROWDED = 12
#: A split must gain more than this part of what it is measured by, or it is rounding.
LEAST_GAIN = 1e-10
UNLIMITED = 1 << 30


class Weights(NamedTuple):
    """What each model is fitted on, by model and cell."""

    rows: np.ndarray  # distinct rows
    weight: np.ndarray  # rows, as often as they count
    total: np.ndarray  # sum of their labels


class Rules(NamedTuple):
    """What a model's trees may do, by model."""

    depth: np.ndarray
    features: np.ndarray  # tried at each split, or drawn for a whole tree
    rows_per_leaf: np.ndarray
    rows_to_split: np.ndarray


class Trees(NamedTuple):
    predicted: np.ndarray  # model, cell
    gains: np.ndarray  # model, feature: loss that the splits on it removed
    splits: np.ndarray  # model, feature


def mixed(seeds: np.ndarray, number: int | np.ndarray) -> np.ndarray:
    """Random 64-bit numbers that depend on nothing but ``seeds`` and ``number``."""
    with np.errstate(over="ignore"):
        x = seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(number).astype(np.uint64) + np.uint64(1)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))


def _gains(rows: np.ndarray, weight: np.ndarray, total: np.ndarray, of_node: np.ndarray, least: np.ndarray) -> np.ndarray:
    """What a split gains that sends these sums to its left, or -1 if it may not be made."""
    all_rows, all_weight, all_total = of_node
    with np.errstate(divide="ignore", invalid="ignore"):  # a side without weight has no rows either
        parts = total**2 / weight + (all_total - total) ** 2 / (all_weight - weight)
        found = parts - all_total**2 / all_weight
    return np.where((rows >= least) & (all_rows - rows >= least) & (found > LEAST_GAIN * parts), found, -1.0)


def _best_splits(node: np.ndarray, bins: np.ndarray, sums: np.ndarray, of_node: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each feature and node, the most that a split between two bins gains, and the last bin on its left.

    ``bins`` holds the bins of a node's members by feature, ``sums`` their rows, weight and total, and ``of_node`` those of each node.
    """
    members, nodes = len(node), of_node.shape[1]
    best, last = np.full((len(bins), nodes), -1.0), np.zeros((len(bins), nodes), np.int64)
    if nodes * CROWDED <= members:
        for f, bin_of in enumerate(bins):
            place = node * BINS + bin_of
            left = [np.bincount(place, x, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)[:, :-1] for x in sums]
            gain = _gains(*left, of_node[:, :, None], least[:, None])
            last[f] = gain.argmax(axis=1)
            best[f] = gain[np.arange(nodes), last[f]]
        return best, last
    bits, sizes = members.bit_length(), np.bincount(node, minlength=nodes)
    before, carried = np.cumsum(sizes) - sizes, (node * BINS << bits) + np.arange(members)
    for f, bin_of in enumerate(bins):
        # Numbers are sorted much faster than their places, so each carries its own in its last bits.
        order = np.sort(carried + (bin_of << bits))
        key = order >> bits
        running = np.zeros((3, members + 1))
        np.cumsum(sums.take(order & (1 << bits) - 1, axis=1), axis=1, out=running[:, 1:])
        ends = np.flatnonzero(key[1:] != key[:-1])
        ends = ends[key[ends] // BINS == key[ends + 1] // BINS]
        if len(ends):
            at = key[ends] // BINS
            gain = _gains(*(running.take(ends + 1, axis=1) - running.take(before[at], axis=1)), of_node.take(at, axis=1), least[at])
            starts = np.flatnonzero(np.diff(at, prepend=-1))
            best[f, at[starts]] = np.maximum.reduceat(gain, starts)
            equal = np.flatnonzero(gain == best[f, at])[::-1]  # of equal ones the first is written last
            last[f, at[equal]] = key[ends[equal]] % BINS
    return best, last


def _ranks(seeds: np.ndarray, features: int) -> np.ndarray:
    """The order by chance in which the models draw their features, by feature and model."""
    return np.stack([mixed(seeds, f) >> np.uint64(1) for f in range(features)]).astype(float).argsort(axis=0, kind="stable").argsort(axis=0)


def grow(bins: np.ndarray, weights: Weights, rules: Rules, seeds: np.ndarray, draw_for_tree: bool = False) -> Trees:
    """Grow one tree for each model over the cells ``bins`` (cell, feature), level by level.

    A cell without weight in a model still gets a prediction. Each split tries features drawn by chance among those
    that can be split on; with ``draw_for_tree`` they are drawn once, for the whole tree.
    """
    return grow_alike(bins, weights, [rules], seeds, draw_for_tree)[0]


def grow_alike(bins: np.ndarray, weights: Weights, alike: Sequence[Rules], seeds: np.ndarray, draw_for_tree: bool = False) -> list[Trees]:
    """The trees of ``grow`` by each of several rules, which may differ in ``depth`` and ``rows_to_split`` alone.

    These only say where a tree ends, so the trees are grown once, and each rule takes its part from the root down.
    """
    (models, cells), features, rules = weights.weight.shape, bins.shape[1], alike[0]
    found = [Trees(np.zeros((models, cells)), np.zeros((models, features)), np.zeros((models, features), np.int64)) for _ in alike]
    pair, cell, bins = np.arange(models * cells), np.tile(np.arange(cells), models), np.ascontiguousarray(bins.T)  # pairs of a model and a cell
    # Models that draw for a tree often draw the same features, and only those are looked at.
    ranks = _ranks(seeds, features)
    tried = np.flatnonzero((ranks < rules.features).any(axis=1)) if draw_for_tree else np.arange(features)
    sums = np.stack([x.ravel() for x in weights]).astype(float)
    node, owner, path, depth = np.repeat(np.arange(models), cells), np.arange(models), seeds, 0
    within = np.ones((len(alike), models), bool)  # nodes that are part of a rule's trees
    while len(pair):
        of_node = np.stack([np.bincount(node, x, len(owner)) for x in sums])
        mean = np.divide(of_node[2], of_node[1], out=np.zeros(len(owner)), where=of_node[1] > 0)
        least = np.maximum(rules.rows_per_leaf[owner], 1)
        goes_on = np.stack([w & (depth < r.depth[owner]) & (of_node[0] >= r.rows_to_split[owner]) for w, r in zip(within, alike)])
        # Most nodes far down are too small to be split, so they are not searched.
        able = goes_on.any(axis=0) & (of_node[0] >= 2 * least)
        searched, number = able[node], np.cumsum(able) - 1
        gain, last = np.full((features, len(owner)), -1.0), np.zeros((features, len(owner)), np.int64)
        if able.any():
            places = np.flatnonzero(searched)
            gain[np.ix_(tried, able)], last[np.ix_(tried, able)] = _best_splits(number[node[places]], bins[tried].take(cell[places], axis=1), sums.take(places, axis=1), of_node[:, able], least[able])
        if draw_for_tree:
            gain[ranks[:, owner] >= rules.features[owner]] = -1.0
        else:
            chance = np.stack([mixed(path, f) >> np.uint64(1) for f in range(features)]).astype(float)
            chance[gain <= 0] = np.inf
            gain[chance.argsort(axis=0, kind="stable").argsort(axis=0) >= rules.features[owner]] = -1.0
        chosen = gain.argmax(axis=0)
        gain, last = (np.take_along_axis(x, chosen[None], axis=0)[0] for x in (gain, last))
        split = gain > 0

        for trees, inside, further in zip(found, within, goes_on & split):
            ended = np.flatnonzero((inside & ~further)[node])
            trees.predicted.ravel()[pair[ended]] = mean[node[ended]]
            np.add.at(trees.gains, (owner[further], chosen[further]), gain[further])
            np.add.at(trees.splits, (owner[further], chosen[further]), 1)

        stays = np.flatnonzero(split[node])
        pair, cell, node, sums = pair[stays], cell[stays], node[stays], sums.take(stays, axis=1)
        right = bins[chosen[node], cell] > last[node]
        node = 2 * (np.cumsum(split) - 1)[node] + right
        within = np.repeat((goes_on & split)[:, split], 2, axis=1)
        owner, path = np.repeat(owner[split], 2), np.stack([mixed(path[split], side) for side in (100, 101)], axis=1).ravel()
        depth += 1
    return found


def boost(bins: np.ndarray, weights: Weights, rules: Rules, seeds: np.ndarray, rate: float, rounds: Sequence[int],
          first_rate: float | None = None) -> Iterator[Trees]:
    """Gradient boosting on squared error: from the mean label on, each tree is fitted to what the ones before it left.

    Yields the models as they are after each of ``rounds``, in rising order. Each tree draws its features.
    The first tree counts by ``first_rate``, if given.

    Cells that differ only in features that no model has drawn are alike to a tree, so it is grown over their sums.
    """
    models, merged = len(weights.weight), {}

    def summed(values: np.ndarray, place: np.ndarray, n: int) -> np.ndarray:
        return np.bincount((np.arange(models)[:, None] * n + place).ravel(), values.ravel(), models * n).reshape(models, n)

    count = np.maximum(weights.weight.sum(axis=1, keepdims=True), 1)
    predicted = np.repeat(weights.total.sum(axis=1, keepdims=True) / count, len(bins), axis=1)
    gains, splits = 0.0, 0
    for done in range(1, max(rounds) + 1):
        left, drawing = weights.total - weights.weight * predicted, mixed(seeds, done)
        drawn = (_ranks(drawing, bins.shape[1]) < rules.features).any(axis=1)
        if (key := drawn.tobytes()) not in merged:
            distinct, place = np.unique(bins * drawn, axis=0, return_inverse=True)
            place = place.ravel()
            merged[key] = distinct, place, *(summed(x, place, len(distinct)) for x in (weights.rows, weights.weight))
        distinct, place, rows, weight = merged[key]
        tree = grow(distinct, Weights(rows, weight, summed(left, place, len(distinct))), rules, drawing, draw_for_tree=True)
        predicted = predicted + (first_rate if done == 1 and first_rate is not None else rate) * tree.predicted[:, place]
        gains, splits = gains + tree.gains, splits + tree.splits
        if done in rounds:
            yield Trees(predicted, gains, splits)
