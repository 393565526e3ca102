"""Boosted binary trees over counted cells: distinct inputs with the rows that share them.

Log loss is minimised with second-order steps. Trees grow best split first. A leaf's value is
``-shrunk(g) / (h + l2)``, where ``g`` and ``h`` are the sums of first and second derivatives over
its rows and ``shrunk`` moves ``g`` towards 0 by the L1 penalty.
"""

from __future__ import annotations

import numpy as np

from nextbuy.config import TreeSettings

# A child needs this much curvature, so that saturated leaves don't get huge values.
MIN_CURVATURE = 1e-3


def shrunk(g: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - l1, 0.0)


class Histograms:
    """Sums of (g, h, rows) per input value, for the cells of a node."""

    def __init__(self, inputs: np.ndarray):
        found = [np.unique(column, return_inverse=True) for column in inputs.T]
        self.values = [values for values, _ in found]
        self.codes = np.stack([codes for _, codes in found], axis=1)

    def draw(self, columns: np.ndarray) -> None:
        """Use only these inputs from now on."""
        sizes = np.array([len(self.values[c]) for c in columns])
        self.starts = np.cumsum(sizes) - sizes
        self.columns, self.sizes = columns, sizes
        self.owner = np.repeat(np.arange(len(columns)), sizes)
        self.places = self.codes[:, columns] + self.starts

    def best_splits(self, nodes: list[np.ndarray], sums: np.ndarray, settings: TreeSettings) -> list:
        """(gain, input, threshold code) of the best allowed split of each node's cells, or None."""
        l1, l2, least = settings.l1_penalty, settings.l2_penalty, settings.min_rows_per_leaf
        best = [None] * len(nodes)
        of_nodes = [sums[:, cells] for cells in nodes]
        totals = [own.sum(axis=1) for own in of_nodes]
        large = [i for i, total in enumerate(totals) if total[2] >= 2 * least]
        if not large:
            return best
        width = len(self.owner)
        places = np.concatenate([(self.places[nodes[i]] + k * width).ravel() for k, i in enumerate(large)])
        weights = np.repeat(np.concatenate([of_nodes[i] for i in large], axis=1), len(self.columns), axis=1)
        bins = np.stack([np.bincount(places, w, len(large) * width) for w in weights])
        running = np.cumsum(bins.reshape(3, len(large), width), axis=2)
        total = np.stack([totals[i] for i in large], axis=1)[:, :, None]
        # Every input sums to the same total, so the sums before an input are multiples of it.
        left = running - total * self.owner
        right = total - left
        allowed = (np.minimum(left[2], right[2]) >= least - 0.5) & (np.minimum(left[1], right[1]) >= MIN_CURVATURE)
        for k, i in enumerate(large):
            (at,) = np.nonzero(allowed[k])
            if not len(at):
                continue
            gains = sum(shrunk(side[0, k, at], l1) ** 2 / (side[1, k, at] + l2) for side in (left, right))
            gains -= shrunk(totals[i][0], l1) ** 2 / (totals[i][1] + l2)
            place = int(np.argmax(gains))
            if gains[place] > 1e-9:
                column = self.owner[at[place]]
                best[i] = gains[place], int(self.columns[column]), at[place] - self.starts[column]
        return best


def grow(hist: Histograms, sums: np.ndarray, settings: TreeSettings):
    """One tree as lists (input, threshold, left, right, value, rows), and each cell's leaf value.

    Rows whose input is at most the threshold go left; leaves have input -1. None if the root can't split.
    """
    members = [np.arange(sums.shape[1])]
    splits = hist.best_splits(members, sums, settings)
    if splits[0] is None:
        return None
    tree = [[-1, 0.0, -1, -1]]
    for _ in range(settings.max_leaves - 1):
        node = max((i for i, s in enumerate(splits) if s), key=lambda i: splits[i][0], default=None)
        if node is None:
            break
        _, column, code = splits[node]
        goes_left = hist.codes[members[node], column] <= code
        tree[node] = [column, float(hist.values[column][code]), len(tree), len(tree) + 1]
        sides = [members[node][goes_left], members[node][~goes_left]]
        tree += [[-1, 0.0, -1, -1] for _ in sides]
        members += sides
        splits += hist.best_splits(sides, sums, settings)
        splits[node] = None
    steps, values, rows = np.zeros(sums.shape[1]), [], []
    for (column, *_), cells in zip(tree, members):
        g, h, n = sums[:, cells].sum(axis=1)
        value = 0.0 if column >= 0 else float(-settings.learning_rate * shrunk(g, settings.l1_penalty) / (h + settings.l2_penalty))
        if column < 0:
            steps[cells] = value
        values.append(value)
        rows.append(int(round(n)))
    return [*map(list, zip(*tree)), values, rows], steps


def log_loss(margin: np.ndarray, bought: np.ndarray, passed: np.ndarray) -> float:
    """Mean log loss for weighted counts of both classes."""
    losses = bought * np.logaddexp(0, -margin) + passed * np.logaddexp(0, margin)
    return float(losses.sum() / (bought.sum() + passed.sum()))


def boost(inputs: np.ndarray, positives: np.ndarray, rows: np.ndarray, settings: TreeSettings):
    """Yield (tree, log loss after it): a first constant tree of value 0, then the boosted ones.

    Both classes weigh the same in total. Each tree draws its own inputs. Boosting ends after
    ``settings.trees`` trees, or when no tree could split even with all inputs.
    """
    negatives = rows - positives
    bought = positives * rows.sum() / (2 * max(positives.sum(), 1))
    passed = negatives * rows.sum() / (2 * max(negatives.sum(), 1))
    margin = np.zeros(len(rows))
    yield [[-1], [0.0], [-1], [-1], [0.0], [int(rows.sum())]], log_loss(margin, bought, passed)
    draws, width = np.random.default_rng(settings.seed), inputs.shape[1]
    hist, grown = Histograms(inputs), 0
    while grown < settings.trees:
        chance = 1 / (1 + np.exp(-margin))
        weight = bought + passed
        sums = np.stack([weight * chance - bought, weight * chance * (1 - chance), rows])
        hist.draw(np.sort(draws.permutation(width)[: max(1, int(settings.feature_fraction * width))]))
        found = grow(hist, sums, settings)
        if found is None:
            hist.draw(np.arange(width))
            if hist.best_splits([np.arange(len(rows))], sums, settings) == [None]:
                return
            continue  # another draw holds an input that splits
        grown += 1
        margin += found[1]
        yield found[0], log_loss(margin, bought, passed)


def margins(inputs: np.ndarray, trees) -> np.ndarray:
    """Sum of the trees' leaf values for every row of inputs."""
    total, every = np.zeros(len(inputs)), np.arange(len(inputs))
    for column, threshold, left, right, value in trees:
        column, node = np.asarray(column), np.zeros(len(inputs), dtype=int)
        threshold, left, right = np.asarray(threshold), np.asarray(left), np.asarray(right)
        while (column[node] >= 0).any():
            down = np.where(inputs[every, column[node]] <= threshold[node], left[node], right[node])
            node = np.where(column[node] >= 0, down, node)
        total += np.asarray(value)[node]
    return total
