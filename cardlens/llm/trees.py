"""Decision trees in numpy: a random forest and gradient boosting over small training sets.

Features are cut into at most 32 bins, so finding a split is a matter of summing
per bin. Trees are stored as arrays and applied to all rows of a batch at once.
"""

import numpy as np

BINS = 32


def bin_edges(features: np.ndarray) -> np.ndarray:
    """Inner edges (features, BINS - 1) at even shares of the training rows."""
    return np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T


def _grow(binned: np.ndarray, edges: np.ndarray, target: np.ndarray, weight: np.ndarray, depth: int, least: int, pick, ridge: float) -> np.ndarray:
    """A full tree as rows (feature, threshold, leaf value); node k has children 2k+1 and 2k+2.

    Leaves are sums of ``target`` over sums of ``weight``; splits maximise the squared sums.
    """
    tree = np.zeros((2 ** (depth + 1) - 1, 3))
    tree[:, 1] = np.inf  # without a split every row goes left
    rows = {0: np.arange(len(binned))}
    for node in range(len(tree)):
        own = rows.pop(node, np.empty(0, np.int64))
        g, h = target[own].sum(), weight[own].sum()
        tree[node, 2] = g / (h + ridge) if len(own) else 0.0
        if node >= 2**depth - 1 or len(own) < 2 * least:
            if node < 2**depth - 1:
                tree[2 * node + 1, 2] = tree[node, 2]
                rows[2 * node + 1] = own
            continue
        best = (1e-9, -1, 0)
        for f in pick():
            sums = np.bincount(binned[own, f], target[own], BINS).cumsum()[:-1]
            weights = np.bincount(binned[own, f], weight[own], BINS).cumsum()[:-1]
            counts = np.bincount(binned[own, f], minlength=BINS).cumsum()[:-1]
            gain = sums**2 / (weights + ridge) + (g - sums) ** 2 / (h - weights + ridge) - g**2 / (h + ridge)
            gain[(counts < least) | (len(own) - counts < least)] = -1
            if gain.max() > best[0]:
                best = (gain.max(), f, int(gain.argmax()))
        _, f, cut = best
        left = np.ones(len(own), bool) if f < 0 else binned[own, f] <= cut
        if f >= 0:
            tree[node, :2] = f, edges[f, cut]
        rows[2 * node + 1], rows[2 * node + 2] = own[left], own[~left]
    return tree


def _binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, features.T, strict=True)], axis=1)


def apply(tree: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The leaf value of every row."""
    node, row = np.zeros(len(features), np.int64), np.arange(len(features))
    for _ in range((len(tree) + 1).bit_length() - 2):
        node = 2 * node + 1 + (features[row, tree[node, 0].astype(np.int64)] > tree[node, 1])
    return tree[node, 2]


def train_forest(features: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 7, seed: int = 5) -> list[np.ndarray]:
    """A random forest; each tree sees a bootstrap sample, each split a random share of the features."""
    rng, edges = np.random.default_rng(seed), bin_edges(features)
    binned, width = _binned(features, edges), features.shape[1]
    forest = []
    for _ in range(trees):
        drawn = rng.integers(0, len(labels), len(labels))
        pick = lambda: rng.choice(width, max(1, round(width**0.5)), replace=False)
        forest.append(_grow(binned[drawn], edges, labels[drawn].astype(float), np.ones(len(drawn)), depth, 2, pick, 1e-9))
    return forest


def forest_score(forest: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    """The mean share of positive training rows in the leaves, 0 to 1."""
    return np.mean([apply(t, features) for t in forest], axis=0)


def train_boosting(features: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2) -> tuple[float, list[np.ndarray]]:
    """Gradient-boosted trees for the log odds: the start value and the trees, already shrunk."""
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: one sure answer, "no" without any labels
        return (8.0 if labels.any() else -8.0), []
    edges, share = bin_edges(features), np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    binned, start = _binned(features, edges), float(np.log(share / (1 - share)))
    log_odds, boosted = np.full(len(labels), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-log_odds))
        tree = _grow(binned, edges, labels - p, p * (1 - p), depth, 5, lambda: range(features.shape[1]), 1.0)
        tree[:, 2] *= rate
        log_odds += apply(tree, features)
        boosted.append(tree)
    return start, boosted


def boosting_score(model: tuple[float, list[np.ndarray]], features: np.ndarray) -> np.ndarray:
    """Log odds of a positive label."""
    return model[0] + sum((apply(t, features) for t in model[1]), np.zeros(len(features)))


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to the labels (pool adjacent violators): scores and their probabilities."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # mean, rows, first and last score
    for score, label in zip(scores[order], labels[order], strict=True):
        if blocks and blocks[-1][3] == score:
            last = blocks[-1]
            last[0], last[1] = (last[0] * last[1] + label) / (last[1] + 1), last[1] + 1
        else:
            blocks.append([float(label), 1, score, score])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks[-1]
            a[0], a[1], a[3] = (a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], b[3]
    table = np.array(blocks)
    return table[:, 2:4].ravel(), np.repeat(table[:, 0], 2)
