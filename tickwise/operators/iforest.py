"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied per symbol.

Training runs inside ``groupBy("symbol").applyInPandas``: each group is one
symbol's training slice, capped at ``max_rows`` rows, so a group's memory is
bounded whatever the data size. A forest is stored as five flat node arrays
(feature, split, left, right, size) in a model DataFrame, one row per symbol;
nodes 0..n_trees-1 are the roots and child indices point into the same arrays.
Scoring cogroups feature rows with their symbol's model by (symbol, bucket),
so a large scoring set is spread over many tasks and the trees are never
joined onto every row.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa

EULER_GAMMA = 0.5772156649015329

# Model columns holding a forest, and their Spark types.
FOREST_COLUMNS = {"node_feature": "array<int>", "node_split": "array<double>", "node_left": "array<int>",
                  "node_right": "array<int>", "node_size": "array<int>"}


def average_path(n) -> np.ndarray:
    """c(n): average path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    m = n[big]
    out[big] = 2.0 * (np.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m
    return out


def grow_forest(x: np.ndarray, n_trees: int, rng: np.random.Generator,
                max_samples: int = 256) -> tuple[list[dict], int]:
    """Grow ``n_trees`` isolation trees at once, one depth level at a time.

    Each tree draws min(max_samples, n) rows without replacement and is grown
    to depth ceil(log2(that size)); a node splits a random non-constant
    feature at a uniform point of its range. All trees of a level are handled
    by the same NumPy operations, so the cost grows with the number of levels,
    not the number of nodes. Returns the flat node arrays and the sample size.
    """
    n, d = x.shape
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    picks = np.concatenate([rng.choice(n, size=psi, replace=False) for _ in range(n_trees)])
    xs = x[picks]
    node = np.repeat(np.arange(n_trees), psi)  # node of every drawn row; roots are 0..n_trees-1
    capacity = n_trees * (2 ** (max_depth + 1))
    tree_of = np.full(capacity, -1, dtype=np.int64)
    feature = np.full(capacity, -1, dtype=np.int64)
    split = np.zeros(capacity)
    left = np.full(capacity, -1, dtype=np.int64)
    right = np.full(capacity, -1, dtype=np.int64)
    size = np.zeros(capacity, dtype=np.int64)
    tree_of[:n_trees] = np.arange(n_trees)
    size[:n_trees] = psi
    used = n_trees
    frontier = np.arange(n_trees)
    for _ in range(max_depth):
        frontier = frontier[size[frontier] > 1]
        if frontier.size == 0:
            break
        candidate = np.zeros(used, dtype=bool)
        candidate[frontier] = True
        rows = np.flatnonzero(candidate[node])
        order = rows[np.argsort(node[rows], kind="stable")]
        uniq, starts = np.unique(node[order], return_index=True)
        lo = np.minimum.reduceat(xs[order], starts, axis=0)
        hi = np.maximum.reduceat(xs[order], starts, axis=0)
        spread = hi > lo
        counts = spread.sum(axis=1)
        ok = counts > 0
        uniq, lo, hi, spread, counts = uniq[ok], lo[ok], hi[ok], spread[ok], counts[ok]
        m = uniq.size
        if m == 0:
            break
        k = np.floor(rng.random(m) * counts).astype(np.int64)
        f = np.argmax(np.cumsum(spread, axis=1) > k[:, None], axis=1)
        a, b = lo[np.arange(m), f], hi[np.arange(m), f]
        cut = a + rng.random(m) * (b - a)
        bad = ~((cut > a) & (cut < b))
        cut[bad] = (a[bad] + b[bad]) / 2.0
        lefts = used + 2 * np.arange(m)
        rights = lefts + 1
        slot = np.full(used, -1, dtype=np.int64)
        slot[uniq] = np.arange(m)
        moving = rows[slot[node[rows]] >= 0]
        j = slot[node[moving]]
        node[moving] = np.where(xs[moving, f[j]] < cut[j], lefts[j], rights[j])
        feature[uniq], split[uniq], left[uniq], right[uniq] = f, cut, lefts, rights
        tree_of[lefts] = tree_of[uniq]
        tree_of[rights] = tree_of[uniq]
        size[used:used + 2 * m] = np.bincount(node[moving] - used, minlength=2 * m)
        frontier = np.arange(used, used + 2 * m)
        used += 2 * m
    forest = {"node_feature": feature[:used].astype(np.int32), "node_split": split[:used],
              "node_left": left[:used].astype(np.int32), "node_right": right[:used].astype(np.int32),
              "node_size": size[:used].astype(np.int32), "n_trees": n_trees}
    return forest, psi


#: Pairs of a row and a tree that are walked together; their arrays stay in the processor's cache.
WALK_PAIRS = 20_000


def forest_path_lengths(forest: dict, x: np.ndarray) -> np.ndarray:
    """Path length of every row in every tree, shape (rows, trees), all trees walked together."""
    feature = np.asarray(forest["node_feature"], dtype=np.int64)
    split = np.asarray(forest["node_split"], dtype=float)
    left = np.asarray(forest["node_left"], dtype=np.int64)
    right = np.asarray(forest["node_right"], dtype=np.int64)
    length = average_path(forest["node_size"])
    roots = np.arange(int(forest["n_trees"]))
    level, depth = roots[feature[roots] >= 0], 0
    while level.size:
        depth += 1
        below = np.concatenate([left[level], right[level]])
        length[below] += depth
        level = below[feature[below] >= 0]
    # A leaf leads back to itself, so all rows take the same number of steps.
    leaf, own = feature < 0, np.arange(len(feature))
    column = np.where(leaf, 0, feature)
    following = np.column_stack([np.where(leaf, own, right), np.where(leaf, own, left)]).ravel()
    out = np.empty((len(x), len(roots)))
    block = max(1, WALK_PAIRS // len(roots))
    for start in range(0, len(x), block):
        values = np.ascontiguousarray(x[start:start + block])
        first = np.arange(len(values))[:, None] * values.shape[1]
        node = np.tile(roots, (len(values), 1))
        for _ in range(depth):
            goes_left = values.take(first + column.take(node)) < split.take(node)
            node = following.take(2 * node + goes_left)
        out[start:start + block] = length.take(node)
    return out


def score(forest: dict, sample_size: int, x: np.ndarray) -> np.ndarray:
    """Anomaly score in [-1, 0): -2 ** (-mean path / c(sample_size)); lower is more anomalous."""
    if len(x) == 0:
        return np.zeros(0)
    mean_path = forest_path_lengths(forest, x).mean(axis=1)
    norm = average_path([sample_size])[0] or 1.0
    return -np.power(2.0, -mean_path / norm)


def fit(x: np.ndarray, n_trees: int, rng: np.random.Generator, max_samples: int = 256):
    """Grow ``n_trees`` trees, each on min(max_samples, n) rows drawn without replacement."""
    return grow_forest(x, n_trees, rng, max_samples)


def symbol_seed(seed: int, symbol: str) -> np.random.Generator:
    """Generator seeded from the run seed and the symbol, so partitioning cannot change a model."""
    return np.random.default_rng([seed, zlib.crc32(symbol.encode("utf-8"))])


def fit_group(pdf: pd.DataFrame, features: list[str], n_trees: int, contamination: float,
              seed: int) -> pd.DataFrame:
    """applyInPandas body: one symbol's scaled training rows in, one model row out."""
    pdf = pdf.sort_values("trade_id", kind="mergesort")
    symbol = pdf["symbol"].iloc[0]
    x = pdf[features].to_numpy(dtype=float)
    forest, psi = fit(x, n_trees, symbol_seed(seed, symbol))
    train_scores = score(forest, psi, x)
    threshold = float(np.quantile(train_scores, contamination))
    out = {"symbol": [symbol], "sample_size": [psi], "n_trees": [n_trees], "threshold": [threshold]}
    out.update({c: [forest[c]] for c in FOREST_COLUMNS})
    return pd.DataFrame(out)


def score_group(features: list[str], keep: list[str]):
    """cogroup body: (feature rows of one symbol bucket, that symbol's model) -> ``keep`` columns and scores.

    The ``keep`` columns go back as the Arrow columns they came in.
    """

    def run(rows: pa.Table, model: pa.Table) -> pa.Table:
        if not rows.num_rows or not model.num_rows:
            rows, s, threshold = rows.slice(0, 0), np.zeros(0), 0.0
        else:
            m = {c: model.column(c)[0] for c in model.column_names}
            mean, scale = (m[c].values.to_numpy(zero_copy_only=False) for c in ("feature_mean", "feature_scale"))
            x = (np.column_stack([rows.column(f).to_numpy() for f in features]) - mean) / scale
            forest = {c: m[c].values.to_numpy(zero_copy_only=False) for c in FOREST_COLUMNS}
            forest["n_trees"] = m["n_trees"].as_py()
            s, threshold = score(forest, m["sample_size"].as_py(), x), m["threshold"].as_py()
        return rows.select(keep).append_column("score", pa.array(s)).append_column("pattern", pa.array(s < threshold))

    return run
