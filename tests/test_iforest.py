"""Isolation forest: path lengths, score range, threshold law and determinism."""

import tracemalloc

import numpy as np
import pandas as pd

from tickwise.operators import iforest


def test_average_path_values():
    c = iforest.average_path([1, 2, 3, 256])
    assert c[0] == 0 and c[1] == 1
    assert abs(c[2] - (2 * (np.log(2) + iforest.EULER_GAMMA) - 4 / 3)) < 1e-12
    assert 10.2 < c[3] < 10.3


def test_path_length_on_a_hand_built_tree():
    # Root splits feature 0 at 0.5; the left leaf holds 1 row, the right leaf 3 rows.
    tree = {"node_feature": [0, -1, -1], "node_split": [0.5, 0.0, 0.0], "node_left": [1, -1, -1],
            "node_right": [2, -1, -1], "node_size": [4, 1, 3], "n_trees": 1}
    x = np.array([[0.1], [0.9]])
    got = iforest.forest_path_lengths(tree, x)[:, 0]
    assert got[0] == 1.0
    assert abs(got[1] - (1.0 + iforest.average_path([3])[0])) < 1e-12


def _group(n=300, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    x[:5] += 12.0  # planted outliers
    pdf = pd.DataFrame(x, columns=["a", "b", "c"])
    pdf["trade_id"] = [f"T{i:04d}" for i in range(n)]
    pdf["symbol"] = "S"
    return pdf


def test_scores_threshold_and_outliers():
    pdf = _group()
    model = iforest.fit_group(pdf, ["a", "b", "c"], 100, 0.05, 42).iloc[0]
    forest = {c: model[c] for c in iforest.FOREST_COLUMNS}
    forest["n_trees"] = int(model["n_trees"])
    s = iforest.score(forest, int(model["sample_size"]), pdf[["a", "b", "c"]].to_numpy())
    assert (s >= -1).all() and (s < 0).all()
    flagged = (s < model["threshold"]).mean()
    assert 0.03 <= flagged <= 0.07
    assert s[:5].max() < np.median(s)


def test_fit_does_not_depend_on_row_order():
    pdf = _group()
    a = iforest.fit_group(pdf, ["a", "b", "c"], 20, 0.05, 42).iloc[0]
    b = iforest.fit_group(pdf.sample(frac=1.0, random_state=3), ["a", "b", "c"], 20, 0.05, 42).iloc[0]
    assert a["threshold"] == b["threshold"]


def test_scoring_takes_little_memory_beside_its_path_lengths():
    rng = np.random.default_rng(3)
    forest, _ = iforest.grow_forest(rng.normal(size=(300, 4)), 100, rng)
    rows = rng.normal(size=(20_000, 4))
    tracemalloc.start()
    lengths = iforest.forest_path_lengths(forest, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * lengths.nbytes
