"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.frames import materialize


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of ``labels`` along the links ``a[i]``-``b[i]`` (indexes into it).

    A class is labelled by its smallest index.
    """
    while len(a):
        la, lb = labels[a], labels[b]
        low = np.minimum(la, lb)
        np.minimum.at(labels, la, low)
        np.minimum.at(labels, lb, low)
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped
        open_ = labels[a] != labels[b]
        a, b = a[open_], b[open_]
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Linked nodes with the smallest node that its links reach.

    ``links`` has two bigint columns; direction, repeats, self-links and nulls
    don't matter. Returns (node, component) for every linked node but the
    smallest of each component. Each round hangs every node on the smallest neighbour it knows
    of, until only stars are left; no node's neighbours are ever gathered.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where("hi != lo").distinct())
    edges = materialize(edges, "links")
    before = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("hi"), F.col("m").alias("lo"))
                 .distinct())
        hung = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(hung, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(hung).distinct())
        edges = materialize(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "component")
        before = now
