"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared exactly, tile against tile, with exclusive-or and bit
counts. The 64 bits are cut into equal parts; a tile holds fingerprints whose
parts have the same bit counts, and two tiles are compared only if these counts
differ by at most the radius in sum, since any closer pair must lie in such tiles.
"""

from __future__ import annotations

from functools import partial
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickwise.llm.components import connected_components, merge_labels
from tickwise.llm.frames import materialize, utf8, without
from tickwise.session import ship_package

SEED = 42
#: The fingerprint's parts with bit counts of their own; more parts make smaller tiles and more pairs of them.
PARTS = 4
TILE = 4096


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of one text: a bit is 1 if it is set in over half the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprint_batches(batches, shingle):
    for batch in batches:
        prints = [simhash(x, shingle) for x in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "bits"])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits) of every row: the 64-bit fingerprint of the whole text as a signed bigint.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Fewer
    words than ``shingle`` make one shingle; null and blank texts get 0.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        partial(_fingerprint_batches, shingle=shingle), "doc_id bigint, bits bigint")


def _linked(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Classes of the fingerprints ``a`` and then ``b`` under links between an ``a`` and a ``b``."""
    labels = np.arange(len(a) + len(b))
    for i in range(0, len(a), 256):
        near = np.bitwise_count(a[i:i + 256, None] ^ b[None, :]) <= radius
        if near.any():
            x, y = np.nonzero(near & (labels[i:i + 256][:len(near), None] != labels[None, len(a):]))
            labels = merge_labels(labels, x + i, y + len(a))
    return labels


def _compare_tiles(batches, radius):
    for batch in batches:
        out = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            a, b = (x.values.field("bits").to_numpy().view(np.uint64) for x in (left, right))
            labels = _linked(a, b, radius)
            nodes = np.concatenate([x.values.field("node").to_numpy() for x in (left, right)])
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            out.append((nodes[moved], nodes[labels[moved]]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([x[k] for x in out]) if out else [], pa.int64()) for k in (0, 1)], ["a", "b"])


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has (bits, node), each ``bits`` once. Pairs that other links of
    the same two tiles already connect are left out, so a large group of near
    copies gives few links; the components are those of all pairs.
    """
    ship_package(prints.sparkSession)
    width = 64 // PARTS
    counts = [F.bit_count(F.shiftrightunsigned("bits", width * i).bitwiseAND((1 << width) - 1)) for i in range(PARTS)]
    base = width + 1 + 2 * radius  # room for steps beyond 0 and the width, so that cells don't run into each other
    cell = sum((c + radius) * base ** i for i, c in enumerate(counts)).cast("int")
    steps = [sum(d * base ** i for i, d in enumerate(step)) for step in product(range(-radius, radius + 1), repeat=PARTS)
             if sum(map(abs, step)) <= radius]
    rows = prints.select("bits", "node", cell.alias("cell"))
    sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiles = (rows.join(sizes, "cell")
             .groupBy("cell", F.pmod(F.xxhash64("bits"), "tiles").cast("int").alias("tile"))
             .agg(F.collect_list(F.struct("bits", "node")).alias("rows")))
    tiles = materialize(tiles, "simhash-tiles")
    left = tiles.select(F.col("cell").alias("from"), F.col("tile").alias("left_tile"), F.col("rows").alias("left"),
                        F.explode(F.lit([s for s in steps if s >= 0])).alias("step")).withColumn("cell", F.expr("from + step"))
    pairs = left.join(tiles.withColumnRenamed("rows", "right"), "cell").where("step > 0 or left_tile <= tile")
    return pairs.select("left", "right").mapInArrow(partial(_compare_tiles, radius=radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, bits, component_id) of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id that links reach, itself included.
    Rows that repeat a doc_id stay as rows of their own; an empty table gives
    an empty result. Other columns of ``docs`` are ignored.
    """
    prints = materialize(fingerprints(docs, shingle), "simhash")
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    classes = connected_components(near_links(distinct.where("node is not null"), radius))
    named = distinct.join(classes, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id."""
    return without(docs, near_duplicates(docs, shingle, radius).where("doc_id != component_id"))
