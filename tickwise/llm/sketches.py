"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the sorted array of the k smallest distinct shingle hashes. Sketches
of parts merge into that of the whole, and two of them estimate how far their
texts' shingle sets overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickwise.llm.frames import utf8

SHINGLE = 5
K = 128
#: Hashes are below this, so that they are in order as signed integers.
HASH_RANGE = 2 ** 63


def shingle_hashes(words: np.ndarray, shingle: int) -> np.ndarray:
    """Hash of each run of ``shingle`` word hashes; of all words if they are fewer."""
    n = max(1, len(words) - shingle + 1) if len(words) else 0
    out = np.zeros(n, np.uint64)
    for i in range(min(shingle, len(words))):
        out = (out ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, A-Z lower-cased."""
    return np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)


def sketch(text: Column | str, shingle: int = SHINGLE, k: int = K) -> Column:
    """The sketch of each whole text as array<bigint>.

    A text of fewer words than ``shingle`` has one shingle; a null or blank one
    none, and an empty sketch.
    """
    @F.arrow_udf("array<bigint>")
    def smallest(texts: pa.Array) -> pa.Array:
        found = [np.unique(shingle_hashes(word_hashes(x.as_py()), shingle) >> np.uint64(1))[:k] for x in texts]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([[], *found]).astype(np.int64)
                                        if not found else np.concatenate(found).astype(np.int64)))

    return smallest(utf8(text))


def merge(a: Column | str, b: Column | str, k: int = K) -> Column:
    """Sketch of the union of two texts' shingles (k no larger than that of either sketch)."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def distinct_shingles(a: Column | str, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    size = F.size(a)
    return F.when(size < k, size.cast("double")).otherwise((k - 1) * float(HASH_RANGE) / F.element_at(a, k))


def resemblance(a: Column | str, b: Column | str, k: int = K) -> Column:
    """Estimated shared part of two shingle sets' union, 0 to 1; two empty ones are alike."""
    union = merge(a, b, k)
    return F.when(F.size(union) == 0, 1.0).otherwise(
        F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union))


def containment(a: Column | str, b: Column | str, k: int = K) -> Column:
    """Estimated part of ``a``'s shingles that ``b`` has too, 0 to 1; all of an empty ``a``."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column | str) -> Column:
    """A sketch as text: its hashes in hexadecimal, joined by hyphens."""
    return F.lower(F.array_join(F.transform(a, F.hex), "-"))
