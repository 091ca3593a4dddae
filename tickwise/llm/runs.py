"""Stretches of text that repeat themselves: runs of words with a period.

A run of period q is a phrase that occurs again q words further on. So the places of
each repeated phrase are gathered bottom-up in the tree of shared beginnings (the
LCP-interval tree of the words' suffix order). Two places make a maximal pair if the
words before them differ, and those after the phrase too. Such a pair whose places lie
no further apart than the phrase is long spans exactly one run, so none is extended.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.frames import blocks
from tickwise.session import ship_package

#: Shortest run in words.
MIN_WORDS = 12
BLOCK_BYTES = 5_000_000


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes of ``words`` in sorted order, and their classes by their first 1, 2, 4, ... words.

    The last word must occur once. Suffixes of a class share that many words.
    """
    order = np.argsort(words, kind="stable")
    key, at = words[order], np.arange(len(words))
    classes, levels = np.zeros(len(words), np.int64), []
    while True:
        opens = np.r_[True, key[1:] != key[:-1]]
        classes = classes.copy()
        classes[order[at]] = at[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
        levels.append(classes)
        at = at[~(opens & np.r_[opens[1:], True])]
        if not len(at):
            return order, levels
        here = order[at]
        key = classes[here] << 32 | classes[here + (1 << len(levels) - 1)]
        by_key = np.argsort(key)
        key, order[at] = key[by_key], here[by_key]


def shared_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common from their start."""
    length = np.zeros(len(a), np.int64)
    for i, classes in reversed(list(enumerate(levels))):
        length += (classes[a + length] == classes[b + length]) * (1 << i)
    return length


def maximal_pairs(order: np.ndarray, shared: np.ndarray, before: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the maximal pairs that span a run.

    ``order`` holds suffixes in sorted order, ``before`` the class of each one's preceding word
    and ``shared`` the words it has in common with the next one. Intervals join from the longest
    shared beginning to the shortest, the smaller one's places into the larger one's. A run's
    smallest period lies between neighbouring places, so only neighbours of two classes are compared.
    """
    places, found = [[x] for x in zip(order.tolist(), before.tolist())], []
    first, last = list(range(len(order))), list(range(len(order)))
    lengths = shared.tolist()
    for i in np.argsort(-shared, kind="stable").tolist():
        length = lengths[i]
        if not length:
            break
        low, high = first[i], last[i + 1]
        few, many = sorted((places[low], places[i + 1]), key=len)
        for place in few:
            k = bisect(many, place)
            for other in many[max(0, k - 1):k + 1]:
                period = abs(place[0] - other[0])
                if period <= length and period + length >= min_words and place[1] != other[1]:
                    found.append((min(place[0], other[0]), period + length, period))
        for place in few:
            insort(many, place)
        places[low], places[i + 1] = many, None
        first[high], last[low] = low, high
    return found


def runs_of(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, by start, then period.

    The first and the last word must occur once: they stand for the text's ends.
    """
    order, levels = suffix_order(words)
    a, b = order[:-1], order[1:]
    shortest = (min_words + 1) // 2  # a run's phrase is at least as long as its period
    begin = levels[min(shortest.bit_length(), len(levels)) - 1]
    near = np.flatnonzero(begin[a] == begin[b])
    shared = np.zeros(len(order), np.int64)
    shared[near] = shared_words(levels, a[near], b[near])
    shared[shared < shortest] = 0
    # Intervals whose places all follow the same word have no maximal pair.
    inner = (shared > 0) | np.r_[False, shared[:-1] > 0]
    order, shared = order[inner], shared[inner]
    if not len(order):
        return np.zeros((0, 3), np.int64)
    before = words[order - 1]
    opens = np.flatnonzero(np.r_[True, shared[:-1] == 0])
    mixed = np.minimum.reduceat(before, opens) != np.maximum.reduceat(before, opens)
    inner = np.repeat(mixed, np.diff(np.r_[opens, len(order)]))
    found = sorted(maximal_pairs(order[inner], shared[inner], before[inner], min_words))
    # Multiples of a run's period give the same stretch; the smallest comes first.
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row of ``docs`` (doc_id, text).

    Words are separated by ASCII white space. ``runs`` lists the text's stretches of at least
    ``min_words`` words that fill two periods or more and that no neighbouring word extends:
    start (word, from 0), length and smallest period, by start, then period. ``collapsed`` is
    the text with each run cut to its first period, words joined by one space. A null or empty
    text has no words and no runs; repeated rows each give their own result.
    """
    ship_package(docs.sparkSession)

    def search(batches):
        for block in blocks(batches, BLOCK_BYTES):
            split = pc.ascii_split_whitespace(block["text"].combine_chunks())
            text, words = pc.list_parent_indices(split), split.flatten()
            real = pc.not_equal(words, "")
            text, words = text.filter(real).to_numpy(), words.filter(real)
            codes = words.dictionary_encode()
            # An end word of its own stands before, between and after the texts.
            sizes = np.bincount(text, minlength=len(block))
            ends = np.r_[0, np.cumsum(sizes + 1)]
            sequence = np.empty(ends[-1] + 1, np.int64)
            sequence[ends] = len(codes.dictionary) + np.arange(len(ends))
            at = np.arange(len(words)) + text + 1
            sequence[at] = codes.indices.to_numpy()
            runs = runs_of(sequence, min_words)
            start, length, period = runs.T
            owner = np.searchsorted(ends, start) - 1
            again = np.zeros(len(sequence) + 1, np.int64)
            np.add.at(again, start + period, 1)
            np.add.at(again, start + length, -1)
            kept = np.cumsum(again)[at] == 0
            lists = [np.r_[0, np.cumsum(np.bincount(x, minlength=len(block)))].astype(np.int32) for x in (owner, text[kept])]
            found = pa.StructArray.from_arrays([pa.array(x) for x in (start - ends[owner] - 1, length, period)], ["start", "length", "period"])
            left = pa.ListArray.from_arrays(lists[1], words.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"].combine_chunks(), pa.array(sizes.astype(np.int64)), pa.ListArray.from_arrays(lists[0], found),
                 pc.binary_join(left, " ")], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        search, "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
