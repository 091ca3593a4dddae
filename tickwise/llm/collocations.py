"""Phrases whose words stand together more often than by chance, by stripes.

A stripe belongs to a prefix and counts the words that follow it. Each task sends the
stripes of its texts, and Spark adds them up entry by entry, so that a common prefix's
counter never has to fit in one task. An entry is the count of a phrase, and thereby the
total of a longer phrase's prefix. Most phrases are rare. So hashes are counted first, and
only phrases whose hash is frequent get into the stripes, where their exact count decides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickwise.llm.frames import blocks, materialize, utf8
from tickwise.llm.sketches import shingle_hashes
from tickwise.session import ship_package

BLOCK_BYTES = 5_000_000
#: Size of the bitmap of frequent hashes. When it fills up, more rare phrases are counted before they are dropped.
BITMAP_BITS = 24
BREAK = b"\n"
#: A-Z in lower case, marks and line ends as breaks, tabs as spaces.
CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0B\x0C\x0D\t", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9 + b" ")
UNKNOWN = "und"


class Words(NamedTuple):
    """The words of a block of texts, with a break after each piece. Codes are places in ``vocabulary``."""
    languages: pa.Array
    language: np.ndarray
    vocabulary: pa.Array
    codes: np.ndarray
    hashes: np.ndarray
    is_word: np.ndarray

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each place, whether a phrase of ``size`` words starts there, and its hash."""
        n = max(0, len(self.codes) - size + 1)
        inside = np.logical_and.reduce([self.is_word[i:i + n] for i in range(size)])
        return inside, shingle_hashes(self.hashes, size)[:n]


def read_words(block: pa.Table) -> Words:
    texts = [(x.as_py().translate(CHARACTERS) + BREAK).replace(BREAK, b" \n ") for x in block["text"]]
    split = pc.split_pattern(pa.array(texts, pa.binary()), b" ")
    text, words = pc.list_parent_indices(split), split.flatten()
    real = pc.not_equal(words, b"")
    languages = block["lang"].combine_chunks().dictionary_encode()
    language = languages.indices.to_numpy()[text.filter(real).to_numpy()].astype(np.int64)
    words = words.filter(real).dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    return Words(languages.dictionary, language, words.dictionary.cast(pa.string()), codes, hashes[codes],
                 codes != words.dictionary.index(pa.scalar(BREAK, pa.binary())).as_py())


def is_marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes >> np.uint64(64 - BITMAP_BITS)
    return bitmap[bits >> np.uint64(5)] >> (bits & np.uint64(31)).astype(np.uint32) & np.uint32(1) == 1


def stripes(words: Words, size: int, frequent: np.ndarray) -> pa.RecordBatch:
    """(lang, prefix, stripe) of all prefixes of ``size`` - 1 words, with the phrases that ``frequent`` marks."""
    starts, hashes = words.phrases(size)
    at = np.flatnonzero(starts)
    at = at[is_marked(frequent, hashes[at])]
    # Prefixes are numbered word by word; a row of `parts` holds one's language and words.
    n, prefix, parts = len(words.vocabulary), words.language[at], np.arange(len(words.languages))[:, None]
    for i in range(size - 1):
        keys, prefix = np.unique(prefix * n + words.codes[at + i], return_inverse=True)
        parts = np.hstack([parts[keys // n], (keys % n)[:, None]])
    entries, counts = np.unique(prefix * n + words.codes[at + size - 1], return_counts=True)
    owners, opens = np.unique(entries // n, return_index=True)
    parts = parts[owners]
    columns = [words.vocabulary.take(pa.array(parts[:, i])) for i in range(1, size)]
    prefixes = pc.binary_join_element_wise(*columns, " ") if columns else pa.array([""] * len(owners), pa.string())
    stripe = pa.MapArray.from_arrays(pa.array(np.r_[opens, len(entries)], pa.int32()), words.vocabulary.take(pa.array(entries % n)),
                                     pa.array(counts, pa.int64()))
    return pa.RecordBatch.from_arrays([words.languages.take(pa.array(parts[:, 0])), prefixes, stripe], ["lang", "prefix", "stripe"])


def frequent_hashes(texts: DataFrame, size: int, min_count: int, shorter: np.ndarray | None) -> np.ndarray:
    """A bitmap that marks the hashes of all phrases of ``size`` words that occur ``min_count`` times, and by chance some others.

    ``shorter`` marks those of one word less: phrases with a rare part need no count.
    """
    shared = texts.sparkSession.sparkContext.broadcast(shorter)  # 2 MB at any number of phrases

    def count(batches):
        for block in blocks(batches, BLOCK_BYTES):
            words = read_words(block)
            starts, hashes = words.phrases(size)
            if size > 1:
                known = is_marked(shared.value, words.phrases(size - 1)[1])
                starts &= known[:len(starts)] & known[1:len(starts) + 1]
            found, counts = np.unique(hashes[starts], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["hash", "part"])

    place = F.shiftrightunsigned("hash", 64 - BITMAP_BITS)
    frequent = texts.mapInArrow(count, "hash bigint, part bigint").groupBy("hash").agg(F.sum("part").alias("count")).where(F.col("count") >= min_count)
    slots = frequent.groupBy(F.shiftright(place, 5).alias("slot")).agg(F.bit_or(F.pow(F.lit(2), place % 32).cast("bigint")).alias("bits"))
    marked = materialize(slots, "frequent-hashes").toArrow()  # as many rows as the bitmap has slots at most
    bitmap = np.zeros(1 << BITMAP_BITS - 5, np.uint32)
    bitmap[marked["slot"].to_numpy()] = marked["bits"].to_numpy()
    return bitmap


def count_phrases(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """(lang, phrase, size, count) of all phrases up to ``longest`` words that occur ``min_count`` times or more.

    ``docs`` has text and lang; words and pieces are those of `collocations`. A language's row of size 0 counts all its words.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(utf8("text").alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    bitmaps = []
    for size in range(1, longest + 1):
        bitmaps.append(frequent_hashes(texts, size, min_count, bitmaps[-1] if bitmaps else None))
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)

    def gather(batches):
        for block in blocks(batches, BLOCK_BYTES):
            words = read_words(block)
            totals = np.bincount(words.language[words.is_word], minlength=len(words.languages))
            all_words = pa.MapArray.from_arrays(pa.array(range(len(totals) + 1), pa.int32()), pa.array([""] * len(totals)), pa.array(totals))
            yield pa.RecordBatch.from_arrays([words.languages, pa.nulls(len(totals), pa.string()), all_words], ["lang", "prefix", "stripe"])
            for size, frequent in enumerate(shared.value, 1):
                yield stripes(words, size, frequent)

    merged = (texts.mapInArrow(gather, "lang string, prefix string, stripe map<string,bigint>")
              .select("lang", "prefix", F.explode("stripe").alias("next", "part"))
              .groupBy("lang", "prefix", "next").agg(F.sum("part").alias("count")))
    phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next")
    size = F.when(F.col("prefix").isNull(), 0).otherwise(F.size(F.split(phrase, " ")))
    return materialize(merged.where((F.col("count") >= min_count) | F.col("prefix").isNull())
                       .select("lang", phrase.alias("phrase"), size.alias("size"), "count"), "phrases")


def score(a: str, l: str, r: str) -> Column:
    """1,000,000 a a / (l r), rounded down: in decimals, since the products may pass 64 bits. ``l`` and ``r`` are ``a`` or more."""
    wide = lambda name: F.col(name).cast("decimal(15)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000), wide(l) * wide(r))


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, subsumed_percent: int = 50) -> DataFrame:
    """Phrases of 2 to ``longest`` words of ``docs`` (text, lang) that occur ``min_count`` times or more, with their scores.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and those into words at
    spaces and tabs. Languages are counted apart; a null one is ``und``, a null text empty. A phrase cut in two scores
    1,000,000 times its squared count over the product of its parts' counts, rounded down; the
    lowest-scoring cut counts, of equal ones the first. Phrases inside a longer one that makes up
    ``subsumed_percent`` of their occurrences are left out. Returns (lang, phrase, a, l, r, n, score): the counts of the
    phrase, of the two parts and of all the language's words.
    """
    counted = count_phrases(docs, longest, min_count)
    totals, phrases = counted.where("size = 0").select("lang", F.col("count").alias("n")), counted.where("size > 0")
    long = phrases.where("size > 1")
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = (long.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("score", score("count", "l", "r")))
    scored = cuts.groupBy("lang", "phrase", "count").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase inside a much longer one is also inside one that is longer by a word.
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    longer = (long.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "count")
              .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    return (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("longer") * 100 < F.col("count") * subsumed_percent, F.lit(True)))
            .join(totals, "lang").select("lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score"))
