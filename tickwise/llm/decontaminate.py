"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words of a short window at fixed places and ignores the others,
so a replaced word spoils only some of the seeds around it. Where a document and a
benchmark item share a seed, their words are compared side by side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.frames import materialize, small_side, without
from tickwise.llm.words import words_of

#: Window places that count (1) and that may differ (0). Wherever two of 13 words are replaced, one of these still fits.
MASKS = ("11101101", "11011011", "10101111", "11100111")
#: With these too, one fits wherever so many words of an item of 8 to 12 words are replaced as may be.
SHORT_ITEM_MASKS = ("110111", "111101")
#: An overlap has this many words in a row, or the whole item if it is shorter, of which so many parts are equal.
OVERLAP_WORDS, EQUAL = 13, 0.8
#: Items of fewer words than MASKED_WORDS must stand unchanged; those of fewer than LEAST_WORDS prove no leak.
MASKED_WORDS, LEAST_WORDS = 8, 5


def masks_for(size: int) -> tuple[str, ...]:
    """The masks that find an item of ``size`` words."""
    if size < MASKED_WORDS:
        return ("1" * size,) if size >= LEAST_WORDS else ()
    return MASKS if size >= OVERLAP_WORDS else MASKS + SHORT_ITEM_MASKS


def _seeds(texts: DataFrame, masks: list[str], at: str, wanted: Callable[[str], Column] | None = None) -> DataFrame:
    """A row for each seed of each text (words): the texts' columns but the words, ``at`` and ``seed``.

    ``wanted`` says for each mask which texts it is used on. Windows that run over a text's end have seeds
    of fewer words, which no whole window shares.
    """
    window = lambda mask: F.xxhash64(F.lit(mask), *[F.get("words", F.col(at) + k) for k, used in enumerate(mask) if used == "1"])
    seeds = [F.when(wanted(mask) & (F.col(at) + len(mask) <= F.size("words")), window(mask)) if wanted else window(mask) for mask in masks]
    windows = texts.where(F.size("words") > 0).select("*", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias(at))
    return (windows.select(*[c for c in texts.columns if c != "words"], at, F.explode(F.array(*seeds)).alias("seed"))
            .where("seed is not null"))


def too_short(benchmark: DataFrame) -> DataFrame:
    """The rows of ``benchmark`` whose text has too few words to tell a leak from chance; they are never found."""
    return benchmark.where(F.size(words_of("text")) < LEAST_WORDS)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents (doc_id, text) repeat benchmark items (item_id, text).

    Returns (doc_id, item_id, start, equal_words, item_words): ``start`` is the
    document's word, from 0, that stands beside the item's first one (negative if
    the document begins inside the item), ``equal_words`` how many of the item's
    words are in their place. Items of 5 to 7 words are found where they stand
    unchanged; `too_short` lists the shorter ones, which are not looked for. Null
    texts have no words. Repeated rows give one result; rows without an id are
    compared like the others.
    """
    items = materialize(benchmark.select("item_id", words_of("text").alias("words")).distinct(), "benchmark-items")
    # Longer items all use the same masks, so at most 14 sizes are read.
    sizes = [r[0] for r in items.select(F.least(F.size("words"), F.lit(OVERLAP_WORDS)).alias("n")).distinct().collect()]
    masks = sorted({mask for n in sizes for mask in masks_for(n)}) or [MASKS[0]]
    used_on = lambda mask: F.least(F.size("words"), F.lit(OVERLAP_WORDS)).isin([n for n in sizes if mask in masks_for(n)])
    seeds = materialize(_seeds(items.withColumn("n", F.size("words")), masks, "item_at", used_on).distinct(), "benchmark-seeds")
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = hashed.select("doc_id", "text_hash", words_of("text").alias("words"))
    # Only places travel with the seeds; the words beside a hit are read again.
    hits = materialize(_seeds(texts, masks, "at").join(small_side(seeds), "seed")
                       .select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "item_id", "n",
                               (F.col("at") - F.col("item_at")).alias("start")).distinct(), "benchmark-hits")
    # The document's words beside the item; before its start and after its end there are none.
    start = F.col("start")
    beside = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.greatest(F.col("n") + F.least(start, F.lit(0)), F.lit(0)))
    same_row = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    hit = hashed.join(small_side(hits.select("hit_id", "hit_hash")), same_row, "left_semi").select("doc_id", "text_hash", words_of("text").alias("words"))
    found = (hit.join(small_side(hits), same_row)
             .select("doc_id", "item_id", "start", "n", beside.alias("beside")).distinct())
    named = items.select(F.col("item_id").alias("id"), F.col("words").alias("item"), F.size("words").alias("size"))
    pairs = found.join(small_side(named), F.col("item_id").eqNullSafe(F.col("id")) & (F.col("n") == F.col("size")))
    offset = F.greatest(-F.col("start"), F.lit(0))
    same = F.transform("item", lambda word, i: F.coalesce((F.get("beside", i - offset) == word) & (i >= offset), F.lit(False)).cast("int"))
    length = F.least(F.lit(OVERLAP_WORDS), F.col("n"))
    total = lambda xs: F.aggregate(xs, F.lit(0), lambda a, b: a + b)
    least = F.when(F.col("n") < MASKED_WORDS, F.col("n")).otherwise(EQUAL * length)
    overlaps = F.exists(F.sequence(F.lit(1), F.col("n") - length + 1), lambda i: total(F.slice("same", i, length)) >= least)
    return (pairs.withColumn("same", same).where(overlaps)
            .select("doc_id", "item_id", "start", total("same").alias("equal_words"), F.col("n").alias("item_words")).distinct())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that repeat a benchmark item. Documents without an id stay."""
    return without(docs, benchmark_overlaps(docs, benchmark))
