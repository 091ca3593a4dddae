"""Benchmark leaks against a plain comparison of every document with every item."""

import math
import random
from itertools import combinations

from tickwise.llm import decontaminate


def plain_overlaps(docs, items):
    """Every place where a document's words beside an item's are equal enough within 13 words in a row."""
    found = set()
    for doc_id, text in docs:
        words = (text or "").split()
        for item_id, other in items:
            item = (other or "").split()
            if len(item) < 5:
                continue
            span = min(13, len(item))
            for start in range(-len(item) + 1, len(words)):
                same = [0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(item)]
                least = len(item) if len(item) < 8 else 0.8 * span
                if any(sum(same[i:i + span]) >= least for i in range(len(item) - span + 1)):
                    found.add((doc_id, item_id, start, sum(same), len(item)))
    return found


def tables(spark, texts, items):
    docs = list(enumerate(texts))
    return docs, spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id bigint, text string, n int, seed string"), spark.createDataFrame(
        items, "item_id bigint, text string")


def test_any_words_that_may_be_replaced_leave_a_seed(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(1, 14)]
    texts = [" ".join("new" if i in gone else w for i, w in enumerate(text.split()))
             for n, text in items for gone in combinations(range(n), n - math.ceil(0.8 * n) if n >= 8 else 0)]
    docs, rows, benchmark = tables(spark, texts, items)
    found = {tuple(r) for r in decontaminate.benchmark_overlaps(rows, benchmark).collect()}
    assert found == plain_overlaps(docs, items) and len({r[0] for r in found}) == len(texts) - 4
    assert {r.item_id for r in decontaminate.too_short(benchmark).collect()} == {1, 2, 3, 4}


def test_overlaps_are_those_of_a_plain_comparison_with_or_without_broadcasts(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = [f"v{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 5, 7, 8, 9, 12, 14, 30])))) for i in range(40)] + [(40, None), (41, "")]
    texts = [None, "", "v1"]
    for _ in range(80):
        words = rng.choices(vocabulary, k=rng.randint(0, 60))
        item = rng.choice(items[:40])[1].split()
        kept = item[rng.choice([0, 0, 3]):]
        at = rng.randint(0, len(words))
        words[at:at] = ["other" if rng.random() < 0.06 else w for w in kept]
        texts.append(" ".join(words))
    texts += texts[-5:]
    docs, rows, benchmark = tables(spark, texts, items)
    expected = plain_overlaps(docs, items)
    found = {tuple(r) for r in decontaminate.benchmark_overlaps(rows, benchmark).collect()}
    # Seeds promise whole overlaps; partial ones at a document's edge may have too few places for one.
    missed = expected - found
    assert found <= expected and all(start < 0 or start + size > len((texts[i] or "").split()) for i, _, start, _, size in missed)
    monkeypatch.setattr(decontaminate, "small_side", lambda table: table)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert {tuple(r) for r in decontaminate.benchmark_overlaps(rows, benchmark).collect()} == found
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_documents_without_an_id_and_empty_tables(spark):
    text = "one two three four five six seven eight nine"
    rows = spark.createDataFrame([(None, text), (None, "another"), (1, text), (1, "same id, other text")], "doc_id bigint, text string")
    item = rows.where("doc_id = 1").selectExpr("doc_id item_id", "text").where("text like 'one%'")
    assert {r.doc_id for r in decontaminate.benchmark_overlaps(rows, item).collect()} == {None, 1}
    assert decontaminate.benchmark_overlaps(rows.limit(0), item).count() == decontaminate.benchmark_overlaps(rows, item.limit(0)).count() == 0
    assert decontaminate.drop_contaminated(rows, item.limit(0)).count() == 4
