"""Stretches that repeat themselves, against a plain search."""

import random

import numpy as np

from tickwise.llm.runs import find_runs, runs_of


def plain_runs(words, min_words=12):
    """(start, length, period) by comparing every word with the one a period further on."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(min_words, 2 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words_are_those_of_a_plain_search():
    rng = random.Random(3)
    for _ in range(1500):
        words = rng.choices(range(rng.choice([1, 2, 3, 40])), k=rng.randint(0, 90))
        if words and rng.random() < 0.5:
            a, p = rng.randrange(len(words)), rng.randint(1, 20)
            for i in range(a + p, len(words)):
                words[i] = words[i - p]
        shortest = rng.choice([2, 6, 7, 12])
        got = runs_of(np.array([1000, *words, 1001]), shortest) - [1, 0, 0]
        assert [tuple(r) for r in got.tolist()] == plain_runs(words, shortest)


def test_long_texts_of_few_words_take_no_quadratic_time():
    assert len(runs_of(np.array([9, *[1] * 30_000, 10]))) == 1
    phrase = [1, 2, 3, 4, 5, 6, 1, 2, 3, 4, 5, 6]
    lines = [x for i in range(4000) for x in (*phrase, 100 + i)]
    assert len(runs_of(np.array([9, *lines, 10]))) == 4000


def test_every_row_gets_its_runs_and_collapsed_text(spark):
    texts = [None, "", " \t\n", "one two", "a b c é 漢 " * 8, "x " + "a b " * 9 + "y", "x " + "a b " * 9 + "y", "w " * 12, "w " * 11,
             " ".join(map(str, range(3000))) + " 0 1 2 3 4 5 6 7 8"]
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, runs int, period string")
    got = sorted(find_runs(rows).collect())
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        again = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in again).decode()
    assert find_runs(rows.limit(0)).count() == 0
    assert find_runs(rows.union(rows)).count() == 2 * len(texts)
