"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

from tickwise.llm.collocations import collocations, score


def plain_collocations(rows, min_count, longest=3):
    counts = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    totals = Counter()
    for (lang, phrase), n in counts.items():
        totals[lang] += n * (len(phrase) == 1)
    found = set()
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < min_count:
            continue
        inside = lambda longer: any(longer[i:i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
        if any(g == lang and len(p) > len(phrase) and n >= min_count and 100 * n >= 50 * a and inside(p) for (g, p), n in counts.items()):
            continue
        score, k = min((10 ** 6 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
        found.add((lang, " ".join(phrase), a, counts[lang, phrase[:k]], counts[lang, phrase[k:]], totals[lang], score))
    return found


def test_phrases_and_scores_are_those_of_a_plain_count(spark):
    rng = random.Random(2)
    words = ["Ab", "ab", "c", "é", "漢字", "d.", "e,", "f\tg", "h\n", "i!j", "\x01", "k\x0bl", "no break", " "]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("xx", "one two three " * 30), ("yy", "w " * 200)] + [("en", "same old story")] * 12
    docs = spark.createDataFrame([(g, t, 1, "x") for g, t in rows], "lang string, text string, count int, phrase string").repartition(5)
    for longest in (2, 3, 4):
        assert {tuple(r) for r in collocations(docs, longest, 4).collect()} == plain_collocations(rows, 4, longest)
    assert collocations(docs.limit(0)).count() == collocations(docs.where("text = ''")).count() == 0


def test_products_beyond_64_bits_are_exact(spark):
    a, l, r = 3_000_000_000_001, 3_000_000_000_007, 4_000_000_000_009
    assert spark.createDataFrame([(a, l, r)], "a bigint, l bigint, r bigint").select(score("a", "l", "r")).first()[0] == 10 ** 6 * a * a // (l * r)
