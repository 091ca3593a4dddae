"""Licence notices in whole texts, by a positional index of their rarest words.

Each notice is looked up by its words of highest inverse document frequency in
the corpus. Where these stand in a file at the notice's own distances, the file's
words there are compared with the notice, and its key phrases must be complete.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import words_of

#: Rarest words by which a notice is looked up, and how many must stand at its distances.
ANCHORS, AGREEING = 3, 2
#: Smallest part of a notice's words that must stand in their places.
COVERAGE = 0.8


class Notice(NamedTuple):
    """A licence's wording: its words in lower case, and the phrases that can't be missing."""
    label: str
    words: str
    key_phrases: tuple[str, ...]


NOTICES = (
    Notice("mit", "released under the mit license", ("the mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           ("permission is hereby granted free of charge",)),
    Notice("apache-2", "licensed under the apache license version 2 0", ("apache license version 2",)),
    Notice("gpl-3", "licensed under the gnu general public license version 3",
           ("gnu general public license", "version 3")),
    Notice("gpl-3", "the terms of the gnu general public license as published by the free software foundation either version 3",
           ("gnu general public license", "version 3")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           ("redistribution and use in source and binary forms",)),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
           ("creative commons attribution noncommercial",)),
)


def document_frequency(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of a fixed vocabulary occurs."""
    held = docs.select(F.explode(F.array_intersect(words_of("text"), F.lit(vocabulary))).alias("word"))
    return dict(held.groupBy("word").count().collect())


def _anchors(words: list[str], frequency: dict[str, int], n: int) -> list[int]:
    """Places of a notice's ``n`` words of lowest document frequency."""
    return sorted({words.index(w) for w in words}, key=lambda i: (frequency.get(words[i], 0), i))[:n]


def find_notices(docs: DataFrame, phrases: dict[str, str], notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence places of every document.

    ``phrases`` maps exact phrases to labels: each place where a phrase's words
    stand consecutively counts. ``notices`` are matched by their rarest words and
    may differ in some words. Returns a row for each row of ``docs``: doc_id,
    n_words, n_phrases (places of phrases), first_word and last_word (their
    smallest and largest start, words counted from 0), phrase_labels, labels
    (sorted arrays) and score (the largest covered part of a found notice, 1 for
    a phrase, 0 for none). Null and empty texts have no words. Rows with the
    same doc_id get the places of all of them.
    """
    known = [Notice(label, phrase, (phrase,)) for phrase, label in phrases.items()] + list(notices)
    split = [n.words.split() for n in known]
    frequency = document_frequency(docs, sorted({w for words in split for w in words}))
    postings: dict[str, list[Column]] = {}
    for i, words in enumerate(split):
        for at in _anchors(words, frequency, 1 if i < len(phrases) else ANCHORS):
            postings.setdefault(words[at], []).append(F.struct(F.lit(i).alias("notice"), F.lit(at).alias("place")))
    index = F.create_map(*[x for word, found in postings.items() for x in (F.lit(word), F.array(*found))])
    wording = F.array(*[F.lit(words) for words in split])

    texts = docs.select("doc_id", words_of("text").alias("words"))
    hits = (texts.select("doc_id", "words", F.posexplode("words").alias("at", "word"))
            .where(F.col("word").isin(list(postings)))
            .select("doc_id", "words", "at", F.explode(index[F.col("word")]).alias("hit"))
            .select("doc_id", "hit.notice", "hit.place", (F.col("at") - F.col("hit.place")).alias("start"), "words")
            .where("start >= 0")
            .select("doc_id", "notice", "place", "start",
                    F.slice("words", F.col("start") + 1, F.size(wording[F.col("notice")])).alias("part")))
    places = (hits.groupBy("doc_id", "notice", "start", "part").agg(F.size(F.collect_set("place")).alias("agreeing"))
              .withColumn("is_phrase", F.col("notice") < len(phrases))
              .where(F.col("is_phrase") | (F.col("agreeing") >= AGREEING)))
    same = F.zip_with("part", wording[F.col("notice")], lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    covered = F.aggregate(same, F.lit(0), lambda n, x: n + x) / F.size(wording[F.col("notice")])
    padded = F.concat(F.lit(" "), F.array_join("part", " "), F.lit(" "))
    keys = F.array(*[F.lit([f" {p} " for p in n.key_phrases]) for n in known])
    labels = F.lit([n.label for n in known])
    found = (places.withColumn("covered", covered)
             .where((F.col("covered") >= F.when(F.col("is_phrase"), 1.0).otherwise(COVERAGE))
                    & F.forall(keys[F.col("notice")], lambda k: F.contains(padded, k)))
             .withColumn("label", labels[F.col("notice")])
             .groupBy(F.col("doc_id").alias("id"))
             .agg(F.count_if("is_phrase").alias("n_phrases"),
                  F.min(F.when(F.col("is_phrase"), F.col("start"))).cast("bigint").alias("first_word"),
                  F.max(F.when(F.col("is_phrase"), F.col("start"))).cast("bigint").alias("last_word"),
                  F.array_sort(F.collect_set(F.when(F.col("is_phrase"), F.col("label")))).alias("phrase_labels"),
                  F.array_sort(F.collect_set("label")).alias("labels"), F.max("covered").alias("score")))
    counted = docs.select("doc_id", F.size(words_of("text")).cast("bigint").alias("n_words"))
    none = F.array().cast("array<string>")
    return (counted.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", "n_words", F.coalesce("n_phrases", F.lit(0)).alias("n_phrases"), "first_word", "last_word",
                    F.coalesce("phrase_labels", none).alias("phrase_labels"), F.coalesce("labels", none).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
