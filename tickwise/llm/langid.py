"""Language identification: sparse logistic regression on character n-grams.

Character n-grams are hashed into a fixed number of buckets and weighted by TF-IDF.
The weights are learned by follow-the-regularised-leader with L1 and L2 penalties,
and the probabilities are calibrated by a temperature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.frames import materialize, small_side, without
from tickwise.session import ship_package

BUCKET_BITS = 16
ORDERS = 3
#: Most labelled documents of each language that the weights are fitted on; of these one in five calibrates.
SAMPLE = 500
ALPHA, BETA, L1, L2, EPOCHS = 0.5, 1.0, 0.02, 0.001, 3
#: Term frequencies count in units of one twentieth, so that the penalties suit them.
SCALE = 20
UNKNOWN = "und"
#: Texts whose likeliest language is less probable than this are in none of them. Of 10,000 labelled texts none scored lower.
LEAST_SCORE = 0.35


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of all runs of 1 to ORDERS characters of the text in lower case."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    out, run = [], np.zeros(len(chars), np.uint32)
    for n in range(min(ORDERS, len(chars))):
        run = (run[:len(chars) - n] + chars[n:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        run ^= run >> np.uint32(15)
        out.append(run >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(out) if out else run


def document_frequency(docs: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs, over all rows; the last entry is the number of texts."""
    def count(batches):
        total, seen = np.zeros((1 << BUCKET_BITS) + 1, np.int64), np.zeros(1 << BUCKET_BITS, bool)
        for batch in batches:
            for text in batch.column("text"):
                seen[ngram_buckets(text.as_py())] = True
                at = np.flatnonzero(seen)
                total[at] += 1
                seen[at] = False
            total[-1] += batch.num_rows
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], ["bucket", "n"])

    rows = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    total = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # as many rows as there are buckets at most
        total[bucket] = n
    return total


class LanguageModel(NamedTuple):
    languages: list[str]
    #: A row for each bucket, IDF included.
    weights: np.ndarray
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        buckets = ngram_buckets(text)
        logits = sum((self.weights[buckets[i:i + 65536]].sum(axis=0, dtype=np.float64)
                      for i in range(0, len(buckets), 65536)), np.zeros(len(self.languages)))
        return softmax(SCALE * logits / max(1, len(buckets)) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(samples: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int) -> np.ndarray:
    """Weights (bucket, language) of follow-the-regularised-leader over (buckets, TF-IDF values, language)."""
    z = np.zeros((1 << BUCKET_BITS, n_languages))
    squares = np.zeros_like(z)

    def current(at):
        return np.where(np.abs(z[at]) <= L1, 0, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(squares[at])) / ALPHA + L2))

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(samples)):
            at, x, y = samples[i]
            w = current(at)
            error = softmax(x @ w)
            error[y] -= 1
            g = np.outer(x, error)
            more = squares[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(squares[at])) / ALPHA * w
            squares[at] = more
    return current(slice(None))


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from (doc_id, text, lang). Document frequencies come from all rows, weights from up to ``sample``
    rows of each language, those of smallest doc_id hash. Rows without lang only count for the frequencies."""
    ship_package(labelled.sparkSession)
    frequency = document_frequency(labelled)
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    ids = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    sizes = materialize(ids.groupBy("lang").agg(F.count(F.lit(1)).alias("size")), "language-sizes")
    # The hashes are even, so the smallest lie in a known share of their range: only about twice the sample is ranked.
    place = F.xxhash64("doc_id") / 2.0 ** 64 + 0.5
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (ids.join(small_side(sizes), "lang").where(place * F.col("size") <= 2 * sample + 50)
              .withColumn("rank", rank).where(F.col("rank") <= sample))
    chosen = materialize(chosen.select("doc_id", "rank"), "language-sample")

    def features(batches):
        for batch in batches:
            found = [np.unique(ngram_buckets(x.as_py()), return_counts=True) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("rank"), pa.array([a.astype(np.int32) for a, _ in found], pa.list_(pa.int32())),
                 pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32()))], ["lang", "rank", "at", "n"])

    rows = (labelled.where("lang is not null and text is not null").join(small_side(chosen), "doc_id")
            .select("text", "lang", "rank").mapInArrow(features, "lang string, rank int, at array<int>, n array<int>").toArrow())
    rows = rows.sort_by([("lang", "ascending"), ("rank", "ascending")])
    languages = sorted(set(rows["lang"].to_pylist()))
    samples = [(at, SCALE * n / max(1, n.sum()) * idf[at], languages.index(lang)) for lang, at, n in zip(
        rows["lang"].to_pylist(), (x.values.to_numpy() for x in rows["at"]), (x.values.to_numpy() for x in rows["n"]))]
    held = [s for s, rank in zip(samples, rows["rank"].to_pylist()) if rank % 5 == 0]
    weights = fit([s for s, rank in zip(samples, rows["rank"].to_pylist()) if rank % 5], len(languages))
    temperature = 1.0
    if held:
        logits = np.array([x @ weights[at] for at, x, _ in held])
        truth = np.arange(len(held)), np.array([y for *_, y in held])
        loss = lambda t: -np.log(np.maximum(softmax(logits / t)[truth], 1e-12)).mean()
        temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), temperature)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its whole text alone.

    ``score`` is the language's calibrated probability. A text that is null or
    has no letter, or a model without languages, gives ``und`` with score 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tuple(model))  # its size is set by BUCKET_BITS and the number of languages

    def label(batches):
        known = LanguageModel(*shared.value)
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text").to_pylist():
                if text is None or not known.languages or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    p = known.probabilities(text)
                    names.append(known.languages[int(p.argmax())])
                    scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id bigint, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` (doc_id, text, lang) without those in no known language.

    These are the texts that have no letter, or are null, and those whose likeliest language has a
    probability below ``least_score``. Without any labels, only texts without letters go.
    """
    model = train(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return without(docs, predict(docs, model).where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_score)))
