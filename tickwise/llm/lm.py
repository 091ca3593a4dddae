"""Word bigram model by deleted interpolation, learned and applied at corpus size.

Texts are kept as blocks of word numbers. Each block asks for the corpus counts of
its own distinct words and word pairs only; questions are grouped by key range, so
no task ever holds the whole model. The shares of pair, word and uniform estimates
depend on how often the context was seen; they are learned by expectation-
maximisation on the training tokens, each scored as if it had been left out.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickwise.llm.frames import blocks, materialize, utf8
from tickwise.session import ship_package

#: Stands after each text's last word, and before its first one. No word has a line feed in it.
END = b"\n"
BLOCK_BYTES = 8 << 20
WORDS, PAIRS = 0, 1
#: Steps per power of two at which estimates are told apart while the shares are learned.
FINENESS = 4
ITERATIONS = 60


def _number_words(batches):
    """A row for each block of texts: its documents, and their tokens as numbers into the block's sorted word hashes."""
    for block in blocks(batches, BLOCK_BYTES):
        number: dict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        texts = []
        for text in block.column("text"):
            words = text.as_py().lower().split()
            words.append(END)
            texts.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
        hashes = np.fromiter(map(xxh3_64_intdigest, number), np.uint64, len(number))
        order = np.argsort(hashes)
        place = np.empty(len(order), "<u4")
        place[order] = np.arange(len(order))
        yield pa.RecordBatch.from_pylist([{
            "block": uuid.uuid4().int >> 65, "doc_id": block.column("doc_id").to_pylist(), "learned": block.column("learned").to_pylist(),
            "length": [len(x) for x in texts], "token": place[np.concatenate(texts)].tobytes(), "word": hashes[order].tobytes(),
        }], schema=pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())),
                              ("length", pa.list_(pa.int32())), ("token", pa.binary()), ("word", pa.binary())]))


class Block:
    """One block's tokens, each with its context, and the distinct keys that it needs counts of."""

    def __init__(self, row: dict):
        self.doc_id, self.length = row["doc_id"], np.array(row["length"], np.int64)
        self.learned = np.array(row["learned"], bool)
        self.token = np.frombuffer(row["token"], "<u4")
        self.word = np.frombuffer(row["word"], "<u8")
        self.context = np.roll(self.token, 1)  # the last token is an end, as is the one before any text
        pair = self.word[self.context] * np.uint64(0x9E3779B97F4A7C15)
        pair = ((pair ^ (pair >> np.uint64(31))) + self.word[self.token]) * np.uint64(0xBF58476D1CE4E5B9)
        self.pair_key, self.pair = np.unique(pair ^ (pair >> np.uint64(29)), return_inverse=True)

    def learned_tokens(self) -> np.ndarray:
        return np.repeat(self.learned, self.length)


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as bytes, all highest ones first: these hardly differ, and so compress well."""
    return keys.view(np.uint8).reshape(-1, 8).T[::-1].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1)[::-1].T).view("<u8").ravel()


def _small(x: np.ndarray) -> bytes:
    """Counts in the fewest bytes that hold the largest."""
    return x.astype(np.min_scalar_type(int(x.max()))).tobytes()


def _counts_in(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // n}")


def _questions(batches, ranges):
    """A row for each key range with keys of a block: the keys, and how often the block's training texts have them."""
    edges = np.array([i * 2 ** 64 // ranges for i in range(1, ranges)], np.uint64)
    for batch in batches:
        for row in batch.to_pylist():
            block = Block(row)
            use = block.learned_tokens()
            for kind, keys, at in ((WORDS, block.word, block.token), (PAIRS, block.pair_key, block.pair)):
                counts = np.bincount(at[use], minlength=len(keys))
                cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * len(rows), pa.int64()), pa.array([kind] * len(rows), pa.int32()),
                    pa.array([i for i, *_ in rows], pa.int32()), pa.array([_pack(keys[a:b]) for _, a, b in rows], pa.binary()),
                    pa.array([_small(counts[a:b]) for _, a, b in rows], pa.binary())], ["block", "kind", "range", "keys", "counts"])


ANSWER = "block bigint, kind int, range int, n int, totals binary, distinct bigint, occurrences bigint"


def _answers(asked: pa.Table) -> pa.Table:
    """Corpus totals for the keys of all questions in one range; the first row also has the range's own sums."""
    sizes = [len(x.as_py()) // 8 for x in asked["keys"]]
    keys = np.concatenate([_unpack(x.as_py()) for x in asked["keys"]])
    counts = np.concatenate([_counts_in(x.as_py(), n) for x, n in zip(asked["counts"], sizes)])
    distinct, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.uint64)
    kept = [_small(part) for part in np.split(total[at], np.cumsum(sizes)[:-1])]
    once = lambda x: pa.array([int(x)] + [0] * (len(sizes) - 1), pa.int64())
    return pa.table({"block": asked["block"], "kind": asked["kind"], "range": asked["range"], "n": pa.array(sizes, pa.int32()),
                     "totals": pa.array(kept, pa.binary()), "distinct": once((total > 0).sum()), "occurrences": once(total.sum())})


def _counts(row: dict, answers: pa.Table) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
    """A block with each token's counts in the corpus: of its word, its context and both together."""
    block = Block(row)
    found: dict[int, list[np.ndarray]] = {WORDS: [], PAIRS: []}
    for x in sorted(answers.select(["kind", "range", "n", "totals"]).to_pylist(), key=lambda x: x["range"]):
        found[x["kind"]].append(_counts_in(x["totals"], x["n"]).astype(np.float64))
    word, pair = np.concatenate(found[WORDS]), np.concatenate(found[PAIRS])
    return block, word[block.token], word[block.context], pair[block.pair]


def _ratio(a: np.ndarray, b) -> np.ndarray:
    return np.divide(a, b, out=np.zeros(len(a)), where=np.broadcast_to(b, a.shape) > 0)


def _context_class(count: np.ndarray) -> np.ndarray:
    """Contexts of similar frequency have one class: the power of two."""
    return np.log2(count + 1).astype(np.int64)


def _steps(p: np.ndarray) -> np.ndarray:
    """An estimate's size on a logarithmic scale, 0 or less; 1 for an estimate of zero."""
    return np.where(p > 0, np.round(np.log2(np.where(p > 0, p, 1)) * FINENESS), 1).astype(np.int64)


def _left_out(rows: pa.Table, answers: pa.Table, total: int) -> pa.Table:
    """How many training tokens have which estimates when they themselves are not counted."""
    block, word, context, pair = _counts(rows.to_pylist()[0], answers)
    use = block.learned_tokens()
    word, context, pair = word[use] - 1, context[use] - 1, pair[use] - 1
    context = np.maximum(context, 0)
    # All three in one number; estimates have fewer than 1,000 steps.
    kind = (_context_class(context) * 1000 + 1 - _steps(_ratio(pair, context))) * 1000 + 1 - _steps(word / max(1, total - 1))
    kind, n = np.unique(kind, return_counts=True)
    return pa.table({"context": kind // 1_000_000, "pair": 1 - kind // 1000 % 1000, "word": 1 - kind % 1000, "n": n.astype(np.int64)})


def learn_shares(kinds: np.ndarray, vocabulary: int) -> np.ndarray:
    """Shares (context class, [pair, word, uniform]) by expectation-maximisation over rows (context, pair, word, n)."""
    context, pair, word, n = kinds.T
    size = lambda steps: np.where(steps > 0, 0, 2.0 ** (np.minimum(steps, 0) / FINENESS))
    estimates = np.stack([size(pair), size(word), np.full(len(n), 1 / (vocabulary + 1))], axis=1)
    shares = np.full((64, 3), 1 / 3)
    for _ in range(ITERATIONS):
        part = shares[context] * estimates
        part *= (n / part.sum(axis=1))[:, None]
        new = np.full((64, 3), 1e-3)  # no share ever gets to nothing
        np.add.at(new, context, part)
        shares = new / new.sum(axis=1, keepdims=True)
    return shares


SCORES = ("doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double")


def _score(rows: pa.Table, answers: pa.Table, total: int, vocabulary: int, shares: np.ndarray) -> pa.Table:
    block, word, context, pair = _counts(rows.to_pylist()[0], answers)
    share = shares[_context_class(context)]
    share = np.where((context > 0)[:, None], share, share * [0, 1, 1] / share[:, 1:].sum(axis=1, keepdims=True))
    p = share[:, 0] * _ratio(pair, context) + share[:, 1] * word / max(1, total) + share[:, 2] / (vocabulary + 1)
    starts = np.concatenate([[0], np.cumsum(block.length)[:-1]])
    by_text = lambda x: np.add.reduceat(x, starts)
    return pa.table({"doc_id": pa.array(block.doc_id, pa.int64()), "learned": block.learned, "n_tokens": block.length,
                     "n_known": by_text((word > 0).astype(np.int64)),
                     "base_score": by_text(np.log10((word + 1) / (total + vocabulary + 1))), "score": by_text(np.log10(p))})


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of (doc_id, text, learned) by a model of the rows where ``learned`` is true.

    Returns doc_id, learned, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by add-one word counts) and score
    (that of the interpolated model). Tokens are the words between ASCII white
    space, A-Z lower-cased, and one end. Null and empty texts have the end only; a
    null ``learned`` is false. With nothing to learn from, all scores are 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", F.coalesce("learned", F.lit(False)).alias("learned"), utf8("text").alias("text"))
    texts = materialize(rows.mapInArrow(_number_words, "block bigint, doc_id array<bigint>, learned array<boolean>, "
                                        "length array<int>, token binary, word binary"), "lm-texts")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * texts.rdd.getNumPartitions())
    asked = texts.mapInArrow(partial(_questions, ranges=ranges), "block bigint, kind int, range int, keys binary, counts binary")
    answers = materialize(asked.groupBy("kind", "range").applyInArrow(_answers, ANSWER), "lm-counts")
    vocabulary, total = (x or 0 for x in answers.where(F.col("kind") == WORDS).agg(F.sum("distinct"), F.sum("occurrences")).first())

    together = texts.groupBy("block").cogroup(answers.groupBy("block"))
    kinds = together.applyInArrow(lambda a, b: _left_out(a, b, total), "context bigint, pair bigint, word bigint, n bigint")
    # The number of rows is bounded by the steps between the smallest and the largest estimates, not by the corpus.
    kinds = materialize(kinds.groupBy("context", "pair", "word").agg(F.sum("n").alias("n")), "lm-estimates").collect()
    shares = learn_shares(np.array(kinds, np.int64).reshape(-1, 4), vocabulary)
    return together.applyInArrow(lambda a, b: _score(a, b, total, vocabulary, shares), SCORES).select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")
