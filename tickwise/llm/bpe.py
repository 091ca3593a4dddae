"""Byte-level BPE encoding and decoding with a given rank file.

All distinct words of a block of documents are encoded together: an inverted
index from merge rank to the places where that merge applies is worked off in
rank order, and each merge updates only the pairs beside it.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.frames import blocks
from tickwise.session import ship_package

#: Splits a text into words before merging; merges never cross a word's ends.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose words are encoded together.
BLOCK_BYTES = 5 << 20
#: Pairs that are looked up at a time, so that the arrays in between stay small.
PAIRS_AT_ONCE = 1 << 16
NEVER = np.iinfo(np.int32).max


class MergeTable:
    """The tokens of a rank file, and for each pair of tokens the token they merge into."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines() or ())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(self.ranks[t[:i]] << 32) | self.ranks[t[i:]]: rank for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32)

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or NEVER."""
        rank = np.full(len(left), NEVER, np.int32)
        for i in range(0, len(left) if len(self.keys) else 0, PAIRS_AT_ONCE):
            some = slice(i, i + PAIRS_AT_ONCE)
            key = (left[some].astype(np.int64) << 32) | right[some]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank[some] = np.where(self.keys[at] == key, self.merged[at], NEVER)
        return rank

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after the other, and where each word's ids start (one more at the end)."""
        if not words:
            return np.zeros(0, "<u4"), np.zeros(1, np.int64)
        whole = np.array([self.ranks.get(w, -1) for w in words], np.int64)
        data = b"".join(w if rank < 0 else w[:1] for w, rank in zip(words, whole.tolist()))
        ends = np.cumsum([len(w) if rank < 0 else 1 for w, rank in zip(words, whole.tolist())], dtype=np.int64)
        n = len(data)
        token = np.append(self.of_byte[np.frombuffer(data, np.uint8)], 0)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        # Place n stands for "nothing there"; its pair never merges.
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1], before[starts], after[n] = n, n, n
        pair = np.full(n + 1, NEVER, np.int32)
        inner = np.flatnonzero(after[:n] < n).astype(np.int32)
        pair[inner] = self.merge_rank(token[inner], token[inner + 1])

        places: dict[int, list[np.ndarray]] = defaultdict(list)

        def note(at):
            at = at[pair[at] != NEVER]
            if len(at):
                at = at[np.argsort(pair[at], kind="stable")]
                ranks = pair[at]
                first = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
                for rank, some in zip(ranks[np.append(0, first)].tolist(), np.split(at, first)):
                    if rank not in places:
                        heapq.heappush(due, rank)
                    places[rank].append(some)

        due: list[int] = []
        note(inner)
        del inner
        while due:
            rank = heapq.heappop(due)
            at = np.concatenate(places.pop(rank))
            at = np.unique(at[pair[at] == rank])
            if not len(at):
                continue
            # In a chain of overlapping pairs (aaaa) every other one merges, from the left.
            chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
            if chained.any():
                link = np.arange(len(at))
                at = at[(link - np.maximum.accumulate(np.where(chained, 0, link))) % 2 == 0]
            gone = after[at]
            token[at], after[at] = rank, after[gone]
            before[after[at]] = at
            pair[gone], token[gone] = NEVER, -1
            touched = np.concatenate([at, before[at]])
            touched = np.unique(touched[touched < n])
            has_next = after[touched] < n
            pair[touched[~has_next]] = NEVER
            touched = touched[has_next]
            pair[touched] = self.merge_rank(token[touched], token[after[touched]])
            note(touched)
        token[starts] = np.where(whole >= 0, whole, token[starts])
        left = token[:n] >= 0
        count = np.concatenate([[0], np.cumsum(left, dtype=np.int32)], dtype=np.int32)
        return token[:n][left].astype("<u4"), count[np.append(starts, n)].astype(np.int64)


@lru_cache(maxsize=2)
def merge_table(rank_file: bytes) -> MergeTable:
    return MergeTable(rank_file)


def ship_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Send a rank file, whose size doesn't depend on any data, to all executors."""
    ship_package(spark)
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks: Broadcast, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, n_tokens, token_ids) of every row's whole text.

    ``token_ids`` holds little-endian unsigned 32-bit integers one after the
    other (``numpy.frombuffer(token_ids, "<u4")``). Special tokens in a text are
    ordinary text. Null and empty texts have no tokens; rows are never merged,
    whatever their doc_id.
    """
    def encode_block(block):
        table, split = merge_table(ranks.value), regex.compile(pattern)
        number: dict[str, int] = defaultdict()
        number.default_factory = number.__len__
        docs_words = [np.fromiter(map(number.__getitem__, split.findall(x.as_py())), np.int32)
                      for x in block.column("text")]
        words = [w.encode() for w in number]
        number.clear()
        ids, start = table.encode_words(words)
        length, out = np.diff(start), []
        for words in docs_words:
            n = length[words]
            shift = np.repeat(start[words] - (np.cumsum(n) - n), n)
            out.append(ids[shift + np.arange(len(shift))].tobytes())
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id").combine_chunks(), pa.array([len(x) // 4 for x in out], pa.int64()),
             pa.array(out, pa.binary())], ["doc_id", "n_tokens", "token_ids"])

    def encode_blocks(batches):
        # Nothing of a block but its result is held while the next one is read.
        yield from map(encode_block, blocks(batches, BLOCK_BYTES))

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode_blocks, "doc_id bigint, n_tokens bigint, token_ids binary")


def decode(encoded: DataFrame, ranks: Broadcast) -> DataFrame:
    """``encoded`` with the bytes that its ``token_ids`` stand for as column ``decoded``.

    No tokens, or null, give no bytes.
    """
    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        token = merge_table(ranks.value).tokens.__getitem__
        return pa.array([b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())) for x in ids.to_pylist()], pa.binary())

    return encoded.withColumn("decoded", decoded("token_ids"))
