"""Passages that documents share, wherever they stand in a text.

A text is searched by short paragraphs of its own making: stretches of 20 words
that start where the local words say so, so that a passage pasted into the middle
of a line gives the same paragraphs as its source. Paragraphs that collide in a
MinHash band are compared exactly, and what is removed follows from the connected
components: the first copy stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components, merge_labels
from tickwise.llm.frames import materialize, small_side, utf8
from tickwise.llm.sketches import shingle_hashes, word_hashes
from tickwise.session import ship_package

SHINGLE, SIMILARITY = 5, 0.8
#: Words of a paragraph; one starts within every SPREAD places, so any passage of 51 words holds a whole one.
PARAGRAPH, SPREAD = 20, 32
#: Words on either side of a paragraph that are compared too: within a shared passage, no word lies farther from a whole paragraph.
MARGIN = SPREAD - 1
#: MinHash bands and the rows of each. The 16 shingles of two paragraphs reach 0.8 with 15 in common, a similarity of
#: 0.88; such a pair meets in a band in 99 of 100 cases, equal ones always.
BANDS, ROWS = 3, 2
#: Paragraphs of one band that are compared in one go.
TILE = 2048
MULTIPLIERS = np.random.default_rng(11).integers(0, 2 ** 63, PARAGRAPH + BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
WORD = regex.compile(rb"[^\x20\x09-\x0D]+")


def _sliding(best, x: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest value of each ``width`` neighbours, for a power of two."""
    step = 1
    while step < width:
        x, step = best(x[:-step], x[step:]), step * 2
    return x


def paragraph_starts(shingles: np.ndarray) -> np.ndarray:
    """Places of the smallest hash among any SPREAD neighbours."""
    if len(shingles) <= SPREAD:
        return np.flatnonzero(shingles == shingles.min())[:1]
    low = np.pad(_sliding(np.minimum, shingles, SPREAD), SPREAD - 1)
    at = np.flatnonzero(_sliding(np.maximum, low, SPREAD) == shingles)
    # Of one word repeated over and over, paragraphs side by side are enough.
    chained = np.concatenate([[False], (np.diff(at) == 1) & (shingles[at[1:]] == shingles[at[:-1]])])
    link = np.arange(len(at))
    return at[(link - np.maximum.accumulate(np.where(chained, 0, link))) % PARAGRAPH == 0]


def minhash_bands(shingles: np.ndarray) -> np.ndarray:
    """A key for each band of each row of shingles."""
    least = np.stack([(shingles * m).min(axis=1) for m in MULTIPLIERS[PARAGRAPH:]], axis=1).reshape(-1, BANDS, ROWS)
    return (least * MULTIPLIERS[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)


def _paragraphs(batches):
    """The paragraphs of each text with their bands; of those at given ``places`` only, if there is such a column,
    with their shingles instead."""
    width = PARAGRAPH - SHINGLE + 1
    for batch in batches:
        wanted = batch.column("places") if "places" in batch.schema.names else None
        ids, places, digests, hashes = [], [], [], []
        for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text"))):
            words = word_hashes(text.as_py())
            if len(words) < PARAGRAPH:
                continue
            shingles = shingle_hashes(words, SHINGLE)
            at = wanted[i].values.to_numpy() if wanted else paragraph_starts(shingles[:len(words) - PARAGRAPH + 1])
            digest = (words[at[:, None] + np.arange(PARAGRAPH)] * MULTIPLIERS[:PARAGRAPH]).sum(axis=1, dtype=np.uint64)
            own = shingles[at[:, None] + np.arange(width)]
            ids.append(np.full(len(at), doc_id))
            places.append(at)
            digests.append(digest)
            hashes.append(own if wanted else minhash_bands(own))
        if ids:
            listed = lambda x: pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], np.int32), x.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(places), pa.int32()),
                 pa.array(np.concatenate(digests).view(np.int64)), listed(np.concatenate(hashes))],
                ["doc_id", "at", "digest", "hashes"])


def _paragraphs_of(docs: DataFrame, *places: str) -> DataFrame:
    return docs.select("doc_id", utf8("text").alias("text"), *places).mapInArrow(
        _paragraphs, "doc_id bigint, at int, digest bigint, hashes array<bigint>")


def _similar(batches):
    """Links between the paragraphs of each row that connect all similar pairs."""
    for batch in batches:
        links = []
        for row in batch.column("members"):
            digests = row.values.field("digest").to_numpy()
            sets = [np.unique(x.values.to_numpy()) for x in row.values.field("shingles")]
            flat, size = np.concatenate(sets), np.array([len(x) for x in sets])
            starts, labels = np.cumsum(size) - size, np.arange(len(sets))
            for i, own in enumerate(sets):
                if (labels == labels[i]).all():
                    continue
                shared = np.add.reduceat(np.isin(flat, own).astype(np.int64), starts)
                near = np.flatnonzero((shared >= SIMILARITY * (size + size[i] - shared)) & (labels != labels[i]))
                labels = merge_labels(labels, np.full(len(near), i), near)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            links.append((digests[moved], digests[labels[moved]]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[k] for x in links]) if links else [], pa.int64()) for k in (0, 1)],
                                         ["a", "b"])


def _similar_links(docs: DataFrame, colliding: DataFrame) -> DataFrame:
    """Links (a, b) between similar paragraphs, by digest, among the (band, digest, doc_id, at) that collide."""
    homes = colliding.groupBy("digest").agg(F.min(F.struct("doc_id", "at")).alias("home"))
    homes = materialize(homes.groupBy("home.doc_id").agg(F.collect_set("home.at").alias("places")), "paragraph-homes")
    sources = docs.select("doc_id", "text").join(small_side(homes.select("doc_id")), "doc_id", "left_semi").join(homes, "doc_id")
    sets = _paragraphs_of(sources, "places").dropDuplicates(["digest"]).select("digest", F.col("hashes").alias("shingles"))
    members = colliding.select("band", "digest").distinct()
    tiles = members.groupBy("band").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    # Each pair of a large band's tiles is compared; a band that fits one tile has a single pair.
    tile = F.pmod(F.xxhash64("digest"), "tiles").cast("int")
    paired = (members.join(tiles, "band").select("band", "digest", tile.alias("tile"), F.explode(F.expr("sequence(0, tiles - 1)")).alias("other"))
              .select("band", "digest", F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right")))
    together = paired.join(sets, "digest").groupBy("band", "left", "right").agg(F.collect_list(F.struct("digest", "shingles")).alias("members"))
    return together.select("members").mapInArrow(_similar, "a bigint, b bigint")


def _surroundings(batches):
    """The word hashes of each paragraph in ``places`` and of MARGIN words on either side; 0 where the text has none."""
    width = PARAGRAPH + 2 * MARGIN

    def joined(held):
        doc_ids, places, words = zip(*held)
        words = np.concatenate(words)
        ends = np.arange(0, words.nbytes + 1, 8 * width, np.int32)
        places = pa.concat_arrays(places).flatten()
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(doc_ids), pa.int64()), *places,
             pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(words)])],
            ["doc_id", "at", "first_doc_id", "first_at", "is_home", "words"])

    held, rows = [], 0
    for batch in batches:
        for doc_id, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("places")):
            words, places = np.pad(word_hashes(text.as_py()), MARGIN), places.values
            # Of rows that share a doc_id, a shorter text may lack some of the places.
            places = places.filter(pa.array(places.field("at").to_numpy() + width <= len(words)))
            held.append((np.full(len(places), doc_id), places, words[places.field("at").to_numpy()[:, None] + np.arange(width)]))
            rows += len(places)
            if rows >= 4096:
                yield joined(held)
                held, rows = [], 0
    if rows:
        yield joined(held)


def equal_stretch(own: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words around each paragraph (a row of ``own``) equal those around its first copy.

    Returns (start, end, shift): the columns of ``own`` from ``start`` to before ``end`` equal those of ``first``
    that lie ``shift`` farther right. The stretch goes through the paragraph's middle; of several shifts the
    longest one counts.
    """
    column, middle = np.arange(own.shape[1]), own.shape[1] // 2
    start, end, shift = (np.zeros(len(own), np.int64) for _ in range(3))
    rows = np.arange(len(own))
    for by in sorted(range(1 - PARAGRAPH, PARAGRAPH), key=abs):
        beside = np.zeros_like(first[rows])
        beside[:, max(0, -by):len(column) - max(0, by)] = first[rows, max(0, by):len(column) + min(0, by)]
        differ = (own[rows] != beside) | (own[rows] == 0)
        low = np.where(differ & (column <= middle), column + 1, 0).max(axis=1)
        high = np.where(differ & (column >= middle), column, len(column)).min(axis=1)
        longer = high - low > end[rows] - start[rows]
        start[rows[longer]], end[rows[longer]], shift[rows[longer]] = low[longer], high[longer], by
        if by == 0:  # equal paragraphs stand side by side as they are
            rows = rows[(low > MARGIN) | (high < MARGIN + PARAGRAPH)]
        if not len(rows):
            break
    return start, end, shift


def _stretches(batches):
    """The exact extent of each copied paragraph's match, in its own document and in the first one."""
    for batch in batches:
        own, first = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                      for c in ("words", "first_words")) if batch.num_rows else [np.zeros((0, PARAGRAPH + 2 * MARGIN), np.uint64)] * 2
        low, high, shift = equal_stretch(own, first)
        doc_id, at, first_doc_id, first_at = (batch.column(c).to_numpy() for c in ("doc_id", "at", "first_doc_id", "first_at"))
        start, first_start = at + low - MARGIN, first_at + low + shift - MARGIN
        # Paragraphs that overlap in one text are no copies of each other.
        good = (high - low >= SIMILARITY * PARAGRAPH) & ((doc_id != first_doc_id) | (first_start < start))
        columns = doc_id, start, start + high - low, first_doc_id, first_start
        yield pa.RecordBatch.from_arrays([pa.array(x[good].astype(np.int64)) for x in columns],
                                         ["doc_id", "start", "end", "first_doc_id", "first_start"])


def _exact_matches(docs: DataFrame, linked: DataFrame) -> DataFrame:
    """(doc_id, start, end, first_doc_id, first_start) for the paragraphs (doc_id, at, first_doc_id, first_at, is_home)."""
    places = materialize(linked.groupBy("doc_id").agg(F.collect_list(F.struct("at", "first_doc_id", "first_at", "is_home")).alias("places")),
                         "passage-places")
    texts = (docs.select("doc_id", utf8("text").alias("text")).join(small_side(places.select("doc_id")), "doc_id", "left_semi")
             .join(places, "doc_id"))
    around = materialize(texts.mapInArrow(
        _surroundings, "doc_id bigint, at int, first_doc_id bigint, first_at int, is_home boolean, words binary"), "passage-words")
    homes = around.where("is_home").select(F.col("doc_id").alias("first_doc_id"), F.col("at").alias("first_at"), F.col("words").alias("first_words"))
    copies = around.where("doc_id != first_doc_id or at != first_at").drop("is_home")
    return materialize(copies.join(homes, ["first_doc_id", "first_at"]).mapInArrow(
        _stretches, "doc_id bigint, start bigint, end bigint, first_doc_id bigint, first_start bigint").distinct(), "passage-matches")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of (doc_id, text) that stand in more than one document.

    Returns (doc_id, start, end, first_doc_id, is_first): words ``start`` to
    before ``end``, counted from 0, have their first copy in ``first_doc_id``;
    ``is_first`` marks that copy itself. Every passage of more than 50 words is
    found, as far as its words equal those of the first copy; shorter ones from
    20 words on may be. Words between two passages that differ from the first
    copy belong to neither. Words are runs of anything but ASCII white space, A-Z
    lower-cased. Null texts, texts of fewer than 20 words and rows without a
    doc_id have no passages; rows that share a doc_id count as one document.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("doc_id is not null")
    found = materialize(_paragraphs_of(docs), "paragraphs")
    banded = found.select("doc_id", "at", "digest", F.explode("hashes").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("digest").alias("low"), F.max("digest").alias("high"),
                                         F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first != last").select("band", (F.col("low") != F.col("high")).alias("differ")))
    colliding = materialize(banded.join(materialize(shared, "paragraph-bands"), "band"), "paragraph-collisions")
    classes = connected_components(_similar_links(docs, colliding.where("differ")))

    named = (colliding.select("doc_id", "at", "digest").distinct().join(classes, F.col("digest") == F.col("node"), "left")
             .select("doc_id", "at", "digest", F.coalesce("component", "digest").alias("component")))
    named = materialize(named, "paragraph-classes")
    # The first copy is the first equal paragraph or, for that one itself, the first similar one.
    homes = materialize(named.groupBy("digest", "component").agg(F.min(F.struct("doc_id", "at")).alias("home"), F.max("doc_id").alias("last")),
                        "paragraph-firsts")
    spread = (homes.groupBy("component").agg(F.min("home").alias("first"), F.max("last").alias("last"))
              .where("first.doc_id != last").select("component", "first"))
    firsts = materialize(homes.select("digest", "component", "home").join(spread, "component").select("digest", "home", "first"), "paragraph-spread")
    is_home = F.struct("doc_id", "at").eqNullSafe(F.col("home"))
    first = F.when(is_home, F.col("first")).otherwise(F.col("home"))
    matches = _exact_matches(docs, named.join(small_side(firsts), "digest").select(
        "doc_id", "at", first["doc_id"].alias("first_doc_id"), first["at"].alias("first_at"), is_home.alias("is_home")))

    copies = matches.select("doc_id", "start", "end", "first_doc_id", F.lit(False).alias("is_first"))
    originals = matches.select(F.col("first_doc_id").alias("doc_id"), F.col("first_start").alias("start"),
                               (F.col("first_start") + F.col("end") - F.col("start")).alias("end"), "first_doc_id", F.lit(True).alias("is_first"))
    kind = ["doc_id", "first_doc_id", "is_first"]
    order = Window.partitionBy(*kind).orderBy("start")
    apart = F.coalesce(F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (copies.union(originals).groupBy(*kind, "start").agg(F.max("end").alias("end"))
            .withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(order))
            .groupBy(*kind, "passage").agg(F.min("start").cast("int").alias("start"), F.max("end").cast("int").alias("end"))
            .select("doc_id", "start", "end", "first_doc_id", "is_first"))


def _cut(batches):
    for batch in batches:
        texts = []
        for text, cuts in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist()):
            at, kept, done = [m.span() for m in WORD.finditer(text)], [], 0
            for cut in sorted(cuts, key=lambda c: c["start"]):
                if at[cut["end"] - 1][1] > done:
                    kept.append(text[done:max(done, at[cut["start"]][0])])
                    done = at[cut["end"] - 1][1]
            texts.append(b"".join([*kept, text[done:]]).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left only where it stands first; n_chars, if there, is set anew.

    Rows that share a doc_id but not their text keep their texts whole.
    """
    cuts = materialize(repeated_passages(docs).where("not is_first").groupBy("doc_id")
                       .agg(F.collect_list(F.struct("start", "end")).alias("cuts")), "passage-cuts")
    version = F.xxhash64("text")
    one_text = (docs.select("doc_id", "text").join(small_side(cuts.select("doc_id")), "doc_id", "left_semi")
                .groupBy("doc_id").agg(F.min(version).alias("low"), F.max(version).alias("high")).where("low = high"))
    cuts = materialize(cuts.join(one_text.select("doc_id"), "doc_id"), "passage-cuts")
    shorter = "_".join(["shorter", *docs.columns])  # longer than the name of any column
    texts = (docs.select("doc_id", utf8("text").alias("text")).join(small_side(cuts), "doc_id").dropDuplicates(["doc_id"])
             .mapInArrow(_cut, "doc_id bigint, text string").withColumnRenamed("text", shorter))
    changed = docs.join(materialize(texts, "passage-texts"), "doc_id", "left")
    new = {"text": F.coalesce(shorter, "text")} | (
        {"n_chars": F.when(F.col(shorter).isNull(), F.col("n_chars")).otherwise(F.length(shorter))} if "n_chars" in docs.columns else {})
    return changed.select(*[new[c].alias(c) if c in new else c for c in docs.columns])
