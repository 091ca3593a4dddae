"""Each text operator on small made-up rows, against a plain version of the same result."""

import base64
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import tiktoken
import xxhash

from tickwise.llm import archive, bpe, components, decontaminate, langid, licenses, lm, passages, simhash, sketches, urls

DOCS = "doc_id bigint, text string, lang string, word string, n int, digest string"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(rng.choices(VOCABULARY, k=n))


PASSAGE, LONG = prose(60), prose(9000)
TEXTS = [None, "", " \n\t ", "One", "Two words", "one", prose(80), LONG, LONG + " end", LONG, "12 34", "é́ 漢字 🙂 don't",
         f"{prose(30)} {PASSAGE} {prose(40)}", f"{prose(3)} {PASSAGE}", prose(200), "word " * 300]


def docs(spark, texts=TEXTS):
    """The texts under rising ids, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i * 3, t, "en" if i % 2 else None, "x", 1, "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def ranks(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.ship_ranks(spark, path)


def test_empty_tables_and_nulls_give_whole_results(spark, ranks, scratch):
    empty, odd = docs(spark, []), docs(spark, [None, "", None]).union(docs(spark, [None, ""]))
    jobs = [simhash.near_duplicates, lambda d: bpe.decode(bpe.encode(d, ranks), ranks),
            lambda d: licenses.find_notices(d, {"cc by nc": "cc-by-nc"}), lambda d: lm.score_texts(d.selectExpr("doc_id", "text", "true learned")),
            lambda d: langid.predict(d, langid.train(d)), lambda d: d.select(sketches.sketch("text"))]
    for job in jobs:
        assert job(empty).count() == 0
        assert job(odd).count() == 5
    for job in (passages.repeated_passages, lambda d: decontaminate.benchmark_overlaps(d, d.selectExpr("doc_id item_id", "text"))):
        assert job(empty).count() == job(odd).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    archive.write_archive(pages, f"{scratch}/none")
    assert archive.read_archive(spark, f"{scratch}/none").count() == urls.judge(pages, {"net/": "block"}).count() == 0


def test_components_are_those_of_a_plain_search(spark):
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(1000, i) for i in range(1001, 1100)]
    root = {x: x for pair in links for x in pair}
    for _ in range(400):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {x: low for x, low in root.items() if low != x}


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(400).split()
    texts = TEXTS + [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 400, 9)]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    bits = {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        bits[i * 3] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    root = {i: i for i in bits}
    for _ in range(20):
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: r.bits % 2 ** 64 for i, r in got.items()} == bits
    assert {i: r.component_id for i, r in got.items()} == root


def test_tokens_are_those_of_the_library(spark, ranks):
    texts = TEXTS + ["a" * 3000, "<|endoftext|>", "\x1c a\x1d\x85q\u200b", " \r\n\r\n  x", "=-" * 500]
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.merge_table(ranks.value).ranks, special_tokens={})
    for r in bpe.decode(bpe.encode(docs(spark, texts), ranks), ranks).collect():
        text = texts[r.doc_id // 3] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode() and r.n_tokens * 4 == len(r.token_ids)


def test_encoding_takes_little_memory():
    pairs = [bytes([a, b]) for a in b"abcdefgh" for b in b"abcdefgh"]
    table = bpe.MergeTable(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate([bytes([b]) for b in range(256)] + pairs)))
    dice = random.Random(1)
    words = [bytes(dice.choices(b"abcdefgh", k=1000)) for _ in range(1000)]
    tracemalloc.start()
    try:
        ids, starts = table.encode_words(words)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert b"".join(map(table.tokens.get, ids[starts[7]:starts[8]].tolist())) == words[7]
    assert peak < 60 * sum(map(len, words))


def test_sketches_merge_and_estimate(spark):
    a, b = prose(3000), prose(1500)
    row = spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, ab string").select(
        *[sketches.sketch(c).alias(c) for c in ("a", "b", "ab")]).select(
        sketches.resemblance("a", "ab").alias("r"), sketches.containment("a", "ab").alias("c"), sketches.distinct_shingles("ab").alias("n"),
        sketches.resemblance("ab", sketches.merge("a", "b")).alias("merged"), sketches.resemblance("a", "a").alias("same")).first()
    assert abs(row.r - 2 / 3) < 0.15 and row.c > 0.8 and abs(row.n / 4490 - 1) < 0.3 and row.merged > 0.95 and row.same == 1


def test_scores_follow_the_counts(spark):
    rows = docs(spark).selectExpr("doc_id", "text", "doc_id % 2 = 0 learned")
    got = {r.doc_id: r for r in lm.score_texts(rows).collect()}
    tokens = {i * 3: (t or "").lower().encode().split() + [b"\n"] for i, t in enumerate(TEXTS)}
    counts = {}
    for i, words in tokens.items():
        for w in words if i % 2 == 0 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == total and got[i].n_tokens == len(words)
        assert got[i].n_known == sum(w in counts for w in words) and -np.inf < got[i].score <= 0


def test_languages_are_told_apart(spark, small):
    table = spark.read.parquet(f"{small}/documents.parquet")
    model = langid.train(table.where("doc_id % 3 > 0"))
    found = langid.predict(table.where("doc_id % 3 = 0"), model).join(table, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.9 and all(0 <= r.score <= 1 for r in found)
    und = langid.predict(docs(spark, [None, "", "12 34 !"]), model).collect()
    assert {(r.lang_pred, r.score) for r in und} == {("und", 0.0)}


def test_licences_by_phrase_and_by_notice(spark):
    texts = ["x Licensed under the Apache License, Version 2.0.", "cc by nc cc by nc", "mit license under the",
             "This work is licensed under the GNU General Public License, version 3.", "licensed under the license version 2 0"]
    got = licenses.find_notices(docs(spark, texts), {"apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_phrases, r.first_word, r.last_word, r.labels) for r in got] == [
        (9, 1, 4, 4, ["apache-2"]), (6, 2, 0, 3, ["cc-by-nc"]), (4, 0, None, None, []), (12, 0, None, None, ["gpl-3"]), (7, 0, None, None, [])]


def test_archive_gives_back_every_record(spark, scratch):
    pages = [(5, "http://a/\r\nx", LONG), (2, None, LONG), (9, "http://b", "é" * 60), (None, "http://c", None), (1, "u", "short"), (3, "u", "short"),
             (2, None, LONG), (7, "http://d", "")]
    archive.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/a", "2026-01-01T00:00:00Z")
    records = archive.read_archive(spark, f"{scratch}/a")
    body = lambda h: (h or "").encode()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted([(r.page_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to) for r in records.collect()], key=key) == sorted(
        [(p, hashlib.sha256(body(h)).hexdigest(), len(body(h)), "revisit" if p == 5 else "response", 2 if p == 5 else None) for p, _, h in pages], key=key)
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == len({body(h) for *_, h in pages})
    for r in archive.warc_records(records).collect():
        header, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and len(rest) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4


def test_rules_come_before_the_trees(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    rows = ["http://A.example.NET/en/1?x=1", "http://example.net/de/", "http://notnet/", "http://x.org/fr/", "http://www.casino-x.example.org/en/",
            "no scheme", None, "http://net", "a://b://c/d#e"] + [f"http://site{i}.example.org/en/{i}" for i in range(40)] \
        + [f"http://free-bets.example.com/{i}" for i in range(40)]
    got = urls.judge(spark.createDataFrame(list(enumerate(rows)), "page_id bigint, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got[:9]] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"), ("notnet", "/", None, "allow"),
        ("x.org", "/fr/", "org/fr/", "allow"), ("www.casino-x.example.org", "/en/", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("net", "", None, "allow"), ("b:", "//c/d", None, "allow")]


def test_suffix_statistics_count_all_urls(spark):
    rows = [(i, f"http://a{i}.example.{suffix}/", f"a{i}.example.{suffix}", "/", i % 10 == 0) for i, suffix in enumerate(["org"] * 90 + ["com"] * 30)]
    model = urls.UrlModel(spark.createDataFrame(rows, "page_id bigint, url string, host string, path string, blocked boolean"), sample=3)
    assert {r.suffix: (r.suffix_urls, r.suffix_blocked) for r in model.suffixes.collect()} == {
        "org": (pytest.approx(np.log1p(90)), pytest.approx(10 / 92)), "com": (pytest.approx(np.log1p(30)), pytest.approx(4 / 32))}


def test_a_capped_class_keeps_its_share(spark):
    # Nothing in these URLs tells the classes apart, so each is as likely unwanted as the table's share, one in eleven.
    rows = [(i, f"http://site.example.org/{i + 100}", "site.example.org", f"/{i + 100}", i % 11 == 0) for i in range(220)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, host string, path string, blocked boolean")
    assert all(r.chance < 0.3 for r in urls.UrlModel(table, sample=20).blocked_chance(table).collect())


def test_pasted_passages_are_found_and_cut(spark):
    # The passage stands in documents 36 and 39; 21, 24 and 27 are copies of one long text.
    found = passages.repeated_passages(docs(spark)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(36, 36), (39, 36), (21, 21), (24, 21), (27, 21)}
    cut = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs(spark)).collect()}
    assert cut[36] == TEXTS[12] and len(cut[39].split()) < 45 and len(cut) == len(TEXTS) and cut[0] is None


def test_words_between_two_passages_stay(spark):
    # Each later text takes two passages of the first one and puts ten words of its own between them.
    pairs = [(prose(80), prose(80), " ".join(f"own{i}x{k}" for k in range(10))) for i in range(12)]
    texts = [f"{a} {b}" for a, b, _ in pairs] + [f"{a} {own} {b}" for a, b, own in pairs]
    cut = {r.doc_id // 3: r.text for r in passages.drop_repeated_passages(docs(spark, texts)).collect()}
    assert [cut[i] for i in range(12)] == texts[:12]
    for i, (*_, own) in enumerate(pairs):
        assert set(own.split()) <= set(cut[12 + i].split())


def test_passages_are_cut_to_their_last_word(spark):
    shared = [prose(n) for n in (51, 60, 75, 130) for _ in range(4)]
    own = [[f"{side}{i}x{k}" for k in range(9)] for i in range(len(shared)) for side in ("a", "b", "c", "d")]
    around = [tuple(" ".join(x) for x in own[4 * i:4 * i + 4]) for i in range(len(shared))]
    texts = [f"{a} {x} {b}" for x, (a, b, _, _) in zip(shared, around)] + [f"{c} {x} {d}" for x, (_, _, c, d) in zip(shared, around)]
    found = passages.repeated_passages(docs(spark, texts)).collect()
    assert {(r.doc_id // 3, r.start, r.end, r.first_doc_id // 3, r.is_first) for r in found} == {
        (i + k, 9, 9 + len(x.split()), i, k == 0) for i, x in enumerate(shared) for k in (0, len(shared))}
    cut = {r.doc_id // 3: r.text.split() for r in passages.drop_repeated_passages(docs(spark, texts)).collect()}
    assert all(cut[len(shared) + i] == f"{c} {d}".split() for i, (_, _, c, d) in enumerate(around))


def test_any_two_replaced_words_of_thirteen_leave_a_seed(spark):
    words = [f"w{i}" for i in range(13)]
    texts = [" ".join("new" if i in (a, b) else w for i, w in enumerate(words)) for a in range(13) for b in range(a)]
    item = spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")
    assert {r.doc_id // 3 for r in decontaminate.benchmark_overlaps(docs(spark, texts), item).collect()} == set(range(78))


def test_replaced_words_dont_hide_a_leak(spark):
    words = PASSAGE.split()
    changed = " ".join("new" if i % 11 == 5 else w for i, w in enumerate(words))
    texts = [prose(100), f"{prose(20)} {PASSAGE} {prose(9)}", f"{prose(7)} {changed}", " ".join(words[30:]), "a b c", None]
    items = spark.createDataFrame([(1, PASSAGE), (1, PASSAGE), (2, "a b c"), (3, None), (4, prose(40))], "item_id bigint, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_overlaps(docs(spark, texts), items).collect()}
    assert {i: (r.item_id, r.start) for i, r in got.items()} == {3: (1, 20), 6: (1, 7), 9: (1, -30)}
    assert got[3].equal_words == 60 and got[9].equal_words == 30
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs(spark, texts), items).collect()} == {0, 12, 15}
