"""What the corpus stages drop and keep."""

import random

import corpus_pipeline
from tickwise.llm import langid, passages

COLUMNS = "doc_id bigint, text string, lang string, shorter string, n_chars int"


def test_texts_in_no_known_language_go(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    foreign = ["Το γρήγορο καφέ αλεπού πηδάει πάνω από το τεμπέλικο σκυλί κάθε πρωί", "速い茶色の狐がのろまな犬を飛び越える", "12 34 !!", None]
    added = spark.createDataFrame([(10 ** 6 + i, t, None) for i, t in enumerate(foreign)], docs.schema)
    kept = {r.doc_id for r in langid.drop_unidentified(docs.union(added)).collect()}
    letters = {r.doc_id for r in docs.where(r"text rlike '\\p{L}'").collect()}
    assert len(letters - kept) <= 0.01 * len(letters) and not {i for i in kept if i >= 10 ** 6}
    unlabelled = docs.union(added).selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {r.doc_id for r in langid.drop_unidentified(unlabelled).collect()} == letters | {10 ** 6, 10 ** 6 + 1}


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    passage, other = prose(80), prose(10)
    rows = [(1, passage, "en", "kept", 0), (2, f"{prose(5)} {passage}", "en", None, 0), (2, other, "en", None, 0), (3, f"{passage} end", "en", "x", 0),
            (3, f"{passage} end", "en", "x", 0)]
    got = sorted((r.doc_id, r.text, r.shorter) for r in passages.drop_repeated_passages(spark.createDataFrame(rows, COLUMNS)).collect())
    assert got == sorted([r[:2] + r[3:4] for r in rows[:3]] + [(3, " end", "x")] * 2, key=lambda r: r[:2])


def test_the_pipeline_runs_over_a_whole_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    tokens = corpus_pipeline.run(spark, small)
    ids = {r.doc_id for r in tokens.collect()}
    assert tokens.columns == ["doc_id", "n_tokens", "token_ids"] and 0.7 * docs.count() < len(ids) == tokens.count()
    assert ids <= {r.doc_id for r in docs.where(r"text rlike '\\p{L}'").collect()}
