"""The quality score, against a plain discriminant and on held-out labels."""

import numpy as np
import pytest

from tickwise.llm import quality, queries


def test_scores_are_those_of_a_plain_discriminant(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(i % 2, 1 + i % 2, 3).tolist(), i % 2) for i in range(400)]
    # One more labelled row of neither class, and one without a label.
    table = spark.createDataFrame(rows + [(400, [9.0, 9.0, 9.0], 7), (401, [9.0, 9.0, 9.0], None)], "doc_id bigint, stats array<double>, quality int")
    got = {r.doc_id: r.score for r in quality.score(table, quality.train(table)).collect()}
    x, y = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    pooled = sum(np.cov(x[y == c].T, bias=True) for c in (0, 1)) / 2
    density = []
    for c in (0, 1):
        cov = (1 - quality.POOLED) * np.cov(x[y == c].T, bias=True) + quality.POOLED * pooled
        cov = (1 - quality.DIAGONAL) * cov + np.diag(quality.DIAGONAL * np.diag(cov) + quality.FLOOR)
        away = x - x[y == c].mean(axis=0)
        density.append(np.exp(-0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away)) / np.sqrt(np.linalg.det(cov)))
    assert [got[i] for i in range(400)] == pytest.approx((density[1] / (density[0] + density[1])).tolist(), abs=1e-9)


def test_odd_texts_and_missing_classes(spark):
    texts = [None, "", " \n", "É", "a b\x00", "word " * 5000, "word " * 5000, "!!! ???"]
    docs = spark.createDataFrame([(i, t, 1.0, 3) for i, t in enumerate(texts)], "doc_id bigint, text string, stats double, quality int")
    described = quality.statistics(docs)
    assert described.count() == len(texts) and quality.statistics(docs.limit(0)).count() == 0
    unlabelled = described.selectExpr("stats", "1 quality")
    assert quality.train(unlabelled) is quality.train(unlabelled.limit(0)) is None
    assert {(r.score, r.predicted) for r in quality.score(described, None).collect()} == {(0.5, 1)}
    # Two classes with a row each have no spread of their own.
    model = quality.train(described.where("doc_id in (0, 5)").selectExpr("stats", "if(doc_id = 5, 1, 0) quality"))
    assert {r.doc_id: r.predicted for r in quality.score(described, model).collect()} == dict(enumerate([0, 0, 0, 0, 0, 1, 1, 0]))


def test_held_out_labels_are_found(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    rows = queries.document_quality(spark, small).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 15 and np.mean([r.predicted == r.quality for r in rows]) >= 0.95
