"""Jobs over a folder of corpus tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import archive, bpe, collocations, decontaminate, langid, licenses, lm, passages, quality, simhash, urls
from tickwise.llm.frames import materialize
from tickwise.session import job_dir

RANK_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash of three-word shingles."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids, and of the text decoded from them."""
    ranks = bpe.ship_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    # Written in between, so that a task has one Python worker at a time.
    encoded = materialize(bpe.encode(table(spark, folder, "documents"), ranks), "encoded-documents")
    decoded = bpe.decode(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def fold(parts: int) -> F.Column:
    """A document's part of ``parts``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = langid.train(docs.where(fold(4) != 2).select("doc_id", "text", "lang"))
    return langid.predict(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


LICENCE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: exact phrases with their places, and reworded notices."""
    found = licenses.find_notices(table(spark, folder, "documents"), LICENCE_PHRASES)
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and report each record's kind, digest and size."""
    path = job_dir(spark, "web-archive")
    archive.write_archive(table(spark, folder, "pages"), path)
    return archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge(table(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat benchmark passages, with the place and extent of each overlap."""
    return decontaminate.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds every document; one fold in seven is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (fold(7) != 2).alias("learned"))
    return lm.score_texts(docs).select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                       "base_score", "score")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in several documents, with the document that has each first."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is a good one, learned from the labelled ones outside the held-out fold."""
    described = materialize(quality.statistics(table(spark, folder, "documents")), "text-statistics")
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.train(described.where(fold(3) != 1).join(labels, "doc_id"))
    return quality.score(described, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def common_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 collocations of each language that stand out most."""
    found = collocations.collocations(table(spark, folder, "documents"), longest=3, min_count=10, subsumed_percent=50)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order)).where("rank <= 2000")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
