"""A content-addressed archive of web records.

Each distinct payload is stored once under its SHA-256; the records' exact WARC
headers are kept apart from it, and original records are put together by a join.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.frames import materialize, small_side, utf8

#: Payloads of fewer bytes are recorded as responses each time.
LEAST_REVISIT_BYTES = 100
CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    """A header line; null if its value is null."""
    return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))


def _header(date: str) -> Column:
    """Exact header of a record with (page_id, url, digest, payload_bytes, refers_to)."""
    revisit = F.col("refers_to").isNotNull()
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    lines = [F.lit(f"WARC/1.1{CRLF}"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
             _line("WARC-Record-ID", F.coalesce(record(F.col("page_id")), F.lit("<urn:page:>"))),
             _line("WARC-Date", F.lit(date)), _line("WARC-Target-URI", url),
             _line("WARC-Refers-To", record(F.col("refers_to"))),
             _line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
             _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.lower(F.hex("digest")))),
             _line("Content-Type", F.lit("text/html; charset=utf-8")),
             _line("Content-Length", F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")), F.lit(CRLF)]
    return F.concat_ws("", *lines)


def write_archive(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to ``path``.

    Of the records with equal payloads of at least 100 bytes, that with the
    smallest page_id is the response and the others are revisits of it; rows that
    repeat its page_id too are responses as well. A null html is an empty payload,
    a null url leaves out its header line. ``date`` is that of all headers, by
    default the present time.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = utf8("html")
    digest = F.unhex(F.sha2(payload, 256))
    facts = materialize(pages.select("page_id", "url", digest.alias("digest"), F.length(payload).alias("payload_bytes")),
                        "archive-facts")
    first = materialize(facts.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("records")),
                        "archive-first")
    revisited = first.where("records > 1").select("digest", "first")
    headers = (facts.join(revisited, "digest", "left")
               .withColumn("refers_to", F.when((F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
                                               & ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))
               .select("digest", _header(date).alias("header")))
    headers.write.parquet(f"{path}/headers")
    holders = first.select(F.col("digest").alias("held"), "first")
    bodies = pages.select("page_id", digest.alias("digest"), payload.alias("payload")).join(
        small_side(holders), F.col("digest").eqNullSafe(F.col("held")) & F.col("page_id").eqNullSafe(F.col("first")), "left_semi")
    if not facts.groupBy("digest", "page_id").count().where("count > 1").isEmpty():
        bodies = bodies.dropDuplicates(["digest"])
    bodies.select("digest", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records: the fields of their headers, header, payload and its digest and size.

    ``payload_digest`` is taken anew from the stored bytes. A payload that is
    missing or no longer has its digest is an error, not a shorter result.
    """
    fresh = F.sha2("payload", 256)
    payloads = spark.read.schema("digest binary, payload binary").parquet(f"{path}/payloads").select(
        F.when(F.unhex(fresh) == F.col("digest"), F.col("digest")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest")))).alias("digest"),
        "payload", F.length("payload").cast("bigint").alias("payload_bytes"))
    field = lambda name: F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))
    page = lambda name: F.regexp_extract("header", rf"\r\n{name}: <urn:page:(-?\d*)>", 1).try_cast("bigint")
    headers = spark.read.schema("digest binary, header string").parquet(f"{path}/headers")
    return headers.join(payloads, "digest", "left").select(
        page("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"), "header", "payload",
        F.coalesce("payload_bytes", F.raise_error(F.concat(F.lit("missing payload "), F.hex("digest"))).cast("bigint"))
        .alias("payload_bytes"), F.lower(F.hex("digest")).alias("payload_digest"))


def warc_records(records: DataFrame) -> DataFrame:
    """(page_id, record): each record's bytes as they stand in a WARC file; revisits have no block."""
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select("page_id", F.concat(F.col("header").cast("binary"), block, F.lit(b"\r\n\r\n")).alias("record"))
