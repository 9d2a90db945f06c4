"""A web archive that stores every distinct payload once.

``write_archive`` keeps two tables: payload bytes by SHA-256, and the exact
header of every record with the digest of its payload.  ``read_archive`` joins them back
into the original records and stops if stored bytes do not have their digest.

Of the records with equal payloads, the one with the largest page id is the
response; the others revisit it.  Null payloads count as empty and null ids as lowest.  Of repeated
rows one is the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.staging import staged, table
from sensorwatch.session import run_folder

# Digits of base 32 as numbers are printed, and as RFC 4648 spells them.
_NUMBERS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: every 5 hex digits are 4 base-32 digits."""
    digits = F.sha1(payload)
    parts = (F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5))
    return F.translate(F.concat(*parts), _NUMBERS, _BASE32)


def header(date: str) -> Column:
    """A WARC/1.1 record header from columns record, page_id, url, sha1, bytes and refers_to."""
    revisit = F.col("refers_to").isNotNull()
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), "record", F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:uuid:"), "refers_to", F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, folder: str, date: str) -> None:
    """Archive ``pages`` (page_id, url, html) under ``folder``; ``date`` is their WARC-Date."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    (pages.select(payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
     .dropDuplicates(["sha256"]).write.parquet(f"{folder}/payloads"))
    records = staged(pages.select("page_id", "url", F.sha2(payload, 256).alias("sha256"), base32_sha1(payload).alias("sha1"),
                                  F.length(payload).alias("bytes"), F.uuid().alias("record")), "records")
    latest = (records.groupBy("sha256").agg(F.max(F.struct("page_id", "record")).alias("latest"))
              .select("sha256", F.col("latest.record").alias("response"), F.col("latest.page_id").alias("response_page")))
    is_revisit = F.col("record") != F.col("response")
    (records.join(latest, "sha256")
     .withColumn("refers_to", F.when(is_revisit, F.col("response")))
     .select("page_id", "sha256", header(date).alias("header"),
             F.when(is_revisit, F.col("response_page")).alias("refers_to_page"))
     .write.parquet(f"{folder}/headers"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: page_id, header, refers_to_page, payload, payload_bytes, payload_digest.

    The payload of a revisit is that of the response it refers to.
    """
    checked = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "sha256")))
    payloads = (spark.read.parquet(f"{folder}/payloads").select("sha256", checked.alias("payload"))
                .select("sha256", "payload", F.length("payload").cast("long").alias("payload_bytes"),
                        base32_sha1(F.col("payload")).alias("payload_digest")))
    return spark.read.parquet(f"{folder}/headers").join(payloads, "sha256").drop("sha256")


def record_bytes() -> Column:
    """A record of :func:`read_archive` as it stands in a WARC file."""
    block = F.when(F.col("refers_to_page").isNull() & ~F.col("header").contains("\r\nWARC-Type: revisit\r\n"), F.col("payload"))
    return F.concat(F.col("header").cast("binary"), F.coalesce(block, F.lit(b"")), F.lit(b"\r\n\r\n"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and describe every record."""
    archive = run_folder(spark, "archive")
    write_archive(table(spark, folder, "pages"), archive, "2026-01-01T00:00:00Z")
    return read_archive(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest",
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.col("refers_to_page").alias("refers_to"))
