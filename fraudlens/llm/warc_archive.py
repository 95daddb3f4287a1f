"""Content-addressed WARC archive: each payload is stored once, under its SHA-256, and records are headers.

An archive folder holds two Parquet tables. ``records`` has one row per record: its exact WARC header and the
digest of its payload. ``payloads`` has each distinct payload once. Joined on the digest they give back every
original record, byte for byte. The first record of a payload is a ``response``, later ones ``revisit`` it, as
the WARC standard has it; payloads under ``MIN_SHARED_BYTES`` are all written as responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage

MIN_SHARED_BYTES = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``, a new folder.

    Among equal payloads of at least ``MIN_SHARED_BYTES`` bytes, the record with the smallest ``page_id`` is the
    response; rows that repeat that id are responses too. A null ``html`` is an empty payload. Records without
    an id are responses if no equal payload has one, and revisits of it otherwise. Line breaks in an url
    become ``%0A`` and ``%0D``, so that a header field stays on its line.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    (hashed.groupBy("digest").agg(F.first("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))

    records = hashed.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"))
    shared = records.filter(F.col("bytes") >= MIN_SHARED_BYTES)
    # Written out first, so that the join is a plain one, whose hot digests Spark can split.
    firsts = cut_lineage(shared.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    known = records.join(firsts.select("digest", "first"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
              ("WARC-Record-ID", _record_id(F.col("page_id"))),
              ("WARC-Date", F.lit(captured_at)),
              ("WARC-Target-URI", url),
              ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
              ("WARC-Refers-To", F.when(revisit, _record_id(F.col("first")))),
              ("WARC-Profile", F.when(revisit, _PROFILE)),
              ("Content-Type", F.when(~revisit, "text/html; charset=utf-8")),
              ("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]  # null, and left out, without a value
    header = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"))
    known.select("page_id", "digest", header.alias("header")).write.option("compression", "zstd").parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of an archive: ``page_id``, ``header``, ``payload`` (the full one, for revisits too) and
    ``record``, the exact bytes of the WARC record.

    The job fails if a stored payload does not have the digest that it is stored under.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    right = F.sha2("payload", 256) == F.col("digest")
    checked = payloads.select("digest", F.when(right, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest")).cast("binary")).alias("payload"))
    records = spark.read.parquet(f"{folder}/records").join(checked, "digest")
    body = F.when(header_field("WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    whole = F.concat(F.col("header").cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
    return records.select("page_id", "header", "payload", whole.alias("record"))


def header_field(name: str) -> Column:
    """A field of ``header``; null if the header does not have it."""
    value = F.regexp_extract("header", f"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def describe_records(records: DataFrame) -> DataFrame:
    """What the records say: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``, the page whose response a revisit stands for."""
    refers_to = F.regexp_extract(header_field("WARC-Refers-To"), "page:(-?[0-9]+)>", 1)
    return records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.regexp_extract(header_field("WARC-Payload-Digest"), "sha256:(.*)", 1).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), F.when(refers_to != "", refers_to.cast("long")).alias("refers_to"))
