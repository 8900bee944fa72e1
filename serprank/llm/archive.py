"""Web archive records stored by content.

A WARC record is a text header and a payload. Crawls fetch the same bytes again
and again, so the archive keeps two tables: ``payloads`` holds each payload once,
under its SHA-256, and ``headers`` holds every record's exact header with the
digest of its payload. A join gives back any record, or a plain WARC file's bytes.

Of records with equal payloads the first is a response. Later ones are revisits
that refer to it, unless the payload is so short that a reference costs more.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.llm.tables import stored, table
from serprank.session import scratch_path

LEAST_SHARED_BYTES = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: str | Column) -> Column:
    """A stable URN for a record, from its page's number."""
    h = F.sha2(F.concat(F.lit("page:"), F.coalesce(F.col(page).cast("string"), F.lit(""))).cast("binary"), 256)
    parts = [h.substr(a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _header(date: str) -> Column:
    """The WARC/1.1 header of a record, with CRLF line ends and an empty line at its end."""
    # Line breaks inside a URL would end the field.
    url = F.regexp_replace(F.col("url"), r"[\r\n]+", "")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), _record_id("refers_to"))),
        F.when(F.col("revisit"), F.lit(f"WARC-Profile: {_PROFILE}")),
        F.concat(F.lit("Content-Length: "), F.when(F.col("revisit"), F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Writes page_id, url and html as an archive: ``path``/headers and ``path``/payloads.

    A null html is an empty payload, a null url leaves its field out. Repeated
    rows are records of their own. Of equal payloads exactly one record is the
    response: that with the smallest page_id, missing ones last, and of equal ones any.
    ``date`` is the time of the crawl in UTC, by default now; all records have the same.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumns({"digest": F.sha2("payload", 256), "bytes": F.length("payload").cast("long")})
    narrow = stored(hashed.select("page_id", "url", "digest", "bytes", F.monotonically_increasing_id().alias("row")), "records")
    first = F.min(F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row")).alias("first")
    later = (F.col("bytes") >= LEAST_SHARED_BYTES) & (F.col("first.row") != F.col("row"))
    records = narrow.join(narrow.groupBy("digest").agg(first), "digest").withColumns({"revisit": later, "refers_to": F.when(later, F.col("first.page_id"))})
    header = _header((date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ"))
    records.select("page_id", "digest", "bytes", "refers_to", header.alias("header")).write.parquet(f"{path}/headers")
    # Equal payloads meet in the task that reads them first, so few copies travel.
    hashed.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record again: page_id, record_type, refers_to, url, digest, header and payload, with the payload verified against its digest."""
    headers, payloads = spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads")
    # Each payload is checked once, before the join copies it to its records.
    checked = payloads.withColumn("actual", F.sha2("payload", 256))
    same = F.when(F.col("actual") == F.col("digest"), F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    checked = checked.select(F.col("digest").alias("stored_digest"), same.alias("payload"))

    def field(name: str) -> Column:
        value = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
        return F.when(value != "", value)

    digest = F.regexp_extract("header", r"\r\nWARC-Payload-Digest: sha256:([0-9a-f]{64})\r\n", 1)
    records = headers.select("page_id", "refers_to", "header", digest.alias("digest"), field("WARC-Type").alias("record_type"), field("WARC-Target-URI").alias("url"))
    return records.join(checked, F.col("digest") == F.col("stored_digest")).drop("stored_digest")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads the archive back and describes each record."""
    path = scratch_path(spark, "archive")
    write_archive(table(spark, folder, "pages"), path)
    records = read_archive(spark, path)
    return records.select("page_id", F.length("payload").cast("long").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
