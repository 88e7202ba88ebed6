"""A web archive that stores each payload once and rebuilds every original WARC record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.session import fresh_location

#: Shorter payloads are always stored as responses of their own.
LEAST_REVISIT_BYTES = 0
#: What a revisit record means: its payload has the digest of an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED_AT = "2024-01-01T00:00:00Z"
LINE_END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of the payload in upper-case base32, as WARC digests are written.

    40 bits are 10 hexadecimal or 8 base-32 digits, so the hash converts in four pieces.
    """
    hexadecimal = F.sha1(payload)
    pieces = [F.lpad(F.conv(F.substring(hexadecimal, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*pieces), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(
    pages: DataFrame, path: str, captured_at: str = CAPTURED_AT, least_revisit_bytes: int = LEAST_REVISIT_BYTES
) -> None:
    """Archive pages (page_id, url, html) under ``path``.

    ``payloads`` holds the bytes of each distinct payload once, under its SHA-256.
    ``records`` holds one exact WARC header block per page and the SHA-256 of its payload.
    Of the pages with one payload, that with the smallest id is the response and the others
    revisit it; payloads under ``least_revisit_bytes`` are all responses.  Null html is an
    empty payload, a null url an empty target.  Pages may share an id or have none: each has
    its record, without a record id if the page has none.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captured = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "").alias("url"), payload.alias("payload"))
    captured = captured.select(
        "*",
        F.unhex(F.sha2("payload", 256)).alias("sha256"),
        base32_sha1(F.col("payload")).alias("sha1"),
        F.octet_length("payload").cast("long").alias("bytes"),
    )
    keys = captured.select("page_id", "url", "sha256", "sha1", "bytes")
    # A null id comes first only where no page with the payload has an id.
    rows_of_id = keys.groupBy("sha256", "page_id").agg(F.count(F.lit(1)).alias("rows"))
    first = rows_of_id.groupBy("sha256").agg(F.min(F.struct(F.isnull("page_id"), F.col("page_id").alias("first_id"), "rows")).alias("first"))
    first = stored(first.select("sha256", "first.first_id", "first.rows"), "first-pages")
    revisit = (F.col("page_id") != F.col("first_id")) & (F.col("bytes") >= least_revisit_bytes)
    kind = F.when(revisit, "revisit").otherwise("response")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_id"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.concat(F.lit("Content-Length: "), F.col("bytes")),
    ]
    header = F.concat(F.concat_ws(LINE_END, *lines), F.lit(LINE_END * 2))  # concat_ws leaves out null lines
    keys.join(first.drop("rows"), "sha256").select("sha256", header.alias("header")).write.parquet(f"{path}/records")

    def payloads_of(owners: DataFrame) -> DataFrame:
        owners = owners.select(F.col("sha256").alias("owned"), "first_id")
        is_first = (F.col("sha256") == F.col("owned")) & F.col("page_id").eqNullSafe(F.col("first_id"))
        return captured.select("page_id", "sha256", "payload").join(owners, is_first, "left_semi").drop("page_id")

    payloads_of(first.where("rows = 1")).write.parquet(f"{path}/payloads")
    several = first.where("rows > 1")
    if not several.isEmpty():  # rows with one id and payload: any of them will do
        payloads_of(several).dropDuplicates(["sha256"]).write.mode("append").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild every original record: its header block, then its payload, then two line ends.

    A payload that no longer has the digest it is stored under fails the read.  Returns
    ``header``, ``record`` (bytes), and the payload's ``payload_bytes`` and ``payload_digest``
    as measured on the stored bytes.
    """
    payloads = spark.read.schema("sha256 binary, payload binary").parquet(f"{path}/payloads")
    sound = F.unhex(F.sha2("payload", 256)) == F.col("sha256")
    checked = payloads.select(
        F.when(sound, F.col("sha256")).otherwise(F.raise_error(F.lit("a stored payload is damaged"))).alias("sha256"),
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    records = spark.read.schema("sha256 binary, header string").parquet(f"{path}/records")
    record = F.concat(F.encode("header", "UTF-8"), F.col("payload"), F.encode(F.lit(LINE_END * 2), "UTF-8"))
    return records.join(checked, "sha256").select("header", record.alias("record"), "payload_bytes", "payload_digest")


def header_field(header: Column, name: str) -> Column:
    """The value of a named line in a WARC header block, or null."""
    value = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list each page's record.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    path = fresh_location(spark, "web-archive")
    write_archive(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), path)
    page = lambda name: F.regexp_extract(header_field(F.col("header"), name), "<urn:page:(.*)>", 1).cast("long")
    return read_archive(spark, path).select(
        page("WARC-Record-ID").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header_field(F.col("header"), "WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
