import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm.web_archive import SAME_PAYLOAD, header_field, read_archive, write_archive

PAGES = [
    (5, "http://a.example/1", "<p>same</p>"),
    (2, "http://a.example/2", "<p>same</p>"),
    (9, "http://b.example/", "<p>same</p>"),
    (1, None, None),
    (3, "http://c.example/\r\nX-Injected: yes", ""),
    (4, "http://d.example/ü", "größe \U0001f30d\r\n\r\nWARC/1.1\r\n"),
    (6, "http://e.example/", "x" * 200_000),
]
SCHEMA = "page_id long, url string, html string"


def test_every_record_is_rebuilt_exactly(spark, scratch):
    write_archive(spark.createDataFrame(PAGES, SCHEMA).withColumn("sha256", F.lit(1)), scratch)
    assert spark.read.parquet(f"{scratch}/payloads").count() == 4
    records = {r["header"].split("urn:page:")[1].split(">")[0]: r for r in read_archive(spark, scratch).collect()}
    assert len(records) == len(PAGES)
    first = {"<p>same</p>": 2, "": 1}
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        record = records[str(page_id)]
        owner = first.get(html or "", page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        lines = [
            "WARC/1.1",
            f"WARC-Type: {'response' if owner == page_id else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Target-URI: {(url or '').replace(chr(13), '').replace(chr(10), '')}",
            "WARC-Date: 2024-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}",
            *([] if owner == page_id else [f"WARC-Refers-To: <urn:page:{owner}>", f"WARC-Profile: {SAME_PAYLOAD}"]),
            f"Content-Length: {len(payload)}",
        ]
        assert bytes(record["record"]) == "\r\n".join([*lines, "", ""]).encode() + payload + b"\r\n\r\n"
        assert (record["payload_bytes"], record["payload_digest"]) == (len(payload), digest)


def test_short_payloads_can_stay_responses(spark, scratch):
    write_archive(spark.createDataFrame(PAGES, SCHEMA), scratch, least_revisit_bytes=100)
    kinds = read_archive(spark, scratch).select(header_field(F.col("header"), "WARC-Type")).distinct().collect()
    assert [r[0] for r in kinds] == ["response"]


def test_damaged_payload_fails_and_no_pages_give_no_records(spark, scratch):
    write_archive(spark.createDataFrame([], SCHEMA), scratch)
    assert read_archive(spark, scratch).count() == 0
    write_archive(spark.createDataFrame(PAGES[:1], SCHEMA), f"{scratch}/2")
    bad = spark.read.parquet(f"{scratch}/2/payloads").withColumn("payload", F.lit(b"other"))
    bad.write.parquet(f"{scratch}/3/payloads")
    spark.read.parquet(f"{scratch}/2/records").write.parquet(f"{scratch}/3/records")
    with pytest.raises(Exception, match="damaged"):
        read_archive(spark, f"{scratch}/3").collect()


def test_pages_without_id_or_with_a_repeated_id_keep_one_record_each(spark, scratch):
    pages = [(None, "u1", "none"), (None, "u2", "none"), (1, "u3", "twice"), (1, "u4", "twice"), (2, "u5", "twice"), (1, "u6", "other"), (None, "u7", "other")]
    write_archive(spark.createDataFrame(pages, SCHEMA), scratch)
    assert spark.read.parquet(f"{scratch}/payloads").count() == 3
    found = read_archive(spark, scratch).select(header_field(F.col("header"), "WARC-Target-URI"), "record").collect()
    assert sorted((url, bytes(record).decode().split("\r\n\r\n")[1]) for url, record in found) == [(url, html) for _, url, html in pages]
