"""Landed JSON parsing and the curated store on storage."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import frames
from planning import plan_text
from tidemark.schemas import CURATED_COLUMNS, CURATED_SCHEMA
from tidemark.sources import curated_store as store
from tidemark.sources import landed_json as J


def _lines(spark, texts):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], "source_file string, line_no long, line string")


def test_event_lines_parse_permissively(spark):
    # Made-up landed lines, some deliberately broken or oddly typed.
    texts = [
        '{"order_id":"o-1","customer_id":"c-1","event_timestamp":"2024-01-01T00:00:00Z","status":"SHIPPED","total_amount":5.5}',
        '{"total_amount": NaN, "order_id": "o-2", "channel": "web"}',
        '{"order_id":"o-3","total_amount":"2.5"}',
        '{"order_id":"o-4","total_amount":"NaN"}',
        '{"order_id":"o-5","customer_id":"c-1","event_tim',
        "   ",
        "",
        '{"Order_ID":"o-6"}',
        '{"order_id":"o-\\u00e9","status":" shipped "}',
    ]
    out = J.parse_event_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r.line_no for r in out] == [1, 2, 3, 4, 5, 8, 9]
    by_no = {r.line_no: r for r in out}
    assert by_no[1].total_amount == 5.5 and not by_no[1].malformed
    assert by_no[2].order_id == "o-2" and by_no[2].total_amount != by_no[2].total_amount and not by_no[2].malformed
    assert by_no[3].total_amount is None and by_no[3].malformed and by_no[3].order_id == "o-3"
    assert by_no[4].total_amount is None and by_no[4].malformed
    assert by_no[5].malformed and by_no[5].order_id is None
    assert by_no[8].order_id is None and not by_no[8].malformed
    assert by_no[9].order_id == "o-é" and by_no[9].status == " shipped "


def test_only_one_complete_object_per_line_is_an_event(spark):
    # Made-up lines that hold more or less than one JSON object, and a nested amount.
    bad = ['{"order_id":"o-1"} xyz', '{"order_id":"o-1"}{"order_id":"o-2"}', '{"order_id":"o-1"},{"order_id":"o-2"}']
    bad += ["{'order_id':'o-1'}", '[{"order_id":"o-1"}]', "7", "null", '"text"', "]", '{"order_id":"o-1"}]', '{"order_id":"o-1"']
    out = J.parse_event_lines(_lines(spark, bad)).collect()
    assert len(out) == len(bad) and all(r.malformed and r.order_id is None for r in out)
    good = ['{"meta":{"total_amount":"x"},"total_amount":5}', '{"total_amount":1e3,"note":"\\"total_amount\\":\\"2\\""}', '{"total_amount":-Infinity}']
    good += ['{"total_amount":null}', ' {"total_amount":12345678901234567890.5} ']
    out = J.parse_event_lines(_lines(spark, good)).orderBy("line_no").collect()
    assert [r.total_amount for r in out] == [5.0, 1000.0, float("-inf"), None, 12345678901234567890.5]
    assert not any(r.malformed for r in out)


def test_large_customer_file_is_read_and_trailing_text_rejected(spark):
    # Made-up files: one far above 128 MB, others with text after the array.
    row = '{"customer_id":"c-1","customer_name":"' + "n" * 7000 + '","customer_segment":null}'
    files = spark.createDataFrame([("large", row), ("text", "[{}] xyz"), ("two", "[{}][{}]"), ("null", "[null]")], "file_name string, content string")
    many = F.concat(F.lit("["), F.repeat(F.concat("content", F.lit(",")), 19_999), F.col("content"), F.lit("]"))
    files = files.withColumn("content", F.when(F.col("file_name") == "large", many).otherwise(F.col("content")))
    assert J.parse_customer_files(files).count() == 20_000
    assert sorted(r.file_name for r in J.rejected_customer_files(files).collect()) == ["null", "text", "two"]


def test_customer_files_are_rejected_whole(spark):
    # Made-up customer files; the second has a stray comma, the third lost a brace.
    files = spark.createDataFrame(
        [
            ("good.json", '[\n {"customer_id":"c-1","customer_name":"A\\u00e9","x":1},\n {"customer_id":"c-2","customer_name":null}\n]'),
            ("comma.json", '[\n {"customer_id":"c-3"},\n]'),
            ("brace.json", '[\n {"customer_id":"c-4"\n]'),
            ("scalar.json", "[1, 2]"),
            ("empty.json", "[]"),
        ],
        "file_name string, content string",
    )
    parsed = sorted(tuple(r) for r in J.parse_customer_files(files).collect())
    assert parsed == [("good.json", "c-1", "Aé", None), ("good.json", "c-2", None, None)]
    rejected = sorted(r.file_name for r in J.rejected_customer_files(files).collect())
    assert rejected == ["brace.json", "comma.json", "scalar.json"]


def test_round_trip_keeps_rows_and_replaces_content(spark, scratch):
    ev = frames.events(spark, frames.SAMPLE_EVENTS)
    from tidemark.operators.curate import curate_orders

    curated = curate_orders(ev, frames.customers(spark, frames.SAMPLE_CUSTOMERS))
    store.write_curated(curated.union(curated), scratch)
    store.write_curated(curated, scratch)
    back = store.read_curated(spark, scratch)
    assert tuple(back.columns) == CURATED_COLUMNS
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in curated.collect())
    assert back.schema["order_date"].dataType == CURATED_SCHEMA["order_date"].dataType


def test_empty_table_reads_back_with_columns(spark, scratch):
    store.write_curated(spark.createDataFrame([], CURATED_SCHEMA), scratch)
    back = store.read_curated(spark, scratch)
    assert tuple(back.columns) == CURATED_COLUMNS and back.count() == 0


def test_missing_location_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        store.read_curated(spark, scratch + "/never-written").count()


def test_scan_prunes_partitions_and_columns(spark, scratch):
    from tidemark.operators.curate import curate_orders

    store.write_curated(curate_orders(frames.events(spark, frames.SAMPLE_EVENTS), None), scratch)
    df = store.scan_orders_by_date(spark, scratch, "2031-07-04", "2031-07-08", ["order_id", "order_date"])
    assert [tuple(r) for r in df.collect()] == [("w-72", dt.date(2031, 7, 4))]
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(order_date" in plan
    assert "ReadSchema: struct<order_id:string>" in plan


def test_readers_of_landed_files_on_storage(spark, scratch):
    # Made-up landed files: two JSON Lines drops (one line broken) and two
    # customer array files, one of them with a stray comma.
    lines = [
        '{"order_id":"o-1","customer_id":"c-1","event_timestamp":"2024-01-01T00:00:00Z","status":"SHIPPED","total_amount":5.5}',
        '{"order_id":"o-2","customer_id":"c-2","event_tim',
        "",
    ]
    spark.createDataFrame([(t,) for t in lines], "value string").coalesce(1).write.text(f"{scratch}/events/a")
    spark.createDataFrame([(lines[0].replace("o-1", "o-3"),)], "value string").write.text(f"{scratch}/events/b")
    good = '[\n {"customer_id": "c-1", "customer_name": "Alder", "customer_segment": "SMB"}\n]'
    bad = '[\n {"customer_id": "c-2"},\n]'
    for name, text in (("good", good), ("bad", bad)):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{scratch}/customers/{name}")

    events = J.read_order_events(spark, f"{scratch}/events/*")
    rows = sorted(((r.order_id, r.malformed) for r in events.collect()), key=repr)
    assert rows == [("o-1", False), ("o-3", False), (None, True)]
    assert all(r.source_file.startswith("file:") for r in events.collect())

    customers = J.read_customers(spark, f"{scratch}/customers/*")
    assert [tuple(r) for r in customers.collect()] == [("c-1", "Alder", "SMB")]


def test_replacement_ignores_dynamic_overwrite_sessions(spark, scratch):
    from tidemark.operators.curate import curate_orders

    curated = curate_orders(frames.events(spark, frames.SAMPLE_EVENTS), None)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store.write_curated(curated, scratch)
        store.write_curated(curated.where("order_id = 'w-71'"), scratch)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    assert [r.order_id for r in store.read_curated(spark, scratch).collect()] == ["w-71"]
