"""Streaming jobs over a landing folder of JSON Lines files built in the test."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader

import frames
from tidemark.operators.curate import curate_orders
from tidemark.operators.latest import WINNER_COLUMNS, latest_order_state
from tidemark.operators.revenue import shipped_revenue_by_customer
from tidemark.schemas import CURATED_SCHEMA
from tidemark.sources.curated_store import create_curated_table
from tidemark.sources.order_dates import OrderDates
from tidemark.streaming import ingest as I
from tidemark.streaming import windows as W
from tidemark.streaming.landing import VersionedTable, landed_event_stream


def _land(spark, folder, rows, name):
    """Land one JSON Lines file per call, plus a made-up broken line."""
    keys = ("order_id", "customer_id", "event_timestamp", "status", "total_amount")
    lines = [json.dumps(dict(zip(keys, r)), allow_nan=True) for r in rows]
    lines.append('{"order_id": "o-broken", "total_amount": 3')
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(
        f"{folder}/{name}"
    )


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("compact_every", [1, 2, 50])
def test_revenue_stream_retracts_cancelled_orders(spark, scratch, monkeypatch, compact_every):
    monkeypatch.setattr(I, "COMPACT_EVERY", compact_every)
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    shipped = [("o-1", "c-1", "2024-01-01T00:00:00Z", "SHIPPED", 10.0), ("o-2", "c-1", "2024-01-01T00:00:00Z", "SHIPPED", 5.0)]
    cancelled = [("o-1", "c-1", "2024-01-02T00:00:00Z", "CANCELLED", 10.0)]
    shipped += [("o-3", "c-2", "2024-01-01T00:00:00Z", "SHIPPED", 1e37), ("o-4", "c-2", "2024-01-01T00:00:00Z", "SHIPPED", 1.5)]
    moved = [("o-3", "c-3", "2024-01-03T00:00:00Z", "SHIPPED", 3.0)]
    for i, rows in enumerate((shipped, cancelled, moved, shipped)):
        _land(spark, landing, rows, f"drop-{i}")
        events = landed_event_stream(spark, f"{landing}/*", file_format="json")
        I.stream_shipped_revenue_by_customer(spark, events, out, checkpoint).awaitTermination()
    got = _rows(I.shipped_revenue_table(I.revenue_versions(spark, out).current()))
    expected = _rows(shipped_revenue_by_customer(latest_order_state(frames.events(spark, shipped + cancelled + moved))))
    assert got == expected == [("c-1", 5.0), ("c-2", 1.5), ("c-3", 3.0)]


def _counted(spark, df):
    """``df``, and a count of the rows that were computed of it."""
    seen = spark.sparkContext.accumulator(0)

    def count(row):
        seen.add(1)
        return row

    return spark.createDataFrame(df.rdd.map(count), df.schema), seen


def test_a_batch_is_computed_once(spark, scratch):
    table = W.hourly_table(spark, f"{scratch}/hourly")
    table.initialise()
    hours = [dt.datetime(2031, 1, 1, h) for h in range(3)]
    for batch_id, (first, amount) in enumerate([(0, 5), (1, 7)]):
        rows = [(h, h, 1, Decimal(amount), None) for h in hours[first : first + 2]]
        batch, seen = _counted(spark, spark.createDataFrame(rows, W.HOURLY_SCHEMA))
        W._merge_updates(table, "window_start")(batch, batch_id)
        assert seen.value == 2
    assert sorted((r.window_start, int(r.amount)) for r in table.current().collect()) == list(zip(hours, (5, 7, 7)))


def test_revenue_state_takes_a_batch_in_one_pass(spark):
    stored = latest_order_state(frames.events(spark, frames.SAMPLE_EVENTS[:4])).select(*WINNER_COLUMNS)
    batch, seen = _counted(spark, frames.events(spark, frames.SAMPLE_EVENTS[2:]))
    touched = I._winners_after(stored, batch, complete=False).collect()
    assert seen.value == len(frames.SAMPLE_EVENTS[2:])
    former = {r.order_id: (r.customer_id, r.status, r.total_amount) for r in stored.collect()}
    newest = {r.order_id: r.event_timestamp for r in latest_order_state(frames.events(spark, frames.SAMPLE_EVENTS)).collect()}
    assert touched and all(r.event_timestamp == newest[r.order_id] for r in touched)
    assert all((r.former and tuple(r.former)) == former.get(r.order_id) for r in touched)


def test_hourly_windows_and_landing_quality(spark, scratch):
    landing = f"{scratch}/landing"
    rows = frames.SAMPLE_EVENTS
    _land(spark, landing, rows, "drop-0")
    events = landed_event_stream(spark, f"{landing}/*", file_format="json")
    W.stream_hourly_valid_events(spark, events, f"{scratch}/hourly", f"{scratch}/c1").awaitTermination()
    hourly = _rows(W.hourly_view(W.hourly_table(spark, f"{scratch}/hourly").current()).select("events", "total_amount"))
    assert sorted(hourly) == sorted([(1, 44.25), (1, 47.75), (1, 310.4), (1, 18.6), (1, 18.6)])
    events = landed_event_stream(spark, f"{landing}/*", file_format="json")
    W.stream_landing_quality_by_hour(spark, events, f"{scratch}/landing-q", f"{scratch}/c2").awaitTermination()
    quality = W.landing_table(spark, f"{scratch}/landing-q").current().collect()
    assert sum(r.rows for r in quality) == len(rows) + 1
    assert sum(r.invalid_rows for r in quality) == 5


def test_dedupe_stream_drops_replayed_rows(spark, scratch):
    landing = f"{scratch}/landing"
    landed = [r + ("f-1", dt.datetime(2024, 1, 1, 1)) for r in frames.SAMPLE_EVENTS[:4]]
    df = frames.landed(spark, landed)
    df.write.mode("append").parquet(f"{landing}/a")
    # Rows far newer, then one nearly as old as the first: none may be lost.
    later = frames.landed(spark, [r[:5] + ("f-2", dt.datetime(2024, 1, 10, 1)) for r in frames.SAMPLE_EVENTS[:2]])
    late = frames.landed(spark, [frames.SAMPLE_EVENTS[5] + ("f-3", dt.datetime(2024, 1, 1, 2))])
    df.union(df).union(later).write.mode("append").parquet(f"{landing}/b")
    df.union(late).write.mode("append").parquet(f"{landing}/c")
    events = landed_event_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    W.stream_dedupe_replayed_events(spark, events, f"{scratch}/out", f"{scratch}/c").awaitTermination()
    assert _rows(W.read_deduplicated(spark, f"{scratch}/out")) == _rows(df.union(later).union(late))
    events = landed_event_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    W.stream_landing_quality_by_hour(spark, events, f"{scratch}/quality", f"{scratch}/c2").awaitTermination()
    assert sum(r.rows for r in W.landing_table(spark, f"{scratch}/quality").current().collect()) == 4 * len(landed) + 3


def test_state_is_read_from_the_checkpoint_and_the_stream_resumes(spark, scratch):
    landed = lambda file, day: frames.landed(spark, [r + (file, dt.datetime(2024, 1, day, 23)) for r in frames.SAMPLE_EVENTS[:4]])
    run = lambda: W.stream_dedupe_replayed_events(
        spark, landed_event_stream(spark, f"{scratch}/landing/*"), f"{scratch}/out", f"{scratch}/c"
    ).awaitTermination()
    first = landed("f-1", 1).union(landed("f-2", 1))
    first.union(first).write.parquet(f"{scratch}/landing/a")
    run()
    assert _rows(W.state_by_landing_day(spark, f"{scratch}/c")) == [(dt.date(2024, 1, 1), 8, 2)]
    first.union(landed("f-3", 2)).write.parquet(f"{scratch}/landing/b")
    run()
    assert _rows(W.state_by_landing_day(spark, f"{scratch}/c")) == [(dt.date(2024, 1, 1), 8, 2), (dt.date(2024, 1, 2), 4, 1)]


def test_a_batch_stores_only_its_changes_of_the_state(spark, scratch):
    frames.landed(spark, [r + ("f-1", dt.datetime(2024, 1, 1, 1)) for r in frames.SAMPLE_EVENTS[:4]]).write.parquet(f"{scratch}/landing/a")
    events = landed_event_stream(spark, f"{scratch}/landing/*")
    W.stream_dedupe_replayed_events(spark, events, f"{scratch}/out", f"{scratch}/c").awaitTermination()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{scratch}/c/state").select("path").collect()
    kinds = {r.path.rsplit(".", 1)[-1] for r in files}
    assert "changelog" in kinds and "zip" not in kinds
    assert W.state_by_landing_day(spark, f"{scratch}/c").first().remembered_rows == 4


def test_state_is_rebuilt_without_looking_up_its_rows(spark, monkeypatch):
    key, seen = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", []
    state = spark.createDataFrame([(("f-1", dt.datetime(2024, 1, 1, 1)),)], "key struct<source_file: string, ingested_at: timestamp>")
    monkeypatch.setattr(DataFrameReader, "load", lambda *_: seen.append(spark.conf.get(key)) or state)
    assert _rows(W.state_by_landing_day(spark, "unread")) == [(dt.date(2024, 1, 1), 1, 1)]
    assert seen == ["false"] and spark.conf.get(key, None) != "false"


def test_retried_batch_rewrites_its_own_version(spark, scratch):
    table = VersionedTable(spark, scratch, CURATED_SCHEMA)
    table.initialise()
    base = curate_orders(frames.events(spark, frames.SAMPLE_EVENTS), None)
    table.publish(base, 0)
    table.publish(base.limit(1), 1)
    table.publish(base.limit(2), 1)
    assert table.before(1).count() == 3
    assert table.current().count() == 2


def test_stream_into_catalog_table_equals_batch(spark, scratch):
    landing = f"{scratch}/landing"
    table = "stream_target_" + scratch.rsplit("-", 1)[-1][:10]
    create_curated_table(spark, f"{scratch}/empty", table)
    dates = OrderDates(spark, table, f"{scratch}/order-dates").create()
    cust = frames.customers(spark, frames.SAMPLE_CUSTOMERS + frames.EDGE_CUSTOMERS)
    first, second = frames.SAMPLE_EVENTS[:8] + frames.EDGE_EVENTS[:5], frames.SAMPLE_EVENTS[8:] + frames.EDGE_EVENTS[5:]
    for i, rows in enumerate((first, second, first)):
        _land(spark, landing, rows, f"drop-{i}")
        events = landed_event_stream(spark, f"{landing}/*", max_files_per_trigger=1, file_format="json")
        I.ingest_order_stream(spark, events, cust, table, f"{scratch}/versions", f"{scratch}/cp", order_dates=dates).awaitTermination()
    expected = curate_orders(frames.events(spark, first + second), cust)
    assert _rows(spark.table(table)) == _rows(expected)
