"""Upserts, history and point-in-time views agree with the full refresh."""

import datetime as dt

import frames
from tidemark.operators.curate import curate_orders, curate_orders_as_of
from tidemark.operators.history import order_status_history
from tidemark.operators.latest import latest_order_state
from tidemark.operators.merge import partitions_touched_by_upsert, upsert_orders
from tidemark.schemas import CURATED_SCHEMA
from tidemark.sources import curated_store as store
from pyspark.sql import functions as F


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _log(spark):
    return frames.events(spark, frames.SAMPLE_EVENTS + frames.EDGE_EVENTS)


def test_upserts_over_any_split_equal_full_refresh(spark):
    ev = _log(spark)
    cust = frames.customers(spark, frames.SAMPLE_CUSTOMERS + frames.EDGE_CUSTOMERS)
    full = _rows(curate_orders(ev, cust))
    for parts in (2, 3):
        pieces = ev.randomSplit([1.0] * parts, seed=parts)
        for order in (pieces, list(reversed(pieces))):
            table = spark.createDataFrame([], CURATED_SCHEMA)
            for piece in order:
                table = spark.createDataFrame(upsert_orders(table, piece, cust).collect(), CURATED_SCHEMA)
            assert _rows(table) == full


def test_replay_changes_nothing(spark):
    ev = _log(spark)
    cust = frames.customers(spark, frames.EDGE_CUSTOMERS)
    table = curate_orders(ev, cust)
    assert _rows(upsert_orders(table, ev, cust)) == _rows(table)
    touched = partitions_touched_by_upsert(table, upsert_orders(table, ev, cust))
    assert touched.count() == 0


def test_order_moving_date_leaves_old_partition(spark, scratch):
    first, second = frames.SAMPLE_EVENTS[7], frames.SAMPLE_EVENTS[8]
    for a, b in ((first, second), (second, first)):
        table = spark.createDataFrame([], CURATED_SCHEMA)
        for n, ev in enumerate((a, b)):
            path = f"{scratch}/{a[2]}/{n}"
            store.write_curated(upsert_orders(table, frames.events(spark, [ev]), None), path)
            table = store.read_curated(spark, path)
        rows = table.collect()
        assert [(r.order_id, r.order_date) for r in rows] == [("w-75", dt.date(2031, 7, 9))]


def test_current_row_wins_a_full_tie(spark):
    cur = spark.createDataFrame(
        [("o-1", "c-1", "Kept Name", "SMB", "2024-01-01T00:00:00Z", "SHIPPED", 5.0, dt.date(2024, 1, 1))],
        CURATED_SCHEMA,
    )
    ev = frames.events(spark, [("o-1", "c-1", "2024-01-01T00:00:00Z", "SHIPPED", 5.0)])
    cust = frames.customers(spark, [("c-1", "New Name", "Enterprise")])
    assert upsert_orders(cur, ev, cust).collect()[0].customer_name == "Kept Name"


def test_history_current_versions_are_latest_state(spark):
    ev = _log(spark)
    hist = order_status_history(ev)
    current = hist.where("is_current").select("order_id", "customer_id", "event_timestamp", "status", "total_amount")
    latest = latest_order_state(ev).drop("event_ts")
    assert _rows(current) == _rows(latest)
    assert hist.where("valid_to is not null and valid_to <= valid_from").count() == 0


def test_as_of_equals_versions_open_at_that_instant(spark):
    ev = _log(spark)
    for t in ("2031-07-03T12:30:00Z", "2030-03-01T23:59:59Z", "2030-03-02T05:00:00Z"):
        as_of = curate_orders_as_of(ev, t).select("order_id", "event_timestamp", "status")
        cut = F.lit(t).cast("timestamp")
        open_at = order_status_history(ev).where(
            (F.col("valid_from") <= cut) & (F.col("valid_to").isNull() | (F.col("valid_to") > cut))
        ).select("order_id", "event_timestamp", "status")
        assert _rows(as_of) == _rows(open_at)
