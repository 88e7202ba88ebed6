"""Curation on hand-built logs: a small sample and the edge cases."""

import datetime as dt

import frames
from tidemark.operators.curate import curate_orders
from tidemark.operators.latest import latest_order_state
from tidemark.operators.revenue import top_customers_by_shipped_revenue
from tidemark.schemas import CURATED_COLUMNS


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sample_log_keeps_latest_valid_state(spark):
    out = curate_orders(frames.events(spark, frames.SAMPLE_EVENTS), frames.customers(spark, frames.SAMPLE_CUSTOMERS))
    assert tuple(out.columns) == CURATED_COLUMNS
    assert _rows(out) == [
        ("w-71", "shop-ash", "Ashgrove Tools", "Retail", "2031-07-03T19:05:00Z", "SHIPPED", 47.75, dt.date(2031, 7, 3)),
        ("w-72", "shop-oak", "Oakline", "Wholesale", "2031-07-04T07:00:00Z", "SHIPPED", 310.4, dt.date(2031, 7, 4)),
        ("w-75", "shop-fir", "Firth and Daughters", "Public Sector", "2031-07-09T08:45:00Z", "CANCELLED", 18.6, dt.date(2031, 7, 9)),
    ]


def test_sample_top_customers(spark):
    winners = latest_order_state(frames.events(spark, frames.SAMPLE_EVENTS))
    assert [tuple(r) for r in top_customers_by_shipped_revenue(winners).collect()] == [
        ("shop-oak", 310.4),
        ("shop-ash", 47.75),
    ]


def test_edge_cases(spark):
    out = curate_orders(frames.events(spark, frames.EDGE_EVENTS), frames.customers(spark, frames.EDGE_CUSTOMERS))
    assert _rows(out) == [
        ("e-1", "k-1", "Alder", "SMB", "2030-03-01T08:00:00Z", "SHIPPED", 40.0, dt.date(2030, 3, 1)),
        ("e-2", "k-1", "Alder", "SMB", "2030-03-03T08:00:00Z", "CANCELLED", 70.0, dt.date(2030, 3, 3)),
        ("e-3", "k-2", "Cedar", "Enterprise", "2030-03-01T09:00:00Z", "SHIPPED", 15.0, dt.date(2030, 3, 1)),
        ("e-4", "k-2", "Cedar", "Enterprise", "2030-03-01T23:30:00-05:00", "SHIPPED", 25.0, dt.date(2030, 3, 1)),
        ("e-5", "k-9", None, None, "2030-03-04T10:00:00Z", "SHIPPED", 0.01, dt.date(2030, 3, 4)),
    ]


def test_edge_top_customers_break_ties_by_id(spark):
    winners = latest_order_state(frames.events(spark, frames.EDGE_EVENTS))
    assert [tuple(r) for r in top_customers_by_shipped_revenue(winners).collect()] == [
        ("k-1", 40.0),
        ("k-2", 40.0),
        ("k-9", 0.01),
    ]


def test_cents_are_exact(spark):
    rows = [("a", "c", "2030-01-01T00:00:00Z", "SHIPPED", 0.10), ("b", "c", "2030-01-01T00:00:00Z", "SHIPPED", 0.20)]
    winners = latest_order_state(frames.events(spark, rows))
    assert top_customers_by_shipped_revenue(winners).collect()[0]["shipped_revenue"] == 0.3


def test_amounts_without_cents_still_give_a_total(spark):
    def total(*amounts):
        rows = [(f"o{i}", "c", "2030-01-01T00:00:00Z", "SHIPPED", a) for i, a in enumerate(amounts)]
        return top_customers_by_shipped_revenue(latest_order_state(frames.events(spark, rows))).collect()[0][1]

    assert total(1e37, 2.5) == 1e37
    assert total(5e35, 5e35, 5e35, 5e35) == 2e36
    assert total(1e15, 0.25) == 1e15 + 0.25


def test_result_ignores_row_order_and_partitioning(spark):
    ev = frames.events(spark, frames.EDGE_EVENTS)
    cust = frames.customers(spark, frames.EDGE_CUSTOMERS)
    base = _rows(curate_orders(ev, cust))
    for n in (1, 3, 7):
        assert _rows(curate_orders(ev.repartition(n).orderBy("total_amount"), cust.repartition(n))) == base


def test_no_customers_gives_null_attributes(spark):
    out = curate_orders(frames.events(spark, frames.SAMPLE_EVENTS), None)
    assert {(r.customer_name, r.customer_segment) for r in out.collect()} == {(None, None)}
