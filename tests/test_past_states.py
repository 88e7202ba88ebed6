"""Past states in SQL equal those of the DataFrame functions; withdrawn files leave no trace."""

import datetime as dt

from pyspark.sql import functions as F

import frames
from tidemark.operators.curate import curate_orders, curate_orders_as_of
from tidemark.plans import inputs
from tidemark.plans.past_states import register_past_states
from tidemark.plans.withdrawal import withdraw_from_catalog_table
from tidemark.sources.curated_store import register_curated_table, write_curated

MOMENT = "2024-02-15T00:00:00Z"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sql_functions_take_the_moment(spark, odd):
    events, customers = inputs.events(spark, odd), inputs.customers(spark, odd)
    register_past_states(spark, events, customers)
    got = spark.sql(f"SELECT * FROM orders_as_of(TIMESTAMP '{MOMENT}')")
    assert _rows(got) == _rows(curate_orders_as_of(events, MOMENT, customers))
    got = spark.sql(f"SELECT * FROM orders_landed_before(TIMESTAMP '{MOMENT}')")
    landed = events.where(F.col("ingested_at") < F.lit(MOMENT).cast("timestamp"))
    assert _rows(got) == _rows(curate_orders(landed, customers))


def test_withdrawal_lists_changed_orders_and_repeats_without_effect(spark, scratch):
    at = dt.datetime(2031, 7, 9)
    good = [(*e, "good", at) for e in frames.SAMPLE_EVENTS]
    bad = [
        ("w-71", "shop-ash", "2031-07-20T00:00:00Z", "CANCELLED", 47.75, "bad", at),
        ("w-99", "shop-ash", "2031-07-21T00:00:00Z", "CREATED", 5.0, "bad", at),
        (*frames.SAMPLE_EVENTS[2], "bad", at),  # another file delivered this event too
    ]
    events, customers = frames.landed(spark, good + bad), frames.customers(spark, frames.SAMPLE_CUSTOMERS)
    write_curated(curate_orders(events, customers), f"{scratch}/published")
    table = register_curated_table(spark, f"{scratch}/published", "orders_" + scratch[-12:])
    withdraw = lambda n: withdraw_from_catalog_table(spark, table, events, F.col("source_file") == "bad", customers, f"{scratch}/{n}")
    day = lambda d: dt.date(2031, 7, d)
    assert _rows(withdraw(1)) == [
        ("w-71", "fell_back", "CANCELLED", "SHIPPED", day(20), day(3)),
        ("w-99", "vanished", "CREATED", None, day(21), None),
    ]
    expected = _rows(curate_orders(frames.landed(spark, good), customers))
    assert _rows(spark.table(table)) == expected
    assert _rows(withdraw(2)) == [] and _rows(spark.table(table)) == expected
