"""Approximate and skew-oriented summaries of the event log.

These trade exactness for bounded memory per group: HyperLogLog++ for
distinct counts and Greenwald-Khanna summaries for percentiles, both merged
map-side before the shuffle, so a group's state stays small however many
rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import written_date
from tidemark.operators.events import valid_events_with_instant

# Relative standard deviation of the distinct-count sketch.  At 0.01 the
# sketch keeps 2^14 registers (16 KiB) per group; an estimate is within 5%
# of the exact count with overwhelming probability.
DISTINCT_RSD = 0.01

# Rank accuracy of the percentile sketch: the returned value's rank is
# within n / ACCURACY of the requested rank.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_orders_per_day(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct orders with a valid event, per date written in the event."""
    valid = valid_events_with_instant(events)
    return valid.groupBy(written_date("event_timestamp").alias("event_date")).agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("distinct_orders_estimate")
    )


def approx_amount_percentiles_by_segment(curated: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per segment."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return curated.groupBy("customer_segment").agg(q.alias("q")).select(
        "customer_segment",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_heavy_hitter_customers(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers owning at least ``min_share`` of valid events, with their share.

    Counts per customer are exact (a partial + final aggregate, so the hot
    customer is pre-reduced in every map task); the total is a scalar
    subquery, so no row ever crosses to a single task or the driver.
    """
    valid = valid_events_with_instant(events).select("customer_id")
    total = valid.agg(F.count(F.lit(1))).scalar()
    per_customer = valid.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.select(
        "customer_id", (F.col("n") / total).cast("double").alias("share_estimate")
    ).where(F.col("share_estimate") >= F.lit(min_share))
