"""Revenue and order roll-ups of the curated table.

All sums round each amount half-up to cents and add exact decimals, so a
total does not depend on how rows were partitioned; the result is cast back
to double.  Every grouping is a partial + final hash aggregate, so a customer
owning a large share of orders is pre-reduced in each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import beyond_cents, cents, cents_sum, total_of
from tidemark.operators.customers import enrich_with_customers

SHIPPED = "SHIPPED"
CANCELLED = "CANCELLED"


def _shipped(curated: DataFrame) -> DataFrame:
    return curated.where(F.col("status") == F.lit(SHIPPED))


def shipped_revenue_by_customer(curated: DataFrame) -> DataFrame:
    """Sum of shipped amounts per customer; customers with nothing shipped are absent."""
    return _shipped(curated).groupBy("customer_id").agg(cents_sum("total_amount").alias("shipped_revenue"))


def top_customers_by_shipped_revenue(curated: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the most shipped revenue, ties by id (nulls last).

    ``orderBy`` + ``limit`` plans as ``TakeOrderedAndProject``: each task keeps
    its own top ``k`` and only those rows reach the final merge.
    """
    return (
        shipped_revenue_by_customer(curated)
        .orderBy(F.col("shipped_revenue").desc(), F.col("customer_id").asc_nulls_last())
        .limit(k)
    )


def customer_totals(orders: DataFrame, customers: DataFrame | None) -> DataFrame:
    """One row per customer, with the customer's segment, for roll-ups by segment.

    Orders are added up per customer before the dimension is joined, so a
    customer that owns a large share of them reaches the join as one row.
    Shipped amounts are kept as exact cents and, apart, as the amounts that are
    too large to have cents.
    """
    shipped = F.when(F.col("status") == F.lit(SHIPPED), F.col("total_amount"))
    totals = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == F.lit(SHIPPED)).alias("shipped_orders"),
        F.count_if(F.col("status") == F.lit(CANCELLED)).alias("cancelled_orders"),
        F.sum(cents(shipped)).alias("shipped_cents"),
        F.sum(beyond_cents(shipped)).alias("shipped_beyond_cents"),
    )
    return enrich_with_customers(totals, customers)


def shipped_revenue_by_segment(totals: DataFrame) -> DataFrame:
    """Shipped orders and revenue per customer segment as stored (null is a group)."""
    return (
        totals.where(F.col("shipped_orders") > 0)
        .groupBy("customer_segment")
        .agg(
            F.sum("shipped_orders").alias("shipped_orders"),
            total_of(F.sum("shipped_cents"), F.sum("shipped_beyond_cents")).alias("shipped_revenue"),
        )
    )


def shipped_revenue_by_date_and_segment(curated: DataFrame) -> DataFrame:
    """Shipped orders and revenue per order date and customer segment as stored."""
    return _shipped(curated).groupBy("order_date", "customer_segment").agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        F.coalesce(cents_sum("total_amount"), F.lit(0.0)).alias("shipped_revenue"),
    )


def top_customers_per_segment(totals: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` customers with the most shipped revenue in each segment.

    The rank filter on a ``row_number`` window lets Spark insert a partial
    group limit before the shuffle, so each task forwards at most ``k`` rows
    per segment however many customers a segment holds.
    """
    revenue = total_of(F.col("shipped_cents"), F.col("shipped_beyond_cents"))
    w = Window.partitionBy("customer_segment").orderBy(
        F.col("shipped_revenue").desc(), F.col("customer_id").asc_nulls_last()
    )
    return (
        totals.where(F.col("shipped_orders") > 0)
        .select("customer_segment", "customer_id", revenue.alias("shipped_revenue"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("customer_segment", F.col("rank").cast("int"), "customer_id", "shipped_revenue")
    )


def daily_order_status_counts(curated: DataFrame) -> DataFrame:
    """Orders and amount per (order_date, status), aligned with the date partitions."""
    return curated.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        cents_sum("total_amount").alias("total_amount"),
    )


def customer_order_summary(curated: DataFrame) -> DataFrame:
    """Per customer: orders, shipped and cancelled counts, shipped revenue, date range."""
    status = F.col("status")
    shipped_amount = F.when(status == F.lit(SHIPPED), F.col("total_amount"))
    return curated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(status == F.lit(SHIPPED), 1)).alias("shipped_orders"),
        F.count(F.when(status == F.lit(CANCELLED), 1)).alias("cancelled_orders"),
        F.coalesce(cents_sum(shipped_amount), F.lit(0.0)).alias("shipped_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def curated_partition_stats(curated: DataFrame) -> DataFrame:
    """Per date partition: rows, distinct orders and customers, and amount.

    The two distinct counts are computed from a first aggregation on
    (date, order, customer) so only de-duplicated keys cross the shuffle.
    """
    per_key = curated.groupBy("order_date", "order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents("total_amount")).alias("exact"),
        F.sum(beyond_cents("total_amount")).alias("large"),
    )
    per_order = per_key.groupBy("order_date", "order_id").agg(
        F.sum("n").alias("n"), F.sum("exact").alias("exact"), F.sum("large").alias("large")
    )
    order_stats = per_order.groupBy("order_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_orders"),
        total_of(F.sum("exact"), F.sum("large")).alias("total_amount"),
    )
    customer_stats = (
        per_key.where(F.col("customer_id").isNotNull())
        .groupBy("order_date")
        .agg(F.count_distinct("customer_id").alias("distinct_customers"))
    )
    return (
        order_stats.join(customer_stats, "order_date", "left")
        .select(
            "order_date",
            "rows",
            "distinct_orders",
            F.coalesce("distinct_customers", F.lit(0)).cast("bigint").alias("distinct_customers"),
            "total_amount",
        )
    )


def cancellation_rate_by_segment(totals: DataFrame) -> DataFrame:
    """Per customer segment: orders, cancelled orders and the cancelled share."""
    per_segment = totals.groupBy("customer_segment").agg(
        F.sum("orders").alias("orders"), F.sum("cancelled_orders").alias("cancelled_orders")
    )
    return per_segment.withColumn("cancelled_share", F.col("cancelled_orders") / F.col("orders"))
