"""Stateful ingestion: fold landed event files into published tables.

Spark's streaming state stores cannot hold "the newest row per order"
without a window function (rejected on streams) or unbounded state, so the
state lives in published tables.  Each micro-batch merges its events with the
same winner rule as the batch refresh (a total order, so merging is
associative), which is why the stream's final table equals the full refresh
however the files were split into batches.  Late events are compared, never
dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, DoubleType, LongType, StringType, StructField, StructType

from tidemark.functions.events import PRECEDENCE_FIELDS, beyond_cents, cents, total_of
from tidemark.operators.customers import customer_dimension_current
from tidemark.operators.events import valid_events_with_instant
from tidemark.operators.latest import WINNER_COLUMNS, descending, winners
from tidemark.plans.catalog_merge import merge_into_catalog_table
from tidemark.schemas import CUSTOMER_SCHEMA
from tidemark.session import configure
from tidemark.sources.order_dates import OrderDates
from tidemark.streaming.landing import VersionedTable


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_order_stream(
    spark: SparkSession,
    events: DataFrame,
    customers: DataFrame | None,
    table: str,
    version_root: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    order_dates: OrderDates | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch into partitioned catalog ``table``.

    Each batch rewrites only the date partitions it touches and repoints them
    (see ``merge_into_catalog_table``), so the cost of a batch follows the
    dates it changes rather than the size of the table; with ``order_dates``,
    the table's index, no batch scans the table for its keys.  Every attempt at a
    batch writes to a new folder under ``version_root``: a retry never
    overwrites files that the table may already point to, and merging the same
    events again leaves the same table.  ``table`` must exist (for example
    created empty with ``create_curated_table``).  The customer dimension is
    reduced once, when the query starts.
    """
    configure(spark)
    root, dimension = version_root.rstrip("/"), None
    if customers is not None:
        dimension_path = f"{root}/customers-{uuid.uuid4().hex}"
        customer_dimension_current(customers).write.parquet(dimension_path)
        dimension = spark.read.schema(CUSTOMER_SCHEMA).parquet(dimension_path)

    def fold(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{root}/batch-{batch_id}-{uuid.uuid4().hex}"
        merge_into_catalog_table(spark, table, batch, dimension, attempt, customers_reduced=True, order_dates=order_dates)

    return _start(events, fold, checkpoint, available_now, name)


# Per-order state of the revenue stream: the winning event of each order.  In the
# rows of orders that the batch touches, ``former`` is the winner before it, if any.
STATE_DDL = (
    "order_id string, customer_id string, event_timestamp string, status string, "
    "total_amount double, event_ts timestamp, touched boolean, "
    "former struct<customer_id: string, status: string, total_amount: double>, batch long"
)
#: Every so many batches the winners of all orders are written, not only changed ones.
COMPACT_EVERY = 50

# Running shipped revenue per customer, as exact cents and the amounts too
# large for cents, with the number of shipped orders behind it (a customer
# whose count drops to zero is absent).
REVENUE_SCHEMA = StructType(
    [
        StructField("customer_id", StringType(), True),
        StructField("revenue", DecimalType(38, 2), True),
        StructField("large_revenue", DoubleType(), True),
        StructField("shipped_orders", LongType(), True),
    ]
)

SHIPPED = "SHIPPED"


def _shipped_contribution(orders: DataFrame, sign: int) -> DataFrame:
    return orders.where(F.col("status") == F.lit(SHIPPED)).select(
        "customer_id",
        (cents("total_amount") * F.lit(sign)).cast(DecimalType(38, 2)).alias("revenue"),
        (beyond_cents("total_amount") * F.lit(float(sign))).alias("large_revenue"),
        F.lit(sign).cast("bigint").alias("shipped_orders"),
    )


def revenue_versions(spark: SparkSession, output_root: str) -> VersionedTable:
    """The per-customer revenue table of a revenue stream."""
    return VersionedTable(spark, f"{output_root}/revenue", REVENUE_SCHEMA)


def shipped_revenue_table(revenue: DataFrame) -> DataFrame:
    """The published view of the revenue table: customer and shipped revenue."""
    return revenue.select("customer_id", total_of("revenue", "large_revenue").alias("shipped_revenue"))


def _state_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Winners written since the last batch that wrote all of them, newest not yet chosen."""
    complete = max(0, batch_id - 1) // COMPACT_EVERY * COMPACT_EVERY
    log = spark.read.schema(STATE_DDL).parquet(path)
    return log.where(F.col("batch").between(complete, batch_id - 1)).select(*WINNER_COLUMNS)


def _winners_after(state: DataFrame, batch: DataFrame, complete: bool) -> DataFrame:
    """The winner of each order in ``batch``, with the former one; if ``complete``, those of all other orders too.

    Stored and new events meet in one pass, so neither is read or reduced twice.
    """
    new = winners(valid_events_with_instant(batch)).withColumn("_new", F.lit(True))
    both = state.withColumn("_new", F.lit(False)).unionByName(new)
    order = Window.partitionBy("order_id")
    best_first = order.orderBy(*descending(PRECEDENCE_FIELDS), "_new")
    former = F.when(~F.col("_new"), F.struct("customer_id", "status", "total_amount"))
    ranked = (
        both.withColumn("_rank", F.row_number().over(best_first))
        .withColumn("former", F.first(former, ignorenulls=True).over(best_first.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("touched", F.max("_new").over(order))
    )
    kept = ranked.where(F.col("_rank") == 1)
    return (kept if complete else kept.where("touched")).select(*WINNER_COLUMNS, "touched", "former")


def stream_shipped_revenue_by_customer(
    spark: SparkSession,
    events: DataFrame,
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Keep shipped revenue per customer current as event files land.

    Each batch reduces its events to per-order winners and compares them
    with the stored winners of the same orders.  An order whose winner
    changes retracts its old contribution (if it was SHIPPED) and adds the
    new one, so cancelled or re-assigned orders stop counting for their
    former customer.  A batch appends the winners of the orders it touches,
    and now and then those of all orders, so later batches read a short log.
    """
    configure(spark)
    state_path, revenue_table = f"{output_root}/state", revenue_versions(spark, output_root)
    spark.createDataFrame([], STATE_DDL).drop("batch").write.mode("overwrite").parquet(f"{state_path}/batch=-1")
    revenue_table.initialise()

    def fold(batch: DataFrame, batch_id: int) -> None:
        path = f"{state_path}/batch={batch_id}"
        state = _state_before(spark, state_path, batch_id)
        _winners_after(state, batch, complete=batch_id % COMPACT_EVERY == 0).write.mode("overwrite").parquet(path)
        changed = spark.read.schema(STATE_DDL).parquet(path).where("touched")
        deltas = _shipped_contribution(changed.select("former.*"), -1).unionByName(_shipped_contribution(changed, 1))
        revenue = (
            revenue_table.before(batch_id)
            .unionByName(deltas)
            .groupBy("customer_id")
            .agg(
                F.sum("revenue").cast(DecimalType(38, 2)).alias("revenue"),
                F.sum("large_revenue").alias("large_revenue"),
                F.sum("shipped_orders").cast("bigint").alias("shipped_orders"),
            )
            .where(F.col("shipped_orders") > 0)
        )
        revenue_table.publish(revenue, batch_id)

    return _start(events, fold, checkpoint, available_now, name)
