"""Take delivered files back out of the published table, at the cost of the orders they name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.curate import curate_orders
from tidemark.operators.events import valid_events_with_instant
from tidemark.plans import inputs
from tidemark.plans.catalog_merge import repoint_dates, touched_dates
from tidemark.schemas import CURATED_COLUMNS
from tidemark.session import fresh_location
from tidemark.sources.curated_store import PARTITION_COLUMN, read_curated, register_curated_table, write_curated
from tidemark.sources.order_dates import OrderDates

#: The delivery that was bad: all files that landed in this folder.
BAD_DELIVERY = "/dt=2024-02-15/"


def withdraw_from_catalog_table(
    spark: SparkSession,
    table: str,
    events: DataFrame,
    withdrawn: Column,
    customers: DataFrame | None,
    path: str,
    order_dates: OrderDates | None = None,
) -> DataFrame:
    """Rebuild the orders that ``withdrawn`` events name from their other events.

    ``events`` is the whole log, the withdrawn rows included.  Only dates that hold such an order
    before or after are rewritten, to the new folder ``path``.  Returns the orders that changed:
    ``outcome`` is ``fell_back`` or ``vanished``, with the status and date before and after.
    With ``order_dates``, the index of the table, its other dates aren't read either.
    """
    gone = F.coalesce(withdrawn, F.lit(False))
    valid_events_with_instant(events.where(gone)).select("order_id").distinct().write.parquet(f"{path}/orders")
    orders = spark.read.schema("order_id string").parquet(f"{path}/orders")
    write_curated(curate_orders(events.where(~gone).join(orders, "order_id", "left_semi"), customers), f"{path}/rebuilt")
    rebuilt = read_curated(spark, f"{path}/rebuilt")

    current = spark.table(table).select(*CURATED_COLUMNS)
    states = orders.join(rebuilt.select("order_id", "event_timestamp"), "order_id", "left")
    dates = touched_dates(current if order_dates is None else order_dates.of(orders), states)
    affected = current.where(F.col(PARTITION_COLUMN).isin(dates))
    _changes(affected.join(orders, "order_id", "left_semi"), rebuilt).write.parquet(f"{path}/changes")
    write_curated(affected.join(orders, "order_id", "left_anti").unionByName(rebuilt), f"{path}/version")
    merge = None if order_dates is None else order_dates.add(rebuilt)
    repoint_dates(spark, table, f"{path}/version", dates)
    if order_dates is not None:
        order_dates.done(merge)
    return spark.read.parquet(f"{path}/changes")


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders whose row differs, with their status and date on both sides."""
    state = F.struct("customer_id", "event_timestamp", "status", "total_amount", PARTITION_COLUMN)
    both = before.select("order_id", state.alias("old")).join(after.select("order_id", state.alias("new")), "order_id", "left")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "order_id",
        F.when(F.col("new").isNull(), "vanished").otherwise("fell_back").alias("outcome"),
        F.col("old.status").alias("previous_status"),
        F.col("new.status").alias("status"),
        F.col(f"old.{PARTITION_COLUMN}").alias("previous_order_date"),
        F.col(f"new.{PARTITION_COLUMN}").alias(PARTITION_COLUMN),
    )


def withdraw_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the curated table, take one day's delivery back out, and return the table."""
    root = fresh_location(spark, "withdrawal")
    events, customers = inputs.events(spark, tables_dir), inputs.customers(spark, tables_dir)
    write_curated(curate_orders(events, customers), f"{root}/published")
    table = register_curated_table(spark, f"{root}/published", "curated_orders_" + root.rsplit("-", 1)[-1][:12])
    withdraw_from_catalog_table(spark, table, events, F.contains("source_file", F.lit(BAD_DELIVERY)), customers, f"{root}/withdrawn")
    return spark.table(table).select(*CURATED_COLUMNS)
