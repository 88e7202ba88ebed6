"""A stored daily sales report that follows merges at the cost of the changed dates.

The report has a row per order date and customer segment with shipped orders.
It is kept as a log of refreshes: each writes the complete rows of some dates
into a folder of its own, with one marker row per date, and the newest refresh
of a date counts.  So a date left without shipped orders is recorded as such,
and nothing is overwritten.

A merge first notes the dates it will touch.  Whatever stops it after that,
the next run refreshes the noted dates too, so table and report end as if it
had never stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import upsert_orders
from tidemark.operators.revenue import shipped_revenue_by_date_and_segment
from tidemark.plans import inputs
from tidemark.plans.catalog_merge import merge_into_catalog_table
from tidemark.schemas import EVENT_SCHEMA
from tidemark.session import configure, fresh_location
from tidemark.sources.curated_store import register_curated_table, write_curated

REPORT_DDL = "order_date date, customer_segment string, shipped_orders long, shipped_revenue double, refresh int, marker boolean"
NOTE_DDL = "order_date date, refresh int"


class SalesReport:
    """The report of one curated catalog table, stored under ``root``."""

    def __init__(self, spark: SparkSession, table: str, root: str):
        self.spark, self.table = spark, table
        self.rows, self.notes = f"{root}/rows", f"{root}/notes"
        for path, ddl in ((self.rows, REPORT_DDL), (self.notes, NOTE_DDL)):
            spark.createDataFrame([], ddl).write.mode("append").parquet(path)

    def _log(self) -> DataFrame:
        return self.spark.read.schema(REPORT_DDL).parquet(self.rows)

    def _last(self) -> int:
        return self._log().agg(F.coalesce(F.max("refresh"), F.lit(0))).first()[0]

    def note(self, dates: list[dt.date]) -> None:
        """Record dates that are about to change, until the next refresh has covered them."""
        last = self._last()
        noted = self.spark.createDataFrame([(d, last) for d in dates], NOTE_DDL)
        noted.write.mode("append").parquet(self.notes)

    def refresh(self) -> None:
        """Compute the noted dates anew from the table, reading only their partitions."""
        last = self._last()
        noted = self.spark.read.schema(NOTE_DDL).parquet(self.notes).where(F.col("refresh") == last)
        dates = [r["order_date"] for r in noted.select("order_date").distinct().collect()]
        orders = self.spark.table(self.table).where(F.col("order_date").isin(dates))
        markers = self.spark.createDataFrame([(d,) for d in dates], "order_date date").withColumn("marker", F.lit(True))
        report = shipped_revenue_by_date_and_segment(orders).withColumn("marker", F.lit(False))
        report = report.unionByName(markers, allowMissingColumns=True).withColumn("refresh", F.lit(last + 1))
        report.write.mode("append").parquet(self.rows)

    def current(self) -> DataFrame:
        """The whole report: of every date, the rows of its newest refresh."""
        newest = self._log().where("marker").groupBy("order_date").agg(F.max("refresh").alias("refresh"))
        rows = self._log().where("not marker").join(newest, ["order_date", "refresh"])
        return rows.select("order_date", "customer_segment", "shipped_orders", "shipped_revenue")


def merge_and_refresh(
    spark: SparkSession, report: SalesReport, new_events: DataFrame, customers: DataFrame | None, version_path: str
) -> None:
    """Merge events into the report's table and bring the report up to date."""
    merge_into_catalog_table(spark, report.table, new_events, customers, version_path, before_change=report.note)
    report.refresh()


def refresh_daily_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the report of the curated snapshot, merge the event log in, and update the report."""
    configure(spark)
    root = fresh_location(spark, "sales-report")
    snapshot = inputs.curated(spark, tables_dir)
    write_curated(upsert_orders(snapshot, spark.createDataFrame([], EVENT_SCHEMA), None), f"{root}/v0")
    table = register_curated_table(spark, f"{root}/v0", "reported_orders_" + root.rsplit("-", 1)[-1][:12])
    report = SalesReport(spark, table, f"{root}/report")
    report.note([r[0] for r in spark.table(table).select("order_date").distinct().collect()])
    report.refresh()
    merge_and_refresh(spark, report, inputs.events(spark, tables_dir), inputs.customers(spark, tables_dir), f"{root}/v1")
    return report.current()
