"""Stored versions of the curated table, one per landing day, and their expiry.

A version is published at the midnight that ends its day and in force until the next one.  The
versions lie in one catalog table that owns its files.  A day stores the orders that its merge changes,
each with the day that replaces it; a version is the rows in force on its day, so versions share all other
orders.  Expiry first copies what the oldest version that stays has from earlier days, and then drops their
partitions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.merge import REPLACED, table_after, upsert_orders_in_turn
from tidemark.plans import inputs
from tidemark.plans.merges import LANDING_DAY, by_landing_day, landing_days
from tidemark.schemas import CURATED_COLUMNS, CURATED_SCHEMA
from tidemark.session import configure, fresh_location

RETENTION_DAYS = 30
VERSION = "landing_date"
CARRIED = "carried"


class DailyVersions:
    """Versions that this object stores in a table of its own, and may therefore delete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = configure(spark), root
        self.table = f"curated_versions_{uuid.uuid4().hex[:12]}"
        self.days: list[dt.date] = []
        self.expired: set[dt.date] = set()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURATED_SCHEMA.fields)
        spark.sql(f"CREATE TABLE {self.table} ({columns}, {REPLACED} date, {VERSION} date, {CARRIED} boolean) USING parquet PARTITIONED BY ({VERSION}, {CARRIED})")

    def store(self, events: DataFrame, customers: DataFrame | None) -> None:
        """Merge each landing day's events into the version before it, and store what each merge changes."""
        merged = upsert_orders_in_turn(by_landing_day(events), LANDING_DAY, customers).hint("rebalance", LANDING_DAY)
        merged.withColumn(CARRIED, F.lit(False)).write.insertInto(self.table)
        self.days = landing_days(events)

    def read(self, day: dt.date) -> DataFrame:
        """The version of one landing day, as stored; no rows once it has expired."""
        return table_after(self.spark.table(self.table), VERSION, day).select(*CURATED_COLUMNS)

    def sizes(self) -> DataFrame:
        """Rows of every version that is still stored: those stored by its day, less those replaced by then."""
        kept = self.spark.createDataFrame([(day,) for day in self.days if day not in self.expired], f"{VERSION} date")
        spans = self.spark.table(self.table).groupBy(VERSION, REPLACED).agg(F.count(F.lit(1)).alias("n"))
        changes = spans.select(VERSION, "n").union(spans.select(REPLACED, -F.col("n")))
        new = kept.join(changes.groupBy(VERSION).agg(F.sum("n").alias("new")), VERSION, "left")
        so_far = F.sum("new").over(Window.orderBy(VERSION))  # over one row per day
        return new.select(VERSION, F.coalesce(so_far, F.lit(0).cast("long")).alias("curated_rows"))

    def expire(self, retention_days: int = RETENTION_DAYS) -> list[dt.date]:
        """Delete each version that was not in force at any moment of the last ``retention_days``.

        These days end with the newest publication, both ends included; so the version in force
        when they begin stays, however old.  Returns the days deleted now.
        """
        followed = list(zip(self.days, self.days[1:]))
        old = [day for day, next_day in followed if (self.days[-1] - next_day).days >= retention_days and day not in self.expired]
        if old:
            oldest_kept = self.days[self.days.index(old[-1]) + 1]
            earlier = table_after(self.spark.table(self.table), VERSION, oldest_kept).where(F.col(VERSION) < F.lit(oldest_kept))
            earlier.select(*CURATED_COLUMNS, REPLACED, F.lit(oldest_kept), F.lit(True)).write.insertInto(self.table)
            partitions = ", ".join(f"PARTITION ({VERSION} = DATE'{day}', {CARRIED} = {carried})" for day in old for carried in ("true", "false"))
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS {partitions}")
        self.expired.update(old)
        return old


def expire_old_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a version per landing day, expire old ones, and list them all with their rows."""
    root = fresh_location(spark, "versions")
    versions = DailyVersions(spark, root)
    versions.store(inputs.events(spark, tables_dir), inputs.customers(spark, tables_dir))
    versions.sizes().write.parquet(f"{root}/sizes")
    versions.expire()
    listed = spark.createDataFrame([(day, day in versions.expired) for day in versions.days], f"{VERSION} date, expired boolean")
    sizes = spark.read.schema(f"{VERSION} date, curated_rows long").parquet(f"{root}/sizes")
    return listed.join(sizes, VERSION).select(VERSION, "curated_rows", "expired")
