"""Merge events into a partitioned catalog table by rewriting only touched dates.

A full-table rewrite per merge costs the whole table however few orders
changed.  A catalog table records a location per partition, so a merge can
write just the date partitions whose content changes into a new folder and
repoint those partitions; every other partition keeps its files.

Touched dates are the dates of the current rows of orders that have new
valid events, plus the dates written on those events: every merged row
lands on one of them, and an order whose state moves to another date
touches both.  Computing them needs no merge, only a semi join and a
projection; with an index of the orders' dates it does not read the table
either.  A date in the list whose rows do not change is rewritten with
the same rows.  Their list is bounded by the number of dates, not rows, and
is all that reaches the driver, to issue the partition statements.

The statements never take a row out of the table before its successor is in:
partitions for new dates are added first, existing ones are repointed, and
emptied ones are dropped last.  A merge that stops in between leaves at worst
an order under both its old and its new date; merging the same events again,
into another new folder, keeps the better of the two and ends in the same
table as a merge that never stopped.  Readers may see some partitions from
before and some from after the merge while the statements run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.events import written_date
from tidemark.operators.curate import shape_curated
from tidemark.operators.latest import latest_order_state
from tidemark.operators.merge import merge_curated, upsert_orders
from tidemark.schemas import CURATED_COLUMNS, CURATED_SCHEMA, EVENT_SCHEMA
from tidemark.plans import inputs
from tidemark.session import configure, fresh_location
from tidemark.sources.curated_store import PARTITION_COLUMN, read_curated, register_curated_table, write_curated
from tidemark.sources.order_dates import OrderDates


def _spec(d: dt.date) -> str:
    return f"PARTITION ({PARTITION_COLUMN} = DATE'{d.isoformat()}')"


def registered_dates(spark: SparkSession, table: str) -> list[dt.date]:
    """The dates of the partitions the catalog records for ``table``."""
    prefix = f"{PARTITION_COLUMN}="
    specs = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return [dt.date.fromisoformat(s[len(prefix) :]) for s in specs if s.startswith(prefix)]


def _partition_statements(
    table: str, path: str, touched: list[dt.date], written: set[dt.date], registered: set[dt.date]
) -> list[str]:
    """Statements that point the touched dates at ``path``, in the order that loses no row."""
    location = {d: f"LOCATION '{path}/{PARTITION_COLUMN}={d.isoformat()}'" for d in written}
    added = " ".join(f"{_spec(d)} {location[d]}" for d in touched if d in written - registered)
    emptied = ", ".join(_spec(d) for d in touched if d in registered - written)
    return [
        *([f"ALTER TABLE {table} ADD {added}"] if added else []),
        *(f"ALTER TABLE {table} {_spec(d)} SET {location[d]}" for d in touched if d in written & registered),
        *([f"ALTER TABLE {table} DROP IF EXISTS {emptied}"] if emptied else []),
    ]


def repoint_dates(spark: SparkSession, table: str, path: str, touched: list[dt.date]) -> None:
    """Let ``table`` read the ``touched`` dates from ``path``, which holds all their rows."""
    written = read_curated(spark, path).select(PARTITION_COLUMN).distinct()
    present = {r[PARTITION_COLUMN] for r in written.collect()}
    for statement in _partition_statements(table, path, touched, present, set(registered_dates(spark, table))):
        spark.sql(statement)
    spark.catalog.refreshTable(table)


def touched_dates(current: DataFrame, fresh: DataFrame) -> list[dt.date]:
    """Dates that a merge of ``fresh`` (a valid event per order) may change, ascending."""
    dates = (
        current.join(fresh.select("order_id"), "order_id", "left_semi")
        .select(PARTITION_COLUMN)
        .union(fresh.select(written_date("event_timestamp").alias(PARTITION_COLUMN)))
        .where(F.col(PARTITION_COLUMN).isNotNull())
        .distinct()
    )
    return sorted(r[PARTITION_COLUMN] for r in dates.collect())


def merge_into_catalog_table(
    spark: SparkSession,
    table: str,
    new_events: DataFrame,
    customers: DataFrame | None,
    version_path: str,
    customers_reduced: bool = False,
    order_dates: OrderDates | None = None,
    before_change: Callable[[list[dt.date]], None] | None = None,
) -> list[dt.date]:
    """Upsert ``new_events`` into catalog ``table``, rewriting only touched dates.

    The events are reduced to one winner per order once, and stored as curated
    rows next to ``version_path``; all later steps read those.  Orders without new valid
    events keep their rows as stored; a table written by this library already
    holds one row per order.  ``version_path`` must be a new folder for every
    attempt, as the table may already point into that of a stopped one.
    With ``order_dates``, an index that every merge into the table keeps up to
    date, only the touched partitions are read, not the whole table.
    ``before_change`` is told the touched dates first.  Returns them.
    """
    configure(spark)
    events_path = f"{version_path.rstrip('/')}-events"
    shape_curated(latest_order_state(new_events), customers, customers_reduced).write.parquet(events_path)
    fresh = spark.read.schema(CURATED_SCHEMA).parquet(events_path)
    current = spark.table(table).select(*CURATED_COLUMNS)
    keys = fresh.select("order_id")
    touched = touched_dates(current if order_dates is None else order_dates.of(keys), fresh)
    if before_change is not None:
        before_change(touched)
    if not touched:
        return []

    # Only the touched partitions are read again, once.
    affected = current.where(F.col(PARTITION_COLUMN).isin(touched))
    write_curated(merge_curated(affected, fresh), version_path)

    merge = None if order_dates is None else order_dates.add(read_curated(spark, version_path).join(keys, "order_id", "left_semi"))
    repoint_dates(spark, table, version_path, touched)
    if order_dates is not None:
        order_dates.done(merge)
    return touched


def merge_events_into_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the curated snapshot as a catalog table, then merge the event log into it.

    The snapshot is published one row per order (the merge rule applied
    with no events), as this library writes every curated table; the end
    state then equals ``upsert_orders`` over the same tables, but the merge
    rewrites only the dates it touches.
    """
    root = fresh_location(spark, "catalog-merge")
    snapshot = inputs.curated(spark, tables_dir)
    no_events = spark.createDataFrame([], EVENT_SCHEMA)
    write_curated(upsert_orders(snapshot, no_events, None), f"{root}/v0")
    table = "curated_orders_" + root.rsplit("-", 1)[-1][:12]
    register_curated_table(spark, f"{root}/v0", table)
    events, customers = inputs.events(spark, tables_dir), inputs.customers(spark, tables_dir)
    merge_into_catalog_table(spark, table, events, customers, f"{root}/v1")
    return spark.table(table).select(*CURATED_COLUMNS)
