"""Audits of stored state against the event log, and of order edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import PRECEDENCE_FIELDS, event_instant
from tidemark.operators.events import valid_events_with_instant
from tidemark.operators.latest import descending, first_per_key
from tidemark.schemas import CURATED_COLUMNS

DRIFT_ONLY_IN_SNAPSHOT = "only_in_snapshot"
DRIFT_ONLY_IN_REFRESH = "only_in_refresh"
DRIFT_DUPLICATE_ROWS = "duplicate_rows"
DRIFT_STATE_DIFFERS = "state_differs"


def curated_snapshot_drift(snapshot: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Orders where a stored curated snapshot disagrees with a fresh refresh.

    ``drift`` is the first that applies: ``duplicate_rows`` (the snapshot
    holds the order more than once), ``only_in_snapshot``,
    ``only_in_refresh``, or ``state_differs`` (one row each, not identical
    in all eight columns, nulls equal).  The snapshot's representative row is
    its best by the usual event precedence.  Row counts are a map-side
    combined aggregate and the best row a group limit, so a heavily repeated
    order is pre-reduced before any shuffle; then one full outer join on
    ``order_id``.
    """
    snap = snapshot.select(*CURATED_COLUMNS).withColumn("event_ts", event_instant("event_timestamp"))
    counts = snap.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    best = first_per_key(snap, "order_id", descending(PRECEDENCE_FIELDS)).drop("event_ts").join(counts, "order_id")
    left = best.select("order_id", "_n", *[F.col(c).alias("s_" + c) for c in CURATED_COLUMNS[1:]])
    right = refreshed.select("order_id", *[F.col(c).alias("r_" + c) for c in CURATED_COLUMNS[1:]]).withColumn(
        "_in_refresh", F.lit(True)
    )
    joined = left.join(right, "order_id", "full_outer")
    same = F.lit(True)
    for c in CURATED_COLUMNS[1:]:
        same = same & F.col("s_" + c).eqNullSafe(F.col("r_" + c))
    drift = (
        F.when(F.col("_n") > 1, F.lit(DRIFT_DUPLICATE_ROWS))
        .when(F.col("_in_refresh").isNull(), F.lit(DRIFT_ONLY_IN_SNAPSHOT))
        .when(F.col("_n").isNull(), F.lit(DRIFT_ONLY_IN_REFRESH))
        .when(~same, F.lit(DRIFT_STATE_DIFFERS))
    )
    return joined.select(
        "order_id",
        drift.alias("drift"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("snapshot_rows"),
        F.col("s_status").alias("snapshot_status"),
        F.col("r_status").alias("refresh_status"),
        F.col("s_event_timestamp").alias("snapshot_event_timestamp"),
        F.col("r_event_timestamp").alias("refresh_event_timestamp"),
    ).where(F.col("drift").isNotNull())


def order_amount_revisions(events: DataFrame) -> DataFrame:
    """Orders whose valid events carry more than one distinct amount.

    Each event repeats the whole order state, so a different amount is an
    edit.  ``first_amount`` is the amount of the first state (earliest
    instant, usual tie-breaks), ``latest_amount`` that of the winner.  Two
    aggregations: per (order, amount), then per order, so only distinct
    amounts cross the second shuffle.
    """
    valid = valid_events_with_instant(events)
    first_key = F.struct(
        (-F.unix_micros("event_ts")).alias("k"), *[F.col(f) for f in PRECEDENCE_FIELDS[1:]]
    )
    last_key = F.struct(*[F.col(f) for f in PRECEDENCE_FIELDS])
    per_amount = valid.groupBy("order_id", "total_amount").agg(
        F.max(first_key).alias("first"), F.max(last_key).alias("last")
    )
    per_order = per_amount.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("distinct_amounts"),
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
        F.max("first").alias("first"),
        F.max("last").alias("last"),
    )
    return per_order.where(F.col("distinct_amounts") > 1).select(
        "order_id",
        F.col("distinct_amounts").cast("bigint").alias("distinct_amounts"),
        F.col("first.total_amount").alias("first_amount"),
        F.col("last.total_amount").alias("latest_amount"),
        "min_amount",
        "max_amount",
    )
