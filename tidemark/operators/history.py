"""Status history of orders and analyses of the event log over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import PRECEDENCE_FIELDS, beyond_cents, cents, total_of, utc_date, valid_amount
from tidemark.operators.events import parse_event_time, valid_events_with_instant
from tidemark.operators.latest import WINNER_COLUMNS, descending, first_per_key

SHIPPED = "SHIPPED"
CANCELLED = "CANCELLED"
CREATED = "CREATED"


def _versions(events: DataFrame) -> DataFrame:
    """One row per order and distinct valid instant, with its neighbours in time.

    Adds the next instant of the order (``valid_to``) and the status before
    this one (``from_status``; null for the order's first version).  Even an
    order that holds a large share of the log is spread over many tasks:

    1. Each task keeps one event per (order, instant) before the shuffle, so
       copies and ties never travel.
    2. Versions are placed in (order, UTC hour) groups, where ``lead`` and
       ``lag`` give the neighbours inside the hour.
    3. A summary of one row per (order, hour), with its first instant and last
       status, gives the neighbours across hours.
    """
    valid = valid_events_with_instant(events).select(*WINNER_COLUMNS)
    part = ["order_id", "_hour"]
    in_hour = Window.partitionBy(*part).orderBy("event_ts")
    heads = (
        first_per_key(valid, ("order_id", "event_ts"), descending(PRECEDENCE_FIELDS[1:]))
        .withColumn("_hour", F.floor(F.unix_seconds("event_ts") / 3600))
        .withColumn("_next_ts", F.lead("event_ts").over(in_hour))
        .withColumn("_rank", F.row_number().over(in_hour))
        .withColumn("_before", F.lag("status").over(in_hour))
    )
    hours = heads.groupBy(*part).agg(
        F.min("event_ts").alias("_first_ts"), F.max(F.struct("event_ts", "status")).alias("_last")
    )
    by_hour = Window.partitionBy("order_id").orderBy("_hour")
    around = hours.select(
        *part, F.lead("_first_ts").over(by_hour).alias("_next_hour_ts"), F.lag("_last.status").over(by_hour).alias("_hour_before")
    )
    return (
        heads.join(around, part)
        .withColumn("valid_to", F.coalesce("_next_ts", "_next_hour_ts"))
        .withColumn("from_status", F.when(F.col("_rank") == 1, F.col("_hour_before")).otherwise(F.col("_before")))
    )


def order_status_history(events: DataFrame) -> DataFrame:
    """One version per order and distinct valid instant, with its validity interval.

    ``valid_to`` is the order's next instant (exclusive), null for the current
    version.
    """
    return _versions(events).select(
        "order_id",
        "customer_id",
        "event_timestamp",
        "status",
        "total_amount",
        F.col("event_ts").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def status_transition_counts(events: DataFrame) -> DataFrame:
    """Counts of consecutive (from_status, to_status) pairs over each order's versions.

    The first version of an order comes from a null status.
    """
    pairs = _versions(events).select("from_status", F.col("status").alias("to_status"))
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def _instant_if(status: str):
    return F.when(F.col("status") == F.lit(status), F.col("event_ts"))


def order_fulfilment_hours(events: DataFrame) -> DataFrame:
    """Hours from an order's earliest valid CREATED to its earliest valid SHIPPED event."""
    valid = valid_events_with_instant(events)
    spans = valid.groupBy("order_id").agg(
        F.min(_instant_if(CREATED)).alias("created_at"), F.min(_instant_if(SHIPPED)).alias("shipped_at")
    )
    return spans.where(F.col("created_at").isNotNull() & F.col("shipped_at").isNotNull()).select(
        "order_id",
        "created_at",
        "shipped_at",
        ((F.unix_micros("shipped_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)).alias("hours"),
    )


def shipped_then_cancelled_orders(events: DataFrame) -> DataFrame:
    """Orders that shipped but whose winning state is a cancellation.

    One aggregation gives both the winner and the latest shipped instant.
    """
    valid = valid_events_with_instant(events)
    per_order = valid.groupBy("order_id").agg(
        F.max(F.struct(*[F.col(f) for f in PRECEDENCE_FIELDS])).alias("w"),
        F.max(_instant_if(SHIPPED)).alias("shipped_at"),
    )
    return per_order.where(
        (F.col("w.status") == F.lit(CANCELLED)) & F.col("shipped_at").isNotNull()
    ).select(
        "order_id",
        F.col("w.customer_id").alias("customer_id"),
        F.col("w.total_amount").alias("total_amount"),
        "shipped_at",
        F.col("w.event_ts").alias("cancelled_at"),
    )


def late_arriving_events(events: DataFrame) -> DataFrame:
    """Distinct valid events that landed after a newer event of their order had landed.

    A row is late when the newest instant among rows of its order landed
    strictly earlier exceeds its own.  The log is first reduced to the newest
    instant per (order, landing time), in each task before the shuffle.
    Running maxima over that summary, within a landing hour and across hours,
    give the newest instant known before each landing.  So however many rows
    of one order land together, they are only compared with one summary row.
    """
    cols = ["order_id", "customer_id", "event_timestamp", "status", "total_amount", "source_file", "ingested_at"]
    valid = valid_events_with_instant(events)
    landings = valid.groupBy("order_id", "ingested_at").agg(F.max("event_ts").alias("_newest"))
    landings = landings.withColumn("_hour", F.floor(F.unix_seconds("ingested_at") / 3600))
    part = ["order_id", "_hour"]
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    hours = landings.groupBy(*part).agg(F.max("_newest").alias("_hour_newest"))
    hours = hours.select(*part, F.max("_hour_newest").over(earlier(["order_id"], "_hour")).alias("_before_hour"))
    known = (
        landings.withColumn("_in_hour", F.max("_newest").over(earlier(part, "ingested_at")))
        .join(hours, part)
        .select("order_id", "ingested_at", F.greatest("_in_hour", "_before_hour").alias("_known"))
    )
    return valid.join(known, ["order_id", "ingested_at"]).where(F.col("_known") > F.col("event_ts")).select(*cols).distinct()


def landing_file_stats(events: DataFrame) -> DataFrame:
    """Per landed file: landing time, rows, valid rows, distinct orders, event-time range.

    Two aggregations, first per (file, order) and then per file, so the
    distinct order count needs no row expansion and each shuffle carries
    pre-reduced rows.
    """
    parsed = parse_event_time(events).withColumn(
        "_valid",
        F.col("order_id").isNotNull() & F.col("event_ts").isNotNull() & valid_amount("total_amount"),
    )
    valid_ts = F.when(F.col("_valid"), F.col("event_ts"))
    per_order = parsed.groupBy("source_file", "order_id").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_valid"), 1)).alias("valid_rows"),
        F.min(valid_ts).alias("min_event_ts"),
        F.max(valid_ts).alias("max_event_ts"),
    )
    return per_order.groupBy("source_file").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("valid_rows").cast("bigint").alias("valid_rows"),
        F.count("order_id").alias("distinct_orders"),
        F.min("min_event_ts").alias("min_event_ts"),
        F.max("max_event_ts").alias("max_event_ts"),
    )


def daily_open_order_backlog(events: DataFrame) -> DataFrame:
    """Orders still in status CREATED at the end of each UTC day, and their amount.

    Each order is reduced to its state at the end of every day on which it has
    valid events.  That state holds until the order's next such day, so an
    open one adds to its own day and is taken off again on that next day;
    running totals over the days give the backlog.  Every day with a valid
    event has a row.  Amounts too large for cents are no exact numbers that could
    be taken off again, so each is added to every day on which it is open.
    """
    valid = valid_events_with_instant(events).select(*WINNER_COLUMNS).withColumn("day", utc_date("event_ts"))
    states = first_per_key(valid, ("order_id", "day"), descending(PRECEDENCE_FIELDS))
    states = states.withColumn("next_day", F.lead("day").over(Window.partitionBy("order_id").orderBy("day")))
    is_open = F.when(F.col("status") == F.lit(CREATED), 1)
    change = lambda day, sign: F.struct(day.alias("day"), (F.coalesce(is_open, F.lit(0)) * sign).alias("sign"))
    changes = states.select("total_amount", F.explode(F.array(change(F.col("day"), 1), change(F.col("next_day"), -1))).alias("c"))
    changes = changes.select("total_amount", "c.*").where("day is not null")
    moved = F.when(F.col("sign") != 0, F.col("total_amount"))
    per_day = changes.groupBy("day").agg(
        F.sum("sign").alias("orders"),
        F.sum(cents(moved) * F.col("sign")).alias("exact"),
    )
    until = F.coalesce(F.date_sub("next_day", 1), per_day.agg(F.max("day")).scalar())
    large = states.where(is_open.isNotNull() & beyond_cents("total_amount").isNotNull())
    large = large.select(F.explode(F.sequence("day", until)).alias("day"), "total_amount").groupBy("day").agg(F.sum("total_amount").alias("large"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    return per_day.join(large, "day", "left").select(
        "day",
        F.sum("orders").over(so_far).alias("open_orders"),
        F.coalesce(total_of(F.sum("exact").over(so_far), "large"), F.lit(0.0)).alias("open_amount"),
    )
