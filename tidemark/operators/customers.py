"""Customer dimension: reduce to one row per id, join, and find gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import utc_date
from tidemark.operators.latest import descending, first_per_key


def customer_dimension_current(customers: DataFrame) -> DataFrame:
    """One row per ``customer_id``: its greatest (name, segment), null lowest.

    Reduced per id before any join (limited map-side, see ``first_per_key``),
    so repeated or conflicting rows can never multiply orders.
    """
    return first_per_key(
        customers.select("customer_id", "customer_name", "customer_segment"),
        "customer_id",
        descending(["customer_name", "customer_segment"]),
    )


def enrich_with_customers(orders: DataFrame, customers: DataFrame | None, reduced: bool = False) -> DataFrame:
    """Left-join orders to the current dimension, replacing name and segment.

    Every order row survives exactly once: the dimension is unique per id
    before the join, and unknown or null ids get nulls.  The planner
    broadcasts the dimension only when its measured size is under the
    broadcast threshold; otherwise it sort-merge joins, and adaptive execution
    splits the partition of a customer that owns a large share of orders.

    ``reduced=True`` says ``customers`` is already one row per id (for
    example written once by ``customer_dimension_current`` before a loop of
    merges), so it is joined as it is.
    """
    base = orders.drop("customer_name", "customer_segment")
    if customers is None:
        return base.withColumn("customer_name", F.lit(None).cast("string")).withColumn(
            "customer_segment", F.lit(None).cast("string")
        )
    dim = customers if reduced else customer_dimension_current(customers)
    # Ids begin alike, which makes them slow to sort; their hashes differ at once.
    hashed = lambda df: df.withColumn("_hash", F.xxhash64("customer_id"))
    dim = hashed(dim.select("customer_id", "customer_name", "customer_segment"))
    return hashed(base).join(dim, ["_hash", "customer_id"], "left").drop("_hash")


def duplicate_customer_keys(customers: DataFrame) -> DataFrame:
    """Customer ids with more than one row: ``row_count`` and distinct ``versions``.

    Two map-side-combined aggregations instead of a distinct count: first per
    (id, name, segment), then per id.
    """
    per_version = customers.groupBy("customer_id", "customer_name", "customer_segment").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_version.groupBy("customer_id")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("row_count") > 1)
        .select("customer_id", F.col("row_count").cast("bigint"), F.col("versions").cast("bigint"))
    )


def unknown_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer id is null or absent from the dimension (anti join)."""
    keys = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    return orders.join(keys, "customer_id", "left_anti").select("order_id", "customer_id")


def customer_file_conflicts(landed: DataFrame, customers: DataFrame) -> DataFrame:
    """Where landed files give a customer another name or segment than the dimension.

    ``landed`` holds the parsed elements of customer files, with ``file_name``
    and ``landed_at``.  One row per customer of both sources and each (name,
    segment) of the files that differs from the current one; values compare
    exactly, and null equals only null.  ``files`` counts the files with it.
    """
    pair = ("customer_id", "file_customer_name", "file_customer_segment")
    in_file = landed.withColumnsRenamed(dict(zip(("customer_name", "customer_segment"), pair[1:])))
    per_file = in_file.groupBy(*pair, "file_name").agg(F.max("landed_at").alias("landed_at"))
    per_pair = per_file.groupBy(*pair).agg(F.count(F.lit(1)).alias("files"), F.max("landed_at").alias("last_landed_at"))
    same = F.col(pair[1]).eqNullSafe(F.col("customer_name")) & F.col(pair[2]).eqNullSafe(F.col("customer_segment"))
    return (
        per_pair.join(customer_dimension_current(customers), "customer_id")
        .where(~same)
        .select(*pair, "customer_name", "customer_segment", "files", "last_landed_at")
    )


def customer_versions(landed: DataFrame) -> DataFrame:
    """Customer attributes over time, from the parsed elements of landed files.

    Per customer and landing time the greatest (name, segment) counts.  It
    holds from ``known_from`` (inclusive) until ``known_until``, when the next
    version of that customer landed; null for the newest.
    """
    versions = first_per_key(
        landed.where("customer_id is not null").select("customer_id", "customer_name", "customer_segment", "landed_at"),
        ("customer_id", "landed_at"),
        descending(["customer_name", "customer_segment"]),
    )
    until = F.lead("landed_at").over(Window.partitionBy("customer_id").orderBy("landed_at"))
    return versions.withColumn("known_until", until).withColumnRenamed("landed_at", "known_from")


def enrich_with_customer_versions(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Replace name and segment by the version that held at the order's ``event_ts``.

    An order older than every version of its customer keeps what it has, as does one without
    customer or instant.  Orders and versions pass together in order of time, and each order takes
    the last version before it, so no order meets versions that don't concern it.  The work is cut
    by customer and day: a customer with a large share of all orders spreads over many tasks.  A day
    opens with the version that held at its midnight, found from one row per customer and day.
    """
    held = F.struct("customer_name", "customer_segment").alias("held")
    changes = versions.select("customer_id", F.col("known_from").alias("at"), F.lit(1).alias("step"), held)
    dated = orders.select("customer_id", F.col("event_ts").alias("at"), F.lit(2).alias("step"), F.struct(*orders.columns).alias("row"))
    day = F.col("day")
    days = dated.select("customer_id", utc_date("at").alias("day")).where(day.isNotNull()).distinct()
    midnights = days.select("customer_id", F.timestamp_seconds(F.unix_date(day) * 86400).alias("at"), F.lit(0).alias("step"))

    last_held = F.last("held", ignorenulls=True)
    by_time = lambda *keys: Window.partitionBy(*keys).orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    openings = changes.unionByName(midnights, allowMissingColumns=True).withColumn("held", last_held.over(by_time("customer_id")))
    passing = changes.unionByName(openings.where("step = 0 and held is not null")).unionByName(dated, allowMissingColumns=True)
    passed = passing.withColumn("held", last_held.over(by_time("customer_id", utc_date("at")))).where("step = 2")
    value = lambda c: F.when(F.col("held").isNull(), F.col("row")[c]).otherwise(F.col("held")[c])
    return passed.select(*[(value(c) if c in ("customer_name", "customer_segment") else F.col("row")[c]).alias(c) for c in orders.columns])


def next_customer_versions(current: DataFrame, landed: DataFrame) -> DataFrame:
    """Versions of customers after newer files, from the one version per customer held so far.

    ``current`` has name, segment and ``valid_from`` (null: from the start); ``landed`` holds parsed
    elements with a later ``landed_at``.  Per customer and landing time the greatest (name, segment)
    counts, and begins a version only if it differs from the one before.  Returns the versions held
    so far and the new ones, with ``valid_to`` and ``is_current``.
    """
    seen = first_per_key(
        landed.where("customer_id is not null").select("customer_id", "customer_name", "customer_segment", "landed_at"),
        ("customer_id", "landed_at"),
        descending(["customer_name", "customer_segment"]),
    ).withColumnRenamed("landed_at", "valid_from")
    by_time = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    value = F.struct("customer_name", "customer_segment")
    both = current.select(*seen.columns).unionByName(seen).withColumn("_before", F.lag(value).over(by_time))
    begun = both.where(~F.col("_before").eqNullSafe(value)).drop("_before")
    versions = begun.withColumn("valid_to", F.lead("valid_from").over(by_time))
    return versions.withColumn("is_current", F.col("valid_to").isNull())
