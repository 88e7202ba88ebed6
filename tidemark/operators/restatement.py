"""What became of figures after they were reported: restated months, and customers who came back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import PRECEDENCE_FIELDS, beyond_cents, cents, cents_sum, total_of, utc_date, written_date
from tidemark.operators.events import valid_events_with_instant
from tidemark.operators.revenue import SHIPPED


def _month(date: Column) -> Column:
    return F.trunc(date, "month")


def month_close_restatement(events: DataFrame) -> DataFrame:
    """Shipped revenue of each month as known at its close and now, and what makes the difference.

    A month closes at the UTC midnight that ends it; what landed by then counts.  Events are
    reduced to one state per order and month of landing before anything else.  The best state so
    far holds from its landing month until the order's next one, so a shipped order was reported
    for its month exactly if that month lies in between.  Events without landing time count only
    now.
    """
    valid = valid_events_with_instant(events).withColumn("landed", _month(utc_date("ingested_at")))
    per_month = valid.groupBy("order_id", "landed").agg(F.max(F.struct(*PRECEDENCE_FIELDS)).alias("state"))
    by_landing = Window.partitionBy("order_id").orderBy(F.col("landed").asc_nulls_last())
    states = per_month.select(
        "order_id",
        "landed",
        F.max("state").over(by_landing).alias("state"),
        F.lead("landed").over(by_landing).alias("next_landed"),
        F.lead("order_id").over(by_landing).isNull().alias("is_last"),
    )
    shipped = states.where(F.col("state.status") == SHIPPED).withColumn("month", _month(written_date("state.event_timestamp")))
    at_close = (F.col("landed") <= F.col("month")) & (F.col("next_landed").isNull() | (F.col("month") < F.col("next_landed")))
    amount = F.col("state.total_amount")
    orders = (
        shipped.groupBy("month", "order_id")
        .agg(F.max(F.when(at_close, amount)).alias("then"), F.max(F.when(F.col("is_last"), amount)).alias("now"))
        .where("then is not null or now is not null")
    )
    total = lambda value: F.coalesce(cents_sum(value), F.lit(0.0))
    then, now = F.col("then"), F.col("now")
    revised = lambda part: F.sum(F.when(then.isNotNull() & now.isNotNull(), F.coalesce(part(now), F.lit(0)) - F.coalesce(part(then), F.lit(0))))
    return orders.groupBy("month").agg(
        total(then).alias("reported_revenue"),
        total(now).alias("current_revenue"),
        total(F.when(then.isNull(), now)).alias("added_revenue"),
        total(F.when(now.isNull(), then)).alias("removed_revenue"),
        F.coalesce(total_of(revised(cents), revised(beyond_cents)), F.lit(0.0)).alias("revised_revenue"),
    )


def customer_cohort_retention(curated: DataFrame) -> DataFrame:
    """Customers by the month of their first shipped order, and how many have one in later months.

    Orders are added up per customer and month first, so a customer with many orders reaches
    the later steps as one row per month.
    """
    shipped = curated.where((F.col("status") == SHIPPED) & F.col("customer_id").isNotNull())
    active = shipped.groupBy("customer_id", _month(F.col("order_date")).alias("month")).agg(
        F.sum(cents()).alias("exact"), F.sum(beyond_cents()).alias("large")
    )
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort_month").cast("int")
    cohorts = active.groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), total_of(F.sum("exact"), F.sum("large")).alias("shipped_revenue")
    )
    whole = F.max("customers").over(Window.partitionBy("cohort_month"))  # all of them are there at month 0
    return cohorts.select("cohort_month", "months_later", "customers", (F.col("customers") / whole).alias("retained_share"), "shipped_revenue")
