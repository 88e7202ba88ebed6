"""Analytical jobs over the landing-zone tables.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected.  Jobs that need the curated table
derive it from the event log with the same plan as the full refresh, so a
report always agrees with what the pipeline would publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.events import event_instant
from tidemark.operators import audit as A
from tidemark.operators import curate as C
from tidemark.operators import customers as K
from tidemark.operators import history as H
from tidemark.operators import restatement as M
from tidemark.operators import revenue as R
from tidemark.operators import sketches as S
from tidemark.operators.latest import latest_order_state, latest_order_state_as_of
from tidemark.plans import inputs
from tidemark.sources.landed_json import parse_customer_files

# The instant of the point-in-time reports: the data as of mid-February 2024.
AS_OF = "2024-02-15T00:00:00Z"


def _curated(spark: SparkSession, tables_dir: str, with_customers: bool = True) -> DataFrame:
    cust = inputs.customers(spark, tables_dir) if with_customers else None
    return C.curate_orders(inputs.events(spark, tables_dir), cust)


def _winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_order_state(inputs.events(spark, tables_dir))


def _customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customer_totals(_winners(spark, tables_dir), inputs.customers(spark, tables_dir))


def top_customers_by_shipped_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: five customers with the most revenue from orders now SHIPPED."""
    return R.top_customers_by_shipped_revenue(_winners(spark, tables_dir), 5)


def shipped_revenue_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.shipped_revenue_by_customer(_winners(spark, tables_dir))


def shipped_revenue_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.shipped_revenue_by_segment(_customer_totals(spark, tables_dir))


def top_customers_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_customers_per_segment(_customer_totals(spark, tables_dir), 3)


def daily_order_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_order_status_counts(_curated(spark, tables_dir, with_customers=False))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customer_order_summary(_curated(spark, tables_dir, with_customers=False))


def curated_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.curated_partition_stats(inputs.curated(spark, tables_dir))


def top_customers_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship as the data stood at ``AS_OF``."""
    return R.top_customers_by_shipped_revenue(latest_order_state_as_of(inputs.events(spark, tables_dir), AS_OF), 5)


def orders_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table as it stood at ``AS_OF``, with current customer attributes."""
    return C.curate_orders_as_of(inputs.events(spark, tables_dir), AS_OF, inputs.customers(spark, tables_dir))


def approx_distinct_orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_distinct_orders_per_day(inputs.events(spark, tables_dir))


def approx_amount_percentiles_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_amount_percentiles_by_segment(_curated(spark, tables_dir))


def approx_heavy_hitter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_heavy_hitter_customers(inputs.events(spark, tables_dir))


def cancellation_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled share of current orders per customer segment."""
    return R.cancellation_rate_by_segment(_customer_totals(spark, tables_dir))


def curated_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored curated snapshot disagrees with a fresh full refresh."""
    return A.curated_snapshot_drift(inputs.curated(spark, tables_dir), _curated(spark, tables_dir))


def order_amount_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose amount was edited between valid events."""
    return A.order_amount_revisions(inputs.events(spark, tables_dir))


def daily_open_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amount still waiting to be shipped at the end of each day."""
    return H.daily_open_order_backlog(inputs.events(spark, tables_dir))


def curate_orders_with_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated orders with the customer attributes that held when the order last changed."""
    latest = _winners(spark, tables_dir)
    curated = C.shape_curated(latest, inputs.customers(spark, tables_dir))
    versions = K.customer_versions(parse_customer_files(inputs.customer_files(spark, tables_dir)))
    dated = curated.withColumn("event_ts", event_instant("event_timestamp"))
    return C.project_curated(K.enrich_with_customer_versions(dated, versions))


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped revenue of each month at its close and today, with the reasons for the difference."""
    return M.month_close_restatement(inputs.events(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each month of first purchase buy again later, and for how much."""
    return M.customer_cohort_retention(_curated(spark, tables_dir, with_customers=False))
