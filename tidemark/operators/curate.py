"""The curation transform: event log plus customers to the latest-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import written_date
from tidemark.operators.customers import enrich_with_customers
from tidemark.operators.latest import latest_order_state, latest_order_state_as_of
from tidemark.schemas import CURATED_COLUMNS


def project_curated(df: DataFrame) -> DataFrame:
    """The eight curated columns, in their published order."""
    return df.select(*CURATED_COLUMNS)


def shape_curated(latest: DataFrame, customers: DataFrame | None, reduced: bool = False) -> DataFrame:
    """Winners to curated rows: add the written date and customer attributes."""
    dated = latest.withColumn("order_date", written_date("event_timestamp"))
    return project_curated(enrich_with_customers(dated, customers, reduced))


def curate_orders(events: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Filter valid events, keep each order's winner, date it and enrich it.

    One lazy plan: scan, filter, a group limit in each map task, one
    shuffle on ``order_id``, the final pick, then the customer join.  The status of an order is only
    known after the reduction, so no status filter is ever moved before it.
    """
    return shape_curated(latest_order_state(events), customers)


def curate_orders_as_of(events: DataFrame, as_of, customers: DataFrame | None = None) -> DataFrame:
    """The curated table as it stood at event-time ``as_of`` (inclusive).

    Customer attributes are the current ones; the dimension has no history.
    """
    return shape_curated(latest_order_state_as_of(events, as_of), customers)


def shipped_only(curated: DataFrame, status: str = "SHIPPED") -> DataFrame:
    """Rows whose current status equals ``status`` exactly (case and blanks matter)."""
    return curated.where(F.col("status") == F.lit(status))


filter_by_status = shipped_only
