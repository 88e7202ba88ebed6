"""Jobs that check or inspect existing tables: curated, customers and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import curate as C
from tidemark.operators import customers as K
from tidemark.operators import quality as Q
from tidemark.operators.latest import latest_order_state
from tidemark.sources import landed_json as J
from tidemark.plans import inputs


def check_unique_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_unique_orders(inputs.curated(spark, tables_dir))


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing curated columns, judged from the schema stored in the files."""
    return Q.check_required_columns(inputs.curated_as_stored(spark, tables_dir))


def validate_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All checks on the stored curated table, one row per check."""
    return Q.validate_curated(inputs.curated_as_stored(spark, tables_dir), inputs.audits(spark, tables_dir))


def filter_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.filter_by_status(inputs.curated(spark, tables_dir), "SHIPPED")


def lookup_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.lookup_order_status(inputs.curated(spark, tables_dir), inputs.audits(spark, tables_dir))


def customer_dimension_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.customer_dimension_current(inputs.customers(spark, tables_dir))


def duplicate_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.duplicate_customer_keys(inputs.customers(spark, tables_dir))


def enrich_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh name and segment of every curated row from the current dimension."""
    enriched = K.enrich_with_customers(inputs.curated(spark, tables_dir), inputs.customers(spark, tables_dir))
    return C.project_curated(enriched)


def unknown_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    winners = latest_order_state(inputs.events(spark, tables_dir))
    return K.unknown_customer_orders(winners, inputs.customers(spark, tables_dir))


def parse_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.parse_event_lines(inputs.event_lines(spark, tables_dir)).select(
        "source_file", "line_no", "order_id", "customer_id", "event_timestamp", "status", "total_amount", "malformed"
    )


def parse_customer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = inputs.customer_files(spark, tables_dir).select("file_name", "content")
    return J.parse_customer_files(files)


def rejected_customer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = inputs.customer_files(spark, tables_dir).select("file_name", "landed_at", "content")
    return J.rejected_customer_files(files)


def customer_file_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose landed files disagree with the customers table."""
    landed = J.parse_customer_files(inputs.customer_files(spark, tables_dir))
    return K.customer_file_conflicts(landed, inputs.customers(spark, tables_dir))


def landed_line_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types that the landed event lines carry."""
    return J.event_line_fields(inputs.event_lines(spark, tables_dir))
