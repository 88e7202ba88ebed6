"""Readers for the landing zone's Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet``.  Reads are lazy and
schema-bound by the Parquet footers, so Catalyst prunes columns and pushes
filters into the scan of whatever a job asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_EVENTS = "order_events"
EVENT_LINES = "event_lines"
CUSTOMERS = "customers"
CUSTOMER_FILES = "customer_files"
STATUS_AUDITS = "status_audits"
CURATED_ORDERS = "curated_orders"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EVENT_LINES)


def customer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CUSTOMER_FILES)


def status_audits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATUS_AUDITS)


def curated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CURATED_ORDERS)
