"""Typed loads of the landing-zone tables shared by the jobs.

Each loader binds the declared schema of its table, so a job reads exactly
the columns and types it expects; projections and filters that jobs apply
later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import CURATED_SCHEMA, CUSTOMER_SCHEMA, LANDED_EVENT_SCHEMA
from tidemark.session import configure
from tidemark.sources import tables


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(LANDED_EVENT_SCHEMA).parquet(tables.table_path(tables_dir, tables.ORDER_EVENTS))


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(CUSTOMER_SCHEMA).parquet(tables.table_path(tables_dir, tables.CUSTOMERS))


def curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(CURATED_SCHEMA).parquet(tables.table_path(tables_dir, tables.CURATED_ORDERS))


def curated_as_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table with the schema read from its files (for schema checks)."""
    configure(spark)
    return tables.curated_orders(spark, tables_dir)


def audits(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.status_audits(spark, tables_dir)


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.event_lines(spark, tables_dir)


def customer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return tables.customer_files(spark, tables_dir)
