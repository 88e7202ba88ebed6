"""Declared schemas of the landed inputs and of the curated table."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five fields every order event carries.  Each event repeats the whole
# order state (the amount is not a delta).
EVENT_FIELDS = ("order_id", "customer_id", "event_timestamp", "status", "total_amount")

EVENT_SCHEMA = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("event_timestamp", StringType(), True),
        StructField("status", StringType(), True),
        StructField("total_amount", DoubleType(), True),
    ]
)

# The event log as landed: the five fields plus where and when it landed.
LANDED_EVENT_SCHEMA = StructType(
    EVENT_SCHEMA.fields
    + [
        StructField("source_file", StringType(), True),
        StructField("ingested_at", TimestampType(), True),
    ]
)
LANDED_EVENT_COLUMNS = tuple(f.name for f in LANDED_EVENT_SCHEMA.fields)

CUSTOMER_SCHEMA = StructType(
    [
        StructField("customer_id", StringType(), True),
        StructField("customer_name", StringType(), True),
        StructField("customer_segment", StringType(), True),
    ]
)

CURATED_SCHEMA = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("customer_name", StringType(), True),
        StructField("customer_segment", StringType(), True),
        StructField("event_timestamp", StringType(), True),
        StructField("status", StringType(), True),
        StructField("total_amount", DoubleType(), True),
        StructField("order_date", DateType(), True),
    ]
)
CURATED_COLUMNS = tuple(f.name for f in CURATED_SCHEMA.fields)
