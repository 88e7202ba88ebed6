"""Data-quality checks that run on the executors.

Each check returns its violations as a DataFrame, so an empty result is a
pass and nothing is collected to the driver.  ``validate_curated`` runs all
of them and reports one row per check without stopping at a failure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.functions.events import valid_amount
from tidemark.schemas import CURATED_COLUMNS


def count_rows_per_order(df: DataFrame) -> DataFrame:
    """Rows per ``order_id`` (null ids form one group)."""
    return df.groupBy("order_id").agg(F.count(F.lit(1)).alias("row_count"))


def check_unique_orders(df: DataFrame) -> DataFrame:
    """Order ids with more than one row: one violation per key."""
    return count_rows_per_order(df).where(F.col("row_count") > 1)


def check_required_columns(df: DataFrame, required=CURATED_COLUMNS) -> DataFrame:
    """Required column names missing from ``df``'s schema; no data is scanned.

    Built from the schema alone (at most one row per required name), so it
    never touches the table's rows; give it a DataFrame whose schema was read
    from the files, not a declared one.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    spark = df.sparkSession
    schema = StructType([StructField("missing_column", StringType(), True)])
    return spark.createDataFrame([(c,) for c in missing], schema)


def lookup_order_status(curated: DataFrame, keys: DataFrame) -> DataFrame:
    """``(order_id, status)`` of curated rows whose id is among ``keys.order_id``.

    A left-semi join: the keys are de-duplicated by the join itself, and each
    matching curated row appears once per row, never per key copy.
    """
    wanted = keys.select("order_id").where(F.col("order_id").isNotNull())
    return curated.join(wanted, "order_id", "left_semi").select("order_id", "status")


def check_expected_statuses(latest: DataFrame, audits: DataFrame) -> DataFrame:
    """Audits whose ``expected_status`` differs from the order's latest status.

    ``latest`` holds one row per order.  Comparison is exact and null-safe;
    a missing order fails unless the expectation is null.
    """
    actual = latest.select("order_id", F.col("status").alias("actual_status"))
    return (
        audits.select("order_id", "expected_status")
        .join(actual, "order_id", "left")
        .where(~F.col("expected_status").eqNullSafe(F.col("actual_status")))
        .select("order_id", "expected_status", "actual_status")
    )


def _count(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1))).scalar()


def validate_curated(curated: DataFrame, audits: DataFrame | None = None) -> DataFrame:
    """One row per check: ``check_name``, ``violations`` and ``passed``.

    Columns are checked first from the schema.  A check whose columns are
    missing reports null violations and fails instead of raising.  Each count
    is a scalar subquery in a one-row result, so every check runs as a
    distributed count and only one number per check leaves the executors.
    """
    spark: SparkSession = curated.sparkSession
    present = set(curated.columns)
    missing = [c for c in CURATED_COLUMNS if c not in present]

    def _result(name: str, violations: Column | None) -> DataFrame:
        v = violations if violations is not None else F.lit(None).cast(LongType())
        return spark.range(1).select(
            F.lit(name).alias("check_name"), v.cast("bigint").alias("violations")
        )

    checks = [_result("required_columns", F.lit(len(missing)))]

    if "total_amount" in present:
        checks.append(_result("positive_amounts", _count(curated.where(~valid_amount("total_amount")))))
    else:
        checks.append(_result("positive_amounts", None))

    if "order_id" in present:
        checks.append(_result("unique_orders", _count(check_unique_orders(curated))))
    else:
        checks.append(_result("unique_orders", None))

    if audits is not None and {"order_id", "status"} <= present:
        checks.append(_result("expected_statuses", _count(_failed_audits(curated, audits))))
    else:
        checks.append(_result("expected_statuses", None))

    out = reduce(DataFrame.unionByName, checks)
    return out.select(
        "check_name",
        "violations",
        F.coalesce(F.col("violations") == 0, F.lit(False)).alias("passed"),
    )


def _failed_audits(curated: DataFrame, audits: DataFrame) -> DataFrame:
    """Audits failed by a curated table that may repeat order ids.

    An audit passes only when its order has at least one row and every row
    has the expected status (null equal to null).  Curated rows are counted
    per (order, status) before the join, so a much repeated order reaches it
    as a few rows.
    """
    rows = curated.groupBy("order_id", "status").agg(F.count(F.lit(1)).alias("n"))
    matches = F.col("status").eqNullSafe(F.col("expected_status"))
    per_audit = (
        audits.select("order_id", "expected_status")
        .join(rows, "order_id", "left")
        .groupBy("order_id", "expected_status")
        .agg(F.sum("n").alias("rows"), F.count(F.when(F.col("n").isNotNull() & ~matches, 1)).alias("mismatches"))
    )
    return per_audit.where(F.col("rows").isNull() | (F.col("mismatches") > 0))


def repeated_event_rows(events: DataFrame, columns) -> DataFrame:
    """Distinct rows occurring more than once, with ``copies``."""
    return (
        events.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def raw_event_profile(events: DataFrame) -> DataFrame:
    """Per column: table rows, null count and exact distinct non-null values.

    Each column is aggregated by itself, so a task holds the distinct values
    of one column only, and reads no other.  NaN is one value and timestamps
    compare as instants.
    """
    rows = F.count(F.lit(1))
    profiles = [
        events.agg(
            F.lit(c).alias("column_name"),
            rows.alias("rows"),
            (rows - F.count(c)).alias("null_count"),
            F.count_distinct(c).alias("distinct_values"),
        )
        for c in events.columns
    ]
    return reduce(DataFrame.unionByName, profiles)
