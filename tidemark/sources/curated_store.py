"""The curated table on storage: date-partitioned Parquet.

Writes are whole-location replacements into paths the caller chooses; a
plan never overwrites the location it reads (Parquet has no transactions,
and Spark would delete the input before reading it).  Reads bind the
declared schema, so an empty table still has its eight columns and the
``order_date`` directories come back as dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import CURATED_COLUMNS, CURATED_SCHEMA

PARTITION_COLUMN = "order_date"
COMPACT_SORT = ("order_date", "status", "customer_id")


def write_curated(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Replace everything at ``path`` with ``df`` as Parquet partitioned by date.

    ``rebalance`` on the date groups each date's rows into few tasks (adaptive
    execution splits a large date into advisory-sized pieces and merges small
    ones), so a job writes a handful of files per date instead of one per
    task and date.  Every earlier date at ``path`` is removed, whatever the
    session's partition overwrite mode; Spark clears the location when the
    write starts, so write to a new folder when the previous content must
    survive a failed run.
    """
    writer = (
        df.select(*CURATED_COLUMNS)
        .hint("rebalance", PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated location with partition discovery and the declared schema.

    A location that was never written raises; an empty table gives zero rows
    with the eight columns.
    """
    return spark.read.schema(CURATED_SCHEMA).parquet(path).select(*CURATED_COLUMNS)


def scan_orders_by_date(spark: SparkSession, path: str, start, end, columns=None) -> DataFrame:
    """Rows of an inclusive date range, reading only those partitions and columns.

    The predicate is on the partition column, so the scan lists and opens only
    matching ``order_date=`` directories (``PartitionFilters`` in the plan),
    and the projection limits ``ReadSchema`` to the requested columns.
    """
    cols = list(columns) if columns else list(CURATED_COLUMNS)
    d = F.col(PARTITION_COLUMN)
    return (
        read_curated(spark, path)
        .where(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .select(*cols)
    )


def compact_curated(
    df: DataFrame,
    path: str,
    compression: str = "zstd",
    max_rows_per_file: int | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Rewrite rows to ``path`` as fewer, sorted, compressed files per date.

    Rows are rebalanced on the date (adaptive execution sizes the pieces),
    sorted within each task by date, status and customer, and written with
    the given codec; ``max_rows_per_file`` caps file size further, and
    ``options`` are passed to the Parquet writer.  The rows themselves are
    unchanged.
    """
    writer = (
        df.select(*CURATED_COLUMNS)
        .hint("rebalance", PARTITION_COLUMN)
        .sortWithinPartitions(*COMPACT_SORT)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .option("compression", compression)
        .options(**(options or {}))
    )
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    writer.parquet(path)


def create_curated_table(spark: SparkSession, path: str, name: str) -> str:
    """Create an empty partitioned curated catalog table whose files live under ``path``."""
    write_curated(spark.createDataFrame([], CURATED_SCHEMA), path)
    return register_curated_table(spark, path, name)


def register_curated_table(spark: SparkSession, path: str, name: str) -> str:
    """Register ``path`` as a partitioned catalog table and discover its partitions.

    The table is external: dropping it later leaves the files alone.  A
    newly registered partitioned table looks empty until its partitions are
    recovered, so that is done here.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURATED_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(name)
    return name
