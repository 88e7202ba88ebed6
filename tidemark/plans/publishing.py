"""Jobs that publish, read back, lay out and register the curated table.

Every job writes into a fresh folder under the session's shared checkpoint
root (or a path the caller gives) and returns what it reads back, so the
result proves the round trip.  No job overwrites a location it reads.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import curate as C
from tidemark.operators import events as E
from tidemark.operators import quality as Q
from tidemark.sources import curated_store as store
from tidemark.sources import landed_json as J
from tidemark.plans import inputs
from tidemark.session import configure, fresh_location


@dataclass(frozen=True)
class CurationRun:
    """What a curation run produced: where, and its one-row count summary."""

    output_path: str
    summary: DataFrame


def _count(df: DataFrame):
    return df.agg(F.count(F.lit(1))).scalar()


def run_summary_frame(spark: SparkSession, events: DataFrame, customers: DataFrame, curated: DataFrame) -> DataFrame:
    """One row: ``loaded_rows``, ``loaded_customers``, ``curated_rows``.

    Three scalar subqueries in one projection; each is a distributed count
    that returns a single number.
    """
    return spark.range(1).select(
        _count(events).cast("bigint").alias("loaded_rows"),
        _count(customers).cast("bigint").alias("loaded_customers"),
        _count(curated).cast("bigint").alias("curated_rows"),
    )


def run_curation(
    spark: SparkSession, events: DataFrame, customers: DataFrame | None, output_path: str
) -> CurationRun:
    """Full refresh: curate, replace ``output_path``, and summarise the run.

    The transform is evaluated once, by the write; the curated count is
    taken from the written Parquet, not by re-running the transform.
    """
    configure(spark)
    store.write_curated(C.curate_orders(events, customers), output_path)
    written = store.read_curated(spark, output_path)
    cust = customers if customers is not None else spark.createDataFrame([], "customer_id string")
    return CurationRun(output_path, run_summary_frame(spark, events, cust, written))


def curate_orders_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the curated table from the whole event log and read it back."""
    run = run_curation(
        spark, inputs.events(spark, tables_dir), inputs.customers(spark, tables_dir), fresh_location(spark, "curated")
    )
    return store.read_curated(spark, run.output_path)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of a curation run over the tables: events, customers, curated orders.

    The curated count is the number of orders with a valid event, which is
    exactly the number of rows the refresh publishes.
    """
    events = inputs.events(spark, tables_dir)
    valid_orders = E.valid_events_with_instant(events).select("order_id").distinct()
    return run_summary_frame(spark, events, inputs.customers(spark, tables_dir), valid_orders)


@dataclass(frozen=True)
class LandedRun:
    output_path: str
    rejected_files: DataFrame
    summary: DataFrame


def curate_landed_files(
    spark: SparkSession, lines: DataFrame, files: DataFrame, output_path: str
) -> LandedRun:
    """End to end from raw landed text: parse, curate, publish, report.

    Event lines are parsed permissively (malformed lines are kept and never
    valid); customer files that are not valid JSON are rejected whole and
    listed.  The summary counts loaded lines, loaded customers and curated
    rows read back from the output.
    """
    configure(spark)
    events = J.parse_event_lines(lines)
    customers = J.parse_customer_files(files)
    store.write_curated(C.curate_orders(events, customers), output_path)
    written = store.read_curated(spark, output_path)
    return LandedRun(
        output_path,
        J.rejected_customer_files(files),
        run_summary_frame(spark, events, customers, written),
    )


def curate_orders_from_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = curate_landed_files(
        spark,
        inputs.event_lines(spark, tables_dir),
        inputs.customer_files(spark, tables_dir),
        fresh_location(spark, "curated-landed"),
    )
    return store.read_curated(spark, run.output_path)


class FailedChecks(ValueError):
    """A new curated table broke a check and was not published."""


def run_curation_from_paths(spark: SparkSession, events_path: str, customers_path: str, output_path: str) -> CurationRun:
    """Full refresh from landed files: JSON Lines events and JSON array customers.

    Every run writes a folder of its own under ``output_path``, and the table is
    checked there for positive amounts, unique orders and required columns.
    Only then does a note of that folder make it the published table, which
    ``published_table`` reads; if a check fails, ``FailedChecks`` is raised.  So
    a run that fails or stops anywhere leaves the earlier table in place.
    Malformed lines (``file``, ``line_number``, ``line``) and rejected customer
    files are listed next to the table, under ``malformed_lines`` and
    ``rejected_files``.  Returns the table's own folder.
    """
    configure(spark)
    root = f"{output_path.rstrip('/')}/run-{uuid.uuid4().hex}"
    events, files = J.read_order_events(spark, events_path), J.read_customer_files(spark, customers_path)
    customers = J.parse_customer_files(files)
    errors = J.line_errors(J.numbered_lines(spark, events_path)).where("reason = 'not_json'")
    errors.select("file", "line_number", "line").write.parquet(f"{root}/malformed_lines")
    J.rejected_customer_files(files).write.parquet(f"{root}/rejected_files")
    store.write_curated(C.curate_orders(events, customers), f"{root}/curated")
    checked = Q.validate_curated(store.read_curated(spark, f"{root}/curated"))
    failed = [r["check_name"] for r in checked.where("violations > 0").collect()]
    if failed:
        raise FailedChecks(f"not published, failed: {', '.join(failed)}")
    _publish(spark, output_path, root)
    return CurationRun(f"{root}/curated", run_summary_frame(spark, events, customers, published_table(spark, output_path)))


PUBLICATION_DDL = "number int, folder string"


def _publications(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(PUBLICATION_DDL).parquet(f"{output_path.rstrip('/')}/publications")


def _publish(spark: SparkSession, output_path: str, folder: str) -> None:
    """Note that ``folder`` holds the published table; one small file, so it is there or not."""
    spark.createDataFrame([], PUBLICATION_DDL).write.mode("append").parquet(f"{output_path.rstrip('/')}/publications")
    number = _publications(spark, output_path).agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    note = spark.createDataFrame([(number, folder)], PUBLICATION_DDL).coalesce(1)
    note.write.mode("append").parquet(f"{output_path.rstrip('/')}/publications")


def published_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The table that the newest successful run under ``output_path`` published."""
    newest = _publications(spark, output_path).orderBy(F.desc("number")).first()
    return store.read_curated(spark, f"{newest['folder']}/curated")


def write_read_curated_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the curated table partitioned by date, then read it back."""
    path = fresh_location(spark, "round-trip")
    store.write_curated(inputs.curated(spark, tables_dir), path)
    return store.read_curated(spark, path)


def compact_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the curated table as sorted zstd files per date, then read it back."""
    path = fresh_location(spark, "compacted")
    store.compact_curated(inputs.curated(spark, tables_dir), path, compression="zstd")
    return store.read_curated(spark, path)


def _published_curated(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    path = fresh_location(spark, purpose)
    store.write_curated(inputs.curated(spark, tables_dir), path)
    return path


def scan_orders_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """February 2024 from the date-partitioned curated table, five columns only."""
    path = _published_curated(spark, tables_dir, "by-date")
    return store.scan_orders_by_date(
        spark,
        path,
        "2024-02-01",
        "2024-02-29",
        ["order_id", "customer_id", "status", "total_amount", "order_date"],
    )


# Top five customers by shipped revenue over a registered curated table,
# as plain SQL; {table} is the catalog name.  Amounts of 1e15 and more have no
# cents and would overflow an exact sum, so they are added apart.
TOP_CUSTOMERS_SQL = """
SELECT customer_id, COALESCE(exact + COALESCE(large, 0), large) AS shipped_revenue
FROM (
  SELECT customer_id,
         CAST(SUM(CAST(CASE WHEN ABS(total_amount) < 1e15 THEN total_amount END AS DECIMAL(38, 2))) AS DOUBLE) AS exact,
         SUM(CASE WHEN ABS(total_amount) >= 1e15 AND ABS(total_amount) < DOUBLE('Infinity') THEN total_amount END) AS large
  FROM {table}
  WHERE status = 'SHIPPED'
  GROUP BY customer_id
)
ORDER BY shipped_revenue DESC, customer_id ASC NULLS LAST
LIMIT 5
"""


def sql_top_customers_on_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the published curated files as a catalog table and query it in SQL."""
    path = _published_curated(spark, tables_dir, "catalog")
    name = "curated_orders_" + path.rsplit("-", 1)[-1][:12]
    store.register_curated_table(spark, path, name)
    return spark.sql(TOP_CUSTOMERS_SQL.format(table=name))
