"""tidemark: order-event curation and analytics on Apache Spark.

Raw order events (each carrying the whole order state) are reduced to the
latest valid state per order, enriched with the customer dimension and
published as a date-partitioned Parquet table.  Around that core sit
reports, data-quality checks, upserts, status history, point-in-time views,
catalog SQL access and streaming ingestion, all expressed with Spark's
DataFrame, SQL and Structured Streaming APIs.

Packages:

- ``tidemark.functions``: column expressions (validity, instants, dates, cents).
- ``tidemark.sources``: readers and writers (Parquet tables, landed JSON, curated store).
- ``tidemark.operators``: DataFrame-to-DataFrame transforms.
- ``tidemark.plans``: jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.
- ``tidemark.streaming``: Structured Streaming jobs over landed files.
"""
