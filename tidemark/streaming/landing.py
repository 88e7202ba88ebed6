"""Streaming sources over a landing folder, and versioned tables for batch sinks.

A landing folder receives event files over time.  The file stream source
records every file it has taken in its checkpoint, so after a stop or a
crash a restarted query resumes with exactly the files not yet committed.
Files are taken in modification-time order, which is landing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.schemas import LANDED_EVENT_SCHEMA
from tidemark.sources.landed_json import parse_event_lines

# Files older than this, relative to the newest file seen, would be skipped
# by the file source; landed history is replayed in full, so the bound is
# set far beyond any realistic backlog.
MAX_FILE_AGE = "36500d"


def landed_event_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int = 100,
    file_format: str = "parquet",
) -> DataFrame:
    """A streaming DataFrame of landed events with the seven landed columns.

    ``parquet`` files carry ``source_file`` and ``ingested_at`` as columns
    (or ``source_file=`` folders).  ``json`` files are raw JSON Lines: each
    line is parsed permissively, ``source_file`` is the file's path and
    ``ingested_at`` its modification time.
    """
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", "false")
    )
    if file_format == "parquet":
        return reader.schema(LANDED_EVENT_SCHEMA).parquet(landing_dir).select(*LANDED_EVENT_SCHEMA.fieldNames())
    if file_format == "json":
        lines = reader.text(landing_dir).select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("ingested_at"),
            F.col("value").alias("line"),
        )
        return parse_event_lines(lines).select(*LANDED_EVENT_SCHEMA.fieldNames())
    raise ValueError(f"unsupported landing format: {file_format}")


_LOG_SCHEMA = StructType(
    [StructField("batch_id", LongType(), False), StructField("path", StringType(), False)]
)


class VersionedTable:
    """A table kept as one folder per micro-batch plus an append-only version log.

    Batch ``n`` reads the newest version committed by a batch below ``n``
    and writes its own folder, replacing it if the batch is retried, then
    appends ``(n, folder)`` to the log.  A retried batch therefore reads the
    same input and writes the same output: at-least-once delivery of
    ``foreachBatch`` yields an exactly-once table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.log_path = f"{self.root}/_versions"

    def initialise(self) -> None:
        """Create the (empty) version log if it does not exist yet."""
        self.spark.createDataFrame([], _LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)

    def latest_path(self, before: int | None = None) -> str | None:
        log = self._log()
        if before is not None:
            log = log.where(F.col("batch_id") < F.lit(before))
        rows = log.orderBy(F.col("batch_id").desc()).limit(1).collect()
        return rows[0]["path"] if rows else None

    def read(self, path: str | None) -> DataFrame:
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path).select(*self.schema.fieldNames())

    def current(self) -> DataFrame:
        """The newest committed version."""
        return self.read(self.latest_path())

    def before(self, batch_id: int) -> DataFrame:
        """The version a batch builds on: the newest committed below it."""
        return self.read(self.latest_path(batch_id))

    def publish(self, df: DataFrame, batch_id: int) -> str:
        """Write batch ``batch_id``'s version, then record it in the log."""
        path = f"{self.root}/v{batch_id:012d}"
        writer = df.select(*self.schema.fieldNames())
        if self.partition_by:
            writer = writer.hint("rebalance", self.partition_by)
            writer.write.mode("overwrite").partitionBy(self.partition_by).parquet(path)
        else:
            writer.write.mode("overwrite").parquet(path)
        self.spark.createDataFrame([(int(batch_id), path)], _LOG_SCHEMA).write.mode("append").parquet(self.log_path)
        return path
