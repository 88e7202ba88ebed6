"""Windowed and de-duplicating streams over landed events.

These use Spark's own state store: event-time windows with a watermark, so
window state older than the lateness bound is dropped, and a watermarked
aggregation keyed on whole rows for de-duplication.  Results that keep
changing (update mode) are merged by key into a versioned table or written
per micro-batch; results that are final when emitted (append mode) go to a
Parquet file sink, whose commit log makes them exactly-once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, DoubleType, LongType, StructField, StructType, TimestampType

from tidemark.functions.events import beyond_cents, cents, total_of, utc_date, valid_amount
from tidemark.operators.events import parse_event_time, valid_events_with_instant
from tidemark.operators.latest import first_per_key
from tidemark.schemas import LANDED_EVENT_COLUMNS
from tidemark.session import configure
from tidemark.streaming.landing import VersionedTable

HOUR = "1 hour"

# State of one row per hour is combined before the shuffle and stays small however
# many events land, while each partition of it costs a load and a commit per batch.
HOURLY_PARTITIONS = 8

HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("events", LongType(), True),
        StructField("amount", DecimalType(38, 2), True),
        StructField("large_amount", DoubleType(), True),
    ]
)

LANDING_SCHEMA = StructType(
    [
        StructField("landing_hour", TimestampType(), True),
        StructField("rows", LongType(), True),
        StructField("invalid_rows", LongType(), True),
    ]
)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


@contextmanager
def _session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Set options for the queries started inside; they keep them, the session does not."""
    before = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _hourly_state(spark: SparkSession):
    """Start a query whose state is one row per hour in few partitions."""
    key = "spark.sql.shuffle.partitions"
    return _session_options(spark, {key: str(min(HOURLY_PARTITIONS, int(spark.conf.get(key))))})


def _merge_updates(table: VersionedTable, key: str):
    """A ``foreachBatch`` function replacing updated keys in a versioned table.

    The batch is used once: a second use would run its stateful aggregation,
    and load and commit its state, again.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select(*table.schema.fieldNames(), F.lit(True).alias("_updated"))
        both = table.before(batch_id).withColumn("_updated", F.lit(False)).unionByName(updated)
        table.publish(first_per_key(both, key, [F.col("_updated").desc()]), batch_id)

    return merge


def hourly_valid_events(events: DataFrame, lateness: str) -> DataFrame:
    """Valid events per UTC event-time hour: count, exact cents, and amounts too large for cents."""
    return (
        valid_events_with_instant(events)
        .withWatermark("event_ts", lateness)
        .groupBy(F.window("event_ts", HOUR).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum(cents("total_amount")).cast(DecimalType(38, 2)).alias("amount"),
            F.sum(beyond_cents("total_amount")).alias("large_amount"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "events",
            "amount",
            "large_amount",
        )
    )


def hourly_table(spark: SparkSession, output_root: str) -> VersionedTable:
    return VersionedTable(spark, output_root, HOURLY_SCHEMA)


def hourly_view(hourly: DataFrame) -> DataFrame:
    return hourly.select(
        "window_start", "window_end", "events", total_of("amount", "large_amount").alias("total_amount")
    )


def stream_hourly_valid_events(
    spark: SparkSession,
    events: DataFrame,
    output_root: str,
    checkpoint: str,
    lateness: str = "14 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly counts and amounts of valid events, tolerant of late data.

    Update mode emits each changed window with its full aggregate; the
    batch function replaces those windows in the published table.  Window
    state older than ``lateness`` behind the newest event is dropped.
    """
    configure(spark)
    table = hourly_table(spark, output_root)
    table.initialise()
    writer = (
        hourly_valid_events(events, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(_merge_updates(table, "window_start"))
        .option("checkpointLocation", checkpoint)
    )
    with _hourly_state(spark):
        return _trigger(writer, available_now).start()


def stream_hourly_events_with_short_watermark(
    spark: SparkSession,
    events: DataFrame,
    output_path: str,
    checkpoint: str,
    lateness: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly counts with a short lateness bound, emitted once each window closes.

    Append mode writes a window only after the watermark passes its end, so
    every written row is final; events arriving after their window closed
    are dropped.  Windows still open when the input ends are not written.
    """
    configure(spark)
    writer = (
        hourly_view(hourly_valid_events(events, lateness))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    with _hourly_state(spark):
        return _trigger(writer, available_now).start()


def landing_table(spark: SparkSession, output_root: str) -> VersionedTable:
    return VersionedTable(spark, output_root, LANDING_SCHEMA)


def stream_landing_quality_by_hour(
    spark: SparkSession,
    events: DataFrame,
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Rows received and rows invalid per UTC landing hour, as files land.

    State is one row per landing hour and is kept for good, so rows of an hour
    count however late their file is taken.
    """
    configure(spark)
    table = landing_table(spark, output_root)
    table.initialise()
    flagged = parse_event_time(events).withColumn(
        "_valid",
        F.col("order_id").isNotNull() & F.col("event_ts").isNotNull() & valid_amount("total_amount"),
    )
    per_hour = (
        flagged.groupBy(F.window("ingested_at", HOUR).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(~F.col("_valid"), 1)).alias("invalid_rows"),
        )
        .select(F.col("w.start").alias("landing_hour"), "rows", "invalid_rows")
    )
    writer = (
        per_hour.writeStream.outputMode("update")
        .foreachBatch(_merge_updates(table, "landing_hour"))
        .option("checkpointLocation", checkpoint)
    )
    with _hourly_state(spark):
        return _trigger(writer, available_now).start()


# State on disk, of which a batch stores its changes, not new files of the whole.
# Counting its rows would look up each key again before it is written.
GROWING_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_dedupe_replayed_events(
    spark: SparkSession,
    events: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each distinct landed row once, dropping exact replays.

    A streaming aggregation keyed on all seven columns: copies are combined
    in each map task before the shuffle (so even a row copied a huge number
    of times costs one state update per task), and the state store, kept in
    the checkpoint, remembers every row seen.  A replay can come at any time,
    so no state is dropped; it is held on disk by RocksDB, not in memory.

    The aggregate records the micro-batch time of a row's first and latest
    sighting (``current_timestamp()`` is fixed within a micro-batch); each
    batch writes the rows first seen in it to ``<output_path>/batch=<id>``,
    replacing that folder if the batch is retried.  Read the result with
    ``read_deduplicated``.
    """
    configure(spark)
    cols = list(LANDED_EVENT_COLUMNS)
    seen = (
        events.select(*cols)
        .withColumn("_seen_at", F.current_timestamp())
        .groupBy(*cols)
        .agg(F.min("_seen_at").alias("_first_seen"), F.max("_seen_at").alias("_last_seen"))
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("_first_seen") == F.col("_last_seen")).select(*cols)
        fresh.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch={batch_id}")

    writer = (
        seen.writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
    )
    with _session_options(spark, GROWING_STATE):
        return _trigger(writer, available_now).start()


def read_deduplicated(spark: SparkSession, output_path: str) -> DataFrame:
    """The rows written by ``stream_dedupe_replayed_events`` so far."""
    return spark.read.parquet(output_path).select(*LANDED_EVENT_COLUMNS)


def state_by_landing_day(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What ``stream_dedupe_replayed_events`` remembers: rows and source files per UTC landing date.

    Read from the state in the stream's checkpoint, as of its last finished micro-batch, without
    changing it, so the stream can resume.  Rows are counted per file first, so the count of
    files needs no second pass over the state.  The state is rebuilt from its changes with the
    stream's own settings: by default each stored row would first be looked up, to count them.
    """
    with _session_options(spark, GROWING_STATE):
        remembered = spark.read.format("statestore").load(checkpoint).select("key.*")
    per_file = remembered.groupBy(utc_date("ingested_at").alias("landing_date"), "source_file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("landing_date").agg(F.sum("n").alias("remembered_rows"), F.count("source_file").alias("source_files"))
