"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_location


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new folder of the shared checkpoint directory and read it back.

    The result has no lineage: a lost executor costs a re-read, not a recomputation,
    and every later use scans only the columns it needs.
    """
    spark = frame.sparkSession
    path = fresh_location(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


#: A table of at most this size, as measured, is sent whole to every executor to join with texts.
MOST_BROADCAST_BYTES = 32 << 20


def sent_whole_if_small(frame: DataFrame, n_bytes: int) -> DataFrame:
    """``frame`` with a broadcast hint if its measured size allows it, else as it is.

    Joining texts with a small table then moves no text; with a large one Spark shuffles both.
    """
    return F.broadcast(frame) if n_bytes <= MOST_BROADCAST_BYTES else frame


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``frame`` has no such column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
