"""Cut a corpus into shards that each hold the sources in the corpus's own proportions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ranking import hash_position, numbered, seeded_hash
from tidemark.llm.storage import documents, stored

SHARDS = 24
SEED = 20240607
#: Bytes that a document takes in a shard besides its text.
RECORD_BYTES = 8


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Deal documents to ``shards`` shards so that each matches the mixture of sources.

    The documents of a source are shuffled by a seeded hash and ranked; sorting all documents
    by rank over source size interleaves the sources evenly, and equal cuts of that order are
    the shards.  Row counts of shards differ by one at most.

    Returns one row per input row: doc_id, ``size`` (UTF-8 bytes of the text and 8 more),
    ``text_crc32``, ``law`` ('rows'), ``shard``, ``slot`` (from 0, without gaps) and
    ``grown_shard`` (null: under this law a further shard moves rows between all shards).
    Null texts count as empty, null sources as one source.  Rows that are equal in id and
    source take neighbouring places.  No rows give no rows; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            seeded_hash(seed, "doc_id").alias("shuffle"),
        ),
        "sharding",
    )
    sources = sized.groupBy("source").agg(F.count(F.lit(1)).alias("source_rows"))
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy("source")))
    known = sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    n_rows = sized.count()
    ranked = numbered(
        known, ["source_no"], hash_position("shuffle"), ["shuffle", "doc_id", "text_crc32"], n_rows, "rank"
    ).withColumn("fraction", (F.col("rank") + 0.5) / F.col("source_rows"))
    placed = numbered(ranked, [], F.col("fraction"), ["fraction", "source_no"], n_rows, "place")
    shard = F.expr(f"place * {shards} div {max(n_rows, 1)}")
    first = F.expr(f"(shard * {n_rows} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        (F.col("place") - first).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it, over 24 shards."""
    return interleaved_shards(documents(spark, tables_dir))
