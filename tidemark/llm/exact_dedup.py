"""Exact deduplication: one document stays of all whose text is the same but for white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import documents, sent_whole_if_small, stored

#: Memory that a hash takes in a table sent to every executor.
HASH_ROW_BYTES = 64
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text with every ASCII white-space character deleted; null counts as empty."""
    kept = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        kept = F.replace(kept, F.lit(character), F.lit(""))
    return kept


def equal_text_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", content_hash=F.md5
) -> DataFrame:
    """Group documents by content and choose the one of each group that stays.

    Texts are grouped by a 128-bit hash and, within a hash, by their bytes, so texts that
    merely share a hash stay apart.  The longest original text stays, then the smallest id.
    Hashes are counted first, and only texts whose hash repeats are compared.  The grouping
    combines copies in each task before the shuffle: a group that holds much of the corpus
    arrives as one row per task.

    Returns one row per input row: the id, ``keep_id`` (id of the row that stays),
    ``group_size`` (rows), ``kept`` and ``text_sha256`` (of the text without white space).
    Null texts equal empty ones.  A null id sorts after all others.  Rows repeated under one
    id are counted and share its fate.  No rows give no rows; other columns are ignored.
    """
    text = F.col(text_column)
    content = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.length(text), F.lit(0)).alias("characters"),
        without_white_space(text).alias("content"),
    )
    content = stored(
        content.select("*", F.unhex(content_hash("content")).alias("hash"), F.sha2("content", 256).alias("sha256")),
        "exact-dedup",
    )
    first = F.struct((-F.col("characters")).alias("longest"), F.col("id").isNull().alias("no_id"), "id")
    hashes = stored(content.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated-hashes")
    compared = content.join(sent_whole_if_small(hashes, hashes.count() * HASH_ROW_BYTES), "hash", "left_semi")
    repeated = (
        compared.groupBy("hash", "content")
        .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .select("hash", F.sha2("content", 256).alias("sha256"), F.col("first.id").alias("first_id"), "rows")
    )
    rows = content.select("id", "hash", "sha256").join(repeated, ["hash", "sha256"], "left")
    keep = F.when(F.col("rows").isNull(), F.col("id")).otherwise(F.col("first_id"))
    return rows.select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which equal document stays and how many there are."""
    return equal_text_groups(documents(spark, tables_dir))
