"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.line_dedup import without_repeated_lines
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import fitted_on, judge_documents
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.llm.storage import documents, sent_whole_if_small, stored, unused_name

ROW_BYTES = 32


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; null and empty texts are among them."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    whole = docs.select("text", F.struct("*").alias("row"))  # so that no measure takes a column's place
    return judge_documents(whole, fitted_on(docs, labels)).where("kept").select("row.*")


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shorten texts by lines that stand earlier; documents of which nothing is left go."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    short = without_repeated_lines(docs.select("doc_id", "text", others))
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return short.where(left).select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows without id all stay.  Of rows repeated under one id one stays.
    """
    groups = near_duplicate_groups(docs)
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    first = stored(first, "kept-documents")
    n_ids, n_repeated = first.agg(F.count(F.lit(1)), F.count_if(F.col("rows") > 1)).first()
    chosen = sent_whole_if_small(first.select("doc_id"), ROW_BYTES * n_ids)
    kept = docs.join(chosen, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    if n_repeated:
        repeated = first.where("rows > 1").select("doc_id")
        one_each = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(one_each)
    return kept.select(*docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its target share of words.

    A document taken three times gives three equal rows.  Documents without words and rows
    without id go.  Rows that share an id are used equally often, as the most used of them.
    """
    times, copy = unused_name(docs, "times"), unused_name(docs, "copy")
    taken = mixed_documents(docs).where("taken > 0 and doc_id is not null").groupBy("doc_id")
    taken = stored(taken.agg(F.max(F.expr("taken div size")).cast("int").alias(times)), "mixture")
    repeated = docs.join(sent_whole_if_small(taken, ROW_BYTES * taken.count()), "doc_id")
    return repeated.withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("simhash near-dedup", simhash_near_dedup),
    ("mixing sources to target weights", source_mixing),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
