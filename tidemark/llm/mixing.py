"""Mix sources to target weights: how many words each document gives to a training mixture."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ranking import hash_position, numbered, seeded_hash
from tidemark.llm.storage import documents, stored

#: Weights of the sources in name order, repeating.
WEIGHTS = (5, 2, 1)
#: A document is used this many times at most.
MOST_REPEATS = 3
SEED = 20240611


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Share out the corpus' words among its sources by weight.

    ``sources`` has one row per source, with ``source`` and ``source_size``.  The targets add
    up to all words.  None exceeds ``most_repeats`` times its source: what is cut off there is
    shared among the others by weight, again until none exceeds.  All uncapped sources then
    get the same words per unit of weight; with the sources in order of the level at which
    each is capped, that level follows from running sums.  Adds ``source_no`` and ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("cap_level", "source_no")
    capped_before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    levels = (
        sources.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", (most_repeats * F.col("source_size")).cast("double"))
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
        .withColumn("words_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(capped_before), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(capped_before), F.lit(0)))
        .withColumn("level", F.col("words_left") / F.col("weight_left"))
    )
    # The first source that its share doesn't fill sets the level for itself and all after it.
    level = F.min(F.when(F.col("cap_level") >= F.col("level"), F.struct("cap_level", "source_no", "level"))).over(everything)
    return levels.withColumn("target", F.least("cap", F.col("weight") * F.coalesce(level["level"], F.lit(0.0)))).select(
        "source", "source_no", "source_size", "target"
    )


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``.

    Nearly all of the budget is filled with an equal share of every length.  The rest, at
    most two of the longest documents, is filled exactly, or as nearly as the lengths allow
    without exceeding it, by dynamic programming over reachable sums: a sum is a bit of a
    large integer, and taking k documents of a length shifts the bits by k lengths.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    rest = budget - int((lengths * taken).sum())
    room = 2 * int(lengths.max())
    for i in np.argsort(-lengths):
        more = min(int(counts[i] - taken[i]), max(0, rest - room // 2) // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    # A few documents of about an eighth of the rest already reach most sums.
    order = sorted(np.flatnonzero((counts > taken) & (lengths <= rest)), key=lambda i: abs(8 * int(lengths[i]) - rest))
    sums, mask, steps = 1, (1 << (rest + 1)) - 1, []
    for i in order:
        length, left, block = int(lengths[i]), min(int(counts[i] - taken[i]), rest // int(lengths[i])), 1
        while left and not sums >> rest & 1:
            block = min(block, left)
            steps.append((i, block, sums))
            sums |= (sums << (block * length)) & mask
            left, block = left - block, 2 * block
        if sums >> rest & 1:
            break
    reached = sums.bit_length() - 1
    for i, block, before in reversed(steps):
        if not before >> reached & 1:
            taken[i] += block
            reached -= block * int(lengths[i])
    return taken


def _picks(group: pd.DataFrame) -> pd.DataFrame:
    """Per length of one source: the full repeats of all documents and how many get one more."""
    group = group.sort_values("size")
    lengths, counts = group["size"].to_numpy(), group["documents"].to_numpy()
    source_size, target = int((lengths * counts).sum()), float(group["target"].iloc[0])
    repeats = int(target // source_size)
    picked = fit_budget(lengths, counts, int(round(target - repeats * source_size)))
    return pd.DataFrame({"source_no": group["source_no"], "size": lengths, "repeats": repeats, "picked": picked})


def mixed_documents(
    docs: DataFrame, weights: tuple = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = SEED
) -> DataFrame:
    """Choose how often each document is used so that every source gives its target of words.

    A source gives all its documents as often as the target holds them whole.  The remaining
    budget is fitted on the counts of documents by exact length (one row per length and
    source), and the documents of each length are taken in a seeded order.

    Returns one row per input row: doc_id, ``size`` (words), ``source_size``, ``target`` and
    ``taken`` (words used, repeats counted, a multiple of the size).  Null texts and texts
    without words have size 0 and give 0; a null source is a source of its own, ordered last.
    Rows that are equal are interchangeable.  No rows give no rows; other columns are ignored.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    sized = stored(
        docs.select("doc_id", "source", words.cast("long").alias("size"), seeded_hash(seed, "doc_id").alias("shuffle")),
        "mixing",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, most_repeats), "mixing-targets").withColumnRenamed("source", "_source")
    known = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    picks = (
        known.where("size > 0")
        .groupBy("source_no", "size")
        .agg(F.count(F.lit(1)).alias("documents"), F.first("target").alias("target"))
        .groupBy("source_no")
        .applyInPandas(_picks, "source_no int, size long, repeats int, picked long")
    )
    ranked = numbered(known, ["source_no", "size"], hash_position("shuffle"), ["shuffle", "doc_id"], sized.count(), "rank")
    used = F.col("repeats") + (F.col("rank") < F.col("picked")).cast("int")
    return ranked.join(picks, ["source_no", "size"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce(F.col("size") * used, F.lit(0)).cast("long").alias("taken")
    )


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document gives to a mixture of the sources at weights 5, 2, 1."""
    return mixed_documents(documents(spark, tables_dir))
