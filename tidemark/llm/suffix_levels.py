"""A family of sorted suffix samples that grows by batches and merges geometrically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


class SuffixLevels:
    """Which suffix heads the corpus holds so far, in levels of 1, 2, 4, ... batches.

    Each level lists the heads of its batches in order, with how often each occurs.  A new
    batch is sorted, scanned against every level for heads that both have, and added as a
    level of its own; two levels of equal size become one.  So n batches take about log n
    levels, and a suffix is rewritten about log n times.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch (column ``head``); returns its heads that stand elsewhere in it or before it."""
        batch = self._level(suffixes.select("head", F.lit(1).cast("long").alias("n")))
        found = batch.where("n > 1").select("head")
        for _, level in self.levels:
            found = found.unionByName(batch.select("head").join(level.select("head"), "head"))
        found = stored(found.distinct(), "repeated-heads")
        size = 1
        while self.levels and self.levels[-1][0] == size:
            _, level = self.levels.pop()
            batch, size = self._level(batch.unionByName(level)), 2 * size
        self.levels.append((size, batch))
        return found

    @staticmethod
    def _level(heads: DataFrame) -> DataFrame:
        merged = heads.groupBy("head").agg(F.sum("n").alias("n"))
        return stored(merged.sortWithinPartitions("head"), "suffix-level")
