"""Exact row numbers over any number of rows, without sorting a group in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_RANGE = 2.0**64


def seeded_hash(seed: int, *columns: str) -> Column:
    """A 64-bit shuffle key that depends on the values and the seed alone."""
    return F.xxhash64(F.lit(seed), *columns)


def hash_position(name: str) -> Column:
    """Where a 64-bit hash lies in its range, from 0 to 1, rising with the hash."""
    return F.col(name) / F.lit(HASH_RANGE) + F.lit(0.5)


def numbered(
    rows: DataFrame, groups: list[str], position: Column, order: list[str], n_rows: int, name: str
) -> DataFrame:
    """Add the 0-based row number of each row in its group.

    Rows are cut into about sqrt(n_rows) slices by ``position``, a number from 0 to 1 that
    rises with ``order`` and is spread evenly; each slice is numbered on its own and shifted
    by the rows of the slices before it.  So both a slice and the list of slices stay near
    the square root of the input, however large one group is.  ``groups`` must not be null.
    Rows equal in all of ``order`` are numbered in any order.
    """
    slices = max(1, math.isqrt(n_rows))
    cut = rows.withColumn("_slice", F.least(F.floor(position * slices), F.lit(slices - 1)).cast("int"))
    keys = [*groups, "_slice"]
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cut.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        cut.withColumn("_within", within)
        .join(offsets, keys)
        .withColumn(name, F.col("_before") + F.col("_within") - 1)
        .drop("_slice", "_within", "_before")
    )
