"""The curated table stored so that look-ups by order, customer or status skip most of it.

Rows of a date are sorted by status and customer, so the value ranges that Parquet keeps for each
page tell where a status or a customer stands.  Orders have no such place; Bloom filters tell which
row groups may hold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.curated_store import compact_curated, read_curated

#: Up to so many values are looked up through filters on the stored data.  More of them would touch
#: nearly every row group, so the table is joined with them instead.
MOST_FILTERED_VALUES = 1000
BLOOM_FILTER = {
    "parquet.bloom.filter.enabled#order_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",  # as large as a row group's orders need
    "parquet.bloom.filter.max.bytes": str(4 << 20),
}


def write_for_lookups(orders: DataFrame, path: str, row_group_bytes: int = 32 << 20) -> None:
    """Store curated rows at ``path``, a new folder, by date; small row groups let more be skipped."""
    compact_curated(orders, path, options={**BLOOM_FILTER, "parquet.block.size": str(row_group_bytes)})


def look_up(spark: SparkSession, path: str, column: str, values: DataFrame | list) -> DataFrame:
    """Stored rows whose ``column`` equals one of ``values``: a list, or the first column of a table.

    Values match exactly, and null matches nothing.  Repeated values give a row once, repeated
    rows are all returned.
    """
    stored = read_curated(spark, path)
    if isinstance(values, DataFrame):
        wanted = values.select(F.col(values.columns[0]).alias(column)).where(F.col(column).isNotNull()).distinct()
        few = [r[0] for r in wanted.take(MOST_FILTERED_VALUES + 1)]
        if len(few) > MOST_FILTERED_VALUES:
            return stored.join(wanted, column, "left_semi").select(*stored.columns)
        values = few
    return stored.where(F.col(column).isin([v for v in values if v is not None]))
