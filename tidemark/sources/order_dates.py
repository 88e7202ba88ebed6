"""An index from order to date, so that a merge finds an order's partition without reading the table.

The index is a bucketed table that only grows: a merge adds a row for each order it writes.  The
newest row of an order counts.  Rows are added before the merge changes the table, and a log says
when it is done; until then the order's former date counts as well, so a merge that stopped
halfway leaves no order behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.curated_store import PARTITION_COLUMN

LOG_DDL = "merge int, done boolean"


class OrderDates:
    """The index of one curated catalog table; its files and its log lie under ``root``.

    Choose ``buckets`` for about 256 MB of keys in each.
    """

    def __init__(self, spark: SparkSession, table: str, root: str, buckets: int = 16):
        self.spark, self.table, self.name, self.root, self.buckets = spark, table, f"{table}_order_dates", root, buckets

    def create(self) -> OrderDates:
        """Index the rows that the table holds now; ``root`` must be a new folder."""
        self.spark.createDataFrame([], LOG_DDL).write.parquet(f"{self.root}/log")
        self.done(self.add(self.spark.table(self.table)))
        return self

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG_DDL).parquet(f"{self.root}/log")

    def add(self, orders: DataFrame) -> int:
        """Record the dates of ``orders`` under a new merge, whose number is returned."""
        merge = self._log().agg(F.coalesce(F.max("merge") + 1, F.lit(0))).first()[0]
        self.spark.createDataFrame([(merge, False)], LOG_DDL).write.mode("append").parquet(f"{self.root}/log")
        rows = orders.select("order_id", PARTITION_COLUMN, F.lit(merge).alias("merge")).distinct()
        rows = rows.repartition(self.buckets, "order_id")
        writer = rows.write.mode("append").format("parquet").bucketBy(self.buckets, "order_id").sortBy("order_id")
        writer.option("path", f"{self.root}/dates").saveAsTable(self.name)
        return merge

    def done(self, merge: int) -> None:
        """From now on the dates that ``merge`` recorded replace earlier ones."""
        self.spark.createDataFrame([(merge, True)], LOG_DDL).write.mode("append").parquet(f"{self.root}/log")

    def of(self, keys: DataFrame) -> DataFrame:
        """order_id and every date under which the table may hold the orders in ``keys``.

        Only the keys are shuffled, to the buckets of the index.
        """
        finished = F.broadcast(self._log().where("done").select("merge", F.lit(True).alias("done")).distinct())
        rows = self.spark.table(self.name).join(keys.select("order_id").distinct(), "order_id", "left_semi")
        rows = rows.join(finished, "merge", "left")  # a row for each merge
        newest = rows.groupBy("order_id").agg(
            F.coalesce(F.max(F.when(F.col("done"), F.col("merge"))), F.lit(-1)).alias("newest"),
            F.collect_set(F.struct("merge", PARTITION_COLUMN)).alias("dates"),
        )
        current = F.filter("dates", lambda d: d["merge"] >= F.col("newest"))
        return newest.select("order_id", F.explode(current).alias("d")).select("order_id", f"d.{PARTITION_COLUMN}").distinct()
