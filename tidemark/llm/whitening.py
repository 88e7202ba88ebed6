"""Whiten embeddings: project them on their principal components, each scaled to unit variance."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

MOST_COMPONENTS = 32
#: Entries are measured in 64ths, from a zero that keeps them positive.
STEPS_PER_UNIT, ZERO = 64, 1_000_000
#: Components with less than this share of the largest variance are noise of the arithmetic.
LEAST_RELATIVE_VARIANCE = 1e-10
LEAST_BLOCK_ROWS = 1024

BLOCK_DDL = "ids array<long>, steps array<int>"


def measured_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and the entries in whole steps, of rows that have a vector of finite numbers only.

    Vectors of another length than most are left out.
    """
    entry = lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf"))
    sound = embeddings.where(F.col("embedding").isNotNull() & ~F.exists("embedding", entry)).where(F.size("embedding") > 0)
    usual = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    steps = F.transform("embedding", lambda e: F.floor(e.cast("double") * STEPS_PER_UNIT).cast("int"))
    return sound.where(F.size("embedding") == (usual["size"] if usual else 0)).select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("steps"))


def row_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Put the rows of each task into blocks of ``block_rows``, numbered from 0 over all tasks.

    Returns ``block``, ``ids`` and ``steps`` (the rows one after the other).  Only the last block
    of a task has fewer rows, and no row leaves its task.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= block_rows:
                rows = pd.concat(waiting)
                whole = len(rows) - len(rows) % block_rows
                for start in range(0, whole, block_rows):
                    yield block(rows[start : start + block_rows])
                waiting = [rows[whole:]]
        if sum(map(len, waiting)):
            yield block(pd.concat(waiting))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        ids = [None if pd.isna(i) else int(i) for i in rows["vec_id"]]
        return pd.DataFrame({"ids": [ids], "steps": [np.concatenate(rows["steps"].to_numpy())]})

    blocks = stored(vectors.mapInPandas(cut, BLOCK_DDL).withColumn("place", F.monotonically_increasing_id()), "vector-blocks")
    task = F.shiftright("place", 33)  # the number of the task that wrote the block
    sizes = {r["task"]: r["count"] for r in blocks.groupBy(task.alias("task")).count().collect()}  # a row for each task
    firsts = dict(zip(sorted(sizes), np.cumsum([0, *[sizes[t] for t in sorted(sizes)]]).tolist()))
    first = blocks.sparkSession.createDataFrame(list(firsts.items()), "task long, first long")
    number = (F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("block")
    return blocks.withColumn("task", task).join(F.broadcast(first), "task").select(number, "ids", "steps")


def column_sums(blocks: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows, and the exact sum of each column in steps."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, steps in zip(batch["ids"], batch["steps"]):
                sums = np.asarray(steps, np.int64).reshape(len(ids), -1).sum(0)
                yield pd.DataFrame({"column": [-1, *range(len(sums))], "sum": [len(ids), *sums]})

    sums = blocks.select("ids", "steps").mapInPandas(add, "column long, sum long").groupBy("column").agg(F.sum("sum").alias("sum"))
    found = {r["column"]: r["sum"] for r in sums.collect()}  # a row for each column
    n = found.pop(-1, 0)
    return n, np.array([found[c] for c in range(len(found))], np.int64)


def centred_matrix(blocks: DataFrame, mean: np.ndarray, block_rows: int) -> BlockMatrix:
    """Rows less ``mean`` as a distributed matrix; short blocks are filled up with rows of zeros."""

    def centred(row):
        rows = np.zeros((block_rows, len(mean)))
        rows[: len(row["ids"])] = np.reshape(row["steps"], (len(row["ids"]), -1)) - mean
        return (row["block"], 0), DenseMatrix(*rows.shape, rows.ravel("F"))

    return BlockMatrix(blocks.rdd.map(centred), block_rows, len(mean))


def scatter_matrix(rows: BlockMatrix, tasks: int) -> np.ndarray:
    """Transpose times matrix, a square as large as the matrix is wide.

    All blocks meet in the one block of the product, so the sum is cut into ``tasks`` parts that
    are added up afterwards.  The blocks sent for it are deleted at once.
    """
    left, right = rows.transpose()._java_matrix_wrapper, rows._java_matrix_wrapper
    product = left.call("multiply", right._java_model, tasks)
    scatter = BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()
    product.blocks().cleanShuffleDependencies(True)
    return scatter


def principal_components(covariance: np.ndarray, most: int = MOST_COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest variances and their unit directions (as columns), by falling variance.

    The largest entry of each direction is positive, so that reruns agree.
    """
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1][:most], directions[:, ::-1][:, :most]
    used = variances > LEAST_RELATIVE_VARIANCE * max(variances[0], 0)
    directions = directions * np.sign(directions[np.abs(directions).argmax(0), np.arange(directions.shape[1])])
    return variances[used], directions[:, used]


def identity_error(whitened: DataFrame, n: int, width: int) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""

    def totals(part):
        """Sums of what ``part`` makes of each block, as a row for each cell of the result."""

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for rows in batch["whitened"]:
                    cells = part(np.stack(rows)).ravel()
                    yield pd.DataFrame({"cell": range(len(cells)), "value": cells})

        sums = whitened.select("whitened").mapInPandas(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        return np.array([r["value"] for r in sums.orderBy("cell").collect()]) / n

    mean = totals(lambda rows: rows.sum(0))
    covariance = totals(lambda rows: (rows - mean).T @ (rows - mean)).reshape(width, width)
    return float(np.abs(covariance - np.eye(width)).max())


RESULT_DDL = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, most_components: int = MOST_COMPONENTS) -> DataFrame:
    """Whiten all vectors of ``embeddings`` (vec_id, embedding) by the covariance of them all.

    Entries are rounded down to 64ths.  Returns a row for each vector and component, from 1 by
    falling variance: ``n`` (vectors), ``deviation`` (squared distance from the mean, times n
    squared, exact; null where it exceeds 64 bits), ``whitened`` (the centred vector on the
    component, in standard deviations), ``explained`` (the component's share of all variance)
    and ``identity_error`` (the largest entry of the results' covariance minus the identity).

    Rows whose vector is null, empty, holds null or infinite entries or has another length than
    most are left out.  Repeated rows count each; a null vec_id stays null.  There are fewer
    components if the vectors are narrower or vary in fewer directions, so equal vectors, one
    vector or none give no rows.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors = measured_vectors(embeddings)
    block_rows = max(LEAST_BLOCK_ROWS, math.isqrt(embeddings.count()))  # so that blocks and their number grow alike
    blocks = row_blocks(vectors, block_rows)
    n, sums = column_sums(blocks)
    if n == 0:
        return spark.createDataFrame([], RESULT_DDL)
    matrix = centred_matrix(blocks, sums / n, block_rows)
    tasks = max(spark.sparkContext.defaultParallelism, math.isqrt(matrix.numRows() // block_rows))
    covariance = scatter_matrix(matrix, tasks) / n
    variances, directions = principal_components(covariance, most_components)
    width = len(variances)
    if width == 0:
        return spark.createDataFrame([], RESULT_DDL)

    scaled = DenseMatrix(len(sums), width, (directions / np.sqrt(variances)).ravel("F"))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), scaled)], 1), len(sums), width))
    rows = projected.blocks.map(lambda b: (b[0][0], b[1].toArray().tolist())).toDF("block long, whitened array<array<double>>")

    def with_deviation(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, ids, steps in batch[["block", "ids", "steps"]].itertuples(index=False):
                distance = n * np.asarray(steps, np.int64).reshape(len(ids), -1) - sums
                exact, about = (distance * distance).sum(1), (distance.astype(float) ** 2).sum(1)
                exact = [int(e) if a < 2.0**63 else None for e, a in zip(exact, about)]
                yield pd.DataFrame({"block": [block], "ids": [ids], "deviations": [exact]})

    named = blocks.mapInPandas(with_deviation, "block long, ids array<long>, deviations array<long>")
    used = F.slice("whitened", F.lit(1), F.size("ids")).alias("whitened")
    whitened = stored(named.join(rows, "block").select("ids", "deviations", used), "whitened-vectors")
    error = identity_error(whitened, n, width)

    row = whitened.select(F.explode(F.arrays_zip("ids", "deviations", "whitened")).alias("row")).select("row.*")
    shares = F.lit((variances / np.trace(covariance)).tolist())
    return row.select("ids", "deviations", F.posexplode("whitened").alias("component", "value")).select(
        F.col("ids").alias("vec_id"),
        (F.col("component") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.col("deviations").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(shares, F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 32 main components, with unit variance."""
    return whiten(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
