"""Session settings the jobs rely on, and the shared folder they write to.

The caller owns the session.  Jobs only set SQL options that are safe to
change at runtime: UTC as the session time zone (so dates and instants render
the same on every host), adaptive execution (so shuffle partitions are
coalesced, skewed join partitions split, and small join sides broadcast only
after their real size is known), Parquet filters on lists of up to 1000
values (so look-ups of many keys can skip data by Bloom filter) and at most 64
tasks to list folders (by default Spark starts one for each of up to 10,000).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": "1000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job assumes."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Reads the session's checkpoint directory (``spark.checkpoint.dir`` or one
    set with ``SparkContext.setCheckpointDir``).  Where none is set, a session
    that runs in one process gets a new temporary folder; on a cluster that is
    an error, as each executor would write to its own disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not runs_in_one_process(sc.master):
            raise RuntimeError(
                "no shared checkpoint folder: start the session with spark.checkpoint.dir "
                "or call SparkContext.setCheckpointDir"
            )
        root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def runs_in_one_process(master: str) -> bool:
    """Whether driver and executors share one process and so one disk: ``local``, ``local[8]``."""
    return master == "local" or master.startswith("local[")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, never-used folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tidemark/{purpose}-{uuid.uuid4().hex}"
