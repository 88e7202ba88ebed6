"""Work tables go to a shared folder; only a session in one process may choose its own."""

import pytest

from tidemark.session import checkpoint_root, configure, runs_in_one_process


def test_masters_that_run_in_one_process():
    assert all(map(runs_in_one_process, ("local", "local[4]", "local[*]")))
    assert not any(map(runs_in_one_process, ("local-cluster[2,1,1024]", "yarn", "spark://host:7077", "k8s://host")))


class Session:
    """Stands in for a session without a checkpoint folder."""

    def __init__(self, master):
        self.master, self.folder, self.sparkContext = master, None, self

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path

    def getConf(self):
        return {}


def test_missing_checkpoint_folder():
    alone = Session("local[2]")
    assert checkpoint_root(alone) == alone.folder == checkpoint_root(alone)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session("yarn"))


def test_many_folders_are_listed_in_few_tasks(spark, scratch):
    configure(spark)
    spark.range(100).selectExpr("id", "id as day").coalesce(1).write.partitionBy("day").parquet(scratch)
    spark.sparkContext.setJobGroup("listing", "list the folders")
    assert "day" in spark.read.parquet(scratch).columns
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 64
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
