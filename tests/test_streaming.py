"""Streaming jobs: restarts take only unseen files and end where batch does."""

from pyspark.sql import functions as F
from playlytics.operators import aggregates as agg
from playlytics.sources import bucketed

SPLIT = 45


def test_merge_keeps_its_sums_in_few_parts(spark, scratch):
    sums = spark.range(1000).select("id", F.lit(1).alias("plays")).repartition(200, "id")
    spark.sparkContext.setJobGroup("merge", "merge")
    bucketed.merge_sums(spark, scratch, 0, sums, ["id"], ["plays"], buckets=2)
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("merge") for stage in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for stage in stages if (info := tracker.getStageInfo(stage))]
    assert tasks and max(tasks) <= bucketed.PARTS
    assert bucketed.read_totals(spark, scratch).count() == 1000
