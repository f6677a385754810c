"""Test that scan and shuffle parallelism scales with table size, regardless of core count."""

from pyspark.sql.functions import spark_partition_id

from larder.jobs import JOBS
from larder.schema import SALES
from larder.sources import Dataset
from tests.support import assert_matches_sql_definition


def assert_job_parallelism(spark, job_name, data_dir):
    """Assert that a job matches its SQL definition and at least two stages ran 16 or more tasks."""
    tracker = spark.sparkContext.statusTracker()
    previous_job_id = max(tracker.getJobIdsForGroup(), default=-1)
    assert_matches_sql_definition(JOBS[job_name](spark, data_dir), job_name, data_dir)
    jobs = (
        tracker.getJobInfo(job_id)
        for job_id in tracker.getJobIdsForGroup()
        if job_id > previous_job_id
    )
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    assert sum(stage.numCompletedTasks >= 16 for stage in stages if stage) >= 2


def test_feed_partition_sizes_are_bounded(small_tasks, long_feed):
    dataset = Dataset(small_tasks, long_feed)
    for df in (dataset.table(SALES.raw), dataset.sales):
        rows_per_partition = (
            df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
        )
        assert max(rows_per_partition.field("counts").to_pylist()) <= 500


def test_session_conf_is_unchanged_for_small_tables_or_finer_partitioning(
    small_tasks, long_feed
):
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1024",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.shuffle.partitions": "5000",
    }
    for settings in (
        {"spark.larder.taskBytes": "1MB"},
        {"spark.larder.taskBytes": "4k", **small_partition_conf},
    ):
        for key, value in settings.items():
            small_tasks.conf.set(key, value)
        original_conf = small_tasks.conf.getAll
        Dataset(small_tasks, long_feed).table(SALES.raw)
        assert small_tasks.conf.getAll == original_conf


def test_full_refresh_scales_parallelism(small_tasks, long_feed):
    assert_job_parallelism(small_tasks, "full_refresh_resume", long_feed)


def test_expected_demand_scales_parallelism(small_tasks, long_feed):
    assert_job_parallelism(small_tasks, "expected_demand", long_feed)
