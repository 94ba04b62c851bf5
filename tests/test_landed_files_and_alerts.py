"""Landed files are checked by tasks, and alerts are sent once, on made-up rows."""

import pytest
from rows import raw_frame
from payflow.session import LISTING_TASKS
from payflow.sources.lake import SchemaMismatch, read_csv_batches, read_raw_batches, write_csv_batches


def test_the_wrong_file_of_many_is_named(spark, workdir):
    rows = raw_frame(spark, [{"line_no": k} for k in range(1, 41)])
    rows.repartition(40).write.parquet(f"{workdir}/landed")
    assert read_raw_batches(spark, f"{workdir}/landed").count() == 40
    rows.drop("status").coalesce(1).write.mode("append").parquet(f"{workdir}/landed")
    with pytest.raises(SchemaMismatch, match=r"part-00000-.*\('status', 'string'\)"):
        read_raw_batches(spark, f"{workdir}/landed")


def many_batches(spark, days):
    """Made-up lines, ten batches a day."""
    return raw_frame(spark, [{"batch_file": f"transactions_202401{day:02d}_{hour}0000_n000.csv"} for day in range(1, days + 1) for hour in range(10, 20)])


def test_tasks_list_many_folders_each(spark, workdir):
    spark.conf.unset(LISTING_TASKS)
    tasks = 4 * spark.sparkContext.defaultParallelism
    days = tasks // 10 + 4
    write_csv_batches(many_batches(spark, days), f"{workdir}/landing")
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        back = read_csv_batches(spark, f"{workdir}/landing")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= tasks
    assert back.count() == 10 * days
