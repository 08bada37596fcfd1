"""Helpers for collecting Spark job, shuffle and output metrics for a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from hashmark.sources.landing import read_dataset


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with ``jobs``, shuffle bytes (``shuffled``) and output bytes (``wrote``)."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group_id)
    ]
    metrics["jobs"] = len(jobs)
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled=attempt.shuffleWriteBytes(), wrote=attempt.outputBytes()
        )


def write_multi_file_plays(
    spark: SparkSession, data_dir: str, output_dir: Path
) -> tuple[str, int]:
    """Write plays as one file per core to simulate a large table. Return the directory and one shuffle's bytes."""
    plays = read_dataset(spark, data_dir, "pbp").repartition(
        spark.sparkContext.defaultParallelism, "game_id"
    )
    with measured(spark) as metrics:
        plays.write.parquet(str(output_dir / "pbp.parquet"))
    return str(output_dir), metrics["shuffled"]
