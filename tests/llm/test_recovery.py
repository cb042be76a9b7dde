"""Test that operators return the same rows when Spark has to recompute lost shuffle output."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from appgauge.llm import plans
from tests.support.compare import assert_same_rows, collect_rows


@contextmanager
def losing_shuffle_output(spark: SparkSession, every: int = 3) -> Iterator[list[int]]:
    """Simulate executor loss by unregistering all map output at most once per ``every`` jobs.

    Yields a list that accumulates the ids of the affected jobs.
    """
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    affected_jobs = []

    def inject_faults() -> None:
        while not stop_event.wait(0.02):
            job_id = max(status_tracker.getActiveJobsIds(), default=None)
            if job_id is not None and (
                not affected_jobs or job_id >= affected_jobs[-1] + every
            ):
                # In local mode, this id identifies the only executor.
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_jobs.append(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
        future.result()


@pytest.fixture(scope="module")
def scattered_dir(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("scattered")
    for name in ("documents", "labels", "benchmark"):
        table = plans.read_table(spark, sample_dir, name).repartition(5)
        table.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.mark.parametrize(
    "plan",
    [
        plans.exact_dedup,
        plans.simhash_dedup,
        plans.substring_dedup,
        plans.line_dedup,
        plans.quality_scores,
        plans.benchmark_leaks,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, spread_out, scattered_dir, plan
):
    baseline = collect_rows(plan(spark, scattered_dir))
    with losing_shuffle_output(spark) as affected_jobs:
        recovered = collect_rows(plan(spark, scattered_dir))
    assert len(affected_jobs) > 1
    assert_same_rows(recovered, baseline)
