"""Helpers for inspecting physical plans and simulating cluster execution."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame

# Disable partition coalescing and auto-broadcast so tiny inputs use shuffle joins like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> DataFrame:
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = get_physical_plan(df.select("*"))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    return df


@contextmanager
def every_step_checked() -> Iterator[None]:
    """Run ``assert_scalable`` on every checkpoint and write, since the final plan omits them."""
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "checkpoint", lambda df: checkpoint(assert_scalable(df))
        )
        patch.setattr(
            DataFrame, "write", property(lambda df: write(assert_scalable(df)))
        )
        yield
