"""Jobs that load, backfill and recompute the date-partitioned metrics table."""

from datetime import date, datetime, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.dates import (
    timestamp_ntz_literal,
    day_literal,
    minutes_interval,
    event_date_filter,
    start_of_day,
)
from appgauge.operators.activity import app_events
from appgauge.operators.product_metrics import (
    METRICS_SCHEMA,
    diff_metric_slices,
    product_metrics,
)
from appgauge.operators.quality import get_successful_runs
from appgauge.parameters import Period, Semantics
from appgauge.sources.arrivals import FileArrivalTracker
from appgauge.sources.schemas import DATE, struct_of
from appgauge.sources.sinks import (
    append_rows,
    append_to_log,
    build_partition_glob,
    get_partition_values,
    read_internal_table,
    replace_partitions,
    overwrite_partitions,
)
from appgauge.sources.tables import Sources
from appgauge.workspace import materialize

JOB_NAME = "product_metrics"
LOAD_HOUR = 7

_PROGRESS_SCHEMA = struct_of(event_date=DATE)


def read_metrics(
    spark: SparkSession, target: str, days: list[date] | None = None
) -> DataFrame:
    """Read the metrics table, optionally limited to the given date partitions."""
    partition_glob = "" if days is None else build_partition_glob(days)
    return read_internal_table(spark, target, METRICS_SCHEMA, partition_glob)


def write_metrics(metrics: DataFrame, target: str, append: bool = False) -> None:
    """Write metrics, overwriting their date partitions. ``append`` is only safe for new dates."""
    write = append_rows if append else replace_partitions
    write(metrics.to(METRICS_SCHEMA), target, summary=True)


def load_day(
    sources: Sources,
    target: str,
    run_date: date,
    semantics: Semantics = Semantics.LEGACY,
) -> DataFrame:
    """Load metrics for the day before ``run_date`` and return the written partition."""
    days = [run_date - timedelta(1)]
    overwrite_partitions(
        _compute_metrics(sources.events(), event_date_filter(days), semantics),
        target,
        days,
    )
    return read_metrics(sources.spark, target, days)


def rebuild(
    sources: Sources, target: str, semantics: Semantics = Semantics.LEGACY
) -> DataFrame:
    """Recompute metrics for every date that has events, in a single pass."""
    write_metrics(product_metrics(*sources.events(), semantics), target)
    return read_metrics(sources.spark, target)


def backfill(
    sources: Sources,
    target: str,
    progress: str,
    period: Period | None = None,
    semantics: Semantics = Semantics.LEGACY,
    days_per_step: int = 35,
) -> DataFrame:
    """Backfill a date range (all dates by default) in resumable batches.

    Each batch's dates are checkpointed to the ``progress`` folder after the write. A restart skips
    completed batches and reruns an interrupted one in full, overwriting its partial output.
    """
    spark = sources.spark
    in_period = period.covers() if period else F.lit(True)
    completed_days = get_partition_values(
        read_internal_table(spark, progress, _PROGRESS_SCHEMA)
    )
    events = sources.events()
    pending_days = get_partition_values(
        app_events(*events).filter(in_period & ~event_date_filter(completed_days))
    )
    for days in batched(pending_days, days_per_step):
        write_metrics(
            _compute_metrics(events, event_date_filter(days), semantics), target
        )
        append_to_log(
            spark, progress, event_date=F.explode(F.array(*map(day_literal, days)))
        )
    return read_metrics(spark, target).filter(in_period)


def catch_up(
    sources: Sources, target: str, semantics: Semantics = Semantics.LEGACY
) -> DataFrame:
    """Load and return metrics for dates that have no successful load in the run log."""
    runs = get_successful_runs(sources.job_runs()).filter(F.col("job") == JOB_NAME)
    is_missing = ~event_date_filter(get_partition_values(runs))
    write_metrics(_compute_metrics(sources.events(), is_missing, semantics), target)
    return read_metrics(sources.spark, target).filter(is_missing)


def replay_daily_loads(
    sources: Sources, target: str, semantics: Semantics = Semantics.LEGACY
) -> None:
    """Reproduce the output of the scheduled daily loads by excluding late-arriving events."""
    write_metrics(
        _compute_metrics(sources.events(), ~_is_late_arrival(), semantics), target
    )


def merge_late_events(
    sources: Sources,
    target: str,
    arrived_since: datetime | None = None,
    semantics: Semantics = Semantics.LEGACY,
) -> DataFrame:
    """Recompute dates that received events after their daily load, and return the changed rows.

    A late event can move a user to another slice, so each affected partition is fully recomputed,
    but only overwritten if a row changed. The search for late events skips files already merged
    into ``target``. Events that arrived before ``arrived_since`` are deferred to a later run.
    """
    tracker = FileArrivalTracker(sources, f"{target}/_log/merged_files")
    is_late = _is_late_arrival()
    in_window = F.col("loaded_at") >= timestamp_ntz_literal(
        arrived_since or datetime.min
    )
    file_summary = materialize(
        app_events(*tracker.events())
        .groupBy(
            "file", F.when(is_late & in_window, F.col("event_date")).alias("event_date")
        )
        .agg(F.count_if(is_late & ~in_window).alias("left"))
    )
    days = get_partition_values(file_summary.dropna(subset="event_date"))
    recomputed = materialize(
        _compute_metrics(sources.events(), event_date_filter(days), semantics)
    )
    changes = materialize(
        diff_metric_slices(read_metrics(sources.spark, target, days), recomputed)
    )
    write_metrics(
        recomputed.filter(event_date_filter(get_partition_values(changes))), target
    )
    tracker.finish(
        file_summary.groupBy("file").agg(F.sum("left").alias("left")).filter("left = 0")
    )
    return changes


def _is_late_arrival() -> Column:
    load_time = start_of_day("event_date") + minutes_interval((24 + LOAD_HOUR) * 60)
    return F.col("loaded_at") >= load_time


def _compute_metrics(
    events: tuple[DataFrame, DataFrame], rows: Column, semantics: Semantics
) -> DataFrame:
    feed, messages = events
    return product_metrics(feed.filter(rows), messages.filter(rows), semantics)
