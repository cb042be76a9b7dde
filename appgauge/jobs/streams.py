"""Run streaming jobs that use directories of event files as their sources."""

from enum import StrEnum, auto

from pyspark.sql import DataFrame

from appgauge.sources.schemas import EXPERIMENTS, FEED, MESSAGES
from appgauge.sources.tables import Sources
from appgauge.streaming import app, cohorts, experiments, feed
from appgauge.streaming.runner import StreamJob, read_stream


class Stream(StrEnum):
    FEED_DAILY_KPIS = auto()
    FEED_INTRADAY = auto()
    UNMATCHED_LIKES = auto()
    NEW_USERS = auto()
    EXPERIMENT_MONITOR = auto()
    DISTINCT_MESSAGES = auto()
    PRODUCT_METRICS = auto()
    APP_DAU = auto()


# The entry point and input tables of each job.
_JOBS = {
    Stream.FEED_DAILY_KPIS: (feed.daily_kpis, [FEED]),
    Stream.FEED_INTRADAY: (feed.intraday, [FEED]),
    Stream.UNMATCHED_LIKES: (feed.unexplained_likes, [FEED]),
    Stream.NEW_USERS: (cohorts.new_users, [FEED]),
    Stream.EXPERIMENT_MONITOR: (experiments.experiment_monitor, [FEED, EXPERIMENTS]),
    Stream.DISTINCT_MESSAGES: (app.distinct_messages, [MESSAGES]),
    Stream.PRODUCT_METRICS: (app.product_metrics, [FEED, MESSAGES]),
    Stream.APP_DAU: (app.app_dau, [FEED, MESSAGES]),
}


def run_stream(
    sources: Sources,
    name: Stream,
    folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update a table from new files every ``interval``, or process the available files once."""
    start_job, tables = _JOBS[Stream(name)]
    inputs = [
        (
            read_stream(
                sources.spark,
                sources.path(table),
                sources.declared(table),
                files_per_batch,
            )
            if table.holds_events
            else sources.read(table)
        )
        for table in tables
    ]
    return start_job(*inputs, StreamJob(folder, interval)).wait()
