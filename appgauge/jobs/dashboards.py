"""Jobs that refresh dashboard and monitoring tables. Each job overwrites only its own tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from appgauge.functions.dates import to_event_date
from appgauge.operators import (
    audience,
    dashboards,
    quality,
    retention,
    root_cause,
    sketches,
)
from appgauge.parameters import Period
from appgauge.sources.sinks import (
    get_partition_values,
    publish,
    read_internal_table,
    replace_partitions,
    overwrite_partitions,
)
from appgauge.sources.tables import Sources


def refresh_feed_overview(sources: Sources, output: str) -> DataFrame:
    """Rebuild the feed overview dashboard with daily, weekly and monthly metrics."""
    return publish(
        dashboards.compute_feed_overview(sources.feed()), output, "feed_overview"
    )


def refresh_feed_intraday(
    sources: Sources, output: str, minutes: int = 15, period: Period | None = None
) -> DataFrame:
    """Rebuild the intraday feed dashboard with day-over-day and week-over-week comparisons.

    If ``period`` is given, output only that period and read it with a seven-day lookback.
    """
    read_period = period and Period(period.start - timedelta(7), period.end)
    slots = dashboards.compute_feed_intraday(
        _filter_by_period(read_period, sources.feed()), minutes
    )
    with_lags = dashboards.with_lagged_active_users(slots)
    result = (
        with_lags.filter(to_event_date("slot_start") >= period.start)
        if period
        else with_lags
    )
    return publish(result, output, "feed_intraday")


def refresh_service_overlap(sources: Sources, output: str) -> DataFrame:
    """Rebuild the service overlap dashboard: daily users of the feed, the messenger and both."""
    overlap = dashboards.compute_service_overlap(*sources.events())
    return publish(overlap, output, "service_overlap")


def refresh_audience_review(
    sources: Sources, output: str, campaign_date: date, drop_date: date
) -> DataFrame:
    """Rebuild the retention, campaign quality, weekly audience and audience drop tables.

    Returns the root cause analysis of the audience drop.
    """
    feed = sources.feed()
    publish(retention.retention_by_source(feed), output, "retention_by_source")
    publish(retention.campaign_quality(feed, campaign_date), output, "campaign_quality")
    publish(audience.weekly_audience(feed), output, "weekly_audience")
    publish(audience.audience_drop(feed, drop_date), output, "audience_drop")
    return publish(
        root_cause.audience_drop_root_cause(feed, drop_date), output, "drop_causes"
    )


def refresh_validation(
    sources: Sources, output: str, period: Period | None = None
) -> DataFrame:
    """Run per-day data quality checks on both event tables and write the results.

    Returns the results for ``period`` (all dates by default). Other partitions are left unchanged.
    """
    results = quality.validate_events(
        *(_filter_by_period(period, table) for table in sources.events())
    )
    spark = sources.spark
    path = f"{output}/event_validation"
    days = (
        period.days()
        if period
        else get_partition_values(read_internal_table(spark, path, results.schema))
    )
    overwrite_partitions(results, path, days)
    return _filter_by_period(period, read_internal_table(spark, path, results.schema))


def refresh_audience_sketches(
    sources: Sources, output: str, period: Period | None = None
) -> DataFrame:
    """Write daily audience sketches, then estimate active users per grain from the full table."""
    daily_df = sketches.daily_audience_sketches(sources.feed())
    return sketches.active_users_from_sketches(
        _write_daily_table(daily_df, f"{output}/audience_sketches", period)
    )


def refresh_service_sketches(
    sources: Sources, output: str, period: Period | None = None
) -> DataFrame:
    """Write daily sketches per service, then estimate the weekly overlap from the full table."""
    daily_df = sketches.daily_service_sketches(*sources.events())
    stored_sketches = _write_daily_table(daily_df, f"{output}/service_sketches", period)
    return sketches.service_overlap_from_sketches(stored_sketches)


def _filter_by_period(period: Period | None, df: DataFrame) -> DataFrame:
    return df.filter(period.covers()) if period else df


def _write_daily_table(df: DataFrame, path: str, period: Period | None) -> DataFrame:
    if period:
        overwrite_partitions(df.filter(period.covers()), path, period.days())
    else:
        replace_partitions(df, path, summary=True)
    return read_internal_table(df.sparkSession, path, df.schema)
