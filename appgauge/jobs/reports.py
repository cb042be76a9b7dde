"""Jobs that publish daily reports for a chat bot, mailer or charting tool to consume.

Each report is written to ``text`` and ``series`` under ``<output>/<report name>/<report date>``.
"""

from datetime import date

from pyspark.sql import DataFrame

from appgauge.concurrency import run_concurrently
from appgauge.operators import reports
from appgauge.parameters import Semantics
from appgauge.sources.sinks import publish
from appgauge.sources.tables import Sources
from appgauge.workspace import materialize


def publish_feed_report(sources: Sources, output: str, report_date: date) -> DataFrame:
    """Write the news feed report: yesterday's KPIs and their seven-day series."""
    trend = materialize(reports.feed_trend(sources.feed(), report_date))
    report = reports.feed_report(trend, report_date)
    return _write_report(report, trend, f"{output}/feed_report/{report_date}")


def publish_app_report(
    sources: Sources,
    output: str,
    report_date: date,
    semantics: Semantics = Semantics.LEGACY,
) -> DataFrame:
    """Write the app-wide report: yesterday's metrics, their change and their seven-day series."""
    trend = materialize(reports.app_trend(*sources.events(), report_date, semantics))
    report = reports.build_app_report(trend, report_date, semantics)
    return _write_report(
        report, trend, f"{output}/app_report_{semantics}/{report_date}"
    )


def _write_report(report: DataFrame, trend: DataFrame, report_dir: str) -> DataFrame:
    run_concurrently(
        report.sparkSession,
        lambda: report.select("message")
        .write.mode("overwrite")
        .text(f"{report_dir}/text"),
        lambda: publish(reports.unpivot_trend(trend), report_dir, "series"),
    )
    return report
