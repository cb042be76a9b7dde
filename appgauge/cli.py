"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from enum import Enum
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from appgauge.jobs import (
    dashboards,
    experiments,
    ingest,
    models,
    product_metrics,
    profiles,
    reports,
    streams,
)
from appgauge.parameters import Arms, Period
from appgauge.session import build_session
from appgauge.sources.sql import run_sql
from appgauge.sources.tables import Sources

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "load-metrics": product_metrics.load_day,
    "backfill-metrics": product_metrics.backfill,
    "rebuild-metrics": product_metrics.rebuild,
    "catch-up-metrics": product_metrics.catch_up,
    "merge-late-events": product_metrics.merge_late_events,
    "upsert-profiles": profiles.upsert_profiles,
    "feed-report": reports.publish_feed_report,
    "app-report": reports.publish_app_report,
    "feed-overview": dashboards.refresh_feed_overview,
    "feed-intraday": dashboards.refresh_feed_intraday,
    "service-overlap": dashboards.refresh_service_overlap,
    "audience-review": dashboards.refresh_audience_review,
    "audience-sketches": dashboards.refresh_audience_sketches,
    "service-sketches": dashboards.refresh_service_sketches,
    "validate-events": dashboards.refresh_validation,
    "aa-test": experiments.check_split,
    "ab-test": experiments.analyse_ab_test,
    "bootstrap": experiments.bootstrap_effect,
    "method-power": experiments.compare_methods,
    "store-feed": ingest.store_feed_by_day,
    "store-messages": ingest.store_messages_by_day,
    "load-event-store": ingest.load_event_store,
    "load-feed-export": ingest.load_feed_export,
    "load-message-export": ingest.load_message_export,
    "merge-feed-export": ingest.merge_feed_export,
    "score-churn": models.score_churn,
    "score-likes": models.score_likes,
    "score-response": models.score_treatment_response,
    "score-retest-response": models.score_retest_response,
    "recommend-posts": models.recommend_posts,
    "segment-users": models.segment_users,
    "stream": streams.run_stream,
    "sql": run_sql,
}


def period(text: str) -> Period:
    start, end = text.split("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end))


def arms(text: str) -> Arms:
    control, treatment = text.split(",")
    return Arms(int(control), int(treatment))


def integers(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]


# Maps each parameter type to its (converter, metavar). Other types use their own constructor.
_FORMATS = {
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    Period: (period, "FIRST_DAY..LAST_DAY"),
    Arms: (arms, "CONTROL,TREATMENT"),
    Sequence: (integers, "N,N,..."),
    Mapping: (json.loads, "JSON"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="appgauge")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_source_arguments(subparser)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    sources = Sources(
        build_session(f"appgauge {command}"),
        folder=options.pop("data"),
        database=options.pop("database"),
        paths=dict(options.pop("table")),
        arrival_times=not options.pop("without_arrival_times"),
    )
    result = COMMANDS[command](sources, **options)
    if result is not None:
        result.show(truncate=60)


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("input tables")
    group.add_argument(
        "--data", metavar="FOLDER", help="a folder with one NAME.parquet per table"
    )
    group.add_argument("--database", help="a catalog database to read from instead")
    group.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="the location of a single table",
    )
    group.add_argument(
        "--without-arrival-times",
        action="store_true",
        help="accept events that have no loaded_at",
    )


def _add_parameter_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    param_type = get_origin(param_type) or param_type
    converter, metavar = _FORMATS.get(param_type, (param_type, None))
    required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=converter,
        metavar=metavar,
        choices=list(param_type) if issubclass(param_type, Enum) else None,
        required=required,
        default=None if required else parameter.default,
        help=(
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        ),
    )
