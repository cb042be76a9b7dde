"""Builders for test input tables. All users, posts and export lines are synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from appgauge.sources import schemas

TABLES = {
    "feed": schemas.FEED,
    "messages": schemas.MESSAGES,
    "retest": schemas.RETEST,
    "feed_export": schemas.FEED_EXPORT,
    "message_export": schemas.MESSAGE_EXPORT,
    "experiments": schemas.EXPERIMENTS,
    "campaigns": schemas.CAMPAIGNS,
    "job_runs": schemas.JOB_RUNS,
}


def to_datetime(value: str | datetime) -> datetime:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def feed_row(
    user_id: int, time: str | datetime, action: str | None = "view", **overrides
) -> dict:
    defaults = {"post_id": 1, "country": "Avalon", "source": "organic", "exp_group": 1}
    return _make_event_row(user_id, time, {**defaults, "action": action, **overrides})


def message_row(
    user_id: int, receiver_id: int | None, time: str | datetime, **overrides
) -> dict:
    return _make_event_row(user_id, time, {"receiver_id": receiver_id, **overrides})


def make_export_lines(bodies: Sequence[str | None]) -> list[dict]:
    return [
        {"line_id": n, "file_name": "part-0", "body": body}
        for n, body in enumerate(bodies)
    ]


def write_table(path: Path, table: schemas.Table, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_tables(folder: Path, **rows: Sequence[dict]) -> str:
    """Write every input table to ``folder``. Tables omitted from ``rows`` are written empty."""
    for name, table in TABLES.items():
        write_table(folder / f"{table.name}.parquet", table, rows.get(name, []))
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Build small tables with extreme ids, user skew, nulls, ties, gaps and boundary timestamps."""
    rng = random.Random(seed)
    users = [-(2**63), 2**63 - 1, 2**32 + 7, 7, -7, 0, *range(100, 190)]
    days = [
        datetime(2024, 4, 30) + timedelta(n)
        for n in range(63)
        if not 5 <= n <= 14 and n != 56
    ]
    first_day_indices = {
        user: rng.choice([0, 0, 0, rng.randrange(len(days)), 34]) for user in users
    }
    times_of_day = [
        timedelta(0),
        timedelta(days=1, microseconds=-1),
        timedelta(hours=12, microseconds=1),
    ]
    times_of_day += [timedelta(minutes=15 * n) for n in (1, 2, 4, 44, 46, 48, 50, 94)]
    delays = [timedelta(minutes=n) for n in (0, 1, 1, 1, -5, 75, 31 * 60, 5000)]

    def make_event() -> dict:
        user = users[0] if rng.random() < 1 / 3 else rng.choice(users)
        time = rng.choice(days[first_day_indices[user] :]) + rng.choice(times_of_day)

        def sample_attribute(*values: object) -> object:
            user_default = random.Random(f"{user}{values}").choice(values)
            return user_default if rng.random() < 0.85 else rng.choice([None, *values])

        return {
            "user_id": user,
            "receiver_id": rng.choice(
                [None, user, 2**40, *users[:8], rng.choice(users)]
            ),
            "post_id": rng.choice([None, 7, 7, 7, -1, 2**50, *range(20)]),
            "action": rng.choice(
                [*["view"] * 9, *["like"] * 4, "LIKE", "share", "", None]
            ),
            "time": time,
            "gender": sample_attribute(0, 1, None),
            "age": sample_attribute(0, 9, 10, 31, 124),
            "country": sample_attribute(
                "Avalon", "avalon ", "Ис", "￮", "😀", "it's, odd", "null"
            ),
            "os": sample_attribute("Android", "iOS", "Android", "iOS", "", "￮", "😀"),
            "source": sample_attribute("ads", "ads", "organic", "Ads", ""),
            "exp_group": sample_attribute(1, 2, 3, 1, 2, 3, 0),
            "loaded_at": time + rng.choice(delays),
        }

    feed = [make_event() for _ in range(6000)]
    messages = [make_event() for _ in range(1500)]
    export_rows = [*feed[:30], *feed[:5], *(make_event() for _ in range(30))]
    json_lines = [
        json.dumps(
            {name: row[name] for name in schemas.FEED_EVENT_SCHEMA.names}, default=str
        )
        for row in export_rows
    ]
    header = schemas.MESSAGE_EVENT_SCHEMA.names
    tsv_lines = [
        "\t".join("\\N" if row[name] is None else str(row[name]) for name in header)
        for row in export_rows
    ]
    experiments = [
        (1, date(2024, 5, 31), date(2024, 6, 6), 1, 2),
        (2, date(2024, 4, 1), None, 3, 1),
        (2**40, date(2024, 6, 1), date(2024, 6, 1), 2, 2),
        (-4, date(2024, 5, 20), date(2024, 5, 30), 2, 9),
        (5, date(2024, 6, 9), date(2024, 6, 2), 1, 2),
    ]
    campaigns = [
        (1, date(2024, 6, 13), "ads"),
        (2, date(2024, 6, 13), "ads"),
        (3, date(2024, 4, 30), ""),
        (4, date(2024, 6, 28), "organic"),
        (5, date(2025, 1, 1), "radio"),
    ]
    job_runs = [
        (
            n,
            rng.choice(["product_metrics", "feed_report"]),
            datetime(2024, 4, 29, 7) + timedelta(rng.randrange(66)),
            rng.choice(["success", "success", "failed", "Success", None]),
        )
        for n in range(120)
    ]
    return {
        "feed": feed + feed[:200],
        "messages": messages
        + [{**row, "loaded_at": days[-1]} for row in messages[:100]],
        "feed_export": make_export_lines([*json_lines, None, "", "{"]),
        "message_export": make_export_lines([*tsv_lines, "\t".join(header), None, ""]),
        "experiments": _rows_to_dicts(schemas.EXPERIMENTS, experiments),
        "campaigns": _rows_to_dicts(schemas.CAMPAIGNS, campaigns),
        "job_runs": _rows_to_dicts(schemas.JOB_RUNS, job_runs),
    }


def _rows_to_dicts(table: schemas.Table, rows: list[tuple]) -> list[dict]:
    return [dict(zip(table.schema.names, row)) for row in rows]


def _make_event_row(user_id: int, time: str | datetime, overrides: dict) -> dict:
    row = {
        "user_id": user_id,
        "gender": 0,
        "age": 20,
        "os": "iOS",
        "loaded_at": time,
        **overrides,
    }
    return {
        **row,
        "time": to_datetime(time),
        "loaded_at": to_datetime(row["loaded_at"]),
    }
