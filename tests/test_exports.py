"""Tests for export parsing and loading. Lines are synthetic, and most are invalid on purpose."""

import json
import random
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from appgauge.jobs import ingest
from appgauge.sources import exports, schemas
from appgauge.sources.tables import read_parquet
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_export_lines, feed_row

REQUIRED_JSON_FIELDS = '"user_id":1,"time":"2024-06-24 08:15:00"'
NOT_AN_OBJECT = "not one JSON object"
INTEGER_BITS = {schemas.BIGINT: 64, schemas.INT: 32}

JSON_REJECTION_REASONS = {
    f"{{{REQUIRED_JSON_FIELDS}}}": None,
    f' \t{{ {REQUIRED_JSON_FIELDS} , "app" : {{"user_id":"n/a","a":1,"a":2}}, "age": null }}\r': None,
    f'{{"age":"old",{REQUIRED_JSON_FIELDS},"age":-0}}': None,
    f'{{"age":{{"a":1,"a":2}},{REQUIRED_JSON_FIELDS},"age":3}}': None,
    f'{{{REQUIRED_JSON_FIELDS},"post_id":-9223372036854775808,"corrupt":"x","AGE":"x"}}': None,
    '{"user\\u005fid":1,"time":"2024\\u002d02-29 23:59:59","os":""}': None,
    f'{{{REQUIRED_JSON_FIELDS},"_age":"x","os":{json.dumps(chr(34) * 20_000)}}}': None,
    f'{{{REQUIRED_JSON_FIELDS},"x":-{"7" * 1100}.5e3}}': None,
    f'{{"x":{'[{"a":' * 3000}1{"}]" * 3000},{REQUIRED_JSON_FIELDS}}}': None,
    f'{{{REQUIRED_JSON_FIELDS},"x":0{"7" * 1100}}}': NOT_AN_OBJECT,
    f'{{{REQUIRED_JSON_FIELDS},"x":{"[" * 1100}1,{"]" * 1100}}}': NOT_AN_OBJECT,
    f'{{{REQUIRED_JSON_FIELDS},"x":{"[" * 1100}{"]" * 1099}}}': NOT_AN_OBJECT,
    f'{{{REQUIRED_JSON_FIELDS},"age":{"7" * 1100}}}': "age does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"os":{"[" * 1100}{"]" * 1100}}}': "os does not fit its type",
    None: "empty line",
    "": "empty line",
    " ": NOT_AN_OBJECT,
    "null": NOT_AN_OBJECT,
    f"[{{{REQUIRED_JSON_FIELDS}}}]": NOT_AN_OBJECT,
    f"{{{REQUIRED_JSON_FIELDS}": NOT_AN_OBJECT,
    f"{{{REQUIRED_JSON_FIELDS},}}": NOT_AN_OBJECT,
    f"{{{REQUIRED_JSON_FIELDS}}} x": NOT_AN_OBJECT,
    f"{{{REQUIRED_JSON_FIELDS}}}{{{REQUIRED_JSON_FIELDS}}}": NOT_AN_OBJECT,
    f"{{{REQUIRED_JSON_FIELDS}}},{{{REQUIRED_JSON_FIELDS}}}": NOT_AN_OBJECT,
    f"{{{REQUIRED_JSON_FIELDS}}}]}}": NOT_AN_OBJECT,
    f'{{{REQUIRED_JSON_FIELDS}}}],"x":[1': NOT_AN_OBJECT,
    f'{{{REQUIRED_JSON_FIELDS}}},{{"last":true}}': NOT_AN_OBJECT,
    f'{{}}],"items":[{{}},{{{REQUIRED_JSON_FIELDS}}}': NOT_AN_OBJECT,
    f"{{{REQUIRED_JSON_FIELDS},'os':'iOS'}}": NOT_AN_OBJECT,
    f'{{{REQUIRED_JSON_FIELDS},"x":NaN}}': NOT_AN_OBJECT,
    f'{{{REQUIRED_JSON_FIELDS},"x":"\\q"}}': NOT_AN_OBJECT,
    f'{{{REQUIRED_JSON_FIELDS},"x":"a\tb"}}': NOT_AN_OBJECT,
    f'{{{REQUIRED_JSON_FIELDS},"age":027}}': NOT_AN_OBJECT,
    f'{{{REQUIRED_JSON_FIELDS},"age":27.0}}': "age does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"age":1e0}}': "age does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"age":1e1}}': "age does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"age":"27"}}': "age does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"age":2147483648}}': "age does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"gender":true}}': "gender does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"post_id":9223372036854775808}}': "post_id does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"os":7}}': "os does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"os":["iOS"]}}': "os does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"time":"2023-02-29 00:00:00"}}': "time does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"time":"2024-06-24 24:00:00"}}': "time does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"time":"2024-06-24 23:59:60"}}': "time does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"time":"2024-06-24T08:15:00"}}': "time does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"time":"2024-06-24 08:15:00\\n"}}': "time does not fit its type",
    f'{{{REQUIRED_JSON_FIELDS},"user_id":null}}': "user_id is missing",
    '{"user_id":1}': "time is missing",
}

TSV_REJECTION_REASONS = {
    "-007\t\\N\t2024-06-24 08:15:00\t\\N\t30\t": None,
    '1\t2\t2024-06-24 08:15:00\t0\t30\t"iOS \\N': None,
    "user_id\treceiver_id\ttime\tgender\tage\tos": exports.HEADER_REASON,
    None: "empty line",
    "1,2,2024-06-24 08:15:00,0,30,iOS": "not 6 fields",
    "1\t2\t2024-06-24 08:15:00\t0\t30\tiOS\t": "not 6 fields",
    "+1\t2\t2024-06-24 08:15:00\t0\t30\tiOS": "user_id does not fit its type",
    "1\t 2\t2024-06-24 08:15:00\t0\t30\tiOS": "receiver_id does not fit its type",
    "1\t2\t2024-6-24 08:15:00\t0\t30\tiOS": "time does not fit its type",
    "1\t2\t2024-06-24 08:15:00\t\t30\tiOS": "gender does not fit its type",
    "1\t2\t2024-06-24 08:15:00\t0\t٣٠\tiOS": "age does not fit its type",
    "1\t2\t2024-06-24 08:15:00\t0\t2147483648\tiOS": "age does not fit its type",
    "\\N\t2\t2024-06-24 08:15:00\t0\t30\tiOS": "user_id is missing",
}


def as_json(row):
    return json.dumps(
        {name: row[name] for name in schemas.FEED_EVENT_SCHEMA.names}, default=str
    )


def parse_in_python(body):
    """Parse a JSON line into a tuple of event fields, or return None if the line is invalid."""
    try:
        document = json.loads(body, parse_constant=int)
        values = {name: document.get(name) for name in schemas.FEED_EVENT_SCHEMA.names}
        assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", values["time"], re.ASCII)
        values["time"] = datetime.strptime(values["time"], "%Y-%m-%d %H:%M:%S")
        assert values["user_id"] is not None
        for field in schemas.FEED_EVENT_SCHEMA:
            value, bits = values[field.name], INTEGER_BITS.get(field.dataType)
            if value is not None and bits:
                assert type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (
                    bits - 1
                )
            elif field.dataType == schemas.TEXT:
                assert value is None or type(value) is str
    except (ValueError, TypeError, AttributeError, AssertionError):
        return None
    return tuple(values.values())


def test_json_parser_reports_rejection_reasons(sources_of):
    lines = sources_of(
        feed_export=make_export_lines(JSON_REJECTION_REASONS)
    ).feed_export()
    parsed_df = exports.parse_feed_export(lines)
    assert dict(parsed_df.select("body", "reason").collect()) == JSON_REJECTION_REASONS


def test_tsv_parser_reports_rejection_reasons(sources_of):
    lines = sources_of(
        message_export=make_export_lines(TSV_REJECTION_REASONS)
    ).message_export()
    parsed_df = exports.parse_message_export(lines)
    assert dict(parsed_df.select("body", "reason").collect()) == TSV_REJECTION_REASONS
    assert collect_rows(
        parsed_df.select(*schemas.MESSAGE_EVENT_SCHEMA.names)
        .distinct()
        .orderBy("user_id")
    ) == [
        (None,) * 6,
        (-7, None, datetime(2024, 6, 24, 8, 15), None, 30, ""),
        (1, 2, datetime(2024, 6, 24, 8, 15), 0, 30, '"iOS \\N'),
    ]


def test_json_parser_matches_python_reference_on_fuzzed_input(sources_of):
    rng = random.Random(1)
    valid_line = (
        as_json(feed_row(2**62, "2024-02-28 19:09:59", country='Ис "x"'))[:-1]
        + ',"x":[{},1]}'
    )
    bodies = []
    for _ in range(20_000):
        characters = list(valid_line)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(characters) + 1)
            mutation = rng.choice(["", *'{}[]",:\\ 09-.e\t'])
            characters[position : position + rng.randint(0, 1)] = mutation
        bodies.append("".join(characters))

    parsed_df = exports.parse_feed_export(
        sources_of(feed_export=make_export_lines(bodies)).feed_export()
    )
    for body, reason, *fields in parsed_df.drop("line_id", "file_name").collect():
        assert (None if reason else tuple(fields)) == parse_in_python(body), body


def test_reload_overwrites_only_matching_delivery(spark, sources_of, tmp_path):
    target = f"{tmp_path}/events"
    quarantine = f"{tmp_path}/quarantine"
    line = as_json(feed_row(1, "2024-06-24 08:00"))
    monday = sources_of(feed_export=make_export_lines([line, line, "{"]))
    tuesday = sources_of(
        feed_export=make_export_lines([as_json(feed_row(2, "2024-06-24 09:00"))])
    )
    for sources, delivery in [(monday, "mon"), (tuesday, "tue"), (monday, "mon")]:
        ingest.load_feed_export(sources, target, quarantine, delivery)

    stored_df = read_parquet(spark, target, schemas.FEED).select(
        "user_id", "event_date"
    )
    assert_same_rows(
        collect_rows(stored_df), [(user, date(2024, 6, 24)) for user in (1, 1, 2)]
    )
    assert collect_rows(spark.read.parquet(quarantine)) == [
        (2, "part-0", "{", NOT_AN_OBJECT, "mon")
    ]


def test_rejects_path_traversal_in_delivery_name(sources_of, tmp_path):
    with pytest.raises(ValueError, match="delivery name"):
        ingest.load_feed_export(
            sources_of(), f"{tmp_path}/a", f"{tmp_path}/b", "x/../../c"
        )


def test_headers_are_neither_stored_nor_quarantined(spark, sources_of, tmp_path):
    sources = sources_of(message_export=make_export_lines(TSV_REJECTION_REASONS))
    for _ in range(2):
        ingest.load_message_export(
            sources, f"{tmp_path}/events", f"{tmp_path}/quarantine", "mon"
        )
    assert spark.read.parquet(f"{tmp_path}/events").count() == 2
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine").count()
        == len(TSV_REJECTION_REASONS) - 3
    )


def test_merge_inserts_new_events_once_without_rewriting_files(sources_of, tmp_path):
    target = f"{tmp_path}/events"
    quarantine = f"{tmp_path}/quarantine"
    existing_row = feed_row(1, "2024-06-24 08:00", os=None)
    new_row = feed_row(1, "2024-06-24 08:00", os="")
    incoming_rows = [
        existing_row,
        new_row,
        new_row,
        feed_row(3, "2024-07-01"),
        feed_row(4, "0001-01-01"),
    ]
    sources = sources_of(
        feed=[existing_row, existing_row, feed_row(2, "2024-06-01")],
        feed_export=make_export_lines([*map(as_json, incoming_rows), "{"]),
    )
    ingest.store_feed_by_day(sources, target)
    original_files = set(Path(target).glob("*/*.parquet"))

    first_merge = ingest.merge_feed_export(sources, target, quarantine, "mon")
    second_merge = ingest.merge_feed_export(sources, target, quarantine, "mon")

    def collect_counts(df):
        return [row[1:] for row in sorted(collect_rows(df))]

    assert collect_counts(first_merge) == [
        (0, 1, 0, 1),
        (1, 0, 0, 1),
        (2, 1, 2, 3),
        (0, 1, 0, 1),
    ]
    assert collect_counts(second_merge) == [
        (1, 0, 1, 1),
        (1, 0, 0, 1),
        (3, 0, 3, 3),
        (1, 0, 1, 1),
    ]
    assert original_files < set(Path(target).glob("*/*.parquet"))
