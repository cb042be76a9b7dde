"""Parse exported text lines into typed events.

Both parsers return ``line_id``, ``file_name``, ``body``, ``reason`` and the event's fields.
``reason`` is null for a valid line; otherwise it holds the first validation error and all event
fields are null. Spark's built-in JSON and CSV sources coerce or skip malformed data, which would
hide a broken export.
"""

import json
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from appgauge.sources.schemas import (
    FEED_EVENT_SCHEMA,
    MESSAGE_EVENT_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
)

HEADER_REASON = "header line"
REQUIRED_FIELDS = ("user_id", "time")

# Export formats for integers, timestamps (year 1 onward) and TSV nulls.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_NULL_MARKER = "\\N"

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_JSON_TOKEN_PATTERN = rf'{_JSON_STRING_PATTERN}|[][{{}}]|[^][{{}}"]+'
# Maximum nesting depth, and maximum digits in a number, that Spark's JSON parser accepts.
_PARSER_LIMIT = 1_000
_STRING_MARKER = "_"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_feed_export(lines: DataFrame) -> DataFrame:
    """Parse feed events from JSON lines.

    A line must be exactly one JSON object, and each known field must have the right JSON type:
    ``"27"`` and ``27.0`` are not integers. Unknown fields are ignored, and duplicate keys use the
    last value. A long line that Spark's parser rejects is retried with nested values emptied and
    long numbers truncated.
    """
    is_long = F.coalesce(F.length("body") > _PARSER_LIMIT, F.lit(False))
    event = F.get("json.items", 0)
    sentinel = F.get("json.items", 1)
    is_well_formed = (
        F.col("json.corrupt").isNull() & event.isNotNull() & sentinel["last"]
    )

    rejected_body = F.when(is_well_formed, None).otherwise(F.col("body"))
    json_with_fallback = F.when(is_well_formed, F.col("json")).otherwise(
        _parse_json(_simplify_json(rejected_body))
    )
    parsed = lines.withColumn("json", _parse_json(F.col("body")))
    parsed = parsed.filter(~is_long).union(
        parsed.filter(is_long).withColumn("json", json_with_fallback)
    )

    is_present, raw_values = {}, {}
    for field in FEED_EVENT_SCHEMA:
        value = event[_STRING_MARKER + field.name]
        string_value = F.when(
            value.startswith(_STRING_MARKER), F.substr(value, F.lit(2))
        )
        is_present[field.name] = value.isNotNull()
        raw_values[field.name] = (
            string_value if field.dataType in (TEXT, TIMESTAMP_NTZ) else value
        )
    format_error = F.when(is_well_formed, None).otherwise("not one JSON object")
    return _cast_and_validate_events(
        parsed, FEED_EVENT_SCHEMA, format_error, is_present, raw_values
    )


def parse_message_export(lines: DataFrame) -> DataFrame:
    """Parse messages from TSV lines without quoting, trimming or escapes.

    Header lines are flagged with ``HEADER_REASON``.
    """
    column_names = MESSAGE_EVENT_SCHEMA.names
    parsed = lines.withColumn("cells", F.split("body", "\t"))
    raw_values = {
        name: F.nullif(F.get("cells", position), F.lit(_NULL_MARKER))
        for position, name in enumerate(column_names)
    }
    is_present = {name: raw_value.isNotNull() for name, raw_value in raw_values.items()}
    format_error = F.when(F.col("body") == "\t".join(column_names), HEADER_REASON).when(
        F.size("cells") != len(column_names), f"not {len(column_names)} fields"
    )
    return _cast_and_validate_events(
        parsed, MESSAGE_EVENT_SCHEMA, format_error, is_present, raw_values
    )


def _parse_json(body: Column) -> Column:
    # "27" and 27 are identical when parsed as strings, so prefix every JSON string, including keys,
    # with a marker. from_json also ignores content after the first value, so parse the body as an
    # array element that must be followed directly by a sentinel. The sentinel's key has no prefix,
    # so the input cannot forge it.
    prefixed_body = F.regexp_replace(body, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    envelope = F.concat(F.lit('{"items":['), prefixed_body, F.lit(',{"last":true}]}'))
    fields = ", ".join(
        f"{_STRING_MARKER}{name} string" for name in FEED_EVENT_SCHEMA.names
    )
    schema_ddl = f"items array<struct<{fields}, last boolean>>, corrupt string"
    return F.from_json(envelope, schema_ddl, _STRICT_JSON_OPTIONS)


def _simplify_json(body: Column) -> Column:
    """Empty nested values and truncate long numbers; return null if a nested value is malformed.

    Neither is valid for a known field before or after simplification, so validation is unaffected.
    """

    def simplify_line(line: str) -> str | None:
        stack: list[list[str]] = [[]]
        for token in (match[0] for match in re.finditer(_JSON_TOKEN_PATTERN, line)):
            if token in "[{":
                stack.append([])
            is_string = token.startswith('"')
            stack[-1].append(
                token if is_string else re.sub("([0-9]{30})[0-9]+", r"\1", token)
            )
            if token in "]}" and len(stack) > 2:
                try:
                    json.loads("".join(stack.pop()), parse_constant=int)
                except ValueError:
                    return None
                stack[-1].append("[]")
        return "".join(token for level in stack for token in level)

    def simplify_batch(lines: pa.Array) -> pa.Array:
        return pa.array(
            [line and simplify_line(line) for line in lines.to_pylist()], pa.string()
        )

    return F.arrow_udf(simplify_batch, TEXT)(body)


def _strict_cast(raw_value: Column, data_type: DataType) -> Column:
    """Cast ``raw_value`` to ``data_type``, returning null if it is malformed or out of range."""
    if data_type == TEXT:
        return raw_value
    pattern = _TIME_PATTERN if data_type == TIMESTAMP_NTZ else _INTEGER_PATTERN
    return F.when(raw_value.rlike(pattern), raw_value.try_cast(data_type))


def _cast_and_validate_events(
    lines: DataFrame,
    schema: StructType,
    format_error: Column,
    is_present: Mapping[str, Column],
    raw_values: Mapping[str, Column],
) -> DataFrame:
    """Cast raw values to ``schema`` and record each line's first validation error in ``reason``."""
    converted = lines.select(
        "line_id",
        "file_name",
        "body",
        format_error.alias("shape_flaw"),
        F.struct(*(is_present[name].alias(name) for name in schema.names)).alias(
            "given"
        ),
        *(
            _strict_cast(raw_values[field.name], field.dataType).alias(field.name)
            for field in schema
        ),
    )
    reason = F.coalesce(
        F.when(F.col("body").isNull() | (F.col("body") == ""), "empty line"),
        "shape_flaw",
        *(
            F.when(
                F.col("given")[name] & F.col(name).isNull(),
                f"{name} does not fit its type",
            )
            for name in schema.names
        ),
        *(
            F.when(F.col(name).isNull(), f"{name} is missing")
            for name in REQUIRED_FIELDS
        ),
    )
    return converted.withColumn("reason", reason).select(
        "line_id",
        "file_name",
        "body",
        "reason",
        *(
            F.when(F.col("reason").isNull(), F.col(name)).alias(name)
            for name in schema.names
        ),
    )
