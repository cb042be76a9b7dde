"""DuckDB SQL equivalents of the ``ingest`` plans."""

from appgauge.plans.common_sql import FEED, IS_SENDER, MESSAGES, PAST_WEEK

_FEED_FIELDS = {
    "user_id": "BIGINT",
    "post_id": "BIGINT",
    "action": "VARCHAR",
    "time": "TIMESTAMP",
    "gender": "INT",
    "age": "INT",
    "country": "VARCHAR",
    "os": "VARCHAR",
    "source": "VARCHAR",
    "exp_group": "INT",
}
_MESSAGE_FIELDS = {
    "user_id": "BIGINT",
    "receiver_id": "BIGINT",
    "time": "TIMESTAMP",
    "gender": "INT",
    "age": "INT",
    "os": "VARCHAR",
}


def _strict_cast(text_expr: str, sql_type: str) -> str:
    if sql_type == "VARCHAR":
        return text_expr
    value = f"try_cast({text_expr} AS {sql_type})"
    if sql_type == "TIMESTAMP":
        matches_format = f"strftime({value}, '%Y-%m-%d %H:%M:%S') = {text_expr}"
        return f"CASE WHEN {matches_format} AND year({value}) BETWEEN 1 AND 9999 THEN {value} END"
    return f"CASE WHEN regexp_full_match({text_expr}, '-?[0-9]+') THEN {value} END"


def _validate_lines(lines_query: str, fields: dict[str, str]) -> str:
    """Build a query that computes ``is_valid`` and nulls the fields of invalid lines.

    ``lines_query`` must provide ``line_id``, ``body``, ``shaped`` (whether the line is
    well-formed), each parsed field and its ``<field>_given`` flag.
    """
    casts_succeeded = " AND ".join(
        f"({name} IS NOT NULL OR NOT {name}_given)" for name in fields
    )
    return f"""
SELECT line_id, body, is_valid, {", ".join(f"if(is_valid, {name}, NULL) AS {name}" for name in fields)}
FROM (
  SELECT *, coalesce(shaped AND user_id IS NOT NULL AND time IS NOT NULL AND {casts_succeeded}, false)
    AS is_valid
  FROM ({lines_query}))"""


def _parse_json_field(name: str, sql_type: str) -> str:
    value = f"members[list_position(names, '{name}')]"
    json_types = (
        "'VARCHAR'" if sql_type in ("VARCHAR", "TIMESTAMP") else "'BIGINT', 'UBIGINT'"
    )
    text_expr = (
        f"(CASE WHEN json_type({value}) IN ({json_types}) THEN {value} ->> '$' END)"
    )
    is_present = f"coalesce(json_type({value}) <> 'NULL', false)"
    return (
        f"{_strict_cast(text_expr, sql_type)} AS {name}, {is_present} AS {name}_given"
    )


def _parse_tsv_field(position: int, name: str, sql_type: str) -> str:
    text_expr = f"nullif(cells[{position}], '\\N')"
    return f"{_strict_cast(text_expr, sql_type)} AS {name}, {text_expr} IS NOT NULL AS {name}_given"


def _quality_issues_query(
    table: str, fields: dict[str, str], uncounted_predicate: str
) -> str:
    return f"""
SELECT '{table}' AS table_name, event_date, count(*) AS row_count,
  count(*) - count(DISTINCT ({", ".join(fields)})) AS repeated_rows,
  count(*) FILTER (WHERE {" OR ".join(f"{name} IS NULL" for name in fields)}) AS incomplete_rows,
  count(*) FILTER (WHERE {uncounted_predicate}) AS uncounted_rows,
  count(DISTINCT user_id) FILTER (WHERE variants > 1) AS conflicting_users
FROM (
  SELECT *, time::DATE AS event_date, greatest(count(DISTINCT gender) OVER visit,
    count(DISTINCT age) OVER visit, count(DISTINCT os) OVER visit) AS variants
  FROM {table} WINDOW visit AS (PARTITION BY user_id, time::DATE))
GROUP BY ALL"""


FEED_EVENTS = f"SELECT * FROM {FEED}"
MESSAGE_EVENTS = f"SELECT * FROM {MESSAGES}"

_JSON_LINES = f"""
SELECT line_id, body, names IS NOT NULL AS shaped,
  {", ".join(_parse_json_field(name, sql_type) for name, sql_type in _FEED_FIELDS.items())}
FROM (
  SELECT *, list_reverse(json_keys(document)) AS names,
    list_reverse(json_extract(document, '$.*')) AS members
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_export))"""

FEED_EXPORT_OUTCOMES = (
    f"SELECT * EXCLUDE (body) FROM ({_validate_lines(_JSON_LINES, _FEED_FIELDS)})"
)

_TSV_LINES = f"""
SELECT line_id, body, len(cells) = 6 AS shaped,
  {", ".join(_parse_tsv_field(i, *field) for i, field in enumerate(_MESSAGE_FIELDS.items(), 1))}
FROM (SELECT *, string_split(body, chr(9)) AS cells FROM message_export)"""

MESSAGE_EXPORT_OUTCOMES = f"""
SELECT line_id,
  CASE WHEN is_valid THEN 'valid' WHEN string_split(body, chr(9)) = {list(_MESSAGE_FIELDS)}
    THEN 'header' ELSE 'invalid' END AS status,
  {", ".join(_MESSAGE_FIELDS)}
FROM ({_validate_lines(_TSV_LINES, _MESSAGE_FIELDS)})"""

FEED_EXPORT_MERGE_COUNTS = f"""
WITH stored AS (SELECT {", ".join(_FEED_FIELDS)} FROM feed_actions),
offered AS (SELECT {", ".join(_FEED_FIELDS)} FROM ({FEED_EXPORT_OUTCOMES}) WHERE is_valid)
SELECT time::DATE AS event_date, count(*) FILTER (WHERE kind = 'stored') AS rows_before,
  count(*) FILTER (WHERE kind = 'new') AS rows_inserted,
  count(*) FILTER (WHERE kind = 'offered') - rows_inserted AS lines_skipped,
  rows_before + rows_inserted AS rows_after
FROM (
  SELECT time, 'stored' AS kind FROM stored
  UNION ALL SELECT time, 'offered' FROM offered
  UNION ALL SELECT time, 'new' FROM (FROM offered EXCEPT FROM stored))
GROUP BY event_date"""

EVENT_QUALITY_ISSUES = f"""
{_quality_issues_query("feed_actions", _FEED_FIELDS, "coalesce(action, '') NOT IN ('view', 'like')")}
UNION ALL {_quality_issues_query("message_actions", _MESSAGE_FIELDS, "receiver_id IS NULL")}"""

_ON_TIME_AND_LATE_COUNTS = ", ".join(
    f"""(SELECT count(*) FROM {events} WHERE event_date = r.event_date
    AND loaded_at {comparison} started_at) AS {service}_rows_{outcome}"""
    for service, events in {"feed": FEED, "message": MESSAGES}.items()
    for outcome, comparison in {"seen": "<", "missed": ">="}.items()
)

LATE_EVENT_AUDIT = f"""
SELECT run_id, job, event_date, {_ON_TIME_AND_LATE_COUNTS},
  (SELECT count(*)
   FROM (SELECT event_date, user_id, min(loaded_at) AS arrival FROM {FEED} GROUP BY ALL)
   WHERE event_date = r.event_date AND arrival >= started_at) AS feed_users_missed
FROM (SELECT *, started_at::DATE - 1 AS event_date FROM job_runs WHERE status = 'success') r"""

LIKES_BY_MESSENGER_USE = f"""
SELECT event_date, is_sender, count(*) AS actions, count(DISTINCT user_id) AS users
FROM (SELECT *, {IS_SENDER} AS is_sender FROM {FEED} WHERE action = 'like') GROUP BY ALL"""

MESSAGES_BY_PLATFORM = f"""
SELECT event_date, os, count(*) AS messages, count(DISTINCT user_id) AS senders
FROM {MESSAGES} WHERE {PAST_WEEK} GROUP BY ALL"""

DAILY_TABLE_STATS = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, time::DATE AS event_date, count(*) AS row_count,
  count(DISTINCT event) AS distinct_rows, count(DISTINCT user_id) AS users,
  min(time) AS first_time, max(time) AS last_time
FROM {table} event GROUP BY ALL""" for table in ("feed_actions", "message_actions"))
