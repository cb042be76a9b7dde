"""Ad hoc Spark SQL over the event tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from appgauge.sources import schemas
from appgauge.sources.tables import Sources


def run_sql(
    sources: Sources,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    feed_table: str = schemas.FEED.name,
    message_table: str = schemas.MESSAGES.name,
) -> DataFrame:
    """Register the event tables as temporary views under the given names and run ``statement``.

    The statement can reference the views directly, or use ``IDENTIFIER(:feed_table)`` and
    ``IDENTIFIER(:message_table)``. Spark binds each ``:parameter`` as a value after parsing, which
    prevents SQL injection through parameter values.
    """
    if feed_table.lower() == message_table.lower():
        raise ValueError(f"both event tables are named {feed_table!r}")
    sources.feed().createOrReplaceTempView(feed_table)
    sources.messages().createOrReplaceTempView(message_table)
    view_names = {"feed_table": feed_table, "message_table": message_table}
    return sources.spark.sql(statement, args={**(parameters or {}), **view_names})
