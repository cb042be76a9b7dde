from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from appgauge import Period, Sources, cli, workspace
from appgauge.files import glob_paths
from appgauge.jobs.ingest import store_feed_by_day
from appgauge.plans.ingest import ACTION_BY_MESSENGER_USE
from appgauge.session import session_settings
from appgauge.sources import schemas
from appgauge.sources.sinks import (
    build_partition_glob,
    publish,
    read_internal_table,
    replace_partitions,
    overwrite_partitions,
)
from appgauge.sources.sql import run_sql
from appgauge.sources.tables import enforce_schema, read_parquet
from tests.support.compare import collect_rows
from tests.support.spark import get_physical_plan
from tests.support.tables import feed_row, message_row

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def sources(sources_of):
    feed_rows = [
        feed_row(1, "2024-01-01 23:59:59.999999", "like"),
        feed_row(2, "2024-01-02", "it's"),
    ]
    return sources_of(feed=feed_rows, messages=[message_row(1, 2, "2023-01-01")])


def test_schema_error_lists_all_missing_columns_and_type_mismatches(
    spark, sources, tmp_path
):
    invalid_df = (
        sources.feed().drop("os").withColumn("age", F.col("age").cast("string"))
    )
    invalid_df.write.parquet(f"{tmp_path}/feed")
    with pytest.raises(
        schemas.SchemaError, match="age is string, not int; os is missing"
    ):
        read_parquet(spark, f"{tmp_path}/feed", schemas.FEED)


def test_read_ignores_extra_columns_and_accepts_timezone_aware_timestamps(
    spark, sources, tmp_path
):
    column_overrides = {
        "time": F.col("time").cast("timestamp"),
        "event_date": F.lit("x"),
        "city": F.lit("y"),
    }
    sources.feed().withColumns(column_overrides).write.parquet(f"{tmp_path}/feed")
    reloaded_df = read_parquet(spark, f"{tmp_path}/feed", schemas.FEED)
    assert reloaded_df.dtypes == sources.feed().dtypes
    assert collect_rows(reloaded_df) == collect_rows(sources.feed())


def test_date_filter_prunes_partitions(spark, sources, tmp_path):
    store_feed_by_day(sources, f"{tmp_path}/feed")
    partitioned_sources = Sources(spark, paths={"feed_actions": f"{tmp_path}/feed"})
    first_day_df = (
        partitioned_sources.feed().filter(Period.ending(FIRST).covers()).select("time")
    )
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(first_day_df)
    assert collect_rows(first_day_df) == [(datetime(2024, 1, 1, 23, 59, 59, 999999),)]


def test_reads_tables_from_catalog(spark, sources):
    spark.sql("CREATE DATABASE app_events")
    sources.feed().write.saveAsTable("app_events.feed_actions")
    assert collect_rows(Sources(spark, database="app_events").feed()) == collect_rows(
        sources.feed()
    )


def test_missing_table_location_raises(spark):
    with pytest.raises(ValueError, match="feed_actions"):
        Sources(spark).feed()


@pytest.mark.parametrize(
    ("action", "expected"),
    [
        ("like", [(FIRST, True, 1, 1)]),
        ("it's", [(SECOND, False, 1, 1)]),
        # Synthetic SQL injection attempts.
        ("x' OR '1' = '1", []),
        ("\\' OR true --", []),
        ("${spark.app.name}", []),
        (":feed_table", []),
    ],
)
def test_sql_parameters_are_bound_as_literals(spark, sources, action, expected):
    result_df = run_sql(
        sources, ACTION_BY_MESSENGER_USE, {"action": action}, "my_feed", "my_messages"
    )
    assert collect_rows(result_df) == expected
    assert spark.table("my_messages").count() == 1


def test_overwrite_clears_partition_without_replacement_rows(spark, sources, tmp_path):
    visits_df = sources.feed().select("event_date", "user_id")
    path = f"{tmp_path}/visits"
    assert read_internal_table(spark, path, visits_df.schema).isEmpty()
    replace_partitions(visits_df, path)
    overwrite_partitions(visits_df.limit(0), path, [FIRST])
    assert collect_rows(read_internal_table(spark, path, visits_df.schema)) == [
        (SECOND, 2)
    ]
    for days in ([], [date(2020, 1, 1)]):
        assert read_internal_table(
            spark, path, visits_df.schema, build_partition_glob(days)
        ).isEmpty()


def test_publish_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    publish(spark.range(5), str(tmp_path), "numbers")
    assert publish(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_checkpoint_can_be_joined_with_its_source(spark, sources, adaptive):
    feed_df = sources.feed()
    with session_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        daily_counts_df = workspace.materialize(feed_df.groupBy("event_date").count())
        assert (
            feed_df.select("event_date")
            .join(F.broadcast(daily_counts_df), "event_date")
            .count()
            == 2
        )


def test_workspace_uses_configured_checkpoint_dir(spark):
    assert workspace.make_unique_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_failed_publish_preserves_previous_table(spark, tmp_path):
    publish(spark.range(5), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(3).filter(
            "assert_true(id < 2, 'made-up failure') IS NULL"
        )
        publish(failing_df, str(tmp_path), "numbers")
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 5
    assert publish(spark.range(0), str(tmp_path), "numbers").isEmpty()


@pytest.mark.parametrize("column", ["action", "time", "age", "post_id"])
def test_file_with_missing_column_raises_only_when_scanned(
    spark, sources, tmp_path, column
):
    store_feed_by_day(sources, path := f"{tmp_path}/feed")
    second_day_df = (
        sources.feed().filter(Period.ending(SECOND).covers()).drop(column, "event_date")
    )
    second_day_df.write.mode("append").parquet(f"{path}/event_date={SECOND}")
    feed_df = read_parquet(spark, path, schemas.FEED)
    assert len(feed_df.filter(Period.ending(FIRST).covers()).collect()) == 1
    with pytest.raises(Exception, match=f"{column} is missing from one of the files"):
        feed_df.filter(F.col(column).isNotNull()).count()


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_event_date_uses_utc_regardless_of_session_timezone(spark, sources, zone):
    tz_aware_df = (
        sources.feed()
        .drop("event_date")
        .withColumn("time", F.col("time").cast("timestamp"))
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert collect_rows(enforce_schema(tz_aware_df, schemas.FEED)) == collect_rows(
            sources.feed()
        )


def test_without_arrival_times_flag_allows_missing_loaded_at(
    spark, sources, tmp_path, capsys
):
    sources.feed().drop("loaded_at").write.parquet(f"{tmp_path}/feed_actions.parquet")
    command = f"feed-report --data {tmp_path} --output {tmp_path}/out --report-date 2024-01-02"
    with pytest.raises(schemas.SchemaError, match="loaded_at is missing"):
        cli.main(command.split())
    cli.main([*command.split(), "--without-arrival-times"])
    assert "News feed report" in capsys.readouterr().out


def test_release_tables_deletes_only_workspace_tables(spark, sources):
    materialized_df = workspace.materialize_as_table(spark.range(3))
    feed_df = sources.feed()
    files = materialized_df.inputFiles()
    workspace.release_tables(materialized_df, materialized_df, feed_df)
    assert not glob_paths(spark, files[0]) and feed_df.count() == 2
