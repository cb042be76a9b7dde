from datetime import datetime

import pytest

from appgauge import Sources
from appgauge.jobs import profiles
from appgauge.plans.metrics_sql import USER_PROFILES
from tests.support.compare import assert_matches_sql, connect, collect_rows
from tests.support.tables import feed_row, message_row


def test_upsert_updates_profile_with_late_arriving_earlier_event(sources_of, tmp_path):
    sources = sources_of(
        feed=[
            feed_row(1, "2024-01-05 10:00", source="organic"),
            feed_row(1, "2024-01-05 11:00", "like", loaded_at="2024-01-07"),
            feed_row(1, "2024-01-02", source=None, loaded_at="2024-01-07"),
            feed_row(1, "2024-01-02", source="ads", loaded_at="2024-01-09"),
        ],
        messages=[message_row(1, None, "2024-01-01")],
    )
    snapshots = [
        collect_rows(
            profiles.upsert_profiles(sources, str(tmp_path), datetime(2024, 1, day))
        )
        for day in (7, 8, 10, 10, 8)
    ]
    user_time_range = (1, datetime(2024, 1, 1), datetime(2024, 1, 5, 11))
    assert snapshots[0] == [
        (1, datetime(2024, 1, 1), datetime(2024, 1, 5, 10), 2, 0, 1, 0, "organic")
    ]
    assert snapshots[1] == [(*user_time_range, 3, 1, 2, 0, None)]
    assert (
        snapshots[2]
        == snapshots[3]
        == snapshots[4]
        == [(*user_time_range, 3, 1, 3, 0, "ads")]
    )
    assert profiles.applied_batches(sources.spark, str(tmp_path)).count() == 3


def test_failure_between_table_and_log_writes_does_not_double_count(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sources = Sources(spark, awkward_dir)
    original_publish = profiles.publish
    side_effects = iter([None, None, OSError("executor lost")])

    def publish_then_fail(*args):
        published_df = original_publish(*args)
        if error := next(side_effects):
            raise error
        return published_df

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(profiles, "publish", publish_then_fail)
        profiles.build_profiles(sources, str(tmp_path), batches=4)
    assert profiles.applied_batches(spark, str(tmp_path)).count() == 2

    profiles_df = profiles.build_profiles(sources, str(tmp_path), batches=4)
    assert_matches_sql(profiles_df, connect(awkward_dir), USER_PROFILES)
