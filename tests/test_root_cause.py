import random
from datetime import date, datetime
from itertools import product

import pytest

from appgauge.operators.root_cause import audience_drop_root_cause
from tests.support.tables import feed_row

DAY = date(2024, 1, 8)


def make_week_of_visits(has_outage, target_day_visit_rate):
    rng, rows = random.Random(4), []
    for user_id in range(3000):
        attributes = {
            "country": rng.choice(["Avalon", "Avalon", "Brigadoon", "Camelot", None]),
            "os": rng.choice(["iOS", "Android"]),
            "gender": rng.randrange(2),
            "age": rng.randrange(18, 30),
        }
        for day in range(1, 9):
            visit_rate = (
                0.5 if day < 8 else target_day_visit_rate * (not has_outage(attributes))
            )
            if rng.random() < visit_rate:
                rows.append(feed_row(user_id, datetime(2024, 1, day), **attributes))
    return rows


def test_detects_two_outages_despite_growth_in_other_segments(sources_of):
    def has_outage(user):
        return user["country"] is None or (user["country"], user["os"]) == (
            "Camelot",
            "iOS",
        )

    feed_df = sources_of(feed=make_week_of_visits(has_outage, 0.6)).feed()
    first, second, remainder = (
        audience_drop_root_cause(feed_df, DAY).orderBy("cause_rank").collect()
    )

    assert (first.segment, first.dau, first.significant) == ("country is null", 0, True)
    assert (second.segment, second.dau) == ("country = 'Camelot' and os = 'iOS'", 0)
    assert remainder.segment == "everyone else" and remainder.lost_users < 0
    assert sum(
        row.share_of_drop for row in (first, second, remainder)
    ) == pytest.approx(1)


def test_uniform_drop_has_no_significant_segment(sources_of):
    feed_df = sources_of(feed=make_week_of_visits(lambda user: False, 0.3)).feed()
    causes = audience_drop_root_cause(feed_df, DAY).collect()
    assert not any(row.significant for row in causes)


def test_reports_no_causes_when_dau_increases(sources_of):
    feed_df = sources_of(feed=make_week_of_visits(lambda user: False, 0.6)).feed()
    causes = audience_drop_root_cause(feed_df, DAY).collect()
    assert [row.segment for row in causes] == ["everyone else"]


def make_daily_visits(users, has_outage):
    return [
        feed_row(user_id, datetime(2024, 1, day), **attributes)
        for user_id, attributes in enumerate(users)
        for day in range(1, 9 - has_outage(attributes))
    ]


def test_groups_outages_in_same_dimension_into_one_cause(sources_of):
    users = [{"country": f"land {user_id % 24:02}"} for user_id in range(2400)]
    feed_df = sources_of(
        feed=make_daily_visits(users, lambda user: user["country"] < "land 12")
    ).feed()
    cause, remainder = (
        audience_drop_root_cause(feed_df, DAY).orderBy("cause_rank").collect()
    )
    assert cause.segment == f"country in {tuple(f'land {n:02}' for n in range(12))}"
    assert (cause.share_of_drop, cause.significant, remainder.lost_users) == (
        1,
        True,
        0,
    )


def test_detects_outage_segment_defined_by_four_dimensions(sources_of):
    dimensions = {"country": "AB", "os": "XY", "gender": [0, 1], "age": [20, 30]}
    users = [
        dict(zip(dimensions, combination))
        for combination in product(*dimensions.values())
    ] * 120
    feed_df = sources_of(
        feed=make_daily_visits(users, lambda user: user == users[0])
    ).feed()
    cause, _ = audience_drop_root_cause(feed_df, DAY).orderBy("cause_rank").collect()
    assert cause.segment == "country = 'A' and os = 'X' and gender = 0 and age = 20"
