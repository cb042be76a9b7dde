import math
from datetime import date, datetime

import pytest
import xxhash
from pyspark.sql import functions as F

from appgauge import Period
from appgauge.functions import dates, probability
from appgauge.functions.hashing import hash_bucket
from appgauge.functions.numeric import (
    percent_change,
    ratio,
    round_half_even,
    sample_variance,
)
from appgauge.functions.text import fill_template
from appgauge.session import session_settings


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_round_half_even_rounds_the_scaled_double(evaluate):
    rounded = (
        round_half_even(F.lit(value), 2) for value in (0.125, 0.165, 0.545, 0.575)
    )
    assert evaluate(*rounded) == [0.12, 0.16, 0.55, 0.57]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_is_null(spark, evaluate, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        one, zero, three = F.lit(1), F.lit(0), F.lit(3)
        results = evaluate(
            ratio(one, zero), percent_change(one, zero), percent_change(one, three)
        )
    assert results == [None, None, -66.7]


def test_variance_of_equal_values_is_exactly_zero(spark):
    df = spark.range(1000, numPartitions=7).select(F.lit(0.1).alias("value"))
    assert df.agg(sample_variance("value")).first()[0] == 0.0
    assert df.limit(1).agg(sample_variance("value")).first()[0] is None


@pytest.mark.parametrize(("bits", "buckets"), [(64, 50), (64, 7), (32, 50)])
def test_hash_bucket_matches_standard_xxh64(spark, bits, buckets):
    ids = [*range(-50, 500), 2**31, 2**32 - 1, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    expected = {
        i: xxhash.xxh64_intdigest((i % 2**bits).to_bytes(bits // 8, "little")) % buckets
        for i in ids
    }
    assert dict(df.select("id", hash_bucket("id", buckets, bits)).collect()) == expected


def test_p_values_match_closed_forms(evaluate):
    p_values = evaluate(
        probability.student_t_two_sided_p_value(F.lit(1.0), F.lit(1.0)),
        probability.student_t_two_sided_p_value(F.lit(-2.0), F.lit(2.0)),
        probability.student_t_two_sided_p_value(F.lit(0.0), F.lit(5.0)),
        probability.normal_two_sided_p_value(F.lit(30.0)),
        probability.normal_two_sided_p_value(F.lit(-0.1)),
        probability.chi_square_p_value(F.lit(3.0), F.lit(2)),
        probability.chi_square_p_value(F.lit(0.0), F.lit(1)),
    )
    expected = [
        0.5,
        1 - 2 / math.sqrt(6),
        1,
        math.erfc(30 / math.sqrt(2)),
        1,
        math.exp(-1.5),
        1,
    ]
    assert p_values == pytest.approx(expected, rel=1e-10, abs=0)


def test_p_values_are_accurate_for_very_large_samples(evaluate):
    p_values = evaluate(
        probability.student_t_two_sided_p_value(F.lit(1.96), F.lit(4e9)),
        probability.student_t_two_sided_p_value(F.lit(1e4), F.lit(4e9)),
        probability.normal_two_sided_p_value(F.lit(1e4)),
        probability.chi_square_p_value(F.lit(1e9), F.lit(60)),
    )
    assert p_values == pytest.approx(
        [math.erfc(1.96 / math.sqrt(2)), 0, 0, 0], rel=1e-5, abs=1e-300
    )


def test_p_value_is_null_for_null_input(evaluate):
    null = F.lit(None).cast("double")
    p_values = probability.student_t_two_sided_p_value(
        null, null
    ), probability.normal_two_sided_p_value(null)
    assert evaluate(*p_values) == [None, None]


def test_log_gamma(evaluate):
    points = [1e-9, 0.02, 0.5, 1.0, 3.7, 1234.5, 1e12]
    computed = evaluate(*(probability.log_gamma(F.lit(x)) for x in points))
    assert computed == pytest.approx(
        [math.lgamma(x) for x in points], rel=1e-13, abs=1e-11
    )


def test_timestamp_truncation_ignores_session_time_zone(spark, evaluate):
    # Daylight saving time in Santiago skipped from 00:00 to 01:00 on this day.
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        ts = dates.timestamp_ntz_literal(datetime(2024, 9, 8, 0, 44, 59, 999999))
        results = evaluate(
            dates.slot_start(15, ts), dates.start_of_day(ts), dates.to_event_date(ts)
        )
    assert results == [
        datetime(2024, 9, 8, 0, 30),
        datetime(2024, 9, 8),
        date(2024, 9, 8),
    ]


def test_weeks_start_on_monday(evaluate):
    week_starts = (dates.week_start(F.lit(date(2024, 6, day))) for day in (2, 3))
    assert evaluate(*week_starts) == [date(2024, 5, 27), date(2024, 6, 3)]


def test_template_renders_null_as_na(evaluate):
    day = dates.format_day(F.lit(date(2024, 1, 2)))
    text = fill_template("{day}: {id} of {rate}", day=day, rate=F.lit(None))
    assert evaluate(text) == ["02/01/2024: 0 of n/a"]


def test_period_bounds_and_validation():
    assert Period.before(date(2024, 3, 1), 2) == Period(
        date(2024, 2, 28), date(2024, 2, 29)
    )
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2024, 3, 2), date(2024, 3, 1))
