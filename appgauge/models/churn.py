"""Next-week churn prediction for weekly active feed users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.functions.numeric import total
from appgauge.models.logistic import fit_logistic
from appgauge.operators.activity import aggregate_app_usage
from appgauge.workspace import materialize


def predict_churn(
    feed: DataFrame, messages: DataFrame, week_end: date, training_weeks: int = 4
) -> DataFrame:
    """Return ``gone_probability`` and the label ``gone`` for users in the week ending ``week_end``.

    The model is trained on snapshots from one to ``training_weeks`` weeks earlier, whose labels
    were known by ``week_end``. Later events only affect ``gone`` and never leak into predictions.
    """
    snapshots = materialize(
        _build_weekly_snapshots(feed, messages, week_end, training_weeks)
    )
    features = [
        name
        for name in snapshots.columns
        if name not in ("weeks_ago", "user_id", "gone")
    ]
    model = fit_logistic(
        snapshots.filter(F.col("weeks_ago") > 0), features, F.col("gone")
    )
    return snapshots.filter(F.col("weeks_ago") == 0).select(
        "user_id", "gone", model.probability().alias("gone_probability")
    )


def _build_weekly_snapshots(
    feed: DataFrame, messages: DataFrame, week_end: date, training_weeks: int
) -> DataFrame:
    """Build features as of each week's end, and a next-week churn label, per active feed user."""
    in_date_range = F.col("event_date") <= week_end + timedelta(7)
    days_ago = F.col("days_ago")
    in_history = days_ago >= 0
    this_week = days_ago.between(0, 6)
    used_feed = F.col("feed_rows") > 0
    tenure_days = F.max(F.when(in_history & used_feed, days_ago))
    active_days = F.count_if(in_history & used_feed)
    features = {
        "days_this_week": F.log1p(F.count_if(this_week & used_feed)),
        "days_last_week": F.log1p(F.count_if(days_ago.between(7, 13) & used_feed)),
        "days_before": F.log1p(F.count_if((days_ago > 13) & used_feed)),
        "days_away": F.min(F.when(in_history & used_feed, days_ago)),
        "known_for": F.log1p(tenure_days),
        "is_new": tenure_days < 7,
        "visit_rate": active_days / (tenure_days + 4),
        "views": F.log1p(total("views", this_week)),
        "likes": F.log1p(total("likes", this_week)),
        "messages": F.log1p(total("messages_sent", in_history)),
    }
    return (
        aggregate_app_usage(feed.filter(in_date_range), messages.filter(in_date_range))
        .withColumn("weeks_ago", F.explode(F.sequence(F.lit(0), F.lit(training_weeks))))
        .withColumn(
            "days_ago",
            F.datediff(F.lit(week_end), "event_date") - 7 * F.col("weeks_ago"),
        )
        .filter(days_ago >= -7)
        .groupBy("weeks_ago", "user_id")
        .agg(
            (F.count_if(~in_history & used_feed) == 0).alias("gone"),
            *(value.alias(name) for name, value in features.items()),
        )
        .filter(F.col("days_this_week") > 0)
    )
