"""Short examples of common query patterns, intended as templates for ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.actions import action_counts, pooled_ctr
from appgauge.functions.dates import to_event_date, format_day, start_of_day
from appgauge.functions.hashing import hash_bucket
from appgauge.functions.numeric import (
    max_columns,
    percent_change,
    ratio,
    round_half_even,
    sum_columns,
)
from appgauge.functions.text import fill_template
from appgauge.operators import distributions, product_metrics, reports
from appgauge.operators.activity import app_events
from appgauge.operators.experiments.units import UNIT_KEY, ctr_by
from appgauge.operators.joins import join_group_summary, join_null_safe, union_all
from appgauge.operators.ordering import sample_exact
from appgauge.plans import experiments, metrics
from appgauge.plans.ingest import feed_events, message_events
from appgauge.plans.settings import (
    AB_ARMS,
    AB_PERIOD,
    PAST_WEEK,
    RUN_DATE,
    SEED,
    YESTERDAY,
)
from appgauge.workspace import materialize


def post_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime likes, views and click-through rate (CTR) per post."""
    return ctr_by(
        feed_events(spark, data_dir).filter(F.col("post_id").isNotNull()), ["post_id"]
    )


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily likes and views by country, named ``dimension_value`` as in the metrics table."""
    totals = (
        feed_events(spark, data_dir)
        .groupBy("event_date", "country")
        .agg(*action_counts())
    )
    return totals.withColumnsRenamed({"country": "dimension_value"})


def labelled_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a literal ``dimension`` column so country totals can be unioned with other slices."""
    return country_totals(spark, data_dir).select(
        "event_date",
        F.lit("country").alias("dimension"),
        "dimension_value",
        "likes",
        "views",
    )


def age_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily likes and views by age, with age cast to a string."""
    age = F.col("age").cast("string").alias("dimension_value")
    return feed_events(spark, data_dir).groupBy("event_date", age).agg(*action_counts())


def country_and_age_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the country and age totals into one long-format table."""
    totals_by_age = age_totals(spark, data_dir).withColumn("dimension", F.lit("age"))
    return union_all(labelled_country_totals(spark, data_dir), totals_by_age)


def matched_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join daily feed and messenger records; an unused service's measures are null."""
    join_keys = ["event_date", "user_id", *product_metrics.ATTRIBUTES]
    feed = metrics.user_feed_daily(spark, data_dir)
    joined = join_null_safe(
        feed, metrics.user_messages_daily(spark, data_dir), join_keys, "full"
    )
    return joined.select(*join_keys, *product_metrics.MEASURES)


def filled_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null measures in the joined daily records with 0. Missing attributes stay null."""
    return matched_daily_records(spark, data_dir).fillna(
        0, list(product_metrics.MEASURES)
    )


def yesterdays_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter feed events to the day before the run date."""
    return feed_events(spark, data_dir).filter(YESTERDAY.covers())


def past_weeks_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter message events to the past week."""
    return message_events(spark, data_dir).filter(PAST_WEEK.covers())


def ab_test_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter feed events to the A/B test's period and its two arms."""
    return feed_events(spark, data_dir).filter(AB_PERIOD.covers() & AB_ARMS.covers())


def treated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experiment units in the treatment arm."""
    return experiments.user_ctr(spark, data_dir).filter(AB_ARMS.is_treatment())


def reliable_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all experiment units, with CTR set to null for those with fewer than ten views."""
    masked_ctr = F.when(F.col("views") >= 10, F.col("ctr"))
    return experiments.user_ctr(spark, data_dir).withColumn("ctr", masked_ctr)


def users_by_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by number of active days, using a two-level aggregation."""
    active_days = F.count_distinct("event_date").alias("active_days")
    users = feed_events(spark, data_dir).groupBy("user_id").agg(active_days)
    return users.groupBy("active_days").agg(F.count("*").alias("users"))


def senders_feed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct feed visit dates of each user who has ever sent a message."""
    visits = feed_events(spark, data_dir).select("event_date", "user_id").distinct()
    senders = message_events(spark, data_dir).select("user_id").distinct()
    return visits.join(senders, "user_id", "left_semi").select(*visits.columns)


def daily_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct message receivers for each day."""
    messages_with_receiver = message_events(spark, data_dir).filter(
        F.col("receiver_id").isNotNull()
    )
    return messages_with_receiver.select(
        "event_date", F.col("receiver_id").alias("user_id")
    ).distinct()


def senders_who_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's senders, flagging those who also received a message that day."""
    senders = message_events(spark, data_dir).select("event_date", "user_id").distinct()
    receivers = daily_receivers(spark, data_dir).withColumn("has_received", F.lit(True))
    return senders.join(receivers, ["event_date", "user_id"], "left").fillna(False)


def country_view_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's share of total views, using the equivalent of a scalar subquery."""
    country_views = ctr_by(feed_events(spark, data_dir), ["country"]).select(
        "country", "views"
    )
    with_total = join_group_summary(
        country_views, country_views.agg(F.sum("views").alias("all_views"))
    )
    return with_total.withColumn("share", ratio("views", "all_views"))


def users_beside_their_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's lifetime CTR with the pooled CTR of their arm."""
    users = materialize(ctr_by(feed_events(spark, data_dir), UNIT_KEY))
    arm_summary = users.groupBy("exp_group").agg(pooled_ctr().alias("arm_ctr"))
    return join_group_summary(users, arm_summary, ["exp_group"])


def daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by day and action, including misspelt action values."""
    grouped = feed_events(spark, data_dir).groupBy("event_date", "action")
    return grouped.agg(F.count("*").alias("events"))


def lifetime_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with all-time counts of distinct users, likes and views."""
    user_count = F.count_distinct("user_id").alias("users")
    return feed_events(spark, data_dir).agg(user_count, *action_counts())


def actions_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and views by hour of day."""
    return (
        feed_events(spark, data_dir)
        .groupBy(F.hour("time").alias("hour"))
        .agg(*action_counts())
    )


def addressed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily message rows, both in total and with a non-null ``receiver_id``."""
    counts = F.count("*").alias("message_rows"), F.count("receiver_id").alias(
        "addressed"
    )
    return message_events(spark, data_dir).groupBy("event_date").agg(*counts)


def contacts_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of receivers per sender."""
    contact_count = F.count_distinct("receiver_id").alias("contacts")
    return message_events(spark, data_dir).groupBy("user_id").agg(contact_count)


def daily_likers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily distinct users, both in total and with at least one like."""
    liker_id = F.when(F.col("action") == "like", F.col("user_id"))
    counts = F.count_distinct("user_id").alias("users"), F.count_distinct(
        liker_id
    ).alias("likers")
    return feed_events(spark, data_dir).groupBy("event_date").agg(*counts)


def user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one gender, age and operating system per user, taking the maximum of each."""
    attributes = (
        feed_events(spark, data_dir)
        .select("user_id", *product_metrics.ATTRIBUTES)
        .distinct()
    )
    return attributes.groupBy("user_id").agg(*max_columns(*product_metrics.ATTRIBUTES))


def daily_measure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the six measures by day. Each dimension's slices must reconcile with these totals."""
    activity = metrics.user_activity_daily(spark, data_dir)
    return activity.groupBy("event_date").agg(*sum_columns(*product_metrics.MEASURES))


def pooled_arm_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled CTR (total likes / total views) per A/B arm."""
    users = experiments.user_ctr(spark, data_dir)
    return users.groupBy("exp_group").agg(pooled_ctr().alias("arm_ctr"))


def daily_views_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by user and day, then compute the daily mean and maximum."""
    user_days = ctr_by(feed_events(spark, data_dir), ["event_date", "user_id"])
    return user_days.groupBy("event_date").agg(
        F.avg("views").alias("mean_views"), F.max("views").alias("most_views")
    )


def mean_bucket_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of bucket CTRs per A/B arm."""
    buckets = experiments.bucket_ctr(spark, data_dir)
    return buckets.groupBy("exp_group").agg(F.avg("bucket_ctr").alias("mean_ctr"))


def service_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest event date for each service."""
    events = app_events(feed_events(spark, data_dir), message_events(spark, data_dir))
    return events.groupBy("in_feed").agg(
        F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day")
    )


def daily_user_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily descriptive statistics for per-user likes and views."""
    user_days = ctr_by(feed_events(spark, data_dir), ["event_date", "user_id"])
    return distributions.describe(user_days, ["likes", "views"], ["event_date"])


def post_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of post CTR with 50 equal-width bins."""
    return distributions.compute_histogram(post_ctr(spark, data_dir), "ctr", bins=50)


def smoothed_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed CTR histogram per A/B arm, using shared, automatically chosen bins."""
    smoothed = experiments.smoothed_ctr(spark, data_dir)
    return distributions.compute_histogram(smoothed, "smoothed_ctr", ["exp_group"])


def unit_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten A/B test units in a deterministic order."""
    return experiments.user_ctr(spark, data_dir).orderBy(*UNIT_KEY).limit(10)


def daily_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample exactly twenty feed users per day."""
    visits = feed_events(spark, data_dir).select("event_date", "user_id").distinct()
    return sample_exact(visits, 20, ["event_date"], "user_id", SEED)


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of daily feed KPIs, sorted by date."""
    return _daily_kpis(spark, data_dir).orderBy("observation_date")


def run_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feed event date to its report date and flag the report due on the run date."""
    dates = feed_events(spark, data_dir).select(
        F.col("event_date").alias("observation_date")
    )
    report_date = F.date_add("observation_date", 1)
    return dates.distinct().withColumns(
        {"report_date": report_date, "due": report_date == RUN_DATE}
    )


def dau_a_week_earlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's feed DAU with the DAU from seven days earlier."""
    return _with_lagged_dau(_daily_kpis(spark, data_dir), days=7)


def dau_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed DAU and its percent change from the previous calendar day."""
    dau_with_lag = _with_lagged_dau(_daily_kpis(spark, data_dir), days=1)
    return dau_with_lag.withColumn("change_pct", percent_change("dau", "earlier_dau"))


def arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events by event date and load date."""
    events = feed_events(spark, data_dir).withColumn(
        "loaded_on", to_event_date("loaded_at")
    )
    return events.groupBy("event_date", "loaded_on").agg(F.count("*").alias("events"))


def messages_by_day_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day, keyed by a midnight timestamp for time series charting tools."""
    grouped = message_events(spark, data_dir).groupBy(start_of_day().alias("day_start"))
    return grouped.agg(F.count("*").alias("messages"))


def labelled_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed DAU with dates formatted as in the reports."""
    return _daily_kpis(spark, data_dir).select(
        format_day("observation_date").alias("day"), "dau"
    )


def daily_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR by user and day. Zero views yield null rather than a divide-by-zero error."""
    return ctr_by(feed_events(spark, data_dir), ["event_date", "user_id"])


def rounded_post_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round post CTR to one, two and three decimal places (half-even, as in the reports)."""
    rounded_cols = (
        round_half_even("ctr", digits).alias(f"ctr_{digits}") for digits in (1, 2, 3)
    )
    return post_ctr(spark, data_dir).select("post_id", *rounded_cols)


def user_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feed user to a hash bucket."""
    users = feed_events(spark, data_dir).select("user_id").distinct()
    return users.withColumn("bucket", hash_bucket("user_id"))


def daily_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each day's feed KPIs as a one-line summary."""
    date_label = format_day("observation_date")
    headline = fill_template(
        "{day}: {dau} users, {likes} likes, {views} views", day=date_label
    )
    return _daily_kpis(spark, data_dir).select(
        "observation_date", headline.alias("headline")
    )


def _daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feed_daily_kpis(feed_events(spark, data_dir))


def _with_lagged_dau(kpis: DataFrame, days: int) -> DataFrame:
    current_dau = kpis.select("observation_date", "dau")
    lagged_dau = current_dau.toDF("earlier_date", "earlier_dau")
    return (
        current_dau.withColumn("earlier_date", F.date_sub("observation_date", days))
        .join(lagged_dau, "earlier_date", "left")
        .select("observation_date", "dau", "earlier_date", "earlier_dau")
    )
