import math
import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from appgauge import Arms, Period, Sources
from appgauge.jobs import models as jobs
from appgauge.models import (
    churn,
    clusters,
    likes,
    mixture,
    recommendations,
    smoothing,
    uplift,
)
from appgauge.plans.experiments import user_ctr
from appgauge.sources.sinks import read_published_table
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)
from tests.support.tables import feed_row

ARMS = Arms(1, 2)
WEEK_END = date(2024, 6, 23)
HELD_OUT_FROM = date(2024, 6, 24)
LAST_DAY = date(2024, 6, 30)


@pytest.fixture
def sample(spark, sample_dir):
    return Sources(spark, sample_dir)


def make_units_df(spark, *arm_outcomes):
    rows = [
        (arm, int(k), int(n))
        for arm, outcomes in zip(ARMS, arm_outcomes)
        for k, n in outcomes
    ]
    return spark.createDataFrame(rows, "exp_group int, likes bigint, views bigint")


def get_successes_and_failures(units_df, arm):
    arm_pdf = units_df.where(
        (F.col("exp_group") == arm) & (F.col("views") > 0)
    ).toPandas()
    successes = np.minimum(arm_pdf.likes, arm_pdf.views).to_numpy()
    return successes, arm_pdf.views.to_numpy() - successes


def compute_component_log_likelihoods(
    successes, failures, low_share, low_ctr, high_ctr
):
    def safe_log(x):
        return np.log(np.maximum(x, 1e-300))

    return [
        safe_log(weight) + successes * safe_log(rate) + failures * safe_log(1 - rate)
        for weight, rate in [(low_share, low_ctr), (1 - low_share, high_ctr)]
    ]


def search_max_mixture_log_likelihood(successes, failures):
    low_share, low_ctr, high_ctr = np.random.default_rng(0).beta(0.7, 1.5, (3, 150, 1))
    for _ in range(1500):
        low_ll, high_ll = compute_component_log_likelihoods(
            successes, failures, low_share, low_ctr, high_ctr
        )
        posterior = np.exp(low_ll - np.logaddexp(low_ll, high_ll))
        low_share = posterior.mean(axis=1, keepdims=True)
        low_ctr, high_ctr = (
            (w @ successes / (w @ (successes + failures) + 1e-300))[:, None]
            for w in (posterior, 1 - posterior)
        )
    return np.logaddexp(low_ll, high_ll).mean(axis=1).max()


def assert_best_mixture(units_df):
    fits = mixture.fit_ctr_mixture(units_df, ARMS).collect()
    assert len(fits) == 2
    for arm, unit_count, *parameters, log_likelihood in fits:
        successes, failures = get_successes_and_failures(units_df, arm)
        assert unit_count == len(successes) and parameters[1] <= parameters[2]
        expected = np.logaddexp(
            *compute_component_log_likelihoods(successes, failures, *parameters)
        ).mean()
        assert log_likelihood == pytest.approx(expected)
        assert (
            log_likelihood
            >= search_max_mixture_log_likelihood(successes, failures) * (1 + 5e-5)
            - 1e-12
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_mixture_reaches_maximum_likelihood(spark, request, tables):
    assert_best_mixture(user_ctr(spark, request.getfixturevalue(tables)))


def test_mixture_handles_outlier_user_and_arm_without_likes(spark):
    rng = np.random.default_rng(1)
    views = rng.integers(1, 60, 200)
    typical_users = zip(rng.binomial(views, rng.choice([0.1, 0.35], 200)), views)
    assert_best_mixture(
        make_units_df(
            spark, [*typical_users, (600, 3000), (9, 4)], [(0, 5), (0, 9), (3, 0)]
        )
    )


def test_smoothing_prior_recovers_alpha_and_maximises_likelihood(spark):
    rng = np.random.default_rng(2)
    views = rng.integers(1, 200, 3000)
    units_df = make_units_df(
        spark, zip(rng.binomial(views, rng.beta(6, 24, 3000)), views), [(0, 4)]
    )
    fit, no_likes_fit = (
        smoothing.fit_smoothing_prior(units_df, ARMS).orderBy("exp_group").collect()
    )

    def log_likelihood(alpha):
        def log_beta(a, b):
            return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

        a = alpha * fit.prior_ctr
        b = alpha * (1 - fit.prior_ctr)
        return np.mean([log_beta(k + a, m + b) - log_beta(a, b) for k, m in outcomes])

    outcomes = list(zip(*get_successes_and_failures(units_df, 1)))
    assert fit.alpha == pytest.approx(30, rel=0.15)
    assert fit.log_likelihood == pytest.approx(log_likelihood(fit.alpha), rel=1e-10)
    assert fit.log_likelihood > max(log_likelihood(fit.alpha * f) for f in (0.99, 1.01))
    assert tuple(no_likes_fit) == (2, 1, 0.0, None, None)


def compute_roc_auc(labels, probabilities):
    ranks = probabilities.rank()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_predicts_churn_on_held_out_week_without_leakage(
    spark, sample, sample_dir, tmp_path
):
    scored_df = jobs.score_churn(sample, str(tmp_path), WEEK_END)
    labels_sql = """SELECT user_id, max(time) < '2024-06-24' AS gone FROM feed_actions
        WHERE time::DATE BETWEEN '2024-06-17' AND '2024-06-30'
        GROUP BY user_id HAVING min(time) < '2024-06-24'"""
    assert_matches_sql(
        scored_df.drop("gone_probability"), connect(sample_dir), labels_sql
    )

    scored_pdf = scored_df.toPandas()
    quality = spark.read.parquet(f"{tmp_path}/churn_quality").first()
    assert quality.roc_auc == pytest.approx(
        compute_roc_auc(scored_pdf.gone, scored_pdf.gone_probability)
    )
    assert quality.roc_auc > 0.7
    assert quality.mean_probability == pytest.approx(quality.observed_rate, abs=0.1)

    is_history = F.col("event_date") <= WEEK_END
    leak_free_df = churn.predict_churn(
        sample.feed().where(is_history), sample.messages().where(is_history), WEEK_END
    )
    assert sorted(collect_rows(leak_free_df.drop("gone"))) == sorted(
        collect_rows(scored_df.drop("gone"))
    )


def test_predicts_likes_on_held_out_week_without_leakage(
    spark, sample, sample_dir, tmp_path
):
    scored_df = jobs.score_likes(sample, str(tmp_path), HELD_OUT_FROM)
    labels_sql = """SELECT user_id, post_id, bool_or(action = 'like') AS liked FROM feed_actions
        WHERE time >= '2024-06-24' AND post_id IS NOT NULL
        GROUP BY ALL HAVING bool_or(action = 'view')"""
    assert_matches_sql(
        scored_df.drop("like_probability"), connect(sample_dir), labels_sql
    )

    quality = spark.read.parquet(f"{tmp_path}/like_quality").first()
    assert quality.roc_auc > 0.56
    assert quality.mean_probability == pytest.approx(quality.observed_rate, abs=0.03)

    is_held_out_like = (F.col("event_date") >= HELD_OUT_FROM) & F.col(
        "action"
    ).eqNullSafe("like")
    leak_free_df = likes.predict_likes(
        sample.feed().where(~is_held_out_like), HELD_OUT_FROM
    )
    assert sorted(collect_rows(leak_free_df.drop("liked"))) == sorted(
        collect_rows(scored_df.drop("liked"))
    )


def test_models_return_probabilities_without_history(sources_of):
    sources = sources_of(
        feed=[feed_row(1, "2024-06-23", age=None), feed_row(2, "2024-06-25", age=None)]
    )
    churn_df = churn.predict_churn(sources.feed(), sources.messages(), WEEK_END)
    assert collect_rows(churn_df) == [(1, True, 0.5)]
    assert_same_rows(
        collect_rows(likes.predict_likes(sources.feed(), HELD_OUT_FROM)),
        [(2, 1, False, 1 / 3)],
    )


def test_uplift_model_recovers_simulated_treatment_effect(spark, sources_of, tmp_path):
    rng, feed = random.Random(5), []
    for user in range(1200):
        arm, os = 1 + user % 2, rng.choice(["iOS", "Android"])
        ctr = 0.2 if arm == 1 else {"iOS": 0.3, "Android": 0.1}[os]
        actions = ["view"] * 20 + ["like"] * rng.binomialvariate(20, ctr)
        feed += [
            feed_row(user, "2024-06-01", action, exp_group=arm, os=os)
            for action in actions
        ]
    ios_users = {row["user_id"] for row in feed if row["os"] == "iOS"}

    period = Period.ending(date(2024, 6, 1))
    scored_df = jobs.score_treatment_response(
        sources_of(feed=feed), str(tmp_path), period, ARMS, seed=1
    )
    assert {
        row.user_id for row in scored_df.collect() if row.response == "helped"
    } == ios_users
    assert scored_df.where("NOT confirmed").isEmpty()
    for row in uplift.validate_predicted_response(scored_df, ARMS).collect():
        true_effect = {"helped": 0.1, "hurt": -0.1}[row.response]
        assert row.predicted_effect == pytest.approx(true_effect, abs=0.025)
        assert row.observed_effect == pytest.approx(true_effect, abs=0.025)


def find_optimal_clustering(points, num_clusters=5):
    rng = np.random.default_rng(0)
    min_inertia = math.inf
    for _ in range(40):
        centroids = rng.choice(np.unique(points, axis=0), num_clusters, replace=False)
        for _ in range(40):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(sq_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        min_inertia = min(min_inertia, sq_distances.min(axis=1).sum())
    return min_inertia


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_have_near_optimal_inertia(spark, request, tmp_path, tables):
    sources = Sources(spark, request.getfixturevalue(tables))
    users_pdf = jobs.segment_users(sources, str(tmp_path), seed=42).toPandas()
    log_features = np.log1p(users_pdf[list(clusters.BEHAVIOUR_FEATURES)])
    points = ((log_features - log_features.mean()) / log_features.std()).to_numpy()
    centroids = pd.DataFrame(points).groupby(users_pdf.segment).mean().to_numpy()
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (sq_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.98
    inertia = sq_distances[np.arange(len(users_pdf)), users_pdf.segment].sum()
    assert inertia <= 1.15 * find_optimal_clustering(points)
    sizes_df = spark.read.parquet(f"{tmp_path}/segment_centres").select(
        "segment", "users"
    )
    assert dict(sizes_df.collect()) == users_pdf.segment.value_counts().to_dict()


def test_identical_users_share_one_segment(sources_of):
    sources = sources_of(feed=[feed_row(user, "2024-01-01") for user in range(3)])
    clustered_df = clusters.cluster_users_by_behaviour(
        sources.feed(), sources.messages(), seed=1
    )
    assert [row.segment for row in clustered_df.collect()] == [0, 0, 0]


@pytest.fixture
def two_camps(spark):
    """Return likes where user and post IDs have equal parity. User -1 likes all but three posts."""
    rng = random.Random(6)
    rows = [
        (user, 2**40 + post, LAST_DAY - timedelta(rng.randint(1, 2)))
        for user in range(300)
        for post in rng.sample(range(user % 2, 80, 2), 15)
    ]
    rows += [(-1, 2**40 + post, LAST_DAY - timedelta(9)) for post in range(77)]
    return spark.createDataFrame(
        rows, "user_id bigint, post_id bigint, event_date date"
    )


def test_recommendations_match_preferences_and_exclude_liked_posts(two_camps):
    recs_df = recommendations.recommend_similar_posts(two_camps, LAST_DAY)
    assert recs_df.join(two_camps, ["user_id", "post_id"]).isEmpty()
    recs_pdf = recs_df.toPandas()
    posts_per_user = recs_pdf.groupby("user_id").post_id.nunique().to_dict()
    assert posts_per_user == {-1: 3} | dict.fromkeys(range(300), 10)
    assert ((recs_pdf.user_id - recs_pdf.post_id) % 2 == 0).mean() > 0.9


def test_top_k_recommendations_match_exhaustive_scoring(two_camps, monkeypatch):
    exhaustive_df = recommendations.recommend_similar_posts(
        two_camps, LAST_DAY, places=80
    )
    assert exhaustive_df.count() == 301 * 80 - two_camps.count()
    monkeypatch.setattr(recommendations, "_HEAD_PLACES", 4)
    top_k_df = recommendations.recommend_similar_posts(
        two_camps.repartition(3), LAST_DAY, places=5
    )
    assert sorted(collect_rows(top_k_df)) == sorted(
        collect_rows(exhaustive_df.where("place <= 5"))
    )


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, sample, tmp_path
):
    recs_df = jobs.recommend_posts(sample, str(tmp_path), LAST_DAY)
    hits = dict(
        spark.read.parquet(f"{tmp_path}/recommendation_quality")[
            "list", "hits"
        ].collect()
    )
    assert hits["similar_posts"] > hits["popular_posts"] > 0

    train_df = recommendations.deduplicate_likes(
        sample.feed().where(F.col("event_date") < LAST_DAY)
    )
    settings, _ = recommendations.fit_settings(train_df, LAST_DAY - timedelta(1))
    leak_free_df = recommendations.recommend_similar_posts(
        train_df, LAST_DAY, settings=settings
    )
    assert sorted(collect_rows(leak_free_df)) == sorted(collect_rows(recs_df))


def test_tuned_recommendations_beat_freshness_baseline(
    spark, sources_of, two_camps, tmp_path
):
    like_rows = collect_rows(two_camps)
    feed = [
        feed_row(user, str(day), "like", post_id=post) for user, post, day in like_rows
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("table-*"))
    jobs.recommend_posts(sources_of(feed=feed), str(tmp_path), LAST_DAY, places=2)
    assert set(checkpoint_dir.glob("table-*")) == tables_before

    settings, tuning_df = recommendations.fit_settings(
        two_camps, LAST_DAY - timedelta(1), places=2
    )
    hits = dict(tuning_df.select("topic_weight", "hits").collect())
    assert hits[settings.topic_weight] == max(hits.values()) > hits[0]
    published_df = read_published_table(spark, tmp_path, "recommendation_tuning")
    assert_same_rows(collect_rows(published_df), collect_rows(tuning_df))
    quality = read_published_table(spark, tmp_path, "recommendation_quality").collect()
    assert {row.list for row in quality} == {
        "similar_posts",
        "fresh_posts",
        "popular_posts",
    }


def test_mixture_raises_if_not_converged(spark):
    units_df = make_units_df(spark, [(1, 30), (2, 25), (12, 30), (9, 20)])
    with pytest.raises(RuntimeError, match="did not settle"):
        mixture.fit_ctr_mixture(units_df, ARMS, max_passes=1)


def test_reactivated_user_is_not_marked_new(sources_of):
    sources = sources_of(feed=[feed_row(1, "2024-01-01"), feed_row(1, "2024-06-23")])
    (user,) = churn._build_weekly_snapshots(
        *sources.events(), WEEK_END, training_weeks=4
    ).collect()
    assert not user.is_new and user.known_for == pytest.approx(math.log1p(174))


def simulate_trial_with_history(treatment_ctrs):
    """Simulate a trial where engagement five months earlier (high for half) sets the response."""
    rng, feed = random.Random(5), []
    for user in range(600):
        arm, is_engaged = 1 + user % 2, user % 4 < 2
        past_actions = ["view"] * 5 + ["like"] * 5 * is_engaged
        feed += [feed_row(user, "2024-01-01", action) for action in past_actions]
        like_count = rng.binomialvariate(
            20, 0.2 if arm == 1 else treatment_ctrs[is_engaged]
        )
        actions = ["view"] * 20 + ["like"] * like_count
        feed += [
            feed_row(user, "2024-06-01", action, exp_group=arm) for action in actions
        ]
    return feed, Period.ending(date(2024, 6, 1))


def test_long_term_history_predicts_retest_response(sources_of, tmp_path):
    feed, period = simulate_trial_with_history([0.1, 0.3])
    sources = sources_of(
        feed=[row for row in feed if row["time"].month == 1], retest=feed
    )
    for row in jobs.score_retest_response(
        sources, str(tmp_path), period, ARMS, seed=1
    ).collect():
        assert row.response == ("helped" if row.user_id % 4 < 2 else "hurt")


def test_response_is_undetermined_without_treatment_effect(sources_of, tmp_path):
    feed, period = simulate_trial_with_history([0.2, 0.2])
    scored_df = jobs.score_treatment_response(
        sources_of(feed=feed), str(tmp_path), period, ARMS, seed=1
    )
    assert {row.response for row in scored_df.collect()} == {"undetermined"}


def test_candidates_are_pruned_to_top_k_per_user_before_ranking(two_camps, monkeypatch):
    original_top_rows = recommendations.top_rows
    candidate_counts = []

    def spy_top_rows(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_top_rows(candidates_df, *args)

    monkeypatch.setattr(recommendations, "top_rows", spy_top_rows)
    recs_df = recommendations.recommend_similar_posts(two_camps, LAST_DAY, places=5)
    assert candidate_counts == [recs_df.count()] == [300 * 5 + 3]
