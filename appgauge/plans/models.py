"""Plans for distribution fitting, prediction, recommendations and user segmentation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from appgauge.jobs import models as jobs
from appgauge.models import mixture, smoothing
from appgauge.plans.experiments import user_ctr
from appgauge.plans.settings import (
    AB_ARMS,
    AB_PERIOD,
    HOLDOUT_WEEK,
    RETEST_PERIOD,
    RUN_DATE,
    SEED,
)
from appgauge.sources.tables import Sources
from appgauge.workspace import make_unique_path


def ctr_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component mixture model to user CTR in each A/B arm."""
    return mixture.fit_ctr_mixture(user_ctr(spark, data_dir), AB_ARMS)


def smoothing_prior_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the strength of the CTR smoothing prior for each A/B arm."""
    return smoothing.fit_smoothing_prior(user_ctr(spark, data_dir), AB_ARMS)


def treatment_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which users respond positively or negatively to the new ranking."""
    sources = Sources(spark, data_dir)
    output_path = make_unique_path(spark, "models")
    return jobs.score_treatment_response(sources, output_path, AB_PERIOD, AB_ARMS, SEED)


def retest_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which users respond positively or negatively to the retest's revised ranking."""
    sources = Sources(spark, data_dir)
    output_path = make_unique_path(spark, "models")
    return jobs.score_retest_response(
        sources, output_path, RETEST_PERIOD, AB_ARMS, SEED
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn in the holdout week for feed users active in the preceding week."""
    week_end = HOLDOUT_WEEK.start - timedelta(1)
    return jobs.score_churn(
        Sources(spark, data_dir), make_unique_path(spark, "models"), week_end
    )


def like_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which posts viewed in the holdout week will be liked."""
    output_path = make_unique_path(spark, "models")
    return jobs.score_likes(Sources(spark, data_dir), output_path, HOLDOUT_WEEK.start)


def similar_post_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten posts to each user with at least one like."""
    return jobs.recommend_posts(
        Sources(spark, data_dir), make_unique_path(spark, "models"), RUN_DATE
    )


def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by feed and messenger usage."""
    return jobs.segment_users(
        Sources(spark, data_dir), make_unique_path(spark, "models"), SEED
    )
