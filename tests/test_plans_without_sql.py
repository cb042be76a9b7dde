"""Check the output schemas of random or approximate plans on edge-case and empty tables.

Their values are covered by the tests for the operators and models that they call.
"""

from functools import partial

import pytest

from appgauge.plans import audience, dashboards, experiments, messenger, models, recipes
from tests.support.parallel import run_cases
from tests.support.spark import assert_scalable, every_step_checked

DECISION_COLUMNS = "method statistic p_value ci_low ci_high rejected"
RESPONSE_COLUMNS = (
    "exp_group user_id views ctr predicted_control_ctr predicted_treatment_ctr uplift response"
    " confirmed"
)

# Each plan's expected columns and its expected row count for empty input.
EXPECTED_SHAPES = {
    dashboards.approx_active_users: (
        "grain period_start country active_users unique_posts",
        0,
    ),
    dashboards.approx_service_overlap: (
        "week_start feed_users messenger_users either_users both_users",
        0,
    ),
    dashboards.approx_heavy_hitters: (
        "role_name entity_id estimated_rows role_rows",
        0,
    ),
    audience.audience_drop_root_cause: (
        "cause_rank segment baseline_dau dau lost_users share_of_drop evidence significant",
        0,
    ),
    messenger.influence_rank: ("user_id score", 0),
    experiments.aa_split_check: (
        "n_a n_b sample_size tests false_positive_pct split_ok",
        1,
    ),
    experiments.aa_pvalues: (
        "replicate sample_size mean_a mean_b t dof p_value",
        10_000,
    ),
    experiments.aa_false_positive_rate: ("tests false_positive_pct split_ok", 1),
    experiments.sample_users_per_arm: ("exp_group user_id likes views ctr", 0),
    experiments.approx_ctr_quartiles: ("week_start exp_group n p25 p50 p75", 0),
    experiments.ab_test_analysis: (DECISION_COLUMNS, 6),
    experiments.ab_summary: (DECISION_COLUMNS, 6),
    experiments.ab_method_power: ("loss_pct method users trials rejection_rate", 20),
    experiments.poisson_bootstrap: (
        "replicate control_ctr treatment_ctr difference",
        2_000,
    ),
    experiments.aa_bootstrap_difference: ("replicate difference", 2_000),
    experiments.bootstrap_summary: (
        "observed mean_difference ci_low ci_high share_below_zero rejected",
        1,
    ),
    models.ctr_mixture_fit: (
        "exp_group units low_share low_ctr high_ctr log_likelihood",
        0,
    ),
    models.smoothing_prior_fit: ("exp_group units prior_ctr alpha log_likelihood", 0),
    models.treatment_response: (RESPONSE_COLUMNS, 0),
    models.retest_response: (RESPONSE_COLUMNS, 0),
    models.churn_prediction: ("user_id gone gone_probability", 0),
    models.like_prediction: ("user_id post_id liked like_probability", 0),
    models.similar_post_recommendations: ("user_id place post_id score", 0),
    models.user_behaviour_clusters: (
        "user_id likes views messages_sent active_days segment",
        0,
    ),
    recipes.daily_user_sample: ("event_date user_id", 0),
}


def check(spark, awkward_dir, empty_dir, plan):
    expected_columns, empty_input_row_count = EXPECTED_SHAPES[plan]
    edge_case_df = plan(spark, awkward_dir)
    empty_input_df = plan(spark, empty_dir)
    assert (
        edge_case_df.columns == expected_columns.split()
        and edge_case_df.dtypes == empty_input_df.dtypes
    )
    assert assert_scalable(edge_case_df).collect()
    assert len(empty_input_df.collect()) == empty_input_row_count


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir, empty_dir):
    with every_step_checked():
        return run_cases(
            request, lambda plan: partial(check, spark, awkward_dir, empty_dir, plan)
        )


@pytest.mark.parametrize("plan", EXPECTED_SHAPES)
def test_plan_has_expected_schema_and_row_count(request, checks, plan):
    checks[request.node.nodeid].result()
