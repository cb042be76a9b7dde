"""Root cause analysis that attributes a drop in daily active users to a few user segments."""

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import combinations
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.functions.numeric import ratio, sum_columns, total
from appgauge.operators.activity import USER_DAY_KEY
from appgauge.operators.audience import SEGMENT_DIMENSIONS
from appgauge.operators.joins import join_group_summary, union_all
from appgauge.parameters import Period
from appgauge.workspace import materialize

# Family-wise error rate: the chance of flagging any segment when all changed at the same rate.
_SIGNIFICANCE_LEVEL = 0.05
# A non-significant segment is still reported if it accounts for this share of the day's drop.
_MATERIALITY_THRESHOLD = 0.1


class _Segment(NamedTuple):
    """A segment's allowed values per attribute. Sizes are (target-day users, baseline user-days)."""

    values: dict[str, list]
    size: tuple[int, int]
    whole: tuple[int, int]
    evidence: float
    log_choices: float


def audience_drop_root_cause(
    feed: DataFrame,
    day: date,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    baseline_days: int = 7,
) -> DataFrame:
    """The segments whose audience fell out of line on ``day``, and one row for everyone else.

    Every conjunction of attribute values is scored by Kulldorff's likelihood ratio: how much better
    the day is explained if that segment shrank by its own factor than if all users moved together.
    A weekend or a campaign thus does not pass for a cause. The best segment is widened to the other
    values of one attribute that fell with it, and set aside. The search repeats until the best
    segment is neither ``significant`` nor a tenth of a drop that is still unexplained.

    A user counts once a day, under the attributes of most of their events, and belongs to the first
    cause that matches. ``lost_users`` therefore sums to the day's whole loss over the rows.
    """
    user_counts = materialize(
        _count_users_by_attributes(feed, day, dimensions, baseline_days)
    )
    causes: list[tuple[Column, Column]] = []
    unexplained, total_drop = user_counts, None
    while segment := _find_top_drop_segment(unexplained, dimensions):
        segment_drop, remaining_drop = (
            baseline - current * baseline_days
            for current, baseline in (segment.size, segment.whole)
        )
        total_drop = remaining_drop if total_drop is None else total_drop
        is_significant = segment.evidence > segment.log_choices - math.log(
            _SIGNIFICANCE_LEVEL
        )
        if not is_significant and (
            remaining_drop <= 0 or segment_drop < _MATERIALITY_THRESHOLD * total_drop
        ):
            break
        in_segment = reduce(
            and_,
            (_isin_null_safe(name, values) for name, values in segment.values.items()),
        )
        segment_label = " and ".join(
            _format_condition(*condition) for condition in segment.values.items()
        )
        causes.append(
            (
                in_segment,
                _cause_struct(
                    len(causes) + 1, segment_label, segment.evidence, is_significant
                ),
            )
        )
        unexplained = unexplained.filter(~in_segment)

    default_cause = _cause_struct(len(causes) + 1, "everyone else", None, False)
    cause = F.coalesce(
        *(F.when(in_segment, label) for in_segment, label in causes), default_cause
    )
    segment_drop = (total("before") - baseline_days * total("today")) / baseline_days
    cause_totals = user_counts.groupBy(cause.alias("cause")).agg(
        (total("before") / baseline_days).alias("baseline_dau"),
        total("today").alias("dau"),
        segment_drop.alias("lost_users"),
    )
    with_total_drop = join_group_summary(
        cause_totals, user_counts.agg(segment_drop.alias("whole_drop"))
    )
    return with_total_drop.orderBy("cause.cause_rank").select(
        "cause.cause_rank",
        "cause.segment",
        "baseline_dau",
        "dau",
        "lost_users",
        F.when(F.col("whole_drop") > 0, ratio("lost_users", "whole_drop")).alias(
            "share_of_drop"
        ),
        "cause.evidence",
        "cause.significant",
    )


def _count_users_by_attributes(
    feed: DataFrame, day: date, dimensions: Sequence[str], baseline_days: int
) -> DataFrame:
    """Count target-day users and baseline user-days per full combination of attributes."""
    is_target_day = F.col("event_date") == day
    return (
        feed.filter(Period.ending(day, baseline_days + 1).covers())
        .groupBy(*USER_DAY_KEY, *dimensions)
        .agg(F.count("*").alias("events"))
        .groupBy("user_id", "event_date")
        .agg(F.max(F.struct("events", *dimensions)).alias("usual"))
        .groupBy(*(F.col("usual")[name].alias(name) for name in dimensions))
        .agg(
            F.count_if(is_target_day).alias("today"),
            F.count_if(~is_target_day).alias("before"),
        )
    )


def _find_top_drop_segment(
    user_counts: DataFrame, dimensions: Sequence[str]
) -> _Segment | None:
    """Find the top-scoring segment (fewest attributes on ties) and apply its best expansion."""
    subset_sizes = range(1, len(dimensions) + 1)
    grouping_sets = [
        list(subset)
        for size in subset_sizes
        for subset in combinations(dimensions, size)
    ]
    segments = materialize(
        user_counts.groupingSets(grouping_sets, *dimensions).agg(
            *sum_columns("today", "before"),
            F.struct(
                *((F.grouping(name) == 0).alias(name) for name in dimensions)
            ).alias("uses"),
            F.bit_count(F.grouping_id()).alias("brevity"),
        )
    )
    totals = tuple(user_counts.agg(total("today"), total("before")).first())
    current = F.col("today")
    baseline = F.col("before")
    has_relative_drop = ratio(current, current + baseline) < ratio(
        F.lit(totals[0]), F.lit(sum(totals))
    )
    evidence = _log_likelihood_ratio(current, baseline, totals)
    ranking_key = F.struct(evidence, "brevity", "uses", *dimensions, current, baseline)
    best, num_candidates = segments.agg(
        F.max(F.when(has_relative_drop, ranking_key)), F.count("*")
    ).first()
    if best is None:
        return None

    values = {name: [best[name]] for name in dimensions if best.uses[name]}
    same_grouping_set = reduce(
        and_, (F.col("uses")[name] == best.uses[name] for name in dimensions)
    )

    def expand_segment(attribute: str) -> DataFrame:
        """Add sibling segments that clearly differ from the population but not from ``best``."""
        other_conditions = (
            _isin_null_safe(other, values[other])
            for other in values
            if other != attribute
        )
        siblings = segments.filter(reduce(and_, other_conditions, same_grouping_set))
        siblings = join_group_summary(
            siblings, siblings.agg(F.log(F.count("*")).alias("price"))
        )
        evidence_vs_best = _log_likelihood_ratio(
            current, baseline, (current + best.today, baseline + best.before)
        )
        has_similar_drop = (
            has_relative_drop
            & (evidence > F.col("price") + 1)
            & (evidence_vs_best <= F.col("price") + 1)
        )
        members = siblings.filter(
            has_similar_drop | _isin_null_safe(attribute, values[attribute])
        )
        return members.agg(
            F.lit(attribute).alias("attribute"),
            F.sort_array(F.collect_list(F.struct(*dimensions))).alias("members"),
            F.struct(total("today"), total("before")).alias("size"),
            _log_likelihood_ratio(total("today"), total("before"), totals).alias(
                "evidence"
            ),
            ((F.count("*") - 1) * F.max("price")).alias("price"),
        )

    expansions = union_all(*map(expand_segment, values)).collect()
    best_expansion = max(
        expansions, key=lambda row: (row.evidence - row.price, row.attribute)
    )
    values[best_expansion.attribute] = [
        member[best_expansion.attribute] for member in best_expansion.members
    ]
    log_choices = math.log(num_candidates) + best_expansion.price
    return _Segment(
        values, tuple(best_expansion.size), totals, best_expansion.evidence, log_choices
    )


def _log_likelihood_ratio(current: Column, baseline: Column, totals: tuple) -> Column:
    """Compute the log-likelihood ratio that a segment's rate differs from the rest of ``totals``."""
    total_current, total_baseline = (F.lit(count).cast("bigint") for count in totals)
    return (
        _binomial_log_likelihood(current, baseline)
        + _binomial_log_likelihood(total_current - current, total_baseline - baseline)
        - _binomial_log_likelihood(total_current, total_baseline)
    )


def _binomial_log_likelihood(current: Column, baseline: Column) -> Column:
    """Compute the maximized binomial log-likelihood of the current/baseline split of user-days."""

    def log_term(count: Column) -> Column:
        return F.when(
            count > 0, count * F.log(ratio(count, current + baseline))
        ).otherwise(0.0)

    return log_term(current) + log_term(baseline)


def _isin_null_safe(name: str, values: list) -> Column:
    in_values = F.col(name).isin([value for value in values if value is not None])
    return F.when(F.isnull(name), None in values).otherwise(in_values)


def _format_condition(name: str, values: list) -> str:
    literals = ["null" if value is None else repr(value) for value in values]
    if len(values) > 1:
        return f"{name} in ({', '.join(literals)})"
    return f"{name} {'is' if values == [None] else '='} {literals[0]}"


def _cause_struct(
    rank: int, segment_label: str, evidence: float | None, is_significant: bool
) -> Column:
    return F.struct(
        F.lit(rank).alias("cause_rank"),
        F.lit(segment_label).alias("segment"),
        F.lit(evidence).cast("double").alias("evidence"),
        F.lit(is_significant).alias("significant"),
    )
