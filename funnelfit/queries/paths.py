"""Conversion path queries over ``web_sessions`` for January through May 2017."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelfit.jobs.attribution import report_path_credit, report_path_rates
from funnelfit.jobs.catalogue import catalogue_study
from funnelfit.jobs.survival import survival_study
from funnelfit.operators.attribution.models import MAIN_CHANNELS
from funnelfit.operators.paths import (
    coalitions,
    markov,
    patterns,
    sequences,
    touchpoints,
)
from funnelfit.operators.paths.survival import RiskSets, path_durations
from funnelfit.operators.paths.survival_summary import (
    LOG_RANK_COLUMNS,
    log_rank_test,
    summarise_survival,
)
from funnelfit.plans.staging import new_staging_path
from funnelfit.sources.results import create_result_df
from funnelfit.sources.tables import WEB_SESSIONS

DATES = sequences.DateRange(datetime.date(2017, 1, 1), datetime.date(2017, 5, 31))


def _load_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return markov.count_transitions(WEB_SESSIONS.load(spark, data_dir), DATES)


def _load_channel_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return coalitions.channel_sets(WEB_SESSIONS.load(spark, data_dir), DATES)


def _load_risk_sets(spark: SparkSession, data_dir: str) -> RiskSets:
    durations = path_durations(WEB_SESSIONS.load(spark, data_dir), DATES, MAIN_CHANNELS)
    return RiskSets(durations, [*MAIN_CHANNELS, coalitions.OTHER_GROUP])


def sort_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number each user's sessions chronologically."""
    return sequences.ordered_sessions(WEB_SESSIONS.load(spark, data_dir), DATES)


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's channel sequences, starting a new path after every purchase."""
    return sequences.conversion_paths(WEB_SESSIONS.load(spark, data_dir), DATES)


def path_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, validate and write signup and purchase rates per channel sequence."""
    output_path = new_staging_path(spark, "paths")
    return report_path_rates(
        spark, WEB_SESSIONS.path_in(data_dir), output_path, DATES.first, DATES.last
    )


def approx_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent purchase paths, with an approximate minimum support of 0.4%."""
    converted = sequences.converted_paths(WEB_SESSIONS.load(spark, data_dir), DATES)
    return sequences.frequent_sequences(converted, support=0.004)


def per_conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase using first-touch, last-touch, assist and linear credit."""
    return sequences.per_conversion_attribution(
        WEB_SESSIONS.load(spark, data_dir), DATES
    )


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's Shapley value for conversion rate and purchase count."""
    return coalitions.shapley_values(_load_channel_sets(spark, data_dir))


def path_conversion_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each channel's presence on a path's purchase odds."""
    return coalitions.fit_conversion_logit(_load_channel_sets(spark, data_dir))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel transition probabilities, including start, purchase and drop-off states."""
    return markov.with_probability(_load_transitions(spark, data_dir))


def markov_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to channels by Markov removal effect."""
    return markov.removal_attribution(_load_transitions(spark, data_dir))


def bayesian_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's share of the removal effects, with a 95% credible interval."""
    return markov.posterior_attribution(_load_transitions(spark, data_dir))


def algorithmic_attribution_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return Shapley, Markov and rule-based attribution for signups and purchases."""
    input_path = WEB_SESSIONS.path_in(data_dir)
    output_path = new_staging_path(spark, "path-credit")
    return report_path_credit(spark, input_path, output_path, DATES.first, DATES.last)


def touchpoint_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values for path and purchase counts per (channel, landing page) pair."""
    return touchpoints.shapley_credit(WEB_SESSIONS.load(spark, data_dir), DATES)


def frequent_channel_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent channel subsequences (gaps allowed) and compute their lift.

    Minimum support is 1% of paths or 20 paths, whichever is greater.
    """
    return patterns.mine_frequent_patterns(WEB_SESSIONS.load(spark, data_dir), DATES)


def time_to_purchase_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each first-touch channel's survival curve and hazard ratio vs. Direct."""
    input_path = WEB_SESSIONS.path_in(data_dir)
    output_path = new_staging_path(spark, "survival")
    report = survival_study(spark, input_path, output_path, DATES.first, DATES.last)
    return report.withColumnRenamed("conversions", "purchases")


def time_to_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise time to purchase per first-touch channel: median, mean and 30-day probability."""
    summary = summarise_survival(
        _load_risk_sets(spark, data_dir), horizon_seconds=30 * 86_400
    )
    return summary.withColumnRenamed("conversions", "purchases")


def purchase_speed_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-rank test for differences in time to purchase across first-touch channels."""
    return create_result_df(
        spark, log_rank_test(_load_risk_sets(spark, data_dir)), LOG_RANK_COLUMNS
    )


def catalogue_choice_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate landing page and channel effects on a session's odds of being the converting one."""
    input_path = WEB_SESSIONS.path_in(data_dir)
    output_path = new_staging_path(spark, "catalogue")
    return catalogue_study(spark, input_path, output_path, DATES.first, DATES.last)
