"""Rule-based attribution of ``web_sessions``, with leads and opportunities from ``user_funnel``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelfit.jobs.attribution import report_attribution
from funnelfit.operators.attribution import (
    credit,
    journeys,
    linear,
    matrices,
    previews,
    reports,
)
from funnelfit.operators.attribution.audit import audit_inputs
from funnelfit.operators.attribution.decay import time_decay_credit
from funnelfit.operators.attribution.models import FULL_PATH, LINEAR, U_SHAPED, W_SHAPED
from funnelfit.plans.staging import new_staging_path
from funnelfit.sources.tables import USER_FUNNEL, WEB_SESSIONS


def load_log_and_funnel(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the session log and user funnel tables used by the milestone models."""
    return WEB_SESSIONS.load(spark, data_dir), USER_FUNNEL.load(spark, data_dir)


def compare_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, validate and write channel credit for the Linear, Full Path, W and U models."""
    input_paths = WEB_SESSIONS.path_in(data_dir), USER_FUNNEL.path_in(data_dir)
    return report_attribution(
        spark, *input_paths, new_staging_path(spark, "attribution")
    )


def journey_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each session with its user's first touch, lead, opportunity and purchase."""
    return journeys.journey_milestones(*load_log_and_funnel(spark, data_dir))


def filter_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions up to each user's lead or opportunity cutoff."""
    return journeys.sessions_before_cutoff(*load_log_and_funnel(spark, data_dir))


def user_channel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's share of sessions per channel."""
    return linear.user_channel_shares(WEB_SESSIONS.load(spark, data_dir))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel credit by splitting one unit per user evenly across their sessions."""
    return linear.linear_attribution(WEB_SESSIONS.load(spark, data_dir))


def rolling_linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily linear credit over a trailing 28-day window."""
    return linear.rolling_attribution(WEB_SESSIONS.load(spark, data_dir), days=28)


def landing_page_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear credit by channel and landing page."""
    return linear.landing_page_attribution(WEB_SESSIONS.load(spark, data_dir))


def milestone_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute milestone weights by user and channel for the three position-based models."""
    return credit.milestone_credit(*load_log_and_funnel(spark, data_dir))


def residual_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's channel shares, excluding milestone touches."""
    return credit.residual_shares(*load_log_and_funnel(spark, data_dir))


def weighted_user_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's channel credit with milestone weights applied."""
    return credit.weighted_credit(*load_log_and_funnel(spark, data_dir))


def full_path_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel credit from all sessions, excluding the four milestones."""
    return reports.compare_models(*load_log_and_funnel(spark, data_dir), [FULL_PATH])


def w_shaped_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel credit up to the later of lead and opportunity, excluding three milestones."""
    return reports.compare_models(*load_log_and_funnel(spark, data_dir), [W_SHAPED])


def u_shaped_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel credit up to the lead, excluding the first-touch and lead milestones."""
    return reports.compare_models(*load_log_and_funnel(spark, data_dir), [U_SHAPED])


def recorded_time_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute W- and U-shaped credit using the cutoff times recorded by the sales system."""
    inputs = load_log_and_funnel(spark, data_dir)
    return reports.compare_models(*inputs, [W_SHAPED, U_SHAPED], recorded_times=True)


def compare_weighted_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four models in weighted mode, with each channel's delta from its Linear share."""
    report_df = reports.compare_models(
        *load_log_and_funnel(spark, data_dir), mode="weighted"
    )
    return reports.with_share_delta(report_df, LINEAR, "shift_from_linear")


def monthly_cohort_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attribution under the four models for each purchase-month cohort."""
    return reports.monthly_cohorts(
        credit.user_scores(*load_log_and_funnel(spark, data_dir))
    )


def attribution_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of each channel's share under the four models."""
    return reports.share_standard_errors(
        credit.user_scores(*load_log_and_funnel(spark, data_dir))
    )


def single_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel credit with all credit assigned to a single milestone."""
    return reports.single_touch(*load_log_and_funnel(spark, data_dir))


def milestone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise user transitions between channels from first touch to purchase."""
    return reports.milestone_flows(*load_log_and_funnel(spark, data_dir))


def pivot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot linear shares into a user-by-channel matrix."""
    return matrices.share_matrix(WEB_SESSIONS.load(spark, data_dir))


def pivot_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot Full Path milestone weights into a user-by-channel matrix."""
    return matrices.milestone_matrix(*load_log_and_funnel(spark, data_dir))


def milestone_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return milestone weights and session counts for every user and milestone channel."""
    return matrices.milestone_grid(*load_log_and_funnel(spark, data_dir))


def session_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue counts for ten data quality checks on the session log and user funnel."""
    return audit_inputs(*load_log_and_funnel(spark, data_dir))


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per month and channel, with totals."""
    return previews.channel_reach(WEB_SESSIONS.load(spark, data_dir))


def approx_time_to_milestone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time to each milestone, by first-touch channel."""
    return previews.time_to_milestone(*load_log_and_funnel(spark, data_dir))


def sampled_linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate linear attribution shares from a 10% sample of users."""
    return previews.sampled_shares(WEB_SESSIONS.load(spark, data_dir), fraction=0.1)


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's credit for purchases in the next 30 days, with a 7-day half-life."""
    credit_df = time_decay_credit(WEB_SESSIONS.load(spark, data_dir))
    return credit_df.withColumnRenamed("conversions", "purchases")
