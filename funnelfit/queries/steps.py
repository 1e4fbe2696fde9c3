"""Queries that expose the analyses' intermediate tables, one relational operation each.

Analysts can use them to inspect a report's inputs or build their own models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelfit.functions import sql
from funnelfit.functions.sql import column_map, aliased_columns
from funnelfit.operators import frames
from funnelfit.operators.attribution.credit import milestone_credit
from funnelfit.operators.attribution.journeys import (
    MILESTONE_COLUMNS,
    select_touchpoints,
    user_milestones,
)
from funnelfit.operators.attribution.linear import count_sessions
from funnelfit.operators.attribution.matrices import share_matrix
from funnelfit.operators.attribution.models import FULL_PATH
from funnelfit.operators.ingest.feed import accepted_messages, parse_messages
from funnelfit.operators.ingest.uploads import parse_lines
from funnelfit.queries.attribution import load_log_and_funnel
from funnelfit.queries.choice_tables import load_heating_sets, load_rail_sets
from funnelfit.sources.tables import (
    COOLING_CHOICES,
    FUNNEL_UPDATES,
    HEATING_CHOICES,
    RAIL_CHOICES,
    RAIL_UPLOADS,
    SESSION_FEED,
    USER_FUNNEL,
    WEB_SESSIONS,
)
from funnelfit.studies import COOLING_NESTS, COST_NAMES, RAIL, clean_heating_choices

_FLAGS = ("kpi_signup", "kpi_purchase")


def _session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_sessions(select_touchpoints(WEB_SESSIONS.load(spark, data_dir)))


def _flagged_sessions(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    sessions = select_touchpoints(WEB_SESSIONS.load(spark, data_dir), *_FLAGS)
    return sessions.select("session_id", key, *_FLAGS).distinct().drop("session_id")


def _conversions(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    sessions = _flagged_sessions(spark, data_dir, key)
    indicators = frames.map_columns(
        sessions, lambda flag: flag.eqNullSafe(1).cast("int"), [key]
    )
    return frames.aggregate_columns(indicators, F.sum, [key])


def _session_at_end(spark: SparkSession, data_dir: str, end: str) -> DataFrame:
    agg_exprs = aliased_columns(
        visit=f"{end}(struct(ts AS session_timestamp, session_id, channel))"
    )
    sessions = select_touchpoints(WEB_SESSIONS.load(spark, data_dir))
    return sessions.groupBy("id").agg(*agg_exprs).select("id", "visit.*")


def _feed_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        parse_messages(SESSION_FEED.load(spark, data_dir))
        .select("feed_id", *columns)
        .distinct()
    )


# Loading and type casting


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session log with its declared schema, validating its columns and keys."""
    return WEB_SESSIONS.read_checked(spark, WEB_SESSIONS.path_in(data_dir))


def concat_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each feed message's session key from its session number."""
    return _feed_columns(spark, data_dir, "session_no", "session_id")


def to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed message's timestamp from text or epoch seconds."""
    return _feed_columns(spark, data_dir, "session_time", "session_timestamp")


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the attributes of valid uploaded lines to double; unparseable values become null."""
    numeric_columns = [
        name for name, dtype in RAIL_CHOICES.columns.items() if dtype == "double"
    ]
    lines = parse_lines(RAIL_UPLOADS.load(spark, data_dir))
    return lines.where("problem IS NULL").select("line_id", *numeric_columns)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the session log with accepted feed messages; ``feed_id`` is null for log rows."""
    messages = accepted_messages(parse_messages(SESSION_FEED.load(spark, data_dir)))
    return WEB_SESSIONS.load(spark, data_dir).unionByName(
        messages, allowMissingColumns=True
    )


# Session log and funnel


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the session log's channel column to match the reports."""
    sessions = WEB_SESSIONS.load(spark, data_dir)
    return sessions.withColumnRenamed("current_session_channel", "channel")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (user, channel) pairs."""
    return (
        select_touchpoints(WEB_SESSIONS.load(spark, data_dir))
        .select("id", "channel")
        .distinct()
    )


def count_distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per user and channel, including the null channel."""
    return _session_counts(spark, data_dir)


def partition_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts per user and channel, with each user's total across channels."""
    total = column_map(user_sessions="sum(sessions) OVER (PARTITION BY id)")
    return _session_counts(spark, data_dir).withColumns(total)


def first_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest session."""
    return _session_at_end(spark, data_dir, "min")


def last_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest session."""
    return _session_at_end(spark, data_dir, "max")


def milestone_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's milestones, with lead and opportunity timestamps from their sessions."""
    return user_milestones(*load_log_and_funnel(spark, data_dir)).selectExpr(
        "id", *MILESTONE_COLUMNS
    )


def sum_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups and purchases per channel. Only flags equal to 1 are counted."""
    return _conversions(spark, data_dir, "channel")


def sum_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups and purchases per user. Only flags equal to 1 are counted."""
    return _conversions(spark, data_dir, "id")


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of signup sessions and of purchase sessions."""
    counts = sum_by_group(spark, data_dir).unpivot(
        "channel", list(_FLAGS), "kpi", "conversions"
    )
    return counts.withColumns(
        column_map(share=sql.share_of_total("conversions", ["kpi"]))
    )


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's purchases per signup, or null if they have no signups."""
    ratio = column_map(purchases_per_signup="try_divide(kpi_purchase, kpi_signup)")
    return sum_all_columns(spark, data_dir).withColumns(ratio)


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first non-null channel per milestone from the sparse funnel updates."""
    agg_exprs = {
        name: f"min_by({name}, struct(recorded_at, update_id)) FILTER (WHERE {name} IS NOT NULL)"
        for name in ("lead_channel", "opportunity_channel")
    }
    updates = FUNNEL_UPDATES.load(spark, data_dir).where("id IS NOT NULL")
    return updates.groupBy("id").agg(*aliased_columns(**agg_exprs))


def replace_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Full Path weight for each funnel milestone a user has reached, otherwise null."""
    weights = {
        f"{stage}_weight": f"nvl2(first_{stage}_channel, {sql.literal(FULL_PATH.weight)}, NULL)"
        for stage in ("lead", "opportunity")
    }
    return USER_FUNNEL.load(spark, data_dir).select("id", *aliased_columns(**weights))


def right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-join session counts to Full Path milestone credit; unmatched rows get a null count."""
    credit = milestone_credit(*load_log_and_funnel(spark, data_dir), [FULL_PATH]).drop(
        "model"
    )
    return _session_counts(spark, data_dir).join(credit, ["id", "channel"], "right")


def clamp_at_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract milestone counts from session counts per milestone channel, clamping at zero."""
    remaining_expr = f"{sql.clip_at_zero('sessions - milestones')} AS spare_sessions"
    return right_join(spark, data_dir).selectExpr("id", "channel", remaining_expr)


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls with 0 in the user-by-channel share matrix, as required for clustering."""
    return frames.map_columns(
        share_matrix(WEB_SESSIONS.load(spark, data_dir)), F.zeroifnull, ["id"]
    )


def unpivot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the user-by-channel share matrix to long format, keeping nulls."""
    return share_matrix(WEB_SESSIONS.load(spark, data_dir)).unpivot(
        "id", None, "channel", "score"
    )


# Choice tables


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select rail choices with the person ID first and each attribute's A/B columns adjacent."""
    attribute_columns = [f"{name}_{trip}" for name in RAIL.attributes for trip in "ab"]
    return RAIL_CHOICES.load(spark, data_dir).select(
        "id", "choiceid", "choice", *attribute_columns
    )


def rename_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the abbreviated prefixes of the heating table's cost columns."""
    return frames.rename_by_pattern(HEATING_CHOICES.load(spark, data_dir), COST_NAMES)


def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each household's heating system code to its label."""
    households = clean_heating_choices(HEATING_CHOICES.load(spark, data_dir))
    return households.select("idcase", "depvar", "expanded_dv")


def in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag households that chose a cooling system; the flag is false for unknown choices."""
    cooling_expr = f"{sql.is_in('depvar', COOLING_NESTS['cooling'])} AS chose_cooling"
    return COOLING_CHOICES.load(spark, data_dir).selectExpr(
        "idcase", "depvar", cooling_expr
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip B's extra fare per minute saved for each valid choice set."""
    choice_sets = load_rail_sets(spark, data_dir).usable()
    diffs = choice_sets.select(
        "price_b - price_a AS extra_fare", "time_a - time_b AS minutes_saved"
    )
    return diffs.withColumns(
        column_map(fare_per_minute="try_divide(extra_fare, minutes_saved)")
    )


def negate_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rail choice sets, valid or not, in long format with negated attributes."""
    return load_rail_sets(spark, data_dir).long()


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each heating system's mean costs across valid households."""
    offers = (
        load_heating_sets(spark, data_dir)
        .usable()
        .long()
        .drop("situation_id", "chosen")
    )
    return frames.aggregate_columns(offers, F.avg, ["alt"])
