"""Incremental attribution: rescore only the users affected by new data.

The per-user scores table checkpoints the log and funnel versions it reflects, and the channel
totals table checkpoints the scores version. Both are only updated by processing changes since those
versions, so each change is applied exactly once, wherever the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelfit.functions.sql import aliased_columns
from funnelfit.jobs.merges import Funnel, SessionLog
from funnelfit.operators.attribution.credit import user_scores
from funnelfit.operators.attribution.reports import channel_report
from funnelfit.plans.concurrency import run_concurrently
from funnelfit.plans.staging import materialize
from funnelfit.sources.store import StoredTable
from funnelfit.sources.tables import FUNNEL_UPDATES, SESSION_FEED

# Up to this many users, a broadcast join filters sessions in the scan; above it, the user shuffle does.
MOST_BROADCAST_USERS = 100_000


def touched_users(
    log: StoredTable, funnel: StoredTable, seen: dict[str, int]
) -> DataFrame:
    """Return users with changes since the ``seen`` versions, including previous session owners."""
    changed_sessions_df = log.changes(since=seen["log"])
    previous_sessions_df = log.lookup(
        changed_sessions_df.select("session_id"), seen["log"]
    )
    funnel_changes_df = funnel.changes(since=seen["funnel"])
    return (
        changed_sessions_df.select("id")
        .union(previous_sessions_df.select("id"))
        .union(funnel_changes_df.select("id"))
        .distinct()
    )


def _refresh_scores(scores: StoredTable, log: StoredTable, funnel: StoredTable) -> None:
    current_versions = {"log": log.version, "funnel": funnel.version}
    if scores.note != current_versions:
        users_df = materialize(touched_users(log, funnel, scores.note), "touched-users")
        columns = "id", "session_id", "current_session_channel", "session_timestamp"
        sessions_df = log.read().select(*columns)
        if users_df.count() <= MOST_BROADCAST_USERS:
            sessions_df = materialize(
                sessions_df.join(F.broadcast(users_df), "id", "semi"),
                "touched-sessions",
            )
        rescored_df = user_scores(sessions_df, funnel.lookup(users_df), among=users_df)
        # Add an empty row per user to clear the stale scores of users with no remaining sessions.
        scores.upsert(
            rescored_df.unionByName(users_df, allowMissingColumns=True),
            note=current_versions,
        )


def _refresh_totals(totals: StoredTable, scores: StoredTable) -> None:
    """Subtract changed users' old scores and add their new ones. Decimals avoid rounding drift."""

    def to_deltas(df: DataFrame, sign: str) -> DataFrame:
        score_expr = f"{sign}CAST(score AS DECIMAL(38, 20)) AS score"
        return df.selectExpr(
            "model", "channel", score_expr, f"{sign}bigint(listed) AS listers"
        )

    processed_version = totals.note.get("scores", 0)
    current_version = scores.version
    if processed_version < current_version:
        deltas_df = to_deltas(scores.read(current_version), "+")
        if processed_version:
            changed_df = scores.changes(since=processed_version)
            users_df = changed_df.select("id")
            # A single upsert contains all current rows for its users, so no lookup is needed.
            current_df = (
                changed_df
                if current_version == processed_version + 1
                else scores.lookup(users_df, current_version)
            )
            deltas_df = totals.read().union(
                to_deltas(scores.lookup(users_df, processed_version), "-")
            )
            deltas_df = deltas_df.union(to_deltas(current_df, "+"))
        aggregations = aliased_columns(score="sum(score)", listers="sum(listers)")
        totals.replace(
            deltas_df.groupBy("model", "channel").agg(*aggregations),
            note={"scores": current_version},
        )


def _build_report(totals: StoredTable) -> DataFrame:
    columns = "model", "channel", "double(score) AS score", "listers > 0 AS listed"
    return channel_report(totals.read().selectExpr(*columns))


def refresh_report(
    spark: SparkSession,
    sessions: str,
    funnel: str,
    feed: str,
    updates: str,
    output: str,
) -> DataFrame:
    """Merge a feed and funnel updates, then refresh the four-model attribution report.

    The first run at an output path scores all users in sessions and funnel. The attribution_report
    table shows those baseline scores as score_before, next to the current scores.
    """
    session_log = SessionLog(spark, output)
    user_funnel = Funnel(spark, output)
    scores = StoredTable(spark, f"{output}/user_scores", key=["id"])
    totals = StoredTable(spark, f"{output}/channel_totals")
    baseline_report = StoredTable(spark, f"{output}/first_report")

    def initialize_baseline() -> None:
        if not scores.version:
            initial_scores_df = user_scores(
                session_log.table.read(version=1), user_funnel.table.read(version=1)
            )
            scores.replace(initial_scores_df, note={"log": 1, "funnel": 1})
        if not baseline_report.version:
            _refresh_totals(totals, scores)
            baseline_report.replace(_build_report(totals))

    run_concurrently(
        spark, lambda: session_log.seed(sessions), lambda: user_funnel.seed(funnel)
    )
    run_concurrently(
        spark,
        initialize_baseline,
        lambda: session_log.merge(SESSION_FEED.read_checked(spark, feed)),
        lambda: user_funnel.merge(FUNNEL_UPDATES.read_checked(spark, updates)),
    )
    _refresh_scores(scores, session_log.table, user_funnel.table)
    _refresh_totals(totals, scores)

    baseline_df = baseline_report.read().selectExpr(
        "model", "channel", "channel_score AS score_before"
    )
    report_df = baseline_df.join(_build_report(totals), ["model", "channel"], "full")
    return StoredTable(spark, f"{output}/attribution_report").replace(report_df).read()
