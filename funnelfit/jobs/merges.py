"""Incremental merges into the stored session log and funnel tables.

A merge joins the incoming batch to a few columns of the target table, rewrites the files that
contain a changed key, and commits atomically. Merges are idempotent, so an interrupted job can
simply be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelfit.operators.ingest.feed import (
    accepted_messages,
    prepare_log_for_merge,
    get_latest_versions,
    rejected_messages,
    get_session_upserts,
    parse_messages,
)
from funnelfit.operators.ingest.funnel import get_funnel_upserts
from funnelfit.plans.concurrency import run_concurrently
from funnelfit.sources.store import StoredTable
from funnelfit.sources.tables import (
    FUNNEL_UPDATES,
    SESSION_FEED,
    USER_FUNNEL,
    WEB_SESSIONS,
)


class SessionLog:
    """Manages the ``session_log`` and ``feed_quarantine`` tables under an output path."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self.table = StoredTable(spark, f"{output}/session_log", key=["session_id"])
        self.quarantine = StoredTable(
            spark, f"{output}/feed_quarantine", key=["feed_id"]
        )

    def seed(self, sessions: str) -> None:
        """Initialize the table from the ``sessions`` path, unless it already exists."""
        if not self.table.version:
            sessions_df = WEB_SESSIONS.read_checked(self._spark, sessions)
            self.table.replace(
                prepare_log_for_merge(self.table.in_key_ranges(sessions_df))
            )

    def merge(self, feed: DataFrame) -> None:
        """Upsert valid feed messages and quarantine the rest."""
        parsed_df = parse_messages(feed)
        accepted_df = accepted_messages(parsed_df)
        if self.table.version:
            upserts_df = get_session_upserts(
                self.table.lookup(accepted_df.select("session_id")), accepted_df
            )
        else:
            upserts_df = get_latest_versions(accepted_df)
        run_concurrently(
            self._spark,
            lambda: self.table.upsert(upserts_df),
            lambda: self.quarantine.upsert(rejected_messages(parsed_df)),
        )


class Funnel:
    """Manages the ``user_funnel`` table under an output path."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self.table = StoredTable(spark, f"{output}/user_funnel", key=["id"])

    def seed(self, funnel: str) -> None:
        """Initialize the table from the ``funnel`` path, unless it already exists."""
        if not self.table.version:
            self.table.replace(USER_FUNNEL.read_checked(self._spark, funnel))

    def merge(self, updates: DataFrame) -> None:
        """Upsert lead and opportunity updates."""
        self.table.upsert(
            get_funnel_upserts(self.table.lookup(updates.select("id")), updates)
        )


def merge_feed(spark: SparkSession, sessions: str, feed: str, output: str) -> DataFrame:
    """Merge new, late-arriving and corrected sessions into a stored log seeded from sessions."""
    session_log = SessionLog(spark, output)
    session_log.seed(sessions)
    session_log.merge(SESSION_FEED.read_checked(spark, feed))
    return session_log.table.read().drop("feed_id")


def merge_updates(
    spark: SparkSession, funnel: str, updates: str, output: str
) -> DataFrame:
    """Merge milestone updates into a stored funnel, keeping the earliest per user and milestone."""
    user_funnel = Funnel(spark, output)
    user_funnel.seed(funnel)
    user_funnel.merge(FUNNEL_UPDATES.read_checked(spark, updates))
    return user_funnel.table.read()
