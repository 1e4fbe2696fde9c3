"""Load jobs that parse raw input into typed tables and quarantine invalid records.

Each job fully overwrites its tables, so reruns do not create duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelfit.operators.ingest.feed import rejected_messages, parse_messages
from funnelfit.operators.ingest.uploads import (
    accepted_lines,
    rejected_lines,
    parse_lines,
)
from funnelfit.plans.concurrency import run_concurrently
from funnelfit.plans.sizing import num_shuffle_partitions
from funnelfit.sources.store import StoredTable
from funnelfit.sources.tables import (
    RAIL_CHOICES,
    RAIL_UPLOADS,
    SESSION_FEED,
    TRIP_OFFERS,
    WEB_SESSIONS,
)
from funnelfit.studies import TRAVEL


def load_feed(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Write valid feed messages as sessions, partitioned by date, and quarantine the rest.

    Returns every message with its status.
    """
    parsed_df = parse_messages(SESSION_FEED.read_checked(spark, feed))
    columns = ["feed_id", "status", *WEB_SESSIONS.columns]
    valid_df = parsed_df.where("status = 'ok'").selectExpr(*columns).distinct()
    dated_df = valid_df.selectExpr("*", "date(session_timestamp) AS session_date")
    # Range partitioning keeps the file count per date low while still splitting skewed dates.
    partitioned_df = dated_df.repartitionByRange(
        num_shuffle_partitions(dated_df), "session_date", "feed_id"
    )
    sessions = StoredTable(spark, f"{output}/sessions")
    quarantine = StoredTable(spark, f"{output}/quarantine")
    run_concurrently(
        spark,
        lambda: sessions.replace(partitioned_df, partition_by=["session_date"]),
        lambda: quarantine.replace(rejected_messages(parsed_df)),
    )
    return (
        sessions.read()
        .selectExpr(*columns)
        .union(quarantine.read().selectExpr(*columns))
    )


def load_uploads(spark: SparkSession, uploads: str, output: str) -> DataFrame:
    """Parse uploaded lines into the rail_choices table and quarantine malformed or duplicate ones.

    Returns every line with its status.
    """
    parsed_df = parse_lines(RAIL_UPLOADS.read_checked(spark, uploads))
    accepted_df = (
        StoredTable(spark, f"{output}/rail_choices")
        .replace(accepted_lines(parsed_df))
        .read()
    )
    quarantine = StoredTable(spark, f"{output}/quarantine").replace(
        rejected_lines(parsed_df, accepted_df)
    )
    return accepted_df.selectExpr(
        "line_id", "'ok' AS status", *RAIL_CHOICES.columns
    ).unionByName(quarantine.read().drop("raw_line"), allowMissingColumns=True)


def validate_offers(spark: SparkSession, offers: str, output: str) -> DataFrame:
    """Write a validation status for each search and quarantine the offers of invalid searches."""
    offers_df = TRIP_OFFERS.read_checked(spark, offers)
    validation_df = (
        StoredTable(spark, f"{output}/validation")
        .replace(TRAVEL.validate(offers_df))
        .read()
    )
    StoredTable(spark, f"{output}/quarantine").replace(
        TRAVEL.rejected(offers_df, validation_df)
    )
    return validation_df
