"""Monitor choice model drift by comparing predicted and observed shares on streaming data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelfit.functions.sql import aliased_columns
from funnelfit.operators.choice.model import ChoiceModel
from funnelfit.operators.choice.scoring import with_probabilities
from funnelfit.sources.store import StoredTable
from funnelfit.sources.tables import HEATING_CHOICES
from funnelfit.streaming.runner import StreamOptions, deduplicate_stream, start_stream
from funnelfit.studies import HEATING


def start_weekly_shares_stream(
    spark: SparkSession,
    choices: str,
    model: ChoiceModel,
    output: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert each heating system's observed and predicted share per week into weekly_shares."""
    choices_df = HEATING_CHOICES.stream(spark, choices, pace.files_per_batch).drop(
        "district"
    )
    choice_sets = replace(HEATING, has_copies=False).sets(
        deduplicate_stream(choices_df, "idcase")
    )
    weekly_df = (
        with_probabilities(choice_sets.usable(), model)
        .long(["probability"], keep=["trunc(date(surveyed_at), 'week') AS week_start"])
        .groupBy("week_start", "alt")
        .agg(
            *aliased_columns(
                situations="count(*)",
                observed_share="avg(double(chosen))",
                predicted_share="avg(probability)",
            )
        )
    )
    table = StoredTable(spark, f"{output}/weekly_shares", key=["week_start", "alt"])
    return start_stream(
        weekly_df, table.upsert, f"{output}/checkpoints/weekly_shares", pace
    )
