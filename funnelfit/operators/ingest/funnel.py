"""Ingest sparse, late-arriving updates to users' leads and opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelfit.functions.sql import column_map, aliased_columns

_STAGES = ("lead", "opportunity")


def get_funnel_upserts(funnel_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the funnel rows to upsert for new or changed users.

    Each stage uses its earliest update, with ties broken by lowest ``update_id``. A stored channel
    is overwritten only by a strictly earlier update, and never if its stored timestamp is null.
    """
    earliest_exprs = {
        stage: f"min(IF({stage}_channel IS NULL, NULL,"
        f" struct(recorded_at, update_id, {stage}_channel AS channel)))"
        for stage in _STAGES
    }
    earliest_df = (
        updates_df.where("id IS NOT NULL")
        .groupBy("id")
        .agg(*aliased_columns(**earliest_exprs))
    )
    update_conditions = {
        stage: f"({stage} IS NOT NULL AND (first_{stage}_channel IS NULL"
        f" OR {stage}.recorded_at < {stage}_recorded_at))"
        for stage in _STAGES
    }
    merge_exprs = {}
    for stage, condition in update_conditions.items():
        channel_col = f"first_{stage}_channel"
        timestamp_col = f"{stage}_recorded_at"
        merge_exprs[channel_col] = f"IF({condition}, {stage}.channel, {channel_col})"
        merge_exprs[timestamp_col] = (
            f"IF({condition}, {stage}.recorded_at, {timestamp_col})"
        )
    return (
        earliest_df.join(funnel_df, "id", "left")
        .where(" OR ".join(update_conditions.values()))
        .withColumns(column_map(**merge_exprs))
        .selectExpr(*funnel_df.columns)
    )
