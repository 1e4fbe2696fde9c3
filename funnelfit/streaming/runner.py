"""Helpers for starting streaming queries that write to stored tables.

On restart, Spark replays the interrupted micro-batch. Every job here writes the current value of
each changed key instead of an increment, so writes are idempotent and a replay never double-counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from funnelfit.session import override_settings

# State store defaults, applied to a stream unless already set on the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and partitioning options for a streaming query.

    With an ``interval`` such as ``"1 minute"`` the query keeps running. Without one it processes the
    available files and stops. ``partitions`` overrides the session's shuffle partition count for
    this query; Spark fixes it on the first run, so choose it for the eventual state size.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    partitions: int | None = None


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream, keeping the first row to arrive for each key.

    Spark's stateful deduplication has no map-side combine. Each Arrow batch is therefore
    deduplicated before the shuffle, so that a heavily duplicated row does not skew one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key]
            yield batch.take(pc.index_in(pc.unique(keys), keys))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    checkpoint: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's updated rows to ``write_batch``.

    Duplicates may arrive arbitrarily far apart and late rows must not be dropped, so state has no
    watermark and grows with the input. It is kept on disk in RocksDB unless the session configures
    another state store.
    """
    spark = df.sparkSession
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    settings = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    if options.partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.partitions)
    # A query copies the session's settings when it starts, so they can be restored immediately.
    with override_settings(spark, settings):
        return writer.start()
