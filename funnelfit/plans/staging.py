"""Stage intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, defaulting to a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelfit-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/funnelfit/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a staging path as Parquet and read it back.

    This truncates lineage for results that several branches read. It also gives Spark accurate size
    statistics, so the result is broadcast in a join only if it is small.
    """
    spark = df.sparkSession
    staging_path = new_staging_path(spark, prefix)
    df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)
