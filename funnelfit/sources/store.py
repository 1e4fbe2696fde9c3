"""Versioned job output tables with atomic commits, stored as plain Parquet.

Each write goes to a new directory, then a small commit file lists the Parquet data that makes up
the table. A job that fails midway therefore leaves the previous version intact, and reads are plain
scans. Nothing is deleted: ``live_paths`` tells a retention job what to keep. Concurrent writers are
not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import lru_cache
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelfit.sources.files import HadoopDirectory, VersionLog

# Number of keys a large upsert samples and broadcasts to find most affected files without a shuffle.
PROBED_KEYS = 20_000


class StoredTable:
    """A versioned table at ``path``. With a ``key``, it is range-partitioned and supports upserts."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self._spark = spark
        self._key = list(key)
        self._folder = HadoopDirectory(spark, path)
        self._commits = VersionLog(self._folder, "_commits")
        self._commit = lru_cache(self._commits.read)

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table does not exist yet."""
        return self._commits.latest()

    @property
    def note(self) -> dict:
        """Metadata recorded with the latest commit, such as the inputs already processed."""
        version = self.version
        return self._commit(version)["note"] if version else {}

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest). Later writes do not affect it."""
        commit = self._at(version)
        return self._scan(StructType.fromJson(commit["schema"]), commit["parts"])

    def lookup(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the snapshot's rows that match a DataFrame of key columns."""
        snapshot_df = self.read(version)
        return snapshot_df.join(keys.distinct(), keys.columns, "semi").select(
            snapshot_df.columns
        )

    def changes(self, since: int) -> DataFrame:
        """Return all rows written after version ``since``, including those later overwritten."""
        return self._scan(
            StructType.fromJson(self._at(None)["schema"]), self._changed_parts(since)
        )

    def live_paths(self, since: int | None = None) -> list[str]:
        """List the current version's data paths, plus those needed to catch up from ``since``."""
        parts = self._at(None)["parts"]
        if since:
            parts = [*parts, *self._at(since)["parts"], *self._changed_parts(since)]
        return [self._path(part) for part in dict.fromkeys(parts)]

    def in_key_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition by key as a write would, so per-key work before it needs no extra shuffle."""
        return rows.repartitionByRange(*self._key)

    def replace(
        self,
        rows: DataFrame,
        note: Mapping | None = None,
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        """Overwrite the table with ``rows``. ``partition_by`` applies only to tables without a key."""
        version = self.version
        parts = (
            self._write_ranges(rows) if self._key else [self._write(rows, partition_by)]
        )
        return self._publish(version + 1, rows.schema, parts, parts, note)

    def upsert(self, rows: DataFrame, note: Mapping | None = None) -> StoredTable:
        """Insert ``rows``, replacing all stored rows that have a matching key.

        Joins on the key columns find the affected files, and only those are rewritten. The last
        file is always rewritten too, so that small batches of new keys do not accumulate small files.
        """
        if not self._key:
            raise ValueError("a table needs a key to be upserted")
        version = self.version
        changed_parts = [self._write(rows)]
        merged_df = updates_df = self._scan(rows.schema, changed_parts)
        parts = self._commit(version)["parts"] if version else []
        stale_parts = {*self._holding(parts[:-1], updates_df), *parts[-1:]}
        if stale_parts:
            merged_df = self._overlaid(
                self._scan(rows.schema, sorted(stale_parts)), updates_df
            )
        parts = [
            *(part for part in parts if part not in stale_parts),
            *self._write_ranges(merged_df),
        ]
        return self._publish(version + 1, rows.schema, parts, changed_parts, note)

    def _at(self, version: int | None) -> dict:
        if not (version := self.version if version is None else version):
            raise FileNotFoundError(f"no table has been stored at {self._folder.path}")
        return self._commit(version)

    def _changed_parts(self, since: int) -> list[str]:
        later_versions = range(since + 1, self.version + 1)
        return [
            part
            for version in later_versions
            for part in self._commit(version)["changed"]
        ]

    def _publish(
        self,
        version: int,
        schema: StructType,
        parts: list,
        changed: list,
        note: Mapping | None,
    ) -> StoredTable:
        manifest = {"schema": schema.jsonValue(), "parts": parts, "changed": changed}
        self._commits.write(version, {**manifest, "note": dict(note or {})})
        return self

    def _path(self, part: str) -> str:
        return f"{self._folder.path}/{part}"

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*map(self._path, parts))

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        dir_name = f"data-{uuid.uuid4().hex}"
        rows.write.parquet(self._path(dir_name), partitionBy=list(partition_by) or None)
        return dir_name

    def _write_ranges(self, rows: DataFrame) -> list[str]:
        """Write the rows sorted by key and return the output files in key order."""
        dir_name = self._write(rows.sort(*self._key))
        files = self._scan(rows.schema, [dir_name]).inputFiles()
        return sorted(f"{dir_name}/{basename(file)}" for file in files)

    def _overlaid(self, stored: DataFrame, changed: DataFrame) -> DataFrame:
        """Merge ``changed`` into ``stored`` by key, sharing one shuffle with the write's sort."""
        union_df = stored.selectExpr("*", "0 AS _layer").union(
            changed.selectExpr("*", "1 AS _layer")
        )
        top_layer_expr = (
            f"max(_layer) OVER (PARTITION BY {', '.join(self._key)}) AS _top_layer"
        )
        windowed_df = self.in_key_ranges(union_df).selectExpr("*", top_layer_expr)
        return windowed_df.where("_layer = _top_layer").drop("_layer", "_top_layer")

    def _holding(self, files: Sequence[str], changed: DataFrame) -> list[str]:
        """Return the files that contain a changed key.

        Large upserts probe with a broadcast sample first, then join the remaining files to all keys.
        """
        keys = changed.select(*self._key)
        matched_files = []
        if files and keys.count() > PROBED_KEYS:
            sampled_keys = keys.orderBy(F.xxhash64(*self._key)).limit(PROBED_KEYS)
            matched_files = self._with_any(files, F.broadcast(sampled_keys))
        return matched_files + self._with_any(sorted({*files} - {*matched_files}), keys)

    def _with_any(self, files: Sequence[str], keys: DataFrame) -> list[str]:
        if not files:
            return []
        stored_df = self._scan(keys.schema, files).select(
            *self._key, "_metadata.file_name"
        )
        join_condition = " AND ".join(
            f"stored.{column} <=> changed.{column}" for column in self._key
        )
        matched_df = stored_df.alias("stored").join(
            keys.alias("changed"), F.expr(join_condition), "semi"
        )
        file_names = {
            row.file_name for row in matched_df.select("file_name").distinct().collect()
        }
        return [file for file in files if basename(file) in file_names]


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a job's output table."""
    return StoredTable(spark, path).read()
