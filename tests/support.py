"""Test helpers for building small tables and comparing results."""

import contextlib
import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelfit.session import override_settings
from funnelfit.sources.files import HadoopDirectory
from funnelfit.sources.tables import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_timestamp(day, hour=0, second=0):
    """Return a naive datetime, where day 1 is 1 January 2017."""
    return datetime.datetime(2017, 1, 1) + datetime.timedelta(
        day - 1, second, hours=hour
    )


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts or column-ordered tuples. Omitted columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write(data_dir, table, rows):
    """Write an input table to the directory as Parquet and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table.path_in(data_dir))
    return table.path_in(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the directory's input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            if Path(path := table.path_in(data_dir)).exists():
                connection.sql(f"CREATE VIEW {table.name} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Convert a DataFrame, an Arrow table or a list of rows to a list of tuples."""
    result = result.toArrow() if hasattr(result, "toArrow") else result
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _order(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing doubles with a relative tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_order) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_by_key(df, *keys):
    """Collect a DataFrame into a dict of rows by unique key, using tuples for composite keys."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), "the key repeats"
    return rows_by_key


def override_setting(spark, name, value):
    """Return a context manager that temporarily overrides one Spark session setting."""
    return override_settings(spark, {name: value})


@contextlib.contextmanager
def expect_failure_before_publish(document):
    """Inject and expect a failure just before the given commit, model or step is published."""
    original_publish = HadoopDirectory.publish

    def failing_publish(directory, name, content):
        if f"{directory.path}/{name}".endswith(f"{document}.json"):
            raise RuntimeError("stopped for the test")
        original_publish(directory, name, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopDirectory, "publish", failing_publish)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, as Spark does when their executor is lost.

    Returns the number of cached blocks that were dropped.
    """
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    block_manager_master = spark_env.blockManager().master()

    def count_cached_blocks():
        return sum(
            status.rddBlocks().size()
            for status in block_manager_master.getStorageStatus()
        )

    count_before = count_cached_blocks()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        block_manager_master.removeRdd(rdd_id, True)
    return count_before - count_cached_blocks()
