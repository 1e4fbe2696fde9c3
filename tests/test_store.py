"""Tests that stored tables commit atomically and retain earlier versions."""

import pytest

from funnelfit.jobs.merges import SessionLog
from funnelfit.sources import store
from funnelfit.sources.files import HadoopDirectory, VersionLog
from funnelfit.sources.store import StoredTable, read_stored_table
from funnelfit.sources.tables import WEB_SESSIONS
from tests.support import assert_same_rows, make_timestamp, override_setting, write


def rows(spark, *values):
    values_sql = ", ".join(
        f"(int({'NULL' if key is None else key}), '{text}')" for key, text in values
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(k, v)")


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = StoredTable(spark, tmp_path, key=["k"])
    table.upsert(rows(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")))
    snapshot_df = table.read()
    table.upsert(rows(spark, (1, "e"), (3, "f"), (None, "g")))
    table.upsert(rows(spark, (3, "h"), (3, "i")), note={"seen": 7})

    assert_same_rows(
        read_stored_table(spark, tmp_path),
        [(1, "e"), (2, "c"), (3, "h"), (3, "i"), (None, "g")],
    )
    assert_same_rows(snapshot_df, table.read(1))
    assert snapshot_df.count() == 4
    assert_same_rows(table.changes(since=2), [(3, "h"), (3, "i")])
    assert table.changes(since=3).isEmpty()
    assert (table.version, table.note) == (3, {"seen": 7})


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path).replace(spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "IF(id = 99, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert read_stored_table(spark, tmp_path).count() == 3
    assert table.replace(spark.range(5)).read().count() == 5
    assert spark.read.parquet(*table.live_paths()).count() == 5


def test_upsert_rewrites_only_matching_files_and_last_file(spark, tmp_path):
    table = StoredTable(spark, tmp_path, key=["k"])
    with override_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        table.replace(
            spark.range(8000).selectExpr("int(id * 7 % 8000) AS k", "'old' AS v")
        )
    initial_paths = table.live_paths()
    table.upsert(rows(spark, (0, "new"), (2, "new")))
    assert len(initial_paths) == 8 and table.live_paths()[:-1] == initial_paths[1:-1]

    for key in range(8000, 8004):
        table.upsert(rows(spark, (key, "added")))
    assert table.live_paths()[:-1] == initial_paths[1:-1]
    assert set(initial_paths) < set(table.live_paths(since=1))
    parquet_df = spark.read.parquet(*table.live_paths())
    assert_same_rows(
        parquet_df.groupBy("v").count(), [("old", 7998), ("new", 2), ("added", 4)]
    )
    assert_same_rows(table.lookup(spark.range(2).toDF("k")), [(0, "new"), (1, "old")])
    assert_same_rows(table.lookup(spark.range(1).toDF("k"), version=1), [(0, "old")])


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, tmp_path)


def test_version_log_finds_latest_and_rejects_duplicate_version(spark, tmp_path):
    directory = HadoopDirectory(spark, tmp_path)
    for version in range(1, 12):
        version_log = VersionLog(directory, "log")
        assert version_log.latest() == version - 1
        version_log.write(version, {"number": version})
    with pytest.raises(FileExistsError):
        version_log.write(11, {})
    assert version_log.read(11) == {"number": 11}


@pytest.mark.usefixtures("skewed")
def test_session_log_seed_and_rewrite_each_shuffle_once(
    spark, tmp_path, monkeypatch, capsys
):
    def count_shuffles_and_write(table, df, *args):
        df.explain()
        shuffle_counts.append(capsys.readouterr().out.count(" Exchange "))
        return original_write(table, df, *args)

    shuffle_counts = []
    original_write = StoredTable._write
    monkeypatch.setattr(StoredTable, "_write", count_shuffles_and_write)
    sessions = [(f"GA{n % 50}", n % 50, None, make_timestamp(1)) for n in range(60)]
    log = SessionLog(spark, tmp_path)
    log.seed(write(tmp_path / "in", WEB_SESSIONS, sessions))
    log.table.upsert(log.table.read().where("id < 9").replace(3, 77, "id"))
    assert shuffle_counts == [1, 0, 1]
    assert_same_rows(
        log.table.read().select("id"), [(77 if n == 3 else n,) for n in range(50)]
    )


def test_upsert_rewrites_files_missed_by_key_probe(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "PROBED_KEYS", 1)
    table = StoredTable(spark, tmp_path, key=["k"])
    with override_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        table.replace(spark.range(8000).selectExpr("int(id) AS k", "'old' AS v"))
    initial_paths = table.live_paths()
    table.upsert(rows(spark, (500, "new"), (2500, "new"), (4500, "new")))
    assert table.live_paths()[:-1] == [initial_paths[n] for n in (1, 3, 5, 6)]
    assert_same_rows(table.read().groupBy("v").count(), [("old", 7997), ("new", 3)])
