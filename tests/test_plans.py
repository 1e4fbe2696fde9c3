"""Tests for physical plans: shuffles, pruning, skew handling and the checkpoint directory."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from funnelfit.operators.choice.fitting import CachedCases
from funnelfit.plans import sizing, skew, staging
from funnelfit.plans.expansion import cross_join_dimension
from funnelfit.plans.running import RunningSums
from funnelfit.queries import attribution, paths, scoring
from funnelfit.queries.choice_tables import load_heating_sets
from funnelfit.studies import HEATING_MODELS
from tests.support import assert_same_rows, simulate_executor_loss, override_setting


def get_physical_plan(df, capsys):
    with override_setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "1000"):
        df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (attribution.journey_milestones, 1),
        (attribution.residual_shares, 1),
        (attribution.weighted_user_credit, 1),
        (attribution.milestone_credit, 1),
        (attribution.pivot_scores, 1),
        (attribution.time_decay_attribution, 1),
        (paths.conversion_paths, 1),
        (scoring.score_offers, 1),
        (scoring.nested_choice_probabilities, 0),
    ],
)
def test_row_level_queries_avoid_python_udfs_and_shuffle_at_most_once(
    spark, data_dir, capsys, query, shuffles
):
    plan = get_physical_plan(query(spark, data_dir), capsys)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|landing_page", plan)


def test_date_filter_is_pushed_down_to_scan(spark, data_dir, capsys):
    plan = get_physical_plan(paths.conversion_paths(spark, data_dir), capsys)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(session_timestamp", plan)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: key 0 has 1/3 of the rows, key 1 has 1/6 and null has 1/12."""
    key_expr = "CASE WHEN id < 400 THEN 0 WHEN id < 600 THEN 1 WHEN id >= 700 THEN id DIV 5 END AS k"
    return spark.range(0, 1200, 1, 3).selectExpr(
        key_expr, "hash(id) AS place", "id % 3 = 0 AS flag"
    )


@pytest.mark.usefixtures("skewed")
def test_hot_key_is_ordered_correctly_across_partitions(lopsided):
    def transform(df, ops):
        ordered_df = ops.in_order(
            df, ["place"], {"flags": "flag"}, {"next_place": "place"}
        )
        return ordered_df.selectExpr("*", "spark_partition_id() AS task")

    assert skew.find_hot_keys(lopsided, "k") == [0, 1]
    result = skew.apply_by_key(lopsided, "k", transform)
    assert_same_rows(
        result.drop("task"), transform(lopsided, skew.RegularKeyOps("k")).drop("task")
    )
    assert result.where("k = 0").select("task").distinct().count() > 2


@pytest.mark.parametrize("within", [[], ["k"]])
def test_sliced_running_sums_match_window_sums(lopsided, within):
    sums = RunningSums(
        within, ["place"], {"before": "IF(flag, 1, NULL)"}, {"after": "1"}
    )
    result = sums.by_slices(lopsided)
    assert_same_rows(result, sums.per("true").by_windows(lopsided))
    partition_sizes = result.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 300


@pytest.mark.usefixtures("skewed")
def test_hot_keys_beyond_limit_are_also_split(lopsided, monkeypatch):
    def transform(df, ops):
        ordered_df = ops.in_order(
            ops.with_totals(df, total="count(*)"), ["place"], {}, {}
        )
        return ordered_df.selectExpr("*", f"{isinstance(ops, skew.HotKeyOps)} AS heavy")

    monkeypatch.setattr(skew, "MOST_HEAVY_KEYS", 1)
    result = skew.apply_by_key(lopsided, "k", transform)
    assert_same_rows(
        result.drop("heavy"), transform(lopsided, skew.RegularKeyOps("k")).drop("heavy")
    )
    assert_same_rows(result.where("heavy").select("k").distinct(), [(0,), (1,)])
    assert "Broadcast" not in get_executed_plan(result)


@pytest.mark.usefixtures("skewed")
def test_hot_key_slices_survive_executor_loss(spark, odd_dir):
    result = paths.conversion_paths(spark, odd_dir)
    before = result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result.collect(), before)


@pytest.mark.parametrize("most_inline", [1000, 2])
def test_cross_join_strategies_return_same_rows(spark, most_inline):
    entries = [("a", 1.5), ("it's", None), (None, float("inf"))]
    dimension_df = spark.createDataFrame(entries, "label string, factor double")
    joined_df = cross_join_dimension(spark.range(4), "id", dimension_df, most_inline)
    assert_same_rows(
        joined_df, [(row_id, *entry) for row_id in range(4) for entry in entries]
    )
    assert cross_join_dimension(spark.range(4), "id", dimension_df.limit(0)).isEmpty()


def get_executed_plan(df):
    """Execute the query and return its final plan, in which reused exchanges have no children."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@pytest.mark.usefixtures("skewed")
def test_large_cross_join_expands_in_parallel_after_last_shuffle(spark):
    joined_df = cross_join_dimension(
        spark.range(200), "id", spark.range(2500).toDF("entry")
    )
    tasks_df = joined_df.selectExpr(
        "spark_partition_id() AS task", "id * 2500 + entry AS cell"
    )
    summary_df = tasks_df.selectExpr("count(*)", "sum(cell)", "size(collect_set(task))")
    post_join_plan, _ = re.split(r"\w+Join", get_executed_plan(summary_df))
    assert (
        "Exchange" not in post_join_plan.split("partial_count")[1]
        and "Generate inline" in post_join_plan
    )
    assert summary_df.first() == (500_000, sum(range(500_000)), 8)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(attribution.compare_weighted_attribution, 8), (attribution.session_log_audit, 7)],
)
def test_hot_keys_add_one_session_log_scan(spark, data_dir, query, shuffles):
    with override_setting(spark, skew.HEAVY_ROWS_SETTING, "1000"):
        plan = get_executed_plan(query(spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[session_id", plan)) == 2
    assert plan.count("- Exchange ") == shuffles


def test_detects_hot_key_in_highly_compressed_data(spark):
    df = staging.materialize(spark.range(250_000).selectExpr("0 AS k", "id"), "one-key")
    assert skew.find_hot_keys(df, "k") == [0]


def test_fit_survives_executor_loss(spark, odd_dir):
    specs = {"costs": HEATING_MODELS["costs"]}
    with CachedCases(load_heating_sets(spark, odd_dir), [*specs.values()]) as cases:
        before = cases.fit(specs)["costs"]
        assert simulate_executor_loss(spark) > 0
        assert cases.fit(specs)["costs"].coefficients == pytest.approx(
            before.coefficients
        )


def test_unknown_table_size_uses_default_shuffle_partitions(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id bigint"
    )
    assert sizing.num_shuffle_partitions(unknown_size_df) == max(
        8, spark.sparkContext.defaultParallelism
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(staging.CHECKPOINT_DIR_SETTING)
    files = staging.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=staging.CHECKPOINT_DIR_SETTING):
        staging.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
