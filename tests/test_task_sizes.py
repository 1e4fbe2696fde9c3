"""Tests that task count scales with input size, bounding task size without changing results."""

import os
import re
import uuid

import pytest

from funnelfit.functions.sql import column_map
from funnelfit.operators.choice import fitting, grouped
from funnelfit.operators.choice.sets import WideLayout
from funnelfit.operators.choice.spec import ChoiceSpec
from funnelfit.plans import sizing
from funnelfit.plans.passes import CachedBlocks
from funnelfit.plans.skew import HEAVY_ROWS_SETTING
from funnelfit.queries import attribution, fits, paths, scoring
from funnelfit.sources.tables import HEATING_CHOICES, USER_FUNNEL, WEB_SESSIONS
from tests.support import assert_same_rows, override_setting

PER_USER_QUERIES = [
    attribution.time_decay_attribution,
    attribution.attribution_standard_errors,
    attribution.residual_shares,
    attribution.weighted_user_credit,
    attribution.compare_attribution,
    attribution.compare_weighted_attribution,
    attribution.monthly_cohort_attribution,
    paths.touchpoint_shapley,
    attribution.landing_page_attribution,
    attribution.recorded_time_attribution,
    attribution.w_shaped_attribution,
]

HEAVY_USER_QUERIES = [
    attribution.residual_shares,
    attribution.weighted_user_credit,
    attribution.compare_attribution,
    attribution.compare_weighted_attribution,
    attribution.monthly_cohort_attribution,
    paths.touchpoint_shapley,
    attribution.landing_page_attribution,
    attribution.recorded_time_attribution,
    attribution.w_shaped_attribution,
]


def collect_with_max_stage_tasks(spark, query, input_dir):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = query(spark, input_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    return rows, max(stage.numTasks for stage in stages)


def get_planned_partition_count(df, capsys):
    df.explain()
    return int(
        re.search(r"hashpartitioning\([^,]+, (\d+)\)", capsys.readouterr().out)[1]
    )


@pytest.mark.parametrize("query", PER_USER_QUERIES)
def test_task_count_scales_with_session_log_size(spark, data_dir, query):
    expected, baseline_tasks = collect_with_max_stage_tasks(spark, query, data_dir)
    baseline_tasks = max(baseline_tasks, spark.sparkContext.defaultParallelism)
    bytes_per_task = os.path.getsize(WEB_SESSIONS.path_in(data_dir)) // (
        3 * baseline_tasks
    )
    with override_setting(spark, sizing.KEYED_BYTES_SETTING, str(bytes_per_task)):
        rows, num_tasks = collect_with_max_stage_tasks(spark, query, data_dir)
    assert num_tasks > baseline_tasks
    assert_same_rows(rows, expected)


def test_partition_count_uses_input_bytes_not_unbounded_estimates(spark, capsys):
    def count_partitions(df):
        return get_planned_partition_count(sizing.repartition_by_key(df, "id"), capsys)

    rows_per_task = sizing.DEFAULT_KEYED_BYTES // 8
    assert [count_partitions(spark.range(n * rows_per_task)) for n in (500, 5000)] == [
        500,
        5000,
    ]
    assert (
        count_partitions(
            spark.range(500 * rows_per_task).crossJoin(
                spark.range(rows_per_task).toDF("other")
            )
        )
        == 501
    )
    assert (
        count_partitions(
            spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id bigint")
        )
        == 8
    )


def capture_cached_dataframes(module, monkeypatch):
    """Patch the module's CachedBlocks and return a list that records each DataFrame it caches."""

    def record_and_cache(df, *args):
        cached_dfs.append(df)
        return CachedBlocks(df, *args)

    cached_dfs = []
    monkeypatch.setattr(module, "CachedBlocks", record_and_cache)
    return cached_dfs


@pytest.mark.parametrize(
    "query", [scoring.calibrate_intercepts, fits.logit_by_district]
)
def test_large_group_partitions_are_not_coalesced(
    spark, data_dir, monkeypatch, capsys, query
):
    expected = query(spark, data_dir).collect()
    cached_dfs = capture_cached_dataframes(grouped, monkeypatch)
    with override_setting(spark, HEAVY_ROWS_SETTING, "500"):
        assert_same_rows(query(spark, data_dir), expected, tolerance=1e-6)
    cached_dfs[0].explain()
    assert "Coalesce" not in capsys.readouterr().out


def test_cases_of_one_large_split_are_cached_in_bounded_partitions(
    spark, monkeypatch, capsys
):
    layout = WideLayout("id", "choice", ("a", "b"), {"x": "x_{alt}"}, has_copies=False)
    columns = (
        "id",
        "IF(id % 2 = 0, 'a', 'b') AS choice",
        "sin(id) AS x_a",
        "cos(id) AS x_b",
    )
    cached_dfs = capture_cached_dataframes(fitting, monkeypatch)
    for min_partitions in (100, 1000):
        df = spark.range(
            0, min_partitions * sizing.MAX_CACHED_BYTES_PER_TASK // 8, 1, 1
        )
        choice_sets = layout.sets(df.selectExpr(*columns))
        with fitting.CachedCases(choice_sets, [ChoiceSpec(layout.alternatives, ["x"])]):
            assert get_planned_partition_count(cached_dfs[-1], capsys) >= min_partitions


@pytest.mark.parametrize(
    "query", [scoring.calibrate_intercepts, fits.logit_by_district]
)
def test_groups_deduplicate_after_one_size_based_shuffle(
    spark, data_dir, monkeypatch, capsys, query
):
    expected = query(spark, data_dir).collect()
    cached_dfs = capture_cached_dataframes(grouped, monkeypatch)
    cores = spark.sparkContext.defaultParallelism
    bytes_per_task = os.path.getsize(HEATING_CHOICES.path_in(data_dir)) // (3 * cores)
    with (
        override_setting(spark, HEAVY_ROWS_SETTING, "500"),
        override_setting(spark, sizing.KEYED_BYTES_SETTING, str(bytes_per_task)),
    ):
        result_df = query(spark, data_dir)
    assert get_planned_partition_count(result_df, capsys) > cores
    for df in (cached_dfs[0], result_df):
        df.explain()
        _, *pre_shuffle_plans = capsys.readouterr().out.split("Exchange ")
        assert len(pre_shuffle_plans) == 1 and "Aggregate" not in pre_shuffle_plans[0]
    assert_same_rows(result_df, expected, tolerance=1e-6)


@pytest.fixture(scope="module")
def one_login_dir(spark, data_dir, tmp_path_factory):
    """Write skewed test tables: one user has all sessions, one landing page and no purchases."""
    output_dir = str(tmp_path_factory.mktemp("one-login"))
    funnel_df = USER_FUNNEL.load(spark, data_dir)
    user_df = funnel_df.dropna().selectExpr("min(id) AS id")
    sessions_df = WEB_SESSIONS.load(spark, data_dir).drop("id").crossJoin(user_df)
    sessions_df = sessions_df.withColumns(
        column_map(landing_page="'/'", kpi_purchase="0")
    )
    sessions_df.write.parquet(WEB_SESSIONS.path_in(output_dir))
    funnel_df.write.parquet(USER_FUNNEL.path_in(output_dir))
    return output_dir


def collect_with_shuffle_reads(spark, query, input_dir):
    """Return the query's rows and, for each stage, the number of shuffle records read per task."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = query(spark, input_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()

    def get_shuffle_reads(stage):
        tasks = store.taskList(stage, 0, 2**31 - 1)
        metrics = (tasks.apply(n).taskMetrics() for n in range(tasks.size()))
        return [
            m.get().shuffleReadMetrics().recordsRead() for m in metrics if m.isDefined()
        ]

    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    return rows, [
        get_shuffle_reads(stage)
        for stage in sorted({s for job in jobs for s in job.stageIds})
    ]


@pytest.mark.parametrize("query", HEAVY_USER_QUERIES)
def test_shuffle_reads_per_task_are_bounded_under_user_skew(
    spark, one_login_dir, query
):
    expected = query(spark, one_login_dir).collect()
    sessions_df = WEB_SESSIONS.load(spark, one_login_dir)
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    rows_per_task = sessions_df.count() // num_tasks
    bytes_per_task = sizing.estimate_size_bytes(sessions_df) // (2 * num_tasks)
    with (
        override_setting(spark, HEAVY_ROWS_SETTING, str(rows_per_task)),
        override_setting(spark, sizing.KEYED_BYTES_SETTING, str(bytes_per_task)),
    ):
        rows, reads_by_stage = collect_with_shuffle_reads(spark, query, one_login_dir)
    assert (
        rows_per_task / 2
        < max(count for reads in reads_by_stage for count in reads)
        < 2 * rows_per_task
    )
    assert_same_rows(rows, expected)
