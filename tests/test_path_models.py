"""Compare the data-driven path attribution models with brute-force results."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from funnelfit.operators.attribution.models import MAIN_CHANNELS
from funnelfit.operators.choice.search import FitError
from funnelfit.operators.paths import coalitions, elimination, markov, sequences
from funnelfit.plans.staging import materialize
from funnelfit.queries import paths
from funnelfit.queries.paths_sql import PATHS, SORT_SESSIONS
from funnelfit.sources.tables import WEB_SESSIONS
from tests.support import (
    assert_same_rows,
    make_timestamp,
    collect_by_key,
    collect_rows,
    run_sql,
    write,
)

CHANNEL_SETS_SCHEMA = "members int, paths bigint, conversions bigint"
TRANSITIONS_SCHEMA = "from_state string, to_state string, transitions bigint"


def load_purchase_paths(folder):
    return collect_rows(
        run_sql(folder, f"{PATHS} SELECT channels, converted FROM purchase_paths")
    )


@pytest.mark.usefixtures("skewed")
def test_sorts_sessions_in_journey_order(spark, odd_dir):
    assert collect_rows(paths.sort_sessions(spark, odd_dir)) == collect_rows(
        run_sql(odd_dir, SORT_SESSIONS)
    )


def reference_conversion_probability(edges, removed=None):
    """Compute the Markov chain's conversion probability by fixed-point iteration."""
    outgoing_counts = Counter()
    for (source, _), count in edges.items():
        outgoing_counts[source] += count
    probs = Counter()
    for _ in range(1500):
        prev_probs = probs
        probs = Counter({"(conversion)": 1.0})
        for (source, target), count in edges.items():
            if target != removed:
                probs[source] += count / outgoing_counts[source] * prev_probs[target]
        if probs == prev_probs:
            break
    return probs["(start)"]


def test_removal_effects(spark, folder):
    journeys = load_purchase_paths(folder)
    edges = Counter()
    for channels, converted in journeys:
        edges.update(
            pairwise(["(start)", *channels, "(conversion)" if converted else "(end)"])
        )
    conversions = sum(converted for _, converted in journeys)
    prob = reference_conversion_probability(edges)
    assert prob == pytest.approx(conversions / len(journeys))
    states = {channel for channels, _ in journeys for channel in channels}
    effects = {
        state: 1 - reference_conversion_probability(edges, state) / prob
        for state in states
    }
    expected = [
        (state, e, conversions * e / sum(effects.values()))
        for state, e in effects.items()
    ]
    assert_same_rows(paths.markov_removal_attribution(spark, folder), expected)


def removal_effect(edges, removed):
    """Return a channel's removal effect.

    Vectorizes ``reference_conversion_probability`` to handle chains with many states.
    """
    states, indices = np.unique(list(edges), return_inverse=True)
    (source, target), counts = indices.T, np.array(list(edges.values()))
    transition_probs = counts / np.bincount(source, counts)[source]
    conversion_probs = []
    for weights in (transition_probs, transition_probs * (states[target] != removed)):
        probs = is_conversion = 1.0 * (states == "(conversion)")
        for _ in range(1000):
            probs = is_conversion + np.bincount(
                source, weights * probs[target], len(states)
            )
        conversion_probs.append(probs[states == "(start)"].item())
    return 1 - conversion_probs[1] / conversion_probs[0]


def test_attribution_scales_to_five_thousand_channels(spark, data_dir):
    campaign = "pmod(row_number() OVER (ORDER BY hash(session_id)), 10000)"
    sessions = paths.DATES.sessions_of(WEB_SESSIONS.load(spark, data_dir)).distinct()
    sessions = sessions.selectExpr(
        "* EXCEPT (current_session_channel)",
        f"IF({campaign} < 5000, string({campaign}), 'SEO') AS current_session_channel",
    )
    transitions = markov.count_transitions(
        materialize(sessions, "campaigns"), paths.DATES
    )
    edges = {(source, target): count for source, target, count in transitions.collect()}
    credit = collect_by_key(markov.removal_attribution(transitions), "channel")
    assert len(credit) == 5001
    for channel in ("SEO", "0", "4999"):
        assert credit[channel].removal_effect == pytest.approx(
            removal_effect(edges, channel)
        )
    posterior = collect_by_key(
        markov.posterior_attribution(transitions, draws=40), "channel"
    )
    assert set(posterior) == set(credit)
    assert sum(row.share_mean for row in posterior.values()) == pytest.approx(1)


def compute_removal_effects(spark, edges):
    credit = markov.removal_attribution(
        spark.createDataFrame(edges, TRANSITIONS_SCHEMA).coalesce(1)
    )
    return {row.channel: row.removal_effect for row in credit.collect()}


@pytest.mark.parametrize("block_states", [2, 1024])
def test_solves_cycle_with_low_exit_probability(spark, monkeypatch, block_states):
    monkeypatch.setattr(elimination, "BLOCK_STATES", block_states)
    cycle = [("(start)", "a", 2), ("a", "b", 10**8), ("b", "a", 10**8 - 2)]
    effects = compute_removal_effects(
        spark, [*cycle, ("b", "(conversion)", 1), ("b", "(end)", 1)]
    )
    assert effects == pytest.approx({"a": 1, "b": 1})


def test_solves_long_linear_chain(spark):
    states = ["(start)", *map(str, range(700)), "(conversion)"]
    effects = compute_removal_effects(spark, [(*edge, 1) for edge in pairwise(states)])
    assert effects == pytest.approx(dict.fromkeys(states[1:-1], 1))


def test_posterior_accounts_for_rare_cycles_in_each_draw(spark):
    edges = [("(start)", "a", 9), ("(start)", "b", 9), ("a", "b", 1), ("b", "a", 1)]
    edges += [("a", "(conversion)", 3), ("a", "(end)", 6), ("b", "(conversion)", 9)]
    edges += [("(start)", "c", 9), ("c", "(conversion)", 9)]
    transitions = spark.createDataFrame(edges, TRANSITIONS_SCHEMA)
    chains = defaultdict(dict)
    shares = []
    for row in markov.sample_transition_weights(
        transitions, 50, prior=1.0, rate=22 / 29, seed=0
    ).collect():
        chains[row.draw][row.from_state, row.to_state] = row.weight
    for sampled_chain in chains.values():
        effects = [removal_effect(sampled_chain, channel) for channel in "abc"]
        shares.append(effects[0] / sum(effects))
    posterior = markov.posterior_attribution(transitions.repartition(3), draws=50)
    expected = (
        np.mean(shares),
        np.std(shares, ddof=1),
        *np.quantile(shares, [0.025, 0.975]),
    )
    assert collect_by_key(posterior, "channel")["a"][2:] == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("moves", [0, 2, 200])
def test_block_elimination_matches_reference_with_bounded_task_size(
    spark, monkeypatch, moves
):
    rng = np.random.default_rng(moves)
    edges = Counter()
    for channel in map(str, range(60)):
        edges["(start)", channel] = 1
        for target in ["(conversion)", "(end)"]:
            edges[channel, target] = int(rng.integers(1, 9)) * (1 + moves // 10)
        edges.update((channel, str(target)) for target in rng.integers(60, size=moves))
    max_rows = 4 * 17**2
    original_dense = elimination._dense

    def bounded_dense(rows, *axes):
        if len(rows) > max_rows:
            raise MemoryError("a task holds more than four tiles")
        return original_dense(rows, *axes)

    monkeypatch.setattr(elimination, "BLOCK_STATES", 16)
    monkeypatch.setattr(elimination, "_dense", bounded_dense)
    effects = compute_removal_effects(
        spark, [(*edge, count) for edge, count in edges.items()]
    )
    assert effects == pytest.approx(
        {c: removal_effect(edges, c) for c in map(str, range(60))}
    )
    assert moves < 200 or len(edges) > 2 * max_rows


def test_all_five_attribution_models_use_same_paths(spark, folder):
    groups = [*MAIN_CHANNELS, "Other"]
    report = collect_by_key(
        paths.algorithmic_attribution_study(spark, folder), "kpi", "model", "channel"
    )
    journeys = [
        ([channel if channel in groups else "Other" for channel in channels], converted)
        for channels, converted in load_purchase_paths(folder)
    ]
    converted_paths = [channels for channels, converted in journeys if converted]
    edges = Counter()
    for channels, converted in journeys:
        edges.update(
            pairwise(["(start)", *channels, "(conversion)" if converted else "(end)"])
        )
    effects = {group: removal_effect(edges, group) for group in groups}
    shapley = collect_by_key(paths.shapley_attribution(spark, folder), "channel")
    assert len(report) == 80
    for group in groups:
        expected = {
            "first_touch": sum(path[0] == group for path in converted_paths),
            "last_touch": sum(path[-1] == group for path in converted_paths),
            "linear": sum(path.count(group) / len(path) for path in converted_paths),
            "markov": len(converted_paths) * effects[group] / sum(effects.values()),
            "shapley": len(journeys) * shapley[group].shapley_rate,
        }
        for model, credit in expected.items():
            row = report["purchase", model, group]
            assert row[3:] == pytest.approx((credit, credit / len(converted_paths)))
    signups = sum(run_sql(folder, SORT_SESSIONS)["kpi_signup"].to_pylist())
    for model in expected:
        total = sum(
            report["signup", model, group].attributed_conversions for group in groups
        )
        assert total == pytest.approx(signups)


def test_path_credit_without_conversions_is_zero(spark, tmp_path):
    write(
        tmp_path,
        WEB_SESSIONS,
        [("GA1", 1, "SEO", make_timestamp(1), 0, None, None, make_timestamp(1))],
    )
    report = paths.algorithmic_attribution_study(spark, str(tmp_path))
    assert [row[3:] for row in report.collect()] == [(0, None)] * 80


@pytest.mark.usefixtures("skewed")
def test_converted_paths_match_filtered_conversion_paths(spark, odd_dir):
    converted = sequences.converted_paths(
        WEB_SESSIONS.load(spark, odd_dir), paths.DATES
    )
    assert_same_rows(
        converted, paths.conversion_paths(spark, odd_dir).where("converted")
    )


def test_markov_attribution_without_conversions(spark):
    transitions = spark.createDataFrame(
        [("(start)", "SEO", 2), ("SEO", "(end)", 2)], TRANSITIONS_SCHEMA
    )
    assert_same_rows(markov.removal_attribution(transitions), [("SEO", None, None)])
    assert markov.posterior_attribution(transitions).isEmpty()
    assert markov.removal_attribution(transitions.limit(0)).isEmpty()
    assert markov.posterior_attribution(transitions.limit(0)).isEmpty()


def test_credible_intervals_contain_observed_shares(spark, folder):
    observed = collect_by_key(
        paths.markov_removal_attribution(spark, folder), "channel"
    )
    posterior = collect_by_key(paths.bayesian_attribution(spark, folder), "channel")
    conversions = sum(row.attributed_conversions for row in observed.values())
    assert set(posterior) == set(observed)
    assert sum(
        row.attributed_conversions for row in posterior.values()
    ) == pytest.approx(conversions)
    for channel, row in posterior.items():
        assert (
            0
            <= row.share_low
            < observed[channel].attributed_conversions / conversions
            < row.share_high
        )


def test_posterior_matches_closed_form_when_every_visit_converts(spark):
    counts = {"SEO": 30, "Email": 10}
    edges = [
        (*edge, n)
        for c, n in counts.items()
        for edge in (("(start)", c), (c, "(conversion)"))
    ]
    transitions = spark.createDataFrame(edges, TRANSITIONS_SCHEMA)
    seo = collect_by_key(
        markov.posterior_attribution(transitions, draws=4000, prior=1e-9), "channel"
    )["SEO"]
    assert seo.share_mean == pytest.approx(0.75, abs=0.005)
    assert seo.share_std == pytest.approx((0.75 * 0.25 / 41) ** 0.5, rel=0.05)


def test_path_logit(spark, data_dir):
    journeys = load_purchase_paths(data_dir)
    terms = ["(intercept)", *MAIN_CHANNELS, "Other"]
    groups = [
        {c if c in MAIN_CHANNELS else "Other" for c in channels}
        for channels, _ in journeys
    ]
    design = (
        np.array(
            [
                [term in {"(intercept)", *touched} for term in terms]
                for touched in groups
            ]
        )
        * 1
    )
    outcome = np.array([converted for _, converted in journeys])
    estimates = np.zeros(len(terms))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ estimates))
        covariance = np.linalg.inv(design.T * probs * (1 - probs) @ design)
        estimates += covariance @ design.T @ (outcome - probs)
    expected = zip(
        terms, estimates, np.sqrt(np.diag(covariance)), design.sum(0).tolist()
    )
    assert_same_rows(paths.path_conversion_logit(spark, data_dir), expected, 1e-6)


def test_absent_channels_have_no_logit_term_and_zero_shapley_value(spark):
    sets = spark.createDataFrame(
        [(1, 10, 2), (2, 10, 4), (3, 20, 12)], CHANNEL_SETS_SCHEMA
    )
    assert set(collect_by_key(coalitions.fit_conversion_logit(sets), "term")) == {
        "(intercept)",
        *MAIN_CHANNELS[:2],
    }
    zero_rows = [(channel, 0.0, 0.0) for channel in (*MAIN_CHANNELS, "Other")]
    expected = [("Affiliate", 0.125, 8.0), ("Direct", 0.325, 10.0), *zero_rows[2:]]
    assert_same_rows(coalitions.shapley_values(sets), expected)
    assert_same_rows(coalitions.shapley_values(sets.limit(0)), zero_rows)


@pytest.mark.parametrize(
    ("sets", "reason"),
    [
        ([(1, 10, 2), (2, 10, 10), (3, 20, 20)], "separated"),
        ([(1, 10, 2)], "singular"),
        ([], "singular"),
    ],
)
def test_path_logit_raises_on_separation_or_singularity(spark, sets, reason):
    with pytest.raises(FitError, match=reason):
        coalitions.fit_conversion_logit(
            spark.createDataFrame(sets, CHANNEL_SETS_SCHEMA)
        )
