"""Test item demand against a per-situation softmax, and elasticities against finite differences."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from funnelfit import cli
from funnelfit.jobs.catalogue import forecast_demand
from funnelfit.operators.choice.catalogue import CatalogueModel
from funnelfit.operators.choice.catalogue_demand import ScoredMarket
from funnelfit.queries import scoring
from funnelfit.sources.results import create_result_df
from funnelfit.sources.store import StoredTable, read_stored_table
from funnelfit.sources.tables import InputError
from tests.support import assert_same_rows, collect_by_key

KINDS, SLOPE = ["item", "kind"], -0.4
OFFERS_SCHEMA = "situation_id bigint, item string, kind string, price double"


def make_model(spark, constants):
    rows = (
        {"kind": k, "item": item, "constant": c} for (k, item), c in constants.items()
    )
    items_df = create_result_df(
        spark, rows, "kind string, item string, constant double"
    )
    return CatalogueModel(items_df, 1.0, 0.0, 0, {"price": SLOPE}, {"price": 0.0})


def brute_force_demand(offers, constants, price_factor=lambda offer: 1):
    situations, demand = defaultdict(list), Counter()
    for offer in offers:
        base_utility = sum(constants.get((kind, offer[kind]), 0) for kind in KINDS)
        odds = math.exp(base_utility + SLOPE * offer["price"] * price_factor(offer))
        situations[offer["situation_id"]].append((offer, odds))
    for choice_set in situations.values():
        total_odds = sum(odds for _, odds in choice_set)
        for offer, odds in choice_set:
            for kind in KINDS:
                demand[kind, offer[kind]] += odds / total_odds
    return demand


def brute_force_elasticity(offers, constants, kind, item, is_own_price):
    def compute_demand(factor):
        def get_price_factor(offer):
            return factor if (offer[kind] == item) == is_own_price else 1

        return brute_force_demand(offers, constants, get_price_factor)[kind, item]

    return math.log(compute_demand(1 + 1e-5) / compute_demand(1 - 1e-5)) / 2e-5


@pytest.mark.usefixtures("skewed")
def test_elasticities_and_demand_shift_match_brute_force_on_skewed_data(spark):
    rng = np.random.default_rng(3)
    offers = [
        {
            "situation_id": situation_id,
            "item": f"product {rng.integers(25)}",
            "kind": f"shop {rng.integers(3)}",
            "price": rng.uniform(1, 9),
        }
        for situation_id in [0] * 100 + rng.integers(1, 80, 200).tolist()
    ]
    constants = {("item", f"product {n}"): rng.normal() for n in range(20)}
    constants["kind", "shop 1"] = 0.5
    invalid_offers = [
        offers[0] | {"situation_id": None},
        offers[0] | {"situation_id": -1},
    ]
    invalid_offers.append(offers[1] | {"situation_id": -1, "price": math.nan})
    model = make_model(spark, constants)
    demand = brute_force_demand(offers, constants)
    market = ScoredMarket(
        model, create_result_df(spark, offers + invalid_offers, OFFERS_SCHEMA), KINDS
    )

    actual = collect_by_key(market.elasticities("price"), "kind", "item")
    assert actual.keys() == demand.keys()
    for (kind, item), row in actual.items():
        situations_with_competitors = {
            offer["situation_id"] for offer in offers if offer[kind] != item
        }
        captive_count = len(
            {offer["situation_id"] for offer in offers} - situations_with_competitors
        )
        elasticities = (
            brute_force_elasticity(offers, constants, kind, item, is_own_price)
            for is_own_price in (True, False)
        )
        assert row[2:] == pytest.approx(
            (demand[kind, item], captive_count, *elasticities), abs=1e-6
        )

    planned_offers = [
        offer | {"price": offer["price"] / 2}
        for offer in offers
        if offer["kind"] != "shop 0"
    ]
    planned_offers.append(planned_offers[0] | {"item": "novelty"})
    planned_demand = brute_force_demand(planned_offers, constants)
    lost_demand = {
        k: sum(loss for key, loss in (demand - planned_demand).items() if key[0] == k)
        for k in KINDS
    }
    demand_deltas = {
        key: planned_demand[key] - demand[key] for key in demand | planned_demand
    }
    assert_same_rows(
        market.shift_to(
            ScoredMarket(
                model,
                create_result_df(
                    spark, planned_offers + invalid_offers[:2], OFFERS_SCHEMA
                ),
                KINDS,
            )
        ),
        [
            (
                *key,
                float(demand[key]),
                float(planned_demand[key]),
                delta / lost_demand[key[0]] if delta > 0 else None,
            )
            for key, delta in demand_deltas.items()
        ],
    )


def test_empty_market_returns_empty_results(spark):
    market = ScoredMarket(
        make_model(spark, {}), create_result_df(spark, [], OFFERS_SCHEMA), KINDS
    )
    assert market.elasticities("price").isEmpty() and market.shift_to(market).isEmpty()
    with pytest.raises(ValueError, match="no slope"):
        market.elasticities("weight")


def test_demand_outlook_cli_matches_hand_computed_values(spark, tmp_path):
    model = make_model(spark, {("item", "tea"): math.log(3)})
    metadata = {name: value for name, value in vars(model).items() if name != "items"}
    StoredTable(spark, f"{tmp_path}/model").replace(model.items, note=metadata)
    pairs = [(1, "tea"), (1, "tea"), (1, None), (2, "tea")]
    rows = (
        {"situation_id": situation_id, "item": item, "price": 5.0}
        for situation_id, item in pairs
    )
    create_result_df(spark, rows, OFFERS_SCHEMA).write.parquet(
        offers_path := str(tmp_path / "offers")
    )

    path_args = [
        "--offers",
        offers_path,
        "--fitted",
        str(tmp_path),
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["demand-outlook", *path_args, "--withdrawn", "item=tea"]) == 0
    assert_same_rows(
        read_stored_table(spark, tmp_path / "report"),
        [
            ("item", "tea", 1.75, 1, -3 / 14, 3 / 14, 0.0, None),
            ("item", "(none)", 0.25, 0, -1.5, 1.5, 1.0, 3 / 7),
        ],
    )
    for invalid_kwargs in (
        {"attribute": "weight"},
        {"withdrawn": ["tea"]},
        {"fitted": f"{tmp_path}/none"},
    ):
        with pytest.raises(InputError):
            forecast_demand(
                spark,
                offers_path,
                **{"fitted": tmp_path, "output": tmp_path} | invalid_kwargs,
            )


def test_withdrawn_mode_demand_is_diverted_or_captive(spark, data_dir):
    modes = collect_by_key(scoring.catalogue_demand_outlook(spark, data_dir), "item")
    rail = modes.pop("rail")
    assert rail.planned_demand == 0 and rail.own_elasticity < 0 < rail.rival_elasticity
    diverted_demand = sum(mode.planned_demand - mode.demand for mode in modes.values())
    assert diverted_demand == pytest.approx(rail.demand - rail.captive)
    assert sum(mode.diversion for mode in modes.values()) == pytest.approx(
        diverted_demand / rail.demand
    )
