"""Test that totals are exact for any number of exchange levels and that blocks stay large at scale."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from funnelfit.llm import count_exchange
from funnelfit.llm.count_exchange import (
    QUESTION_SCHEMA,
    Exchange,
    KeyRuns,
    unpack_totals,
)


@pytest.mark.parametrize("ranges", [1, 1024, 1025, 15_000, 2**20, 2**20 + 1, 10**8])
def test_fan_out_stays_within_limit(ranges):
    exchange = Exchange.over(ranges)
    assert exchange.fan_out <= 1024 and exchange.levels <= 3
    assert ranges <= exchange.fan_out**exchange.levels <= 1.1 * ranges


@pytest.mark.parametrize("senders, levels", [(4, 1), (16, 2), (64, 3)])
def test_shuffled_rows_per_level_scale_linearly_with_senders(
    spark, monkeypatch, senders, levels
):
    monkeypatch.setattr(count_exchange, "FAN_OUT", 4)
    exchange = Exchange.over(senders)
    rng = np.random.default_rng(senders)
    key_pool = rng.integers(2**64, size=100 * senders, dtype=np.uint64)
    keys_by_sender = [
        np.append(rng.choice(key_pool, 200), key_pool[:1].repeat(300))
        for _ in range(senders)
    ]
    blocks = [
        exchange.ask(sender, KeyRuns(keys), np.ones(500, int))
        for sender, keys in enumerate(keys_by_sender)
    ]
    requests_df = spark.createDataFrame(pa.concat_tables(blocks), QUESTION_SCHEMA)

    shuffle_inputs = []
    original_repartition = type(requests_df).repartitionById
    monkeypatch.setattr(
        type(requests_df),
        "repartitionById",
        lambda df, *args: shuffle_inputs.append(df) or original_repartition(df, *args),
    )
    responses = exchange.answered(requests_df).toArrow()
    assert len(shuffle_inputs) == 2 * levels - 1
    assert all(df.count() <= 4 * senders for df in shuffle_inputs[:levels])

    expected = Counter(np.concatenate(keys_by_sender).tolist())
    assert sum(responses["n_counted"].to_pylist()) == len(expected)
    for sender, keys in enumerate(keys_by_sender):
        totals = unpack_totals(
            KeyRuns(keys), responses.filter(responses["sender"].to_numpy() == sender)
        )
        assert totals.tolist() == [expected[key] for key in keys.tolist()]
