"""Test that returns are computed from prices in a single shuffle, with unused columns pruned."""

import re

import pytest

from lockstep import Settings
from lockstep.plans.market import load_whole_market
from tests.samples import ANCHOR, price_rows, random_closes, write_source


@pytest.fixture
def market(spark, tmp_path):
    """Load a market from synthetic closing prices with every row duplicated."""
    prices = price_rows(random_closes([ANCHOR, "A"], 10)) * 2
    return load_whole_market(spark, write_source(tmp_path, prices=prices), Settings())


def test_deduplicates_prices_and_computes_returns_in_one_shuffle(market, capsys):
    for returns_df in market.returns, market.named_returns:
        returns_df.explain()
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\(ticker", capsys.readouterr().out
                )
            )
            == 1
        )
        assert returns_df.count() == 18


def test_counting_returns_prunes_asset_metadata_columns(market, capsys):
    market.named_returns.groupBy().count().explain("formatted")
    assert "asset_class" not in capsys.readouterr().out
