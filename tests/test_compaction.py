"""Tests for compacting the landing table to the latest version of each candle."""

import re

from tests import market
from wickline.operators.candles import compact
from wickline.settings import BLOCK_ROWS


def test_compact_counts_versions_and_numbers_candles_with_one_payload_shuffle(
    spark, configure, capsys
):
    configure(BLOCK_ROWS.key, 2)
    candles = market.make_candles([1.0, 2.0, 3.0, 4.0, 5.0])
    updates = [
        market.make_candle_version(candles[i], market.HOUR, close=close)
        for i, close in ((1, 7.0), (1, None), (4, 9.0))
    ]
    landing_df = market.table(
        spark, "candles", candles + updates + updates[:2] + candles[:3]
    )
    compacted_df = compact(landing_df)
    compacted_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("volume" in columns for columns in exchange_inputs) == 1
    rows = sorted(compacted_df.select("position", "n_versions", "close").collect())
    assert rows == [(0, 1, 1.0), (1, 3, None), (2, 1, 3.0), (3, 1, 4.0), (4, 2, 9.0)]
