"""Tests that close prices are rescanned only for series that span multiple blocks."""

from dataclasses import replace

import pytest

from tests import market
from tests.compare import assert_tables_equal
from wickline.functions.indicators import forward_targets, sma
from wickline.kernels.averages import Ema
from wickline.operators.blocks import borrowed_rows, filter_multi_block_series
from wickline.operators.indicators import with_indicators
from wickline.queries.inputs import materialize_labeled_table
from wickline.settings import BLOCK_ROWS, BROADCAST_ROWS


@pytest.mark.parametrize(
    ("block_rows", "bound", "n_read_again"), [(16, 1, 40), (16, 0, 45), (64, 1, 0)]
)
def test_single_block_series_skip_rescan_without_changing_indicators(
    spark, configure, block_rows, bound, n_read_again
):
    configure(BLOCK_ROWS.key, block_rows)
    configure(BROADCAST_ROWS.key, bound)
    df = spark.sql(
        """SELECT IF(id < 40, 'LONG', 'SHORT') AS symbol, '1s' AS timeframe, timestamp_seconds(id) AS open_time,
                  sqrt(id) AS close FROM range(45)"""
    )
    source_df = df.union(df)
    indicators = (sma(3), Ema(5), forward_targets(2))
    assert filter_multi_block_series(df, source_df).count() == n_read_again
    assert_tables_equal(
        with_indicators(df, *indicators, source=source_df),
        with_indicators(df, *indicators),
    )


def test_materialize_labeled_table_does_not_rescan_single_block_series(
    spark, tmp_path, monkeypatch
):
    rescanned_counts = []

    def spy_borrowed_rows(closes, behind, ahead):
        rescanned_counts.append(closes.count())
        return borrowed_rows(closes, behind, ahead)

    monkeypatch.setattr(
        "wickline.operators.indicators.borrowed_rows", spy_borrowed_rows
    )
    data_dir = market.write_tables(
        tmp_path, candles=market.make_candles(market.generate_closes(60))
    )
    assert materialize_labeled_table(spark, data_dir, timeframe="4h").count() == 5
    assert rescanned_counts == [0]
