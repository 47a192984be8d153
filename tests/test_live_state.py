"""Tests that stateful streaming matches batch output for any micro-batch boundaries and parallelizes hot series."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import market
from tests.compare import assert_tables_equal
from wickline.kernels.averages import Ema, Macd
from wickline.operators.candles import deduplicate_candles
from wickline.operators.indicators import SERVING, compute_profile_features
from wickline.settings import BLOCK_ROWS
from wickline.sources.tables import create_empty_df
from wickline.streaming.candles import SERVING_SPEC, filter_accepted_candles
from wickline.streaming.series_state import Advance
from wickline.streaming.tables import LiveTables


def unneeded_history():
    pytest.fail("Candles in order of arrival need no more than the tail")


@pytest.mark.parametrize(
    "average", [Ema(5), Ema(14, adjusted=True), Macd(), Macd(adjusted=True)]
)
@settings(deadline=None, database=None)
@given(
    closes=st.lists(st.floats(90, 110) | st.just(np.nan), min_size=1, max_size=60),
    data=st.data(),
)
def test_average_resumes_from_state_at_any_row(average, closes, data):
    closes, resume_idx = np.array(closes), data.draw(st.integers(0, len(closes) - 1))
    resumed, _ = average.run(
        closes[resume_idx:], average.states(closes, average.start)[resume_idx]
    )
    np.testing.assert_allclose(
        resumed,
        np.array(average.run(closes, average.start)[0])[:, resume_idx:],
        atol=1e-11,
    )


def test_streaming_matches_batch_with_uneven_micro_batches_and_small_blocks(
    spark, workspace, configure
):
    configure(BLOCK_ROWS.key, 37)
    rng = np.random.default_rng(7)
    candles = market.make_candles(market.generate_closes(400), timeframe="1m")
    minute = market.HOUR / 60
    closes = rng.choice([None, 0.0, *rng.uniform(90, 110, 200)], 600)
    rows = [
        market.make_candle_version(
            rng.choice(candles), rng.uniform(1, 59) * minute, close=close
        )
        for close in closes
    ]
    rows.sort(key=lambda row: row["ingested_at"])
    features_table = LiveTables(workspace).features
    state_table = LiveTables.states(features_table, SERVING_SPEC.state_fields)
    for batch_rows in np.split(np.array(rows), [3, 250, 251, 420]):
        batch_df = filter_accepted_candles(
            market.table(spark, "candles", list(batch_rows))
        )
        state_update = Advance.of(
            SERVING_SPEC, batch_df, state_table.read(), unneeded_history
        )
        features_table.upsert(state_update.results())
        state_table.upsert(state_update.states())
    expected = compute_profile_features(
        deduplicate_candles(market.table(spark, "candles", rows)), SERVING
    )
    assert_tables_equal(features_table.read().drop("revision"), expected)


def test_hot_series_is_distributed_across_partitions_and_state_is_bounded(
    spark, configure
):
    configure(BLOCK_ROWS.key, 500)
    hot_series_df = spark.sql(
        """SELECT 'HOT' AS symbol, '1s' AS timeframe, timestamp_seconds(id) AS open_time, id AS version,
                  timestamp_millis(1000 * id + 999) AS close_time, timestamp_seconds(id + 2) AS arrived_at,
                  1D AS open, 1D AS high, 1D AS low, 1D AS close, 1D AS volume FROM range(60000)"""
    )
    state_update = Advance.of(
        SERVING_SPEC,
        hot_series_df,
        create_empty_df(spark, SERVING_SPEC.state_fields),
        unneeded_history,
    )
    partition_sizes = (
        state_update.results()
        .groupBy(F.spark_partition_id())
        .agg(F.count("ema_50"))
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 60_000
        and max(size for _, size in partition_sizes) < 15_000
    )
    assert 3_600 < state_update.states().select(F.size("tail")).first()[0] < 3_660
