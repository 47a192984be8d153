"""Small test cases with hand-computed results, independent of how the reference SQL interprets the definitions."""

import pytest
from pyspark.sql import functions as F

from tests import market
from tests.market import HOUR, START
from wickline.operators import bars, candles, datasets, labels, requests
from wickline.operators.bundles import Bundles


def hours(column: str):
    return ((F.unix_seconds(column) - int(START.timestamp())) / 3600).alias(column)


def test_bars(spark):
    first_trade = market.make_trade(START + HOUR, 10.0, 2.0, maker=True)
    second_trade = market.make_trade(START + HOUR, 14.0, 1.0)
    trades = [
        second_trade,
        first_trade,
        first_trade,
        market.make_trade(START + 3 * HOUR, 8.0, 3.0, maker=None),
    ]
    trades += [market.make_trade(START, 0.0), market.make_trade(START + 4 * HOUR, 5.0)]
    result_df = bars.bars(market.table(spark, "trades", trades)).withColumn(
        "open_time", hours("open_time")
    )
    assert sorted(result_df.drop("symbol", "timeframe", "close_time").collect()) == [
        (0, 10, 14, 8, 8, 6, 20 + 14 + 24, 3, 1, 14, 0),
        (4, 5, 5, 5, 5, 1, 5, 1, 1, 5, 0),
    ]


def test_roll_up(spark):
    ohlcv_values = [
        (None, 5, 2, 3, 1),
        (3, 9, 3, 4, None),
        (4, 6, 1, 2, 2),
        (2, 3, 2, None, 4),
    ]
    ohlcv_columns = "open", "high", "low", "close", "volume"
    hourly_candles = market.make_candles([1.0] * 5, timeframe="1h")
    rows = [
        row | dict(zip(ohlcv_columns, values))
        for row, values in zip(hourly_candles, [*ohlcv_values, (7.0,) * 5])
    ]
    rolled_up_df = bars.roll_up(market.table(spark, "candles", rows))
    result_df = rolled_up_df.select(
        hours("open_time"), *ohlcv_columns, "n_candles", "is_full"
    )
    assert sorted(result_df.collect()) == [
        (0, 3, 9, 1, 2, 7, 4, True),
        (4, 7, 7, 7, 7, 7, 1, False),
    ]


def test_gaps(spark):
    rows = [
        row
        for hour, row in enumerate(market.make_candles([1.0] * 8, timeframe="1h"))
        if hour not in (2, 3, 6)
    ]
    result_df = candles.find_gaps(market.table(spark, "candles", rows))
    assert sorted(
        result_df.select(
            *map(hours, ["after_open_time", "gap_start", "gap_end"]), "gap_ms"
        ).collect()
    ) == [
        (1, 2, 4, 7_200_000),
        (5, 6, 7, 3_600_000),
    ]


def test_quality_report(spark):
    valid, corrected, missing_volume, bad_range, negative_volume = market.make_candles(
        [5.0] * 5
    )
    rows = [
        valid,
        valid,
        corrected | {"close": -1.0},
        market.make_candle_version(corrected),
        missing_volume | {"volume": float("nan")},
    ]
    rows += [
        bad_range | {"high": 1.0},
        negative_volume
        | {"volume": -1.0, "ingested_at": negative_volume["close_time"]},
    ]
    report = (
        candles.build_quality_report(market.table(spark, "candles", rows))
        .drop("symbol", "timeframe")
        .first()
    )
    violation_counts = dict.fromkeys(
        ("n_unfinished", "n_missing", "n_bad_range", "n_bad_sign"), 1
    )
    assert (
        report.asDict()
        == {"n_rows": 7, "n_versions": 6, "n_candles": 5} | violation_counts
    )


def test_threshold_sweep(spark):
    # Returns over one candle: +3%, +1.94% and -10.48%. Over two: +5% and -8.74%.
    candles_df = market.table(
        spark, "candles", market.make_candles([100.0, 103.0, 105.0, 94.0])
    )
    assert sorted(
        labels.sweep_thresholds(candles_df, [1, 2], [1, 3, 10])
        .drop("symbol", "timeframe")
        .collect()
    ) == [
        (1, 1, 0, 2, 1, 1),
        (1, 3, 2, 0, 1, 1),
        (1, 10, 2, 0, 1, 1),
        (2, 1, 0, 1, 1, 2),
        (2, 3, 0, 1, 1, 2),
        (2, 10, 2, 0, 0, 2),
    ]


def test_drift(spark):
    candles_df = market.table(
        spark, "candles", market.make_candles([1.0, 5.0, 7.0, 0.0, 9.0])
    )
    candles_df = candles_df.withColumn(
        "split",
        F.expr("IF(close IN (1, 5), 'train', IF(close = 9, 'test', 'validation'))"),
    )
    scalers_df = datasets.fit_scalers(candles_df.filter("split = 'train'"), ["close"])
    result_df = datasets.compute_feature_drift(
        datasets.with_feature_vector(candles_df, scalers_df, ["close"]), ["close"]
    ).drop("symbol", "timeframe")
    # With mean 3 and standard deviation 2, the values 7, 0 and 9 standardize to 2, -1.5 and 3.
    assert sorted(result_df.collect()) == [
        ("test", "close", 1, 3, 0, 3),
        ("validation", "close", 2, 0.25, 1.75, 2),
    ]


def test_request_alignment(spark):
    manifest = market.make_bundle(
        "AAA",
        ["sma_14", "ignore", "close"],
        scaler_mean=[3.5, 1, 10],
        scaler_scale=[2, 4, 5],
    )
    trees_df = market.table(spark, "model_trees", market.make_stumps("AAA"))
    bundles = Bundles(market.table(spark, "model_bundles", [manifest]), trees_df)
    requests_df = market.table(
        spark,
        "signal_requests",
        [market.make_request("AAA", [float(close) for close in range(1, 61)])],
    )
    aligned_df = requests.align_to_manifests(
        requests.compute_request_features(requests.validate_requests(requests_df)),
        bundles,
    )
    rows = aligned_df.orderBy("position").collect()
    assert [row["feature"] for row in rows] == manifest["features"]
    assert [row["value"] for row in rows] == pytest.approx([53.5, 0, 60])
    assert [row["scaled"] for row in rows] == pytest.approx([25, -0.25, 10])
