"""Tests for indicators, labels and dataset splits, using series with hand-computable results."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import market
from tests.compare import assert_tables_equal, run_sql
from wickline.functions.indicators import bollinger, forward_targets, returns, rsi, sma
from wickline.operators import datasets
from wickline.operators.candles import deduplicate_candles
from wickline.operators.indicators import compute_batch_features, with_indicators
from wickline.operators.labels import (
    build_labeled_rows,
    compute_forward_labels,
    with_labels,
)
from wickline.queries import labels, labels_sql
from wickline.schemas import FEATURES
from wickline.settings import BLOCK_ROWS, LabelConfig, SplitConfig


def candles(spark, *series):
    return deduplicate_candles(market.table(spark, "candles", sum(series, [])))


def columns(df, order_by="open_time") -> dict[str, list]:
    return df.toArrow().sort_by(order_by).to_pydict()


@pytest.mark.parametrize("block_rows", [1, 1000])
def test_rolling_indicators_match_hand_computed_values(spark, configure, block_rows):
    configure(BLOCK_ROWS.key, block_rows)
    variants = rsi(3, missing_is_flat=False), bollinger(3, relative_width=False)
    serving_indicators = [variant.prefixed("serving_") for variant in variants]
    candles_df = candles(spark, market.make_candles([10.0, 12.0, 11.0, 15.0, 14.0]))
    result = columns(
        with_indicators(
            candles_df,
            returns(),
            sma(3),
            rsi(3),
            bollinger(3),
            forward_targets(2),
            *serving_indicators,
        )
    )
    expected = {
        "return": [None, 1 / 5, -1 / 12, 4 / 11, -1 / 15],
        "sma_3": [None, None, 11, 38 / 3, 40 / 3],
        "rsi": [None, None, 200 / 3, 600 / 7, 200 / 3],
        "serving_rsi": [None, None, None, 600 / 7, 200 / 3],
        "bb_width": [None, None, 4 / 11, 0.657368, 0.624500],
        "serving_bb_width": [None, None, 4, 8.326664, 8.326664],
        "future_return_2": [1 / 10, 1 / 4, 3 / 11, None, None],
    }
    for name, values in expected.items():
        assert result[name] == pytest.approx(values, abs=1e-6), name


def test_warm_up_and_split_sizes(spark):
    series = [
        market.make_candles(market.generate_closes(length), str(length))
        for length in (55, 56, 61, 1000)
    ]
    rows = (
        datasets.with_split(build_labeled_rows(candles(spark, *series)))
        .select("symbol", "split")
        .collect()
    )
    assert Counter(rows) == {
        ("56", "train"): 1,
        ("61", "train"): 6,
        ("1000", "train"): 710,
        ("1000", "validation"): 94,
        ("1000", "test"): 141,
    }


def test_gap_drops_rows_before_each_split_boundary(spark):
    split_df = datasets.with_split(
        candles(spark, market.make_candles([1.0] * 20)), SplitConfig(0.25, 0.25, gap=2)
    )
    assert columns(split_df)["position"] == [*range(8), 10, 11, 12, *range(15, 20)]


def test_constant_series_produces_exact_zeros(spark):
    row = compute_batch_features(
        candles(spark, market.make_candles([0.1] * 56))
    ).first()
    assert [
        row[name] for name in ("rsi", "volatility", "bb_width", "macd", "return")
    ] == [0.0] * 5


@pytest.mark.parametrize(
    "settings",
    [
        {BLOCK_ROWS.key: 500, "spark.sql.execution.arrow.maxRecordsPerBatch": 77},
        {
            BLOCK_ROWS.key: 64,
            "spark.sql.unionOutputPartitioning": "false",
            "spark.sql.ansi.enabled": "false",
        },
        {
            BLOCK_ROWS.key: 64,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": 13,
        },
    ],
)
def test_features_are_independent_of_spark_config_and_other_series(
    spark, configure, settings
):
    closes = market.generate_closes(1500)
    closes[700:760] = [None] * 60
    hot_series = market.make_candles(closes, timeframe="1s")
    expected = compute_batch_features(candles(spark, hot_series)).toArrow()
    for key, value in settings.items():
        configure(key, value)
    combined_df = compute_batch_features(
        candles(
            spark,
            hot_series[::-1],
            market.make_candles(market.generate_closes(90, 1), "BBB", "1s"),
        )
    )
    assert_tables_equal(combined_df.where("symbol = 'AAA'"), expected)


def test_label_thresholds_are_exclusive_and_missing_return_is_neutral(spark):
    closes = [100.0, 103.0, 100.0, 97.0, 100.0, 103.01, 99.0, math.nan, 0.0, 5.0]
    result = columns(
        compute_forward_labels(
            candles(spark, market.make_candles(closes)), LabelConfig(horizon=1)
        )
    )
    assert result["label"] == [0, 0, 0, 1, 1, 2, 0, 0, 0, 0]
    assert result["label_binary"] == [0, 0, 0, 1, 1, -1, 0, 0, 0, 0]


def test_crash_label_takes_precedence_when_thresholds_overlap(spark):
    df = spark.sql("SELECT explode(array(0D, double('NaN'))) AS future_return_6")
    assert [
        row["label"] for row in with_labels(df, LabelConfig(6, -0.1, 0.1)).collect()
    ] == [2, 0]


@pytest.mark.parametrize("horizon", [6, 12])
def test_default_features_exclude_lookahead_columns(spark, horizon):
    labeled_df = build_labeled_rows(candles(spark, []), LabelConfig(horizon))
    assert datasets.feature_columns(labeled_df) == FEATURES
    excluded_cols = ["label", "label_binary", f"target_close_shift_{horizon}"]
    assert datasets.feature_columns(labeled_df, excluded_cols) == (
        *FEATURES,
        f"future_return_{horizon}",
    )


def test_scalers_and_class_weights(spark):
    features_df = spark.sql(
        "SELECT 'A' AS symbol, double(id + 1) AS rising, 0.1D AS constant FROM range(0, 3, 1, 3)"
    )
    scaler = datasets.fit_scalers(
        features_df, ["rising", "constant"], ["symbol"]
    ).first()
    assert scaler["scaler_mean"] == [2.0, 0.1]
    assert scaler["scaler_scale"] == pytest.approx([math.sqrt(2 / 3), 1.0])
    train_df = spark.sql(
        "SELECT 'A' AS symbol, explode(array(0, 0, 0, 0, 0, 0, 1, 1, 1, 2)) AS label"
    )
    weights = columns(datasets.compute_class_weights(train_df, ["symbol"]), "label")[
        "weight"
    ]
    assert weights == pytest.approx([5 / 9, 10 / 9, 10 / 3])


@pytest.mark.parametrize(
    ("query", "statement", "keys"),
    [
        (labels.forward_return_quantiles, labels_sql.FORWARD_LABELS, ["timeframe"]),
        (
            labels.indicator_quantiles,
            labels_sql.LABELED_DATASET,
            ["timeframe", "label"],
        ),
    ],
    ids=["returns", "indicators"],
)
def test_approximate_quantiles_are_within_rank_error_bound(
    spark, data_root, query, statement, keys
):
    groups = (
        run_sql(data_root / "sf0.01", statement)
        .to_pandas()
        .dropna(subset="future_return_6")
        .groupby(keys)
    )
    estimates = query(spark, str(data_root / "sf0.01")).toArrow().to_pylist()
    assert len({tuple(row[key] for key in keys) for row in estimates}) == groups.ngroups
    for row in estimates:
        values = np.sort(
            groups.get_group(tuple(row[key] for key in keys))[
                row.get("feature", "future_return_6")
            ]
        )
        quantile = row["percentile"] / 100
        size = len(values)
        rank_bounds = np.clip(
            [
                math.floor((quantile - 0.001) * size),
                math.ceil((quantile + 0.001) * size) + 1,
            ],
            1,
            size,
        )
        assert row["n"] == size
        assert (
            values[rank_bounds[0] - 1] - 1e-12
            <= row["value"]
            <= values[rank_bounds[1] - 1] + 1e-12
        )
