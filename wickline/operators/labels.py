"""Class labels derived from forward returns, and reports for tuning the horizon and thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.classes import class_to_direction, classify_return, signal_name
from wickline.functions.indicators import forward_targets, rsi, sma
from wickline.functions.numbers import finite_or_null
from wickline.operators.indicators import (
    SERVING,
    compute_batch_features,
    with_indicators,
)
from wickline.schemas import CANDLE_KEY, OHLCV, SERIES_KEY, forward_columns
from wickline.settings import LabelConfig

# Indicators that are comparable across symbols regardless of price level.
SCALE_FREE_INDICATORS = ("return", "log_return", "volatility", "rsi", "bb_width")
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def with_labels(df: DataFrame, label_config: LabelConfig = LabelConfig()) -> DataFrame:
    """Add ``label`` and the signed ``label_binary``. Requires the forward return column for the configured horizon."""
    _, forward_return_col = forward_columns(label_config.horizon)
    class_id = classify_return(finite_or_null(forward_return_col), label_config)
    return df.withColumns(
        {"label": class_id, "label_binary": class_to_direction(class_id)}
    )


def build_labeled_rows(
    candles: DataFrame,
    label_config: LabelConfig = LabelConfig(),
    averages: bool = True,
    source: DataFrame | None = None,
) -> DataFrame:
    """Build the labeled table from deduplicated candles by adding labels to the ``compute_batch_features`` output."""
    return with_labels(
        compute_batch_features(candles, label_config.horizon, averages, source),
        label_config,
    )


def build_labeled_serving_rows(
    candles: DataFrame,
    label_config: LabelConfig = LabelConfig(),
    source: DataFrame | None = None,
) -> DataFrame:
    """Like ``build_labeled_rows``, but with the serving profile's columns and indicator definitions."""
    indicators = *SERVING.indicators, forward_targets(label_config.horizon)
    df = with_indicators(
        candles.select(*CANDLE_KEY, *OHLCV), *indicators, source=source
    )
    return with_labels(df.dropna(), label_config)


def compute_forward_labels(
    candles: DataFrame, label_config: LabelConfig = LabelConfig()
) -> DataFrame:
    """Compute each candle's forward close, forward return and labels, without adding indicators or dropping rows."""
    closes_df = candles.select(*CANDLE_KEY, "close")
    return with_labels(
        with_indicators(closes_df, forward_targets(label_config.horizon)), label_config
    )


def summarize_labels(
    candles: DataFrame, label_config: LabelConfig = LabelConfig()
) -> DataFrame:
    """Compute the count and mean RSI per series and class, for candles past warm-up that have a forward return."""
    closes_df = candles.select(*CANDLE_KEY, "close")
    complete_df = with_indicators(
        closes_df, sma(50), rsi(), forward_targets(label_config.horizon)
    ).dropna()
    return (
        with_labels(complete_df, label_config)
        .groupBy(*SERIES_KEY, "label", signal_name(F.col("label")).alias("signal"))
        .agg(F.count("*").alias("n_candles"), F.avg("rsi").alias("mean_rsi"))
    )


def sweep_thresholds(
    candles: DataFrame, horizons: Sequence[int], thresholds_pct: Sequence[int]
) -> DataFrame:
    """Compute class counts per series for every combination of horizon and symmetric threshold, in a single pass."""
    df = with_indicators(
        candles.select(*CANDLE_KEY, "close"), *map(forward_targets, horizons)
    )
    returns_sql = ", ".join(
        f"{horizon}, {forward_columns(horizon)[1]}" for horizon in horizons
    )
    class_counts_sql = ", ".join(
        f"struct({pct} AS threshold_pct, count_if(change > {pct} / 100) AS n_pump,"
        f" count_if(change < -{pct} / 100) AS n_crash)"
        for pct in thresholds_pct
    )
    return (
        df.selectExpr(
            *SERIES_KEY, f"stack({len(horizons)}, {returns_sql}) AS (horizon, change)"
        )
        .groupBy(*SERIES_KEY, "horizon")
        .agg(
            F.count("*").alias("n"),
            F.count("change").alias("n_known"),
            F.expr(f"array({class_counts_sql}) AS tallies"),
        )
        .select("*", F.inline("tallies"))
        .selectExpr(
            *SERIES_KEY,
            "horizon",
            "threshold_pct",
            "n_known - n_pump - n_crash AS n_neutral",
            "n_pump",
            "n_crash",
            "n - n_known AS n_unknown",
        )
    )


def compute_approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the exact non-null count ``n`` and approximate ``value`` per group, ``feature`` and ``percentile``.

    The quantile sketches have a bounded size and are built before the shuffle, so this scales to groups of any size.
    """
    probabilities_sql = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    sketches_sql = ", ".join(
        f"struct('{name}' AS feature, count(`{name}`) AS n,"
        f" percentile_approx(`{name}`, array({probabilities_sql}), {_QUANTILE_ACCURACY}) AS estimates)"
        for name in columns
    )
    estimates = F.inline(F.arrays_zip(F.lit(list(percentiles)), "estimates")).alias(
        "percentile", "value"
    )
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"array({sketches_sql}) AS sketches"))
        .select(*keys, F.inline("sketches"))
        .select("*", estimates)
        .select(*keys, "feature", "percentile", "n", "value")
    )
