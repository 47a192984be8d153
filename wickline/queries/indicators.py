"""Indicator queries over all stored series: individual indicators and full feature tables."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import indicators as windowed
from wickline.kernels.averages import Ema, Macd
from wickline.operators.candles import deduplicate_candles
from wickline.operators.indicators import (
    SERVING,
    Indicator,
    compute_paired_features,
    summarize_profile_skew,
    compute_profile_features,
    with_indicators,
)
from wickline.plans.features import build_processed, process_csv_folder
from wickline.queries.inputs import restore_csv_folder
from wickline.schemas import CANDLE_KEY
from wickline.sources.tables import read_candles, read_validated_table
from wickline.workspace import Workspace


def _compute_close_indicators(
    spark: SparkSession, data_dir: str, *indicators: Indicator
) -> DataFrame:
    return with_indicators(
        read_candles(spark, data_dir).select(*CANDLE_KEY, "close"), *indicators
    )


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple and log return of each candle."""
    return _compute_close_indicators(spark, data_dir, windowed.returns())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 14-candle rolling volatility from log returns (training) and simple returns (serving)."""
    indicators = windowed.volatility(), windowed.volatility(
        of_log_returns=False
    ).prefixed("simple_")
    df = _compute_close_indicators(spark, data_dir, *indicators)
    return df.selectExpr(
        *CANDLE_KEY,
        "volatility AS volatility_log",
        "simple_volatility AS volatility_simple"
    )


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14- and 50-candle simple moving averages of the close."""
    return _compute_close_indicators(
        spark, data_dir, windowed.sma(14), windowed.sma(50)
    )


def ema_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive EMAs (spans 14 and 50) used in training, seeded with the first close."""
    return _compute_close_indicators(spark, data_dir, Ema(14), Ema(50))


def ema_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted EMAs (spans 14 and 50) used in serving, as weighted means of all closes to date."""
    return _compute_close_indicators(
        spark, data_dir, Ema(14, adjusted=True), Ema(50, adjusted=True)
    )


def macd_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal and histogram from the recursive EMAs used in training."""
    return _compute_close_indicators(spark, data_dir, Macd()).drop("close")


def macd_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal and histogram from the adjusted EMAs used in serving."""
    return _compute_close_indicators(spark, data_dir, Macd(adjusted=True)).drop("close")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI for both profiles: training treats a missing price change as zero, serving returns null."""
    df = _compute_close_indicators(
        spark,
        data_dir,
        windowed.rsi(),
        windowed.rsi(missing_is_flat=False).prefixed("serving_"),
    )
    return df.selectExpr(*CANDLE_KEY, "rsi AS rsi_batch", "serving_rsi AS rsi_serving")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-candle Bollinger bands with both relative (training) and absolute (serving) width."""
    return _compute_close_indicators(spark, data_dir, windowed.bollinger()).selectExpr(
        *CANDLE_KEY,
        "bb_upper",
        "bb_lower",
        "bb_width AS bb_width_relative",
        "bb_upper - bb_lower AS bb_width_absolute"
    )


def features_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving profile's indicators for every stored candle."""
    return compute_profile_features(read_candles(spark, data_dir), SERVING)


def features_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the processed stage from all stored candles."""
    workspace = Workspace.scratch(spark)
    landing_df = read_validated_table(spark, data_dir, "candles")
    build_processed(workspace, deduplicate_candles(landing_df), source=landing_df)
    return workspace.processed.read()


def process_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed stage in CSV format from the archived raw CSV files and return it."""
    workspace = Workspace.scratch(spark, file_format="csv")
    process_csv_folder(workspace, restore_csv_folder(spark, data_dir))
    return workspace.processed.read()


def profile_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the training-serving skew of the indicators for each series."""
    return summarize_profile_skew(
        compute_paired_features(read_candles(spark, data_dir))
    )
