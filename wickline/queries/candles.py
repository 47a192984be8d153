"""Queries that build candles and run data quality checks on stored candles."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import bars, candles
from wickline.operators.selection import Symbols
from wickline.schemas import RAW_FIELDS
from wickline.settings import DEFAULT_TIMEFRAME, FETCH_LIMIT
from wickline.sources.tables import read_candles, read_table
from wickline.workspace import Workspace

CHART_TIMEFRAMES = ("1m", "15m", "1h", "1d", "1w", "1M")


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate individual trades into four-hour candles."""
    return bars.bars(read_table(spark, data_dir, "trades")).drop("timeframe")


def ohlcv_all_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into candles from one minute to one calendar month in a single run, and store them by series."""
    stage = Workspace.scratch(spark).bars
    stage.replace(
        bars.build_multi_timeframe_bars(
            read_table(spark, data_dir, "trades"), CHART_TIMEFRAMES
        )
    )
    return stage.read().drop("ignore")


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored series with timeframes of two hours or less into four-hour candles."""
    return bars.roll_up(read_candles(spark, data_dir)).drop("timeframe", "ignore")


def latest_candles(
    spark: SparkSession,
    data_dir: str,
    limit: int = FETCH_LIMIT,
    symbols: Symbols = None,
    timeframe: str | None = None,
) -> DataFrame:
    """Return the latest ``limit`` candles of each series, defaulting to the size of one fetch."""
    return candles.get_latest_candles(
        read_candles(spark, data_dir, symbols, timeframe).select(*RAW_FIELDS), limit
    )


def candle_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, versions, incomplete candles and invalid values for each series."""
    return candles.build_quality_report(read_table(spark, data_dir, "candles"))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series. Indicators are silently computed across gaps, so they should be backfilled."""
    return candles.find_gaps(read_candles(spark, data_dir))


def series_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watchlist symbols have the candles and manifest required for a run."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("watchlist", "candles", "model_bundles")
    )
    return candles.check_availability(*tables, DEFAULT_TIMEFRAME)
