"""Aggregate trades into candles, and resample candles to coarser timeframes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import finite_or_null
from wickline.functions.timeframes import (
    bucket_close,
    bucket_start,
    candle_seconds,
    common_timeframe,
    seconds_of,
)
from wickline.schemas import CANDLE_KEY, RAW_FIELDS
from wickline.settings import DEFAULT_TIMEFRAME

TRADE_KEY = ("symbol", "trade_id")
# The stored timeframes that are rolled up to the one the models use.
FINE_TIMEFRAMES = ("1s", "1m", "5m", "15m", "30m", "1h", "2h")

_SUM_COLUMNS = (
    "volume",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
)


def is_valid_trade() -> Column:
    """Return whether price and quantity are both finite and positive. The result is never null."""
    return F.coalesce(
        (finite_or_null("price") > 0) & (finite_or_null("qty") > 0), F.lit(False)
    )


def trade_aggregates() -> list[Column]:
    """Return the expressions that aggregate trades into a candle. Timestamp ties are broken by trade id."""
    aggregates = {
        "open": "min_by(price, struct(trade_time, trade_id))",
        "high": "max(price)",
        "low": "min(price)",
        "close": "max_by(price, struct(trade_time, trade_id))",
        "volume": "sum(qty)",
        "quote_asset_volume": "sum(price * qty)",
        "number_of_trades": "count(*)",
        "taker_buy_base_asset_volume": "sum(IF(NOT is_buyer_maker, qty, 0))",
        "taker_buy_quote_asset_volume": "sum(IF(NOT is_buyer_maker, price * qty, 0))",
    }
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]


def _candle_aggregates() -> list[Column]:
    """Return the expressions that aggregate finer candles into a coarser one, ignoring nulls."""
    aggregates = {
        "open": "min_by(open, IF(open IS NULL, NULL, part_time))",
        "high": "max(high)",
        "low": "min(low)",
        "close": "max_by(close, IF(close IS NULL, NULL, part_time))",
    } | {name: f"sum({name})" for name in _SUM_COLUMNS}
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]


def as_raw_candles(aggregated: DataFrame, timeframe: str) -> DataFrame:
    """Add the raw schema columns that are derived from the open time and the timeframe."""
    close_time = bucket_close(F.col("open_time"), timeframe)
    return aggregated.withColumns(
        {
            "timeframe": F.lit(timeframe),
            "close_time": close_time,
            "ignore": F.expr("0L"),
        }
    )


def bars(trades: DataFrame, timeframe: str = DEFAULT_TIMEFRAME) -> DataFrame:
    """Deduplicate valid trades and aggregate them into one raw-schema candle per symbol and non-empty time bucket."""
    aggregated = (
        trades.filter(is_valid_trade())
        .dropDuplicates(list(TRADE_KEY))
        .groupBy(
            "symbol", bucket_start(F.col("trade_time"), timeframe).alias("open_time")
        )
        .agg(*trade_aggregates())
    )
    return as_raw_candles(aggregated, timeframe).select(*RAW_FIELDS)


def build_multi_timeframe_bars(
    trades: DataFrame, timeframes: Sequence[str]
) -> DataFrame:
    """Build ``bars`` for several timeframes. Trades are aggregated once; only the resulting candles are exploded."""
    timeframes = list(dict.fromkeys(timeframes))
    base_bars = (
        bars(trades, common_timeframe(timeframes))
        .drop("timeframe")
        .withColumnRenamed("open_time", "part_time")
    )
    buckets = [
        F.struct(
            F.lit(timeframe).alias("timeframe"),
            bucket_start(F.col("part_time"), timeframe).alias("open_time"),
        )
        for timeframe in timeframes
    ]
    close_times = [
        F.when(F.col("timeframe") == tf, bucket_close(F.col("open_time"), tf))
        for tf in timeframes
    ]
    return (
        base_bars.select("*", F.inline(F.array(*buckets)))
        .groupBy(*CANDLE_KEY)
        .agg(*_candle_aggregates())
        .withColumns({"close_time": F.coalesce(*close_times), "ignore": F.expr("0L")})
        .select(*RAW_FIELDS)
    )


def roll_up(
    candles: DataFrame,
    timeframe: str = DEFAULT_TIMEFRAME,
    sources: Sequence[str] = FINE_TIMEFRAMES,
) -> DataFrame:
    """Resample each series in a source timeframe to ``timeframe``, with an input count and a completeness flag."""
    if timeframe.endswith("M") or any(
        seconds_of(timeframe) % seconds_of(source) for source in sources
    ):
        raise ValueError(
            f"A {timeframe} candle isn't a fixed number of candles of each of {', '.join(sources)}"
        )
    is_full = F.expr(
        f"n_candles * {candle_seconds('source_timeframe')} = {seconds_of(timeframe)}"
    )
    aggregated = (
        candles.filter(F.col("timeframe").isin(*sources))
        .withColumnsRenamed({"timeframe": "source_timeframe", "open_time": "part_time"})
        .groupBy(
            "symbol",
            "source_timeframe",
            bucket_start(F.col("part_time"), timeframe).alias("open_time"),
        )
        .agg(*_candle_aggregates(), F.count("*").alias("n_candles"))
    )
    value_cols = [name for name in RAW_FIELDS if name != "symbol"]
    return as_raw_candles(aggregated, timeframe).select(
        "symbol", "source_timeframe", *value_cols, "n_candles", is_full.alias("is_full")
    )
