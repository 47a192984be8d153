"""Filter rows by series and select the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A single symbol, a list of symbols, a DataFrame with a ``symbol`` column, or None for all. Matching is exact.
Symbols = str | Sequence[str] | DataFrame | None


def filter_series(
    df: DataFrame, symbols: Symbols = None, timeframe: str | None = None
) -> DataFrame:
    """Filter to the given symbols and timeframe."""
    if timeframe is not None:
        df = df.filter(F.col("timeframe") == timeframe)
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        return df.join(symbols.select("symbol"), "symbol", "left_semi")
    return df.filter(F.col("symbol").isin(_to_symbol_list(symbols)))


def create_symbols_df(
    spark: SparkSession, symbols: str | Sequence[str] | DataFrame
) -> DataFrame:
    """Return the distinct symbols as a DataFrame."""
    if isinstance(symbols, DataFrame):
        return symbols.select("symbol").distinct()
    symbol_array = F.lit(sorted(set(_to_symbol_list(symbols)))).cast("array<string>")
    return spark.range(1).select(F.explode(symbol_array).alias("symbol"))


def find_missing_symbols(
    symbols: str | Sequence[str] | DataFrame, df: DataFrame, reason: str
) -> DataFrame:
    """Return the requested symbols that have no rows in ``df``, tagged with ``reason``."""
    missing_df = create_symbols_df(df.sparkSession, symbols).join(
        df.select("symbol").distinct(), "symbol", "left_anti"
    )
    return missing_df.withColumn("reason", F.lit(reason))


def _to_symbol_list(symbols: str | Sequence[str]) -> list[str]:
    return [symbols] if isinstance(symbols, str) else list(symbols)


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ordered by ``version_columns``. The entire row is kept, including nulls.

    Spark also applies the one-row limit before the shuffle, so heavily duplicated keys don't cause skew.
    """
    # Reverse the key: sorting is fastest with a high-cardinality column first, and the last is the most granular.
    window_spec = f"PARTITION BY {', '.join(reversed(key_columns))} ORDER BY {', '.join(f'{name} DESC' for name in version_columns)}"
    return (
        df.selectExpr("*", f"row_number() OVER ({window_spec}) AS _rank")
        .filter("_rank = 1")
        .drop("_rank")
    )
