"""DuckDB SQL equivalents of the candle queries."""

from wickline.queries.ingestion_sql import CANDLE_COLUMNS_SQL, CURRENT_CTE


def ohlcv_bars_sql(trades: str, interval: str) -> str:
    """Return SQL that aggregates a table or subquery of trades into OHLCV bars of the given interval."""
    return f"""
    SELECT symbol, timezone('UTC', bucket) AS open_time,
        first(price ORDER BY trade_time, trade_id) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY trade_time, trade_id) AS close, sum(qty) AS volume,
        timezone('UTC', bucket + INTERVAL '{interval}' - INTERVAL 1 MILLISECOND) AS close_time,
        sum(price * qty) AS quote_asset_volume, count(*) AS number_of_trades,
        coalesce(sum(qty) FILTER (NOT is_buyer_maker), 0) AS taker_buy_base_asset_volume,
        coalesce(sum(price * qty) FILTER (NOT is_buyer_maker), 0) AS taker_buy_quote_asset_volume
    FROM (SELECT DISTINCT *, time_bucket(INTERVAL '{interval}', timezone('UTC', trade_time)) AS bucket FROM {trades})
    WHERE price > 0 AND qty > 0 AND isfinite(price) AND isfinite(qty)
    GROUP BY symbol, bucket"""


OHLCV_BARS = (
    f"""SELECT *, 0::BIGINT AS "ignore" FROM ({ohlcv_bars_sql("trades", "4 hours")})"""
)

_TIMEFRAME_INTERVALS = {
    "1m": "1 minute",
    "15m": "15 minutes",
    "1h": "1 hour",
    "1d": "1 day",
    "1w": "7 days",
    "1M": "1 month",
}
OHLCV_ALL_TIMEFRAMES = " UNION ALL ".join(
    f"SELECT symbol, '{timeframe}' AS timeframe, * EXCLUDE (symbol) FROM ({ohlcv_bars_sql('trades', interval)})"
    for timeframe, interval in _TIMEFRAME_INTERVALS.items()
)

CANDLE_ROLLUP = f"""
WITH {CURRENT_CTE}
SELECT symbol, timeframe AS source_timeframe, timezone('UTC', bucket) AS open_time,
    first(open ORDER BY c.open_time) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY c.open_time) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume,
    timezone('UTC', bucket + INTERVAL 4 HOURS - INTERVAL 1 MILLISECOND) AS close_time,
    sum(quote_asset_volume) AS quote_asset_volume, sum(number_of_trades)::BIGINT AS number_of_trades,
    sum(taker_buy_base_asset_volume) AS taker_buy_base_asset_volume,
    sum(taker_buy_quote_asset_volume) AS taker_buy_quote_asset_volume,
    count(*) AS n_candles, count(*) = parts AS is_full
FROM (SELECT *, time_bucket(INTERVAL 4 HOURS, timezone('UTC', open_time)) AS bucket FROM current) c
JOIN (VALUES ('1s', 14400), ('1m', 240), ('5m', 48), ('15m', 16), ('30m', 8), ('1h', 4), ('2h', 2)) t(timeframe, parts)
    USING (timeframe)
GROUP BY symbol, timeframe, bucket, parts
"""

LATEST_CANDLES = f"""
WITH {CURRENT_CTE}
SELECT symbol, timeframe, {CANDLE_COLUMNS_SQL},
    (row_number() OVER (PARTITION BY symbol, timeframe ORDER BY open_time DESC))::INT AS recency
FROM current QUALIFY recency <= 1000
"""

CANDLE_QUALITY_REPORT = f"""
WITH {CURRENT_CTE}
SELECT * FROM (
    SELECT symbol, timeframe, count(*) AS n_rows, count(DISTINCT ingest_id) AS n_versions,
        count(DISTINCT open_time) AS n_candles
    FROM candles GROUP BY ALL
) JOIN (
    SELECT symbol, timeframe, count(*) FILTER (ingested_at <= close_time) AS n_unfinished,
        count(*) FILTER (open + high + low + close + volume + quote_asset_volume + number_of_trades
            + taker_buy_base_asset_volume + taker_buy_quote_asset_volume + "ignore" IS NULL) AS n_missing,
        count(*) FILTER (high < low OR high < open OR high < close OR low > open OR low > close) AS n_bad_range,
        count(*) FILTER (close <= 0 OR volume < 0) AS n_bad_sign
    FROM current GROUP BY ALL
) USING (symbol, timeframe)
"""

CANDLE_GAPS = f"""
WITH {CURRENT_CTE}
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000 AS gap_ms FROM (
    SELECT symbol, timeframe, open_time AS after_open_time, close_time + INTERVAL 1 MILLISECOND AS gap_start,
        lead(open_time) OVER (PARTITION BY symbol, timeframe ORDER BY open_time) AS gap_end
    FROM current
) WHERE gap_end > gap_start
"""

SERIES_AVAILABILITY = """
SELECT w.symbol, count(DISTINCT open_time) AS n_candles, max(open_time) AS last_open_time,
    w.symbol IN (SELECT symbol FROM model_bundles WHERE len(features) > 0) AS has_manifest,
    CASE WHEN count(open_time) = 0 THEN 'no_candles'
         WHEN w.symbol IN (SELECT symbol FROM model_bundles WHERE len(features) > 0) THEN 'ready'
         ELSE 'no_manifest' END AS status
FROM watchlist w LEFT JOIN candles c ON c.symbol = w.symbol AND timeframe = '4h'
GROUP BY w.symbol
"""
