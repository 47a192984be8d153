"""DuckDB SQL equivalents of the indicator queries, using window functions over full series and recursive EMAs."""

from wickline.queries.ingestion_sql import CANDLE_COLUMNS_SQL, CURRENT_CTE, SCANNED_CTE
from wickline.schemas import INDICATORS

INDICATOR_COLUMNS_SQL = ", ".join(f'"{name}"' for name in INDICATORS)
SERVING_COLUMNS_SQL = f"open, high, low, close, volume, {INDICATOR_COLUMNS_SQL}"


def _ema_step_sql(span: int, value: str, adjusted: bool) -> str:
    """Return SQL for one recursive update of the EMA ``e<span>`` and its weight ``w<span>``."""
    alpha = f"(2 / {span + 1})"
    old_weight = f"a.w{span} * (1 - {alpha})"
    new_weight = "1" if adjusted else alpha
    return f"""
        coalesce(({old_weight} * a.e{span} + {new_weight} * {value}) / ({old_weight} + {new_weight}), {value}, a.e{span}) AS next{span},
        CASE WHEN {value} IS NULL THEN {old_weight} ELSE {f"{old_weight} + 1" if adjusted else "1"} END"""


def indicators_cte(name: str, source: str, serving: bool) -> str:
    """Return recursive CTEs, ending in ``name``, that add one profile's indicators and the targets to ``source``."""
    spans = (12, 14, 26, 50)
    ema_steps = [_ema_step_sql(span, "closes[a.n + 1]", serving) for span in spans]
    ema_steps.append(_ema_step_sql(9, "(next12 - next26)", serving))
    log_return = (
        "CASE WHEN close > 0 AND previous > 0 THEN ln(close) - ln(previous) END"
        if serving
        else "CASE WHEN close / nullif(previous, 0) > 0 THEN ln(close / previous) END"
    )

    def rolling_sql(
        aggregate: str, value: str, window_size: int, count_expr: str | None = None
    ) -> str:
        frame = f"OVER (series ROWS {window_size - 1} PRECEDING)"
        return f"CASE WHEN count({count_expr or value}) {frame} = {window_size} THEN {aggregate}({value}) {frame} END"

    avg_gain, avg_loss = (
        rolling_sql(
            "avg", f"greatest({sign}change, 0)", 14, "change" if serving else "*"
        )
        for sign in "+-"
    )
    return f"""
{name}_rows AS (
    SELECT *, close / nullif(previous, 0) - 1 AS "return", {log_return} AS log_return, close - previous AS change
    FROM (
        SELECT *, row_number() OVER series AS n, lag(close) OVER series AS previous,
            lead(close, 6) OVER series AS target_close_shift_6
        FROM {source} WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY open_time)
    )
), {name}_averages(symbol, timeframe, closes, n, {", ".join(f"e{span}, w{span}" for span in (*spans, 9))}) AS (
    SELECT symbol, timeframe, list(close ORDER BY n), 0::BIGINT, {", ".join(["NULL::DOUBLE, 0::DOUBLE"] * 5)}
    FROM {name}_rows GROUP BY symbol, timeframe
    UNION ALL
    SELECT symbol, timeframe, closes, a.n + 1, {", ".join(ema_steps)} FROM {name}_averages a WHERE a.n < len(closes)
), {name} AS (
    SELECT *, middle + 2 * spread AS bb_upper, middle - 2 * spread AS bb_lower,
        {"4 * spread" if serving else "4 * spread / nullif(middle, 0)"} AS bb_width
    FROM (
        SELECT r.*, {rolling_sql("stddev_samp", '"return"' if serving else "log_return", 14)} AS volatility,
            {rolling_sql("avg", "close", 14)} AS sma_14, {rolling_sql("avg", "close", 50)} AS sma_50, e14 AS ema_14, e50 AS ema_50,
            100 - 100 / (1 + {avg_gain} / ({avg_loss} + 1e-9)) AS rsi,
            e12 - e26 AS macd, e9 AS macd_signal, e12 - e26 - e9 AS macd_hist,
            {rolling_sql("avg", "close", 20)} AS middle, {rolling_sql("stddev_samp", "close", 20)} AS spread,
            (target_close_shift_6 - close) / nullif(close, 0) AS future_return_6
        FROM {name}_rows r JOIN {name}_averages USING (symbol, timeframe, n)
        WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY open_time)
    )
)"""


def _processed_cte(source: str) -> str:
    return f"""{indicators_cte("batch", source, serving=False)}, processed AS (
    SELECT * FROM (SELECT symbol, timeframe, {CANDLE_COLUMNS_SQL}, {INDICATOR_COLUMNS_SQL}, target_close_shift_6, future_return_6
                   FROM batch)
    WHERE COLUMNS(*) IS NOT NULL
)"""


PROCESSED_CTE = f"{CURRENT_CTE}, {_processed_cte('current')}"
SERVING_CTE = indicators_cte("serving", "current", serving=True)
_SELECT_KEYS = (
    f"WITH RECURSIVE {PROCESSED_CTE}, {SERVING_CTE} SELECT symbol, timeframe, open_time"
)
_BATCH_SERVING_JOIN = "batch b JOIN serving s USING (symbol, timeframe, open_time)"

PRICE_RETURNS = f'{_SELECT_KEYS}, close, "return", log_return FROM batch'
ROLLING_VOLATILITY = f"{_SELECT_KEYS}, b.volatility AS volatility_log, s.volatility AS volatility_simple FROM {_BATCH_SERVING_JOIN}"
SMA = f"{_SELECT_KEYS}, close, sma_14, sma_50 FROM batch"
EMA_RECURSIVE = f"{_SELECT_KEYS}, close, ema_14, ema_50 FROM batch"
EMA_ADJUSTED = f"{_SELECT_KEYS}, close, ema_14, ema_50 FROM serving"
MACD_RECURSIVE = f"{_SELECT_KEYS}, macd, macd_signal, macd_hist FROM batch"
MACD_ADJUSTED = f"{_SELECT_KEYS}, macd, macd_signal, macd_hist FROM serving"
RSI = f"{_SELECT_KEYS}, b.rsi AS rsi_batch, s.rsi AS rsi_serving FROM {_BATCH_SERVING_JOIN}"
BOLLINGER_BANDS = f"{_SELECT_KEYS}, b.bb_upper, b.bb_lower, b.bb_width AS bb_width_relative, s.bb_width AS bb_width_absolute FROM {_BATCH_SERVING_JOIN}"
FEATURES_SERVING = f"{_SELECT_KEYS}, {SERVING_COLUMNS_SQL} FROM serving"
FEATURES_BATCH = f"WITH RECURSIVE {PROCESSED_CTE} SELECT * FROM processed"

PROCESS_RAW_CSV = f"""
WITH RECURSIVE {SCANNED_CTE}, undisputed AS (
    SELECT * FROM (SELECT DISTINCT * FROM scanned) QUALIFY count(*) OVER (PARTITION BY symbol, timeframe, open_time) = 1
), {_processed_cte("undisputed")}
SELECT * FROM processed
"""

_DIVERGING_INDICATORS = [
    "volatility",
    "ema_14",
    "ema_50",
    "macd",
    "macd_signal",
    "macd_hist",
    "bb_width",
]
PROFILE_FEATURE_SKEW = f"""
WITH RECURSIVE {PROCESSED_CTE}, {SERVING_CTE}
SELECT symbol, timeframe, feature, count(*) AS n_rows, avg(distance) AS mean_abs_diff, max(distance) AS max_abs_diff
FROM (
    SELECT symbol, timeframe, unnest({_DIVERGING_INDICATORS}) AS feature,
        unnest([{", ".join(f"abs(p.{name} - s.{name})" for name in _DIVERGING_INDICATORS)}]) AS distance
    FROM processed p JOIN serving s USING (symbol, timeframe, open_time)
) GROUP BY ALL
"""
