"""DuckDB SQL equivalents of the labeling queries."""

from wickline.queries.candles_sql import ohlcv_bars_sql
from wickline.queries.indicators_sql import PROCESSED_CTE, indicators_cte
from wickline.queries.ingestion_sql import CURRENT_CTE

_LABEL_COLUMNS_SQL = """
    CASE WHEN future_return_6 > 0.03 THEN 1 WHEN future_return_6 < -0.03 THEN 2 ELSE 0 END AS label,
    CASE WHEN future_return_6 > 0.03 THEN 1 WHEN future_return_6 < -0.03 THEN -1 ELSE 0 END AS label_binary"""

LABELED_CTE = (
    f"{PROCESSED_CTE}, labeled AS (SELECT *, {_LABEL_COLUMNS_SQL} FROM processed)"
)

OUTCOMES_CTE = f"""
outcomes AS (
    SELECT *, (target_close_shift_6 - close) / nullif(close, 0) AS future_return_6, {_LABEL_COLUMNS_SQL} FROM (
        SELECT symbol, timeframe, open_time, close,
            lead(close, 6) OVER (PARTITION BY symbol, timeframe ORDER BY open_time) AS target_close_shift_6
        FROM current
    )
)"""

FORWARD_LABELS = f"WITH {CURRENT_CTE}, {OUTCOMES_CTE} SELECT * FROM outcomes"
LABELED_DATASET = f"WITH RECURSIVE {LABELED_CTE} SELECT * FROM labeled"

_FIRST_RUN_SQL = LABELED_DATASET.replace(
    "FROM candles", "FROM candles WHERE ingested_at < '2024-04-01 00:00:00+00'"
)
LABELED_INCREMENTAL = f"""
SELECT whole.*, earlier.label IS NOT NULL AS in_first_run
FROM ({LABELED_DATASET}) whole LEFT JOIN ({_FIRST_RUN_SQL}) earlier USING (symbol, timeframe, open_time)
"""

TRADES_TO_LABEL_SUMMARY = f"""
WITH RECURSIVE bars AS (SELECT *, '4h' AS timeframe FROM ({ohlcv_bars_sql("trades", "4 hours")})),
{indicators_cte("batch", "bars", serving=False)}
SELECT symbol, label, ['neutral', 'pump', 'crash'][label + 1] AS signal, count(*) AS n_candles, avg(rsi) AS mean_rsi
FROM (SELECT *, {_LABEL_COLUMNS_SQL} FROM batch QUALIFY n > 49 AND n <= max(n) OVER (PARTITION BY symbol) - 6)
GROUP BY symbol, label
"""

LABEL_THRESHOLD_SWEEP = f"""
WITH {CURRENT_CTE}, changes AS (
    SELECT *, (lead(close, horizon) OVER (PARTITION BY symbol, timeframe, horizon ORDER BY open_time) - close)
        / nullif(close, 0) AS r
    FROM (SELECT *, unnest([3, 6, 12, 24]) AS horizon FROM current)
)
SELECT symbol, timeframe, horizon, threshold_pct, count(*) FILTER (abs(r) <= threshold_pct / 100) AS n_neutral,
    count(*) FILTER (r > threshold_pct / 100) AS n_pump, count(*) FILTER (r < -threshold_pct / 100) AS n_crash,
    count(*) FILTER (r IS NULL) AS n_unknown
FROM (SELECT *, unnest([1, 2, 3, 5]) AS threshold_pct FROM changes) GROUP BY ALL
"""
