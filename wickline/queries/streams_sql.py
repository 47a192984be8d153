"""DuckDB SQL for the expected contents of the streaming output tables once all input has been processed."""

from wickline.queries.candles_sql import ohlcv_bars_sql
from wickline.queries.indicators_sql import SERVING_CTE, SERVING_COLUMNS_SQL
from wickline.queries.ingestion_sql import CANDLE_COLUMNS_SQL, CURRENT_CTE, DECODED_CTE
from wickline.queries.labels_sql import OUTCOMES_CTE
from wickline.queries.scoring_sql import (
    INVENTORY_CTE,
    REQUEST_SIGNALS,
    SERVED_CTE,
    SERVING_COLUMNS,
    scoring_cte,
)
from wickline.queries.votes_sql import SIGNAL_COLUMNS_SQL, VOTES_CTE

_ACCEPTED_CTE = CURRENT_CTE.replace(
    "FROM candles",
    "FROM candles WHERE ingested_at > close_time AND ingested_at <= close_time + INTERVAL 1 HOUR",
)

STREAM_INGEST_KLINES = f"""
WITH {DECODED_CTE}
SELECT symbol, timeframe, {CANDLE_COLUMNS_SQL}, fetch_id FROM decoded WHERE close_time < fetched_at
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY fetch_id DESC, position DESC) = 1
"""

STREAM_REQUEST_SIGNALS = REQUEST_SIGNALS

STREAM_OHLCV_BARS = ohlcv_bars_sql(
    "(FROM trades WHERE received_at <= trade_time + INTERVAL 1 HOUR)", "4 hours"
)

STREAM_TRADES_TO_FEATURES = f"""
WITH RECURSIVE current AS (SELECT *, '4h' AS timeframe FROM ({STREAM_OHLCV_BARS})), {SERVING_CTE}
SELECT symbol, open_time, {SERVING_COLUMNS_SQL} FROM serving
"""

STREAM_FEATURES = f"""
WITH RECURSIVE {_ACCEPTED_CTE}, {SERVING_CTE} SELECT symbol, timeframe, open_time, {SERVING_COLUMNS_SQL} FROM serving
"""

STREAM_LABELS = f"""
WITH {_ACCEPTED_CTE}, {OUTCOMES_CTE}
SELECT * FROM outcomes QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY open_time DESC) > 6
"""

STREAM_SIGNALS = f"""
WITH RECURSIVE {_ACCEPTED_CTE}, {SERVING_CTE}, {SERVED_CTE}, {INVENTORY_CTE},
live AS (SELECT * FROM served WHERE timeframe = '4h'), {scoring_cte("live", SERVING_COLUMNS)}
SELECT symbol, open_time, {SIGNAL_COLUMNS_SQL} FROM live_ballots
"""

STREAM_MODEL_ACCURACY = f"""
WITH {_ACCEPTED_CTE}, {OUTCOMES_CTE}, {VOTES_CTE}
SELECT timezone('UTC', open_time)::DATE AS day, timeframe, model, count(*) AS n_votes,
    count(*) FILTER (vote = label) AS n_correct, avg((vote = label)::INT) AS accuracy
FROM votes JOIN outcomes USING (symbol, timeframe, open_time) WHERE future_return_6 IS NOT NULL GROUP BY ALL
"""
