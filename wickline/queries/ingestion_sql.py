"""DuckDB SQL equivalents of the ingestion queries. Names ending in ``_CTE`` are shared WITH clause fragments."""

from wickline.schemas import CANDLE_FIELDS

_DOUBLE_COLUMNS = [
    name for name, sql_type in CANDLE_FIELDS.items() if sql_type == "double"
]
CANDLE_COLUMNS_SQL = ", ".join(f'"{name}"' for name in CANDLE_FIELDS)
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def _cast_candle_columns_sql(timestamp_template: str) -> str:
    """Return SQL that casts the string list ``v`` to the twelve candle columns.

    ``timestamp_template`` is the expression that parses a timestamp, with ``@`` as the placeholder for the raw value.
    """
    cast_templates = {
        "timestamp": timestamp_template,
        "double": f"CASE WHEN regexp_full_match(@, '{_DECIMAL_PATTERN}') AND isfinite(try_cast(@ AS DOUBLE))"
        " THEN try_cast(@ AS DOUBLE) END",
        "bigint": "CASE WHEN regexp_full_match(@, ' *[+-]?[0-9]+ *') THEN try_cast(@ AS BIGINT) END",
    }
    return ", ".join(
        cast_templates[sql_type].replace("@", f"v[{index}]") + f' AS "{name}"'
        for index, (name, sql_type) in enumerate(CANDLE_FIELDS.items(), start=1)
    )


CURRENT_CTE = f"""
current AS (
    SELECT * REPLACE ({", ".join(f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in _DOUBLE_COLUMNS)})
    FROM candles
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY ingest_id DESC) = 1
)"""

DECODED_CTE = f"""
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' END END AS items
    FROM (SELECT DISTINCT * FROM kline_payloads)
), responses AS (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN items IS NULL THEN 'bad_json'
        WHEN len(items) = 0 THEN 'empty'
        WHEN len(items) = len([
            item FOR item IN items IF json_array_length(item) = 12
                AND json_type(item -> 0) LIKE '%BIGINT' AND try_cast(item ->> 0 AS BIGINT) BETWEEN 0 AND 1e14
                AND json_type(item -> 6) LIKE '%BIGINT' AND try_cast(item ->> 6 AS BIGINT) BETWEEN 0 AND 1e14
        ]) THEN 'ok'
        ELSE 'bad_row' END AS status
    FROM parsed
), decoded AS (
    SELECT fetch_id, position, symbol, timeframe, fetched_at, {_cast_candle_columns_sql("make_timestamptz(@::BIGINT * 1000)")}
    FROM (
        SELECT *, unnest(items) ->> '$[*]' AS v, (generate_subscripts(items, 1) - 1)::INT AS position
        FROM responses WHERE status = 'ok'
    )
), ingested AS (
    SELECT * FROM decoded
    WHERE fetch_id IN (SELECT max(fetch_id) FROM responses WHERE status IN ('ok', 'empty') GROUP BY symbol, timeframe)
)"""

_CSV_TIME = (
    r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?\+00:00')"
    " THEN try_cast(@ AS TIMESTAMPTZ) END"
)
SCANNED_CTE = rf"""
files AS (
    SELECT *, unnest(regexp_extract(file_name, '^(.+)_([^_]+)_raw\.csv$', ['symbol', 'timeframe']))
    FROM raw_csv_files WHERE regexp_full_match(file_name, '.+_[^_]+_raw\.csv')
), scanned AS (
    SELECT * FROM (
        SELECT symbol, timeframe, {_cast_candle_columns_sql(_CSV_TIME)}
        FROM (SELECT *, string_split(unnest(regexp_split_to_array(content, '\r?\n')[2:]), ',') AS v FROM files)
        WHERE len(v) = 12
    ) WHERE open_time IS NOT NULL AND close_time IS NOT NULL
)"""

KLINE_DECODE = f"""
WITH {DECODED_CTE}
SELECT fetch_id, position, symbol, timeframe, {CANDLE_COLUMNS_SQL}, close_time < fetched_at AS is_closed FROM decoded
"""

FETCH_AUDIT = f"""
WITH {DECODED_CTE}
SELECT fetch_id, symbol, timeframe, status,
    CASE WHEN status IN ('ok', 'empty') THEN len(items) END AS n_candles,
    CASE WHEN status IN ('ok', 'empty') THEN (
        SELECT count(*) FROM decoded d WHERE d.fetch_id = r.fetch_id AND open + high + low + close + volume IS NULL
    ) END AS n_unreadable
FROM responses r
"""

INGEST_KLINES = f"WITH {DECODED_CTE} SELECT symbol, timeframe, fetch_id, position, {CANDLE_COLUMNS_SQL} FROM ingested"

STAGE_OVERWRITE = f"""
WITH {CURRENT_CTE}, {DECODED_CTE}
SELECT symbol, timeframe, {CANDLE_COLUMNS_SQL}, 'stored' AS origin FROM current ANTI JOIN ingested USING (symbol, timeframe)
UNION ALL
SELECT symbol, timeframe, {CANDLE_COLUMNS_SQL}, 'fetched' FROM ingested
QUALIFY position = max(position) OVER (PARTITION BY symbol, timeframe, open_time)
"""

CANDLE_UPSERT = f"""
WITH {CURRENT_CTE}, {DECODED_CTE}, fetched AS (
    SELECT * FROM decoded
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY fetch_id DESC, position DESC) = 1
), applied AS (
    SELECT f.*, CASE WHEN ingested_at IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM fetched f LEFT JOIN current USING (symbol, timeframe, open_time)
    WHERE ingested_at IS NULL OR fetched_at >= ingested_at
)
SELECT symbol, timeframe, {CANDLE_COLUMNS_SQL}, fetched_at AS version_time, action FROM applied
UNION ALL
SELECT symbol, timeframe, {CANDLE_COLUMNS_SQL}, ingested_at, 'kept'
FROM current ANTI JOIN applied USING (symbol, timeframe, open_time)
"""

CANDLE_COMPACTION = f"""
WITH {CURRENT_CTE}
SELECT symbol, timeframe, {CANDLE_COLUMNS_SQL}, ingest_id, n_versions,
    row_number() OVER (PARTITION BY symbol, timeframe ORDER BY open_time) - 1 AS position,
    ingested_at > close_time AS is_closed
FROM current
JOIN (SELECT symbol, timeframe, open_time, count(DISTINCT ingest_id) AS n_versions FROM candles GROUP BY ALL)
    USING (symbol, timeframe, open_time)
"""

CSV_SCAN = f"WITH {SCANNED_CTE} SELECT * FROM scanned"

SERIES_DISCOVERY = f"""
WITH {SCANNED_CTE}
SELECT file_name, symbol, timeframe, coalesce(strlen(content), 0) AS size_bytes,
    timeframe = '4h' AND symbol IN (SELECT symbol FROM watchlist) AS watched
FROM files
"""
