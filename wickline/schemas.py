"""Schemas of the input tables and of every pipeline stage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Maps column name to SQL type, in column order.
Fields = dict[str, str]

SERIES_KEY = ("symbol", "timeframe")
CANDLE_KEY = (*SERIES_KEY, "open_time")
OHLCV = ("open", "high", "low", "close", "volume")

# Signal names, indexed by class ID.
SIGNALS = ("neutral", "pump", "crash")
CLASSES = NEUTRAL, PUMP, CRASH = (0, 1, 2)

# The models in a bundle, in load and voting order.
MODELS = ("rf", "xgb", "lgbm")


def fields_of_type(names: Iterable[str], sql_type: str) -> Fields:
    """Map each column name to the same SQL type."""
    return dict.fromkeys(names, sql_type)


def numeric_columns(fields: Fields) -> tuple[str, ...]:
    """Return the names of the numeric columns, in schema order."""
    return tuple(
        name
        for name, sql_type in fields.items()
        if sql_type in ("double", "float", "bigint", "int")
    )


def to_ddl(fields: Fields) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in fields.items())


def validate_schema(df: DataFrame, fields: Fields, dataset_name: str) -> None:
    """Fail fast with a ``ValueError`` listing every column that is missing from ``df`` or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
        for name, sql_type in fields.items()
        if actual_types.get(name) != sql_type
    ]
    if mismatches:
        raise ValueError(
            f"Unexpected schema of {dataset_name}: {'; '.join(mismatches)}"
        )


SERIES_FIELDS = fields_of_type(SERIES_KEY, "string")
KEY_FIELDS = SERIES_FIELDS | {"open_time": "timestamp"}

# The twelve candle fields, in the order the exchange sends them.
CANDLE_FIELDS = {
    "open_time": "timestamp",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "close_time": "timestamp",
    "quote_asset_volume": "double",
    "number_of_trades": "bigint",
    "taker_buy_base_asset_volume": "double",
    "taker_buy_quote_asset_volume": "double",
    "ignore": "bigint",
}
RAW_FIELDS = SERIES_FIELDS | CANDLE_FIELDS

# Indicator columns shared by the batch and serving profiles, in stage schema order.
INDICATORS = (
    "return",
    "log_return",
    "volatility",
    "sma_14",
    "sma_50",
    "ema_14",
    "ema_50",
    "rsi",
    "macd",
    "macd_signal",
    "macd_hist",
    "bb_upper",
    "bb_lower",
    "bb_width",
)
FEATURES = (*numeric_columns(CANDLE_FIELDS), *INDICATORS)
SERVING_FEATURES = (*OHLCV, *INDICATORS)
# Array column with a row's features in its symbol's manifest order, used when feature lists differ between symbols.
FEATURE_VALUES = "feature_values"

LABEL_FIELDS = fields_of_type(("label", "label_binary"), "int")
PREDICTION_COLUMNS = tuple(f"pred_{model}" for model in MODELS)
PREDICTION_FIELDS = fields_of_type((*PREDICTION_COLUMNS, "pred_majority"), "int")
VOTE_COLUMNS = tuple(f"vote_{model}" for model in MODELS)
SIGNAL_FIELDS = {"signal": "string", "confidence": "double"} | fields_of_type(
    VOTE_COLUMNS, "int"
)
RESPONSE_FIELDS = {
    "request_id": "bigint",
    "coin": "string",
    "status": "string",
    "reason": "string",
    "signal": "string",
    "confidence": "double",
    "model_votes": "map<string,int>",
}

FORWARD_PREFIXES = ("target_close_shift_", "future_return_")


def forward_columns(horizon: int) -> tuple[str, ...]:
    """Return the column names for the close price and forward return ``horizon`` candles ahead."""
    return tuple(f"{prefix}{horizon}" for prefix in FORWARD_PREFIXES)


def processed_fields(horizon: int) -> Fields:
    """Return the processed stage schema: raw columns, indicators and the two forward targets."""
    return RAW_FIELDS | fields_of_type(
        (*INDICATORS, *forward_columns(horizon)), "double"
    )


def labeled_fields(horizon: int) -> Fields:
    """Return the labeled stage schema: the processed columns and both labels."""
    return processed_fields(horizon) | LABEL_FIELDS


def struct_array_type(fields: Fields) -> str:
    """Return the SQL type of an array of structs with the given fields."""
    struct_fields = ",".join(f"{name}:{sql_type}" for name, sql_type in fields.items())
    return f"array<struct<{struct_fields}>>"


SCORE_COLUMNS = tuple(f"score_{class_id}" for class_id in CLASSES)
NODE_FIELDS = {
    "feature_pos": "int",
    "threshold": "double",
    "left_child": "int",
    "right_child": "int",
}
NODE_FIELDS |= fields_of_type(SCORE_COLUMNS, "double")
# Trees fitted by this package also store each split's gain, which is used to compute feature importance.
FITTED_TREE_FIELDS = {
    "model": "string",
    "tree_id": "bigint",
    "nodes": struct_array_type(NODE_FIELDS | {"gain": "double"}),
}
SCALER_FIELDS = {
    "features": "array<string>",
    "scaler_mean": "array<double>",
    "scaler_scale": "array<double>",
}

INPUT_TABLES: dict[str, Fields] = {
    "candles": {"ingest_id": "bigint"} | RAW_FIELDS | {"ingested_at": "timestamp"},
    "trades": {
        "trade_id": "bigint",
        "symbol": "string",
        "trade_time": "timestamp",
        "price": "double",
        "qty": "double",
        "is_buyer_maker": "boolean",
        "received_at": "timestamp",
    },
    "kline_payloads": {
        "fetch_id": "bigint",
        **SERIES_FIELDS,
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "raw_csv_files": {
        "file_name": "string",
        "modified_at": "timestamp",
        "content": "string",
    },
    "signal_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "coin": "string",
        "candles": struct_array_type(fields_of_type(OHLCV, "double")),
    },
    "watchlist": {"symbol": "string", "added_at": "timestamp"},
    "model_bundles": {"symbol": "string", "trained_at": "timestamp"} | SCALER_FIELDS,
    "model_trees": {
        "tree_id": "bigint",
        "symbol": "string",
        "model": "string",
        "nodes": struct_array_type(NODE_FIELDS),
    },
    "vote_log": {
        "vote_id": "bigint",
        **KEY_FIELDS,
        "model": "string",
        "vote": "int",
        "scored_at": "timestamp",
    },
}
