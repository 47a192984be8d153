"""Parse raw candle responses from the exchange. Each is a JSON array of twelve-element arrays, or an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import parse_number
from wickline.operators.selection import get_latest_records
from wickline.schemas import CANDLE_FIELDS, INPUT_TABLES, OHLCV, SERIES_KEY

REJECTED_RESPONSE_FIELDS = INPUT_TABLES["kline_payloads"] | {"reason": "string"}

_FIELD_POSITIONS = {name: i for i, name in enumerate(CANDLE_FIELDS)}
_MAX_EPOCH_MILLIS = 10**14
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_IS_VALID = "status IN ('ok', 'empty')"


def validate_responses(payloads_df: DataFrame) -> DataFrame:
    """Return one row per fetch with its ``status`` and either string ``rows`` (if valid) or the raw ``body`` (if not).

    The status is the first of ``http_error``, ``bad_json``, ``bad_row``, ``empty`` and ``ok`` that applies. A valid row
    has twelve values, and both of its timestamps are JSON integers within range.
    """
    time_exprs = [
        f"row[{_FIELD_POSITIONS[name]}]" for name in ("open_time", "close_time")
    ]
    row_checks = [f"size(row) = {len(CANDLE_FIELDS)}"] + [
        f"NOT startswith({expr}, ' ') AND try_cast({expr} AS bigint) BETWEEN 0 AND {_MAX_EPOCH_MILLIS}"
        for expr in time_exprs
    ]
    status = (
        F.when(F.expr("http_status IS DISTINCT FROM 200"), "http_error")
        .when(F.expr("size(rows) = 0"), "empty")
        .when(F.expr(f"forall(rows, row -> {' AND '.join(row_checks)})"), "ok")
        .when(_parse_json_strict("array<string>", '["end"]').isNull(), "bad_json")
        .otherwise("bad_row")
    )
    return (
        payloads_df.dropDuplicates(["fetch_id"])
        .withColumn("rows", _parse_json_strict("array<array<string>>", '[["end"]]'))
        .withColumn("status", status)
        .withColumns(
            {
                "rows": F.expr(f"IF({_IS_VALID}, rows, NULL)"),
                "body": F.expr(f"IF({_IS_VALID}, NULL, body)"),
            }
        )
    )


def _parse_json_strict(sql_type: str, sentinel_json: str) -> Column:
    """Parse ``body`` as ``sql_type``, returning null unless it is exactly one JSON value of that type.

    Spark's parser reads ``1`` and ``"1"`` as the same string and ignores content after the first value. Inserting a
    space after every quote addresses both: strings now start with a space while numbers don't, and the body can't spoof
    the appended sentinel, which has no such space. The parser reaches the sentinel only if there is no trailing content.
    """
    padded_body = F.replace("body", F.lit('"'), F.lit('" '))
    elements = F.from_json(
        F.concat(F.lit("["), padded_body, F.lit(f",{sentinel_json}]")),
        f"array<{sql_type}>",
        _STRICT_JSON_OPTIONS,
    )
    sentinel = F.from_json(F.lit(sentinel_json), sql_type)
    # Bind the result to a lambda variable so that the JSON is parsed only once.
    return F.transform(
        F.array(elements),
        lambda parsed: F.when(F.get(parsed, 1) == sentinel, F.get(parsed, 0)),
    )[0]


def get_rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their body and rejection reason."""
    return (
        validated_df.filter(f"NOT {_IS_VALID}")
        .withColumnRenamed("status", "reason")
        .select(*REJECTED_RESPONSE_FIELDS)
    )


def get_latest_valid_responses(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid response for each series, even if it is empty."""
    return get_latest_records(validated_df.filter(_IS_VALID), SERIES_KEY, ["fetch_id"])


def decode_responses(validated_df: DataFrame) -> DataFrame:
    """Explode valid responses into typed candles. Unparseable numbers become null and the candle is retained."""
    exploded_df = validated_df.select(
        "fetch_id",
        "fetched_at",
        *SERIES_KEY,
        F.posexplode("rows").alias("position", "row"),
    )
    row = F.col("row")
    parsed_cols = [_parse_field(row, name).alias(name) for name in CANDLE_FIELDS]
    decoded_df = exploded_df.select(
        "fetch_id", "position", *SERIES_KEY, *parsed_cols, "fetched_at"
    )
    return decoded_df.withColumn("is_closed", F.expr("close_time < fetched_at"))


def audit_responses(validated_df: DataFrame) -> DataFrame:
    """Return each response's status and, if valid, its counts of all candles and of those missing an OHLCV value."""

    def has_null_ohlcv(row: Column) -> Column:
        return F.array_contains(
            F.array(*[_parse_field(row, name).isNull() for name in OHLCV]), True
        )

    return validated_df.select(
        "fetch_id",
        *SERIES_KEY,
        "status",
        F.array_size("rows").cast("bigint").alias("n_candles"),
        F.array_size(F.filter("rows", has_null_ohlcv))
        .cast("bigint")
        .alias("n_unreadable"),
    )


def _parse_field(row: Column, name: str) -> Column:
    text = row[_FIELD_POSITIONS[name]]
    sql_type = CANDLE_FIELDS[name]
    return (
        F.timestamp_millis(text.cast("bigint"))
        if sql_type == "timestamp"
        else parse_number(text, sql_type)
    )
