"""Read raw candles from CSV directories with one ``<symbol>_<timeframe>_raw.csv`` file per series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.numbers import parse_number
from wickline.operators.selection import Symbols
from wickline.schemas import CANDLE_FIELDS, CANDLE_KEY, RAW_FIELDS
from wickline.sources.csv_files import list_csv_folder, read_csv_folder

REJECTED_LINE_FIELDS = {
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
    "reason": "string",
}

_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?\+00:00\z"


def list_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """List the series files in a directory with their sizes, without opening them."""
    return list_csv_folder(spark, path, "raw").filter("symbol != ''")


def read_raw_lines(
    spark: SparkSession,
    path: str,
    symbols: Symbols = None,
    timeframe: str | None = None,
) -> DataFrame:
    """Parse the non-header lines of the selected series into typed columns with an ``is_good`` validity flag.

    A line is valid if it has twelve fields and both timestamps parse. Unparseable numbers become null and do not
    invalidate the line.
    """
    lines_df = (
        read_csv_folder(spark, path, "raw", symbols, timeframe)
        .lines()
        .filter("symbol != ''")
    )
    parsed_cols = {
        name: _parse_value(F.get("fields", i), sql_type)
        for i, (name, sql_type) in enumerate(CANDLE_FIELDS.items())
    }
    is_valid_sql = f"size(fields) = {len(CANDLE_FIELDS)} AND open_time IS NOT NULL AND close_time IS NOT NULL AS is_good"
    return lines_df.withColumns(parsed_cols).select(
        "file_name", "line_no", "line", *RAW_FIELDS, F.expr(is_valid_sql)
    )


def get_valid_rows(lines_df: DataFrame) -> DataFrame:
    """Return the candles from valid lines, including duplicates."""
    return lines_df.filter("is_good").select(*RAW_FIELDS)


def get_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine."""
    return lines_df.filter("NOT is_good").selectExpr(
        "file_name", "line_no", "line", "'malformed' AS reason"
    )


def deduplicate_and_flag_conflicts(df: DataFrame) -> DataFrame:
    """Deduplicate by candle key. Conflicting rows set ``disputed``, since the files don't record which is newer."""
    values = F.struct(*[name for name in RAW_FIELDS if name not in CANDLE_KEY])
    min_max_df = df.groupBy(*CANDLE_KEY).agg(
        F.min(values).alias("least"), F.max(values).alias("greatest")
    )
    return min_max_df.selectExpr(
        *CANDLE_KEY, "least.*", "least != greatest AS disputed"
    )


def get_conflicting_lines(lines_df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Return the valid lines to quarantine because their candle has conflicting duplicates."""
    conflicts_df = lines_df.filter("is_good").join(
        deduplicated_df.filter("disputed"), list(CANDLE_KEY), "left_semi"
    )
    return conflicts_df.selectExpr(
        "file_name", "line_no", "line", "'conflict' AS reason"
    )


def _parse_value(text: Column, sql_type: str) -> Column:
    if sql_type == "timestamp":
        return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    return parse_number(text, sql_type)
