"""Deduplication, upserts and data quality checks for stored candles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import finite_or_null
from wickline.functions.timeframes import MICROS_PER_MILLISECOND, add_micros
from wickline.operators.blocks import (
    BLOCK_COL,
    BLOCK_KEY,
    BLOCK_WINDOW,
    borrowed_rows,
    repartition_by_block,
    with_position_from_keys,
    with_block,
    drop_overlap_rows,
)
from wickline.operators.selection import (
    get_latest_records,
    filter_series,
    create_symbols_df,
)
from wickline.schemas import (
    CANDLE_FIELDS,
    CANDLE_KEY,
    RAW_FIELDS,
    SERIES_KEY,
    numeric_columns,
)
from wickline.settings import FETCH_LIMIT


def with_finite_values(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {
            name: finite_or_null(f"`{name}`")
            for name, sql_type in df.dtypes
            if sql_type == "double"
        }
    )


def deduplicate_candles(landing_df: DataFrame) -> DataFrame:
    """Return the latest ingested version of each candle in the landing table, with non-finite values set to null."""
    return with_finite_values(get_latest_records(landing_df, CANDLE_KEY, ["ingest_id"]))


def _deduplicate_with_counts(landing_df: DataFrame) -> DataFrame:
    """Like ``deduplicate_candles``, adding each candle's row count ``n_rows`` and distinct count ``n_versions``."""
    value_columns = [name for name in landing_df.columns if name not in CANDLE_KEY]
    versions_df = landing_df.groupBy(*landing_df.columns).count()
    candles = versions_df.groupBy(*CANDLE_KEY).agg(
        *[F.expr(f"max_by(`{name}`, ingest_id) AS `{name}`") for name in value_columns],
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
    )
    return with_finite_values(candles)


def compact(landing_df: DataFrame) -> DataFrame:
    """Deduplicate candles and add their version count, position in the series and whether they had closed at ingestion.

    The values are shuffled and sorted only once: deduplication and row numbering share the same order within a block.
    """
    is_closed = F.expr("ingested_at > close_time AS is_closed")
    latest_df = (
        repartition_by_block(with_block(landing_df))
        .selectExpr(
            "*",
            f"bigint(dense_rank() OVER ({BLOCK_WINDOW}, ingest_id)) AS versions_so_far",
            f"lead(open_time) OVER ({BLOCK_WINDOW}, ingest_id) AS next_time",
        )
        .filter("next_time IS DISTINCT FROM open_time")
        .selectExpr(
            "*",
            f"versions_so_far - lag(versions_so_far, 1, 0) OVER ({BLOCK_WINDOW}) AS n_versions",
        )
    )
    candles = with_position_from_keys(
        with_finite_values(latest_df), landing_df.select(*CANDLE_KEY).distinct()
    )
    return candles.select(*RAW_FIELDS, "ingest_id", "n_versions", "position", is_closed)


def get_latest_candles(candles: DataFrame, limit: int = FETCH_LIMIT) -> DataFrame:
    """Return the latest ``limit`` candles of each series, with ``recency`` 1 for the latest."""
    return _top_n_per_series(candles, F.desc("open_time"), limit, "recency")


def get_earliest_candles(candles: DataFrame, limit: int) -> DataFrame:
    """Return the earliest ``limit`` candles of each series, with ``rank`` 1 for the earliest."""
    return _top_n_per_series(candles, F.asc("open_time"), limit, "rank")


def _top_n_per_series(
    candles: DataFrame, order_by: Column, limit: int, rank_col: str
) -> DataFrame:
    """Take the top ``limit`` rows per block and then per series, to avoid shuffling a whole long series to one task."""
    df = with_block(candles)
    for partition_keys in (BLOCK_KEY, SERIES_KEY):
        df = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_keys).orderBy(order_by)),
        )
        df = df.filter(F.col(rank_col) <= limit)
    return df.drop(BLOCK_COL)


def find_gaps(candles: DataFrame) -> DataFrame:
    """Return the time gaps between consecutive candles of each series."""
    times_df = with_block(candles.select(*CANDLE_KEY, "close_time"))
    padded_df = repartition_by_block(
        times_df, borrowed_rows(repartition_by_block(times_df), behind=0, ahead=1)
    )
    return (
        drop_overlap_rows(
            padded_df.selectExpr(
                "*", f"lead(open_time) OVER ({BLOCK_WINDOW}) AS gap_end"
            )
        )
        .withColumn(
            "gap_start", add_micros(F.col("close_time"), MICROS_PER_MILLISECOND)
        )
        .filter("gap_end > gap_start")
        .selectExpr(
            *SERIES_KEY,
            "open_time AS after_open_time",
            "gap_start",
            "gap_end",
            f"(unix_micros(gap_end) - unix_micros(gap_start)) DIV {MICROS_PER_MILLISECOND} AS gap_ms",
        )
    )


def build_quality_report(landing_df: DataFrame) -> DataFrame:
    """Count the rows, versions and unique candles per series, and the deduplicated candles that fail each check."""
    failure_conditions = {
        "n_unfinished": "ingested_at <= close_time",
        "n_missing": " OR ".join(
            f"`{name}` IS NULL" for name in numeric_columns(CANDLE_FIELDS)
        ),
        "n_bad_range": "high < greatest(low, open, close) OR low > least(open, close)",
        "n_bad_sign": "close <= 0 OR volume < 0",
    }
    return (
        _deduplicate_with_counts(landing_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_versions").alias("n_versions"),
            F.count("*").alias("n_candles"),
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in failure_conditions.items()
            ],
        )
    )


def check_availability(
    watchlist: DataFrame, landing_df: DataFrame, manifests: DataFrame, timeframe: str
) -> DataFrame:
    """Report whether each watchlist symbol has the candles and the feature manifest required for a run."""
    candle_stats_df = (
        filter_series(landing_df, watchlist, timeframe)
        .groupBy("symbol")
        .agg(
            F.count_distinct("open_time").alias("stored"),
            F.max("open_time").alias("last_open_time"),
        )
    )
    manifest_symbols_df = manifests.filter("size(features) > 0").select(
        "symbol", F.lit(True).alias("listed")
    )
    return (
        create_symbols_df(watchlist.sparkSession, watchlist)
        .join(candle_stats_df, "symbol", "left")
        .join(manifest_symbols_df, "symbol", "left")
        .selectExpr(
            "symbol",
            "coalesce(stored, 0) AS n_candles",
            "last_open_time",
            "listed IS NOT NULL AS has_manifest",
            "CASE WHEN stored IS NULL THEN 'no_candles' WHEN listed THEN 'ready' ELSE 'no_manifest' END AS status",
        )
    )


def get_stored_versions(landing_df: DataFrame) -> DataFrame:
    """Return the deduplicated candles with their ingestion time as ``version_time``."""
    return deduplicate_candles(landing_df).select(
        *RAW_FIELDS, F.col("ingested_at").alias("version_time")
    )


def get_fetched_changes(stored_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Return each candle's latest fetched version: ``inserted`` if new, ``updated`` if not older than the stored one."""
    fetched_df = get_latest_records(decoded_df, CANDLE_KEY, ["fetch_id", "position"])
    stored_times_df = stored_df.select(
        *CANDLE_KEY, F.col("version_time").alias("stored_at")
    )
    return (
        fetched_df.join(stored_times_df.hint("merge"), list(CANDLE_KEY), "left")
        .filter("stored_at IS NULL OR fetched_at >= stored_at")
        .select(
            *RAW_FIELDS,
            F.col("fetched_at").alias("version_time"),
            F.expr("IF(stored_at IS NULL, 'inserted', 'updated') AS action"),
        )
    )


def upsert_fetched_candles(stored_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Return the stored candles with the inserts and updates from ``get_fetched_changes`` applied."""
    versions_df = stored_df.unionByName(
        get_fetched_changes(stored_df, decoded_df), allowMissingColumns=True
    )
    return get_latest_records(versions_df, CANDLE_KEY, ["action"]).select(*RAW_FIELDS)
