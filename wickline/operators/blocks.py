"""Skew-resistant window operations and joins for time series of any length.

A window partitioned by series would put an entire series, possibly a third of all rows, into one task. Instead, each
series is split by time into blocks of at most ``BLOCK_ROWS`` candles, and windows are partitioned by block. The context
a block needs from the rest of its series, such as adjacent rows or its row offset, is computed on a table with a
bounded number of rows per block.

All functions expect rows to be unique by symbol, timeframe and open time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.timeframes import candle_seconds
from wickline.schemas import SERIES_KEY
from wickline.session import repartition_for_compute
from wickline.settings import BLOCK_ROWS, BROADCAST_ROWS

BLOCK_COL = "_block"
# True for the overlap rows from ``borrowed_rows``, and null for a block's own rows.
IS_OVERLAP_COL = "_borrowed"
BLOCK_KEY = (*SERIES_KEY, BLOCK_COL)
# Window specification over the rows of one block.
BLOCK_WINDOW = f"PARTITION BY {', '.join(BLOCK_KEY)} ORDER BY open_time NULLS LAST"

_SERIES_WINDOW = f"PARTITION BY {', '.join(SERIES_KEY)}"
# Number of key-only rows that take as much memory as one lookup row.
_KEYS_PER_ROW = 10


def block_number(df: DataFrame) -> Column:
    """Return each row's block number, which increases with time. Unknown timeframes are treated as one second."""
    block_seconds = (
        f"coalesce({candle_seconds('timeframe')}, 1) * {BLOCK_ROWS.of(df.sparkSession)}"
    )
    return F.expr(f"floor(unix_seconds(open_time) / ({block_seconds}))")


def with_block(df: DataFrame) -> DataFrame:
    """Add the block number column."""
    return df.withColumn(BLOCK_COL, block_number(df))


def repartition_by_block(blocked_df: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
    """Repartition by block key, co-locating each block's rows with the matching rows of ``extra_dfs``.

    Each input is shuffled separately, so the large one doesn't wait for the extras derived from it. Spark unions
    co-partitioned inputs in place and then skips the final shuffle.
    """
    df = repartition_for_compute(blocked_df, *BLOCK_KEY)
    for extra_df in extra_dfs:
        df = df.unionByName(
            repartition_for_compute(extra_df, *BLOCK_KEY), allowMissingColumns=True
        )
    return repartition_for_compute(df, *BLOCK_KEY) if extra_dfs else df


def sort_within_blocks(blocks: DataFrame) -> DataFrame:
    """Sort the output of ``repartition_by_block`` in ``BLOCK_WINDOW`` order. The sort is free after such a window."""
    return blocks.sortWithinPartitions(*BLOCK_KEY, F.asc_nulls_last("open_time"))


def filter_multi_block_series(df: DataFrame, source: DataFrame) -> DataFrame:
    """Filter to a superset of the series that span multiple blocks in ``source``, a stored table with all their keys.

    Unlike a join, a filter is pushed down through version deduplication to the scan. If there are too many such series
    to list in one predicate, all rows are returned.
    """
    time_ranges = source.groupBy(*SERIES_KEY).agg(
        F.array(F.min("open_time"), F.max("open_time")).alias("ends")
    )
    boundary_blocks = with_block(
        time_ranges.select(*SERIES_KEY, F.explode("ends").alias("open_time"))
    )
    series_flags = boundary_blocks.groupBy(*SERIES_KEY).agg(
        (F.min(BLOCK_COL) < F.max(BLOCK_COL)).alias("is_divided")
    )
    hash_expr = f"xxhash64({', '.join(SERIES_KEY)})"
    max_series = BROADCAST_ROWS.of(df.sparkSession)
    hashes = [
        f"{value}L"
        for (value,) in series_flags.filter("is_divided")
        .selectExpr(hash_expr)
        .take(max_series + 1)
    ]
    if len(hashes) > max_series:
        return df
    return df.filter(f"{hash_expr} IN ({', '.join(hashes)})" if hashes else "false")


def borrowed_rows(blocks: DataFrame, behind: int, ahead: int) -> DataFrame:
    """Return overlap rows for each block: copies of the ``behind`` preceding rows and the ``ahead`` following rows.

    Expects the output of ``repartition_by_block``. With the overlap, a window frame within these bounds gives the same
    result over a block as over the whole series, even if adjacent blocks are sparse. ``drop_overlap_rows`` removes it.
    """
    value_cols = [f"`{name}`" for name in blocks.columns if name != BLOCK_COL]
    near_boundary = f"lead(1, {behind}) OVER ({BLOCK_WINDOW}) IS NULL OR lag(1, {ahead}) OVER ({BLOCK_WINDOW}) IS NULL"
    ordered_window = f"{_SERIES_WINDOW} ORDER BY open_time"
    full_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    has_neighbours = (
        f"min({BLOCK_COL}) OVER ({full_window}) < max({BLOCK_COL}) OVER ({full_window})"
    )
    overlap_window = (
        f"{ordered_window} ROWS BETWEEN {ahead} PRECEDING AND {behind} FOLLOWING"
    )
    return (
        blocks.selectExpr("*", f"{near_boundary} AS near_end")
        .filter("near_end")
        .selectExpr("*", f"{has_neighbours} AS has_neighbours")
        .filter("has_neighbours")
        .selectExpr("*", f"collect_set({BLOCK_COL}) OVER ({overlap_window}) AS readers")
        .selectExpr(
            *value_cols,
            f"explode(array_remove(readers, {BLOCK_COL})) AS {BLOCK_COL}",
            f"true AS {IS_OVERLAP_COL}",
        )
    )


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop the overlap rows and their marker column, keeping each block's own rows."""
    return df.filter(f"{IS_OVERLAP_COL} IS NULL").drop(IS_OVERLAP_COL)


def with_position(df: DataFrame) -> DataFrame:
    """Add ``position``, the zero-based row number by time within the series, and ``series_rows``, the series length."""
    return with_position_from_keys(repartition_by_block(with_block(df)), df)


def with_position_from_keys(blocks: DataFrame, keys: DataFrame) -> DataFrame:
    """Like ``with_position``, for ``repartition_by_block`` output. Counts come from ``keys``, one key per row."""
    offsets = (
        with_block(keys)
        .groupBy(*BLOCK_KEY)
        .count()
        .selectExpr(
            *BLOCK_KEY,
            f"sum(count) OVER ({_SERIES_WINDOW} ORDER BY {BLOCK_COL}) - count AS position",
            f"sum(count) OVER ({_SERIES_WINDOW}) AS series_rows",
        )
    )
    position = F.expr(f"position + row_number() OVER ({BLOCK_WINDOW}) - 1")
    joined = blocks.join(offsets.hint("shuffle_hash"), list(BLOCK_KEY))
    return joined.withColumn("position", position).drop(BLOCK_COL)


def fits_broadcast(lookup: DataFrame, n_rows: int | None = None) -> bool:
    """Return whether a narrow table is small enough to broadcast. Runs a count unless ``n_rows`` is given."""
    return (lookup.count() if n_rows is None else n_rows) <= BROADCAST_ROWS.of(
        lookup.sparkSession
    )


def broadcast_keys_if_small(keys: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a key-only table if ``n_rows``, an upper bound on its row count, is small enough."""
    return (
        F.broadcast(keys)
        if n_rows <= _KEYS_PER_ROW * BROADCAST_ROWS.of(keys.sparkSession)
        else keys
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join candles with a narrow lookup table that has one row per key, avoiding skew on the join key.

    The lookup is broadcast if its row count is small enough. Otherwise its rows are replicated to the blocks that need
    them and the join is salted by block number. Either side may be read twice, so pass stored or materialized tables.
    """
    if fits_broadcast(lookup, lookup_rows):
        return df.join(F.broadcast(lookup), list(keys), how)
    blocked_df = with_block(df)
    replicated_lookup = (
        blocked_df.select(*keys, BLOCK_COL)
        .distinct()
        .join(lookup.hint("merge"), list(keys))
    )
    return blocked_df.join(
        replicated_lookup.hint("merge"), [*keys, BLOCK_COL], how
    ).drop(BLOCK_COL)
