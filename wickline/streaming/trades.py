"""Aggregate a live trade feed into candles and compute indicators on them.

A watermark would silently drop trades from files read out of order. Instead, accepted trades are persisted to a
table and each micro-batch recomputes the candles it affects, so files can arrive in any order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.timeframes import (
    MICROS_PER_MILLISECOND,
    bucket_start,
    add_micros,
)
from wickline.operators.bars import (
    TRADE_KEY,
    as_raw_candles,
    is_valid_trade,
    trade_aggregates,
)
from wickline.session import materialize
from wickline.streaming.candles import SERVING_SPEC, start_stateful_indicator_stream
from wickline.streaming.series_state import ALLOWED_LATENESS_MICROS
from wickline.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    start_foreach_batch,
    start_upsert_stream,
)
from wickline.streaming.tables import LiveTables

_BAR_KEY_COLUMNS = ["symbol", "open_time"]


def _rejection_reason() -> Column:
    is_late = F.col("received_at") > add_micros(
        F.col("trade_time"), ALLOWED_LATENESS_MICROS
    )
    return F.when(~is_valid_trade(), "invalid").when(is_late, "late")


def start_bars_stream(
    tables: LiveTables,
    trades_df: DataFrame,
    timeframe: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that deduplicates valid, on-time trades and aggregates them into candles."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables.accepted_trades.upsert(batch_df, batch_id)
        if batch_id > 0:
            batch_df = batch_df.unionByName(
                _filter_to_affected_bars(
                    tables.accepted_trades.versions(before=batch_id), batch_df
                )
            )
        agg_exprs = *trade_aggregates(), F.max("received_at").alias("arrived_at")
        bars_df = as_raw_candles(
            batch_df.dropDuplicates(list(TRADE_KEY))
            .groupBy(*_BAR_KEY_COLUMNS)
            .agg(*agg_exprs),
            timeframe,
        )
        # Write each symbol's candles to a single file so that downstream streams read them in the same micro-batch.
        tables.bars.upsert(bars_df.repartition("symbol"), batch_id)

    accepted_df = trades_df.filter(_rejection_reason().isNull()).withColumn(
        "open_time", bucket_start(F.col("trade_time"), timeframe)
    )
    return start_foreach_batch(accepted_df, tables.bars, trigger, write_batch)


def _filter_to_affected_bars(
    stored_trades_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Return the stored trades that belong to candles affected by the batch.

    The time range filter lets the scan skip nearly all other trades.
    """
    bar_keys_df = materialize(batch_df.select(*_BAR_KEY_COLUMNS).distinct())
    min_micros, max_micros = bar_keys_df.agg(
        F.unix_micros(F.min("open_time")), F.unix_micros(F.max("open_time"))
    ).first()
    in_time_range = F.col("open_time").between(
        *(
            F.timestamp_micros(F.lit(bound).cast("long"))
            for bound in (min_micros, max_micros)
        )
    )
    return (
        stored_trades_df.filter(in_time_range)
        .join(bar_keys_df, _BAR_KEY_COLUMNS, "left_semi")
        .drop("revision")
    )


def start_rejected_trades_stream(
    tables: LiveTables, trades_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that quarantines invalid and late trades with their rejection reason."""
    rejected_df = trades_df.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    return start_upsert_stream(rejected_df, tables.refused_trades, trigger)


def start_bar_features_stream(
    tables: LiveTables, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that computes serving indicators from the change feed of the ``bars`` table."""
    changes_df = tables.bars.changes().withColumnRenamed("revision", "version")
    return start_stateful_indicator_stream(
        changes_df,
        SERVING_SPEC,
        tables.bar_features,
        trigger,
        lambda update, _: update.results(),
    )


def read_finalized_bars(
    tables: LiveTables, processed_until: datetime | None = None
) -> DataFrame:
    """Return the candles that can no longer change once the feed has been read up to ``processed_until``.

    If ``processed_until`` is None, the feed is assumed to have ended and all candles are returned.
    """
    bars_df = tables.bars.read()
    if processed_until is None:
        return bars_df
    return bars_df.filter(
        add_micros(
            F.col("close_time"), MICROS_PER_MILLISECOND + ALLOWED_LATENESS_MICROS
        )
        <= processed_until
    )
