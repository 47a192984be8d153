"""Queries that run the streaming jobs over the stored tables.

Candles, trades and votes are replayed in arrival order, in two halves. The job restarts from its checkpoint for the
second half, as it would under a scheduler.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.candles import deduplicate_candles
from wickline.operators.requests import flatten_responses
from wickline.operators.selection import filter_series
from wickline.plans.train import train_for_serving
from wickline.schemas import CANDLE_FIELDS, SIGNAL_FIELDS
from wickline.session import run_concurrently, new_scratch_dir
from wickline.settings import DEFAULT_TIMEFRAME
from wickline.sources.tables import read_bundles, read_table, stream_table
from wickline.streaming import accuracy, candles, messages, trades
from wickline.streaming.replay import TableReplay, compute_even_split_times
from wickline.streaming.sinks import await_all_queries
from wickline.streaming.tables import LiveTables
from wickline.workspace import Workspace


def _create_two_part_replay(df: DataFrame, arrival_col: str) -> TableReplay:
    return TableReplay(
        df,
        arrival_col,
        compute_even_split_times(df, arrival_col, 2),
        new_scratch_dir(df.sparkSession),
    )


def _create_candle_replay(landing_df: DataFrame) -> TableReplay:
    return _create_two_part_replay(landing_df, "ingested_at")


def _create_trade_replay(spark: SparkSession, data_dir: str) -> TableReplay:
    return _create_two_part_replay(read_table(spark, data_dir, "trades"), "received_at")


def _process_available_trades(tables: LiveTables, trade_stream: DataFrame) -> None:
    await_all_queries(
        [
            trades.start_bars_stream(tables, trade_stream, DEFAULT_TIMEFRAME),
            trades.start_rejected_trades_stream(tables, trade_stream),
        ]
    )


def stream_ingest_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert candles from streamed exchange responses and return the latest closed version of each."""
    tables = LiveTables(Workspace.scratch(spark))
    await_all_queries(
        [
            messages.start_ingest_stream(
                tables, stream_table(spark, data_dir, "kline_payloads")
            )
        ]
    )
    return tables.raw.read().drop("revision")


def stream_request_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one response for each streamed signal request."""
    tables = LiveTables(Workspace.scratch(spark))
    bundles = read_bundles(spark, data_dir)
    await_all_queries(
        [
            messages.start_responses_stream(
                tables,
                stream_table(spark, data_dir, "signal_requests"),
                lambda: bundles,
            )
        ]
    )
    return flatten_responses(tables.responses.read())


def stream_ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into four-hour candles, excluding trades that arrive over an hour late."""
    tables = LiveTables(Workspace.scratch(spark))
    replay = _create_trade_replay(spark, data_dir)
    for _ in replay:
        _process_available_trades(tables, replay.stream())
    return (
        trades.read_finalized_bars(tables)
        .select("symbol", *CANDLE_FIELDS)
        .drop("ignore")
    )


def stream_trades_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into four-hour candles and return their serving indicators."""
    tables = LiveTables(Workspace.scratch(spark))
    replay = _create_trade_replay(spark, data_dir)
    for _ in replay:
        _process_available_trades(tables, replay.stream())
        await_all_queries([trades.start_bar_features_stream(tables)])
    return tables.bar_features.read().drop("timeframe", "revision")


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving indicators for every candle that arrived closed and on time."""
    tables = LiveTables(Workspace.scratch(spark))
    replay = _create_candle_replay(read_table(spark, data_dir, "candles"))
    for _ in replay:
        await_all_queries(
            [
                candles.start_features_stream(tables, replay.stream()),
                candles.start_rejected_candles_stream(tables, replay.stream()),
            ]
        )
    return tables.features.read().drop("revision")


def stream_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each streamed candle once six subsequent candles have arrived."""
    tables = LiveTables(Workspace.scratch(spark))
    replay = _create_candle_replay(read_table(spark, data_dir, "candles"))
    for _ in replay:
        await_all_queries([candles.start_labels_stream(tables, replay.stream())])
    return tables.labels.read().drop("revision")


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed four-hour candle with the saved models and return its signal."""
    tables = LiveTables(Workspace.scratch(spark))
    bundles = read_bundles(spark, data_dir)
    replay = _create_candle_replay(
        filter_series(
            read_table(spark, data_dir, "candles"), timeframe=DEFAULT_TIMEFRAME
        )
    )
    for _ in replay:
        await_all_queries(
            [candles.start_signals_stream(tables, replay.stream(), lambda: bundles)]
        )
    return (
        tables.signals.read()
        .filter("status = 'ok'")
        .select("symbol", "open_time", *SIGNAL_FIELDS)
    )


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily accuracy by joining streamed votes with labels that become available later."""
    tables = LiveTables(Workspace.scratch(spark))
    candle_replay, vote_replay = run_concurrently(
        spark,
        lambda: _create_candle_replay(read_table(spark, data_dir, "candles")),
        lambda: _create_two_part_replay(
            read_table(spark, data_dir, "vote_log"), "scored_at"
        ),
    )
    for _ in zip_longest(candle_replay, vote_replay):
        await_all_queries([candles.start_labels_stream(tables, candle_replay.stream())])
        await_all_queries(
            [accuracy.start_accuracy_stream(tables, vote_replay.stream())]
        )
    return accuracy.daily_accuracy(tables)


def stream_bundle_swap(
    spark: SparkSession, data_dir: str, retrain_at: Sequence[datetime] | None = None
) -> DataFrame:
    """Score every accepted watchlist candle in a single stream that keeps running while its models are retrained.

    At each time in ``retrain_at`` (by default one third and two thirds through the feed's time range), the models are
    retrained on all data received so far. Each candle is scored out of sample, by the bundle in ``bundle_revision``.
    Until its symbol has a bundle, ``status`` is ``no_bundle`` and the signal is null.
    """
    workspace = Workspace.scratch(spark)
    tables = LiveTables(workspace)
    watchlist = read_table(spark, data_dir, "watchlist")
    landing_df = filter_series(
        read_table(spark, data_dir, "candles"), watchlist, DEFAULT_TIMEFRAME
    )
    split_times = (
        compute_even_split_times(landing_df, "ingested_at", 3)
        if retrain_at is None
        else retrain_at
    )
    replay = TableReplay(landing_df, "ingested_at", split_times, new_scratch_dir(spark))
    trigger = {"processingTime": "200 milliseconds"}
    scoring_query = candles.start_signals_stream(
        tables, replay.stream(), workspace.bundles.load, trigger=trigger
    )
    try:
        for part_index in replay:
            scoring_query.processAllAvailable()
            if part_index + 1 < len(replay):
                arrived_df = replay.arrived()
                train_for_serving(
                    workspace,
                    deduplicate_candles(candles.filter_accepted_candles(arrived_df)),
                    source=arrived_df,
                )
    finally:
        scoring_query.stop()
    return tables.signals.read().select(
        "symbol", "open_time", "status", "bundle_revision", *SIGNAL_FIELDS
    )
