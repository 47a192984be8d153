"""Named streaming jobs, each running one or more queries over files appended to the input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wickline.operators.bundles import Bundles
from wickline.sources.tables import stream_table
from wickline.streaming import accuracy, candles, messages, trades
from wickline.streaming.sinks import AVAILABLE_NOW, await_all_queries
from wickline.streaming.tables import LiveTables
from wickline.workspace import Workspace

# Queries per job, in dependency order: a query may read the output table of an earlier one.
STREAM_JOBS = {
    "ingest": ("raw",),
    "answers": ("responses",),
    "bars": ("refused_trades", "bars"),
    "bar-features": ("refused_trades", "bars", "bar_features"),
    "features": ("refused_candles", "features"),
    "signals": ("signals",),
    "labels": ("labels",),
    "accuracy": ("labels", "daily_accuracy"),
}


def run_stream_job(
    name: str,
    workspace: Workspace,
    data_dir: str,
    load_bundles: Callable[[], Bundles],
    timeframe: str,
    trigger_interval: str | None = None,
) -> None:
    """Resume a job from its checkpoints. Without a ``trigger_interval``, process the available data and stop."""
    tables = LiveTables(workspace)
    trigger = (
        {"processingTime": trigger_interval} if trigger_interval else AVAILABLE_NOW
    )

    def read_stream(table_name: str) -> DataFrame:
        return stream_table(workspace.spark, data_dir, table_name)

    query_factories = {
        "raw": lambda: messages.start_ingest_stream(
            tables, read_stream("kline_payloads"), trigger
        ),
        "responses": lambda: messages.start_responses_stream(
            tables, read_stream("signal_requests"), load_bundles, trigger
        ),
        "refused_trades": lambda: trades.start_rejected_trades_stream(
            tables, read_stream("trades"), trigger
        ),
        "bars": lambda: trades.start_bars_stream(
            tables, read_stream("trades"), timeframe, trigger
        ),
        "bar_features": lambda: trades.start_bar_features_stream(tables, trigger),
        "refused_candles": lambda: candles.start_rejected_candles_stream(
            tables, read_stream("candles"), trigger
        ),
        "features": lambda: candles.start_features_stream(
            tables, read_stream("candles"), trigger
        ),
        "signals": lambda: candles.start_signals_stream(
            tables, read_stream("candles"), load_bundles, timeframe, trigger
        ),
        "labels": lambda: candles.start_labels_stream(
            tables, read_stream("candles"), trigger
        ),
        "daily_accuracy": lambda: accuracy.start_accuracy_stream(
            tables, read_stream("vote_log"), trigger
        ),
    }
    if trigger_interval:
        await_all_queries(
            [query_factories[query_name]() for query_name in STREAM_JOBS[name]]
        )
    else:
        for query_name in STREAM_JOBS[name]:
            await_all_queries([query_factories[query_name]()])
