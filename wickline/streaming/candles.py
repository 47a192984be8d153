"""Streaming queries that compute indicators, labels and signals for incoming candles."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.indicators import forward_targets
from wickline.operators.blocks import block_number, join_lookup
from wickline.operators.bundles import Bundles
from wickline.operators.indicators import SERVING
from wickline.operators.labels import with_labels
from wickline.operators.scoring import HAS_VOTES, SHARD_COLUMN, score
from wickline.operators.selection import filter_series
from wickline.operators.signals import with_fallback
from wickline.operators.votes import with_signal
from wickline.schemas import SERIES_KEY, SERVING_FEATURES
from wickline.session import run_concurrently, materialize
from wickline.settings import DEFAULT_TIMEFRAME
from wickline.sources.keyed import KeyedTable
from wickline.streaming.series_state import (
    ALLOWED_LATENESS_MICROS,
    Advance,
    IndicatorSpec,
)
from wickline.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    start_foreach_batch,
    start_upsert_stream,
)
from wickline.streaming.tables import LiveTables

SERVING_SPEC = IndicatorSpec(SERVING.inputs, SERVING.indicators)

_REJECTION_REASON_SQL = f"""CASE WHEN ingested_at <= close_time THEN 'unfinished'
                    WHEN unix_micros(ingested_at) - unix_micros(close_time) > {ALLOWED_LATENESS_MICROS} THEN 'late' END"""


def filter_accepted_candles(landing_df: DataFrame) -> DataFrame:
    """Filter the landing table (batch or streaming) to closed candles that arrived within the allowed lateness."""
    return landing_df.filter(f"{_REJECTION_REASON_SQL} IS NULL").selectExpr(
        "*", "ingest_id AS version", "ingested_at AS arrived_at"
    )


def start_rejected_candles_stream(
    tables: LiveTables, landing_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that quarantines the unfinished and late candles skipped by all other candle streams."""
    rejected_df = landing_df.withColumn("reason", F.expr(_REJECTION_REASON_SQL)).filter(
        "reason IS NOT NULL"
    )
    return start_upsert_stream(rejected_df, tables.refused_candles, trigger)


def start_features_stream(
    tables: LiveTables, landing_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts the serving indicators for every accepted candle."""
    accepted_df = filter_accepted_candles(landing_df)
    return start_stateful_indicator_stream(
        accepted_df,
        SERVING_SPEC,
        tables.features,
        trigger,
        lambda update, _: update.results(),
    )


def start_labels_stream(
    tables: LiveTables, landing_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that labels each accepted candle once the candle one horizon later has been accepted."""
    labeling = tables.workspace.labeling
    accepted_df = filter_accepted_candles(landing_df)
    spec = IndicatorSpec(("close",), (forward_targets(labeling.horizon),))

    def compute_labels(update: Advance, _: int) -> DataFrame:
        return with_labels(update.results(), labeling)

    return start_stateful_indicator_stream(
        accepted_df, spec, tables.labels, trigger, compute_labels
    )


def start_signals_stream(
    tables: LiveTables,
    landing_df: DataFrame,
    load_bundles: Callable[[], Bundles],
    timeframe: str = DEFAULT_TIMEFRAME,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that writes a signal per accepted candle of one timeframe, or nulls with status ``no_bundle``.

    Bundles are reloaded for each micro-batch, so newly saved ones are picked up without a restart. Anything missing
    from a symbol's bundle is reported in the bundle status table.
    """

    def compute_signals(update: Advance, batch_id: int) -> DataFrame:
        bundles = load_bundles()
        features_df = update.results()
        series_df = materialize(update.states().select(*SERIES_KEY, "complete_since"))
        tables.bundle_statuses.upsert(
            bundles.with_status(series_df.select("symbol")), batch_id
        )
        features_df = join_lookup(features_df, series_df, SERIES_KEY).withColumns(
            {
                "fallback": F.expr("(open_time >= complete_since) IS NOT TRUE"),
                SHARD_COLUMN: block_number(features_df),
            }
        )
        scored_df = score(
            with_fallback(features_df),
            bundles,
            SERVING_FEATURES,
            carry=["bundle_revision"],
        )
        return with_signal(scored_df).withColumn(
            "status", F.expr(f"IF({HAS_VOTES}, 'ok', 'no_bundle')")
        )

    accepted_df = filter_accepted_candles(
        filter_series(landing_df, timeframe=timeframe)
    )
    return start_stateful_indicator_stream(
        accepted_df, SERVING_SPEC, tables.signals, trigger, compute_signals
    )


def start_stateful_indicator_stream(
    stream_df: DataFrame,
    spec: IndicatorSpec,
    table: KeyedTable,
    trigger: Trigger,
    build_output: Callable[[Advance, int], DataFrame],
) -> StreamingQuery:
    """Compute ``spec`` per series of ``stream_df`` and upsert ``build_output(update, batch_id)`` for each micro-batch.

    Each micro-batch reads only the state written by earlier batch IDs, so retries after a failure are idempotent.
    """
    state_table = LiveTables.states(table, spec.state_fields)
    history_table = LiveTables.history(table, spec.tail_fields)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        update, _ = run_concurrently(
            table.spark,
            lambda: Advance.of(
                spec,
                batch_df,
                state_table.read(before=batch_id),
                lambda: history_table.versions(before=batch_id),
            ),
            lambda: history_table.upsert(batch_df, batch_id),
        )
        output_df = build_output(update, batch_id)
        run_concurrently(
            table.spark,
            lambda: table.upsert(output_df, batch_id),
            lambda: state_table.upsert(update.states(), batch_id),
        )

    return start_foreach_batch(stream_df, table, trigger, write_batch, state_table)
