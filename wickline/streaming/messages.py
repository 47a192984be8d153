"""Stateless, order-independent streams of self-contained messages: exchange responses and prediction requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.operators.bundles import Bundles
from wickline.operators.requests import score_requests, validate_requests
from wickline.operators.selection import get_latest_records
from wickline.schemas import CANDLE_KEY
from wickline.session import materialize
from wickline.sources.responses import (
    decode_responses,
    validate_responses,
    get_rejected_responses,
)
from wickline.streaming.sinks import AVAILABLE_NOW, Trigger, start_foreach_batch
from wickline.streaming.tables import LiveTables


def start_ingest_stream(
    tables: LiveTables, payloads_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts closed candles from incoming responses and quarantines invalid responses."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validate_responses(batch_df))
        tables.refused_fetches.upsert(get_rejected_responses(validated_df), batch_id)
        closed_df = decode_responses(validated_df).filter("is_closed")
        tables.raw.upsert(
            get_latest_records(closed_df, CANDLE_KEY, ["fetch_id", "position"]),
            batch_id,
        )

    return start_foreach_batch(payloads_df, tables.raw, trigger, write_batch)


def start_responses_stream(
    tables: LiveTables,
    requests_df: DataFrame,
    load_bundles: Callable[[], Bundles],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score each request once. Deduplication uses the responses table, so duplicates may arrive arbitrarily late."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validate_requests(batch_df))
        if batch_id > 0:
            # Request IDs increase over time, so a range filter lets the scan skip nearly all earlier responses.
            min_id, max_id = validated_df.agg(
                F.min("request_id"), F.max("request_id")
            ).first()
            processed_df = tables.responses.versions().filter(
                F.col("request_id").between(min_id, max_id)
            )
            validated_df = validated_df.join(processed_df, "request_id", "left_anti")
        tables.responses.upsert(score_requests(validated_df, load_bundles()), batch_id)

    return start_foreach_batch(requests_df, tables.responses, trigger, write_batch)
