"""Jobs that ingest candles into a workspace from exchange responses and the landing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.candles import compact, get_fetched_changes, get_stored_versions
from wickline.operators.selection import Symbols, get_latest_records, filter_series
from wickline.plans.reports import report_skipped
from wickline.schemas import CANDLE_KEY
from wickline.session import materialize
from wickline.sources.responses import (
    decode_responses,
    validate_responses,
    get_latest_valid_responses,
    get_rejected_responses,
)
from wickline.workspace import Workspace


def validate_and_quarantine_responses(
    workspace: Workspace, payloads: DataFrame
) -> DataFrame:
    """Parse each response once, quarantine the invalid ones and return all responses with their status."""
    validated = materialize(validate_responses(payloads))
    workspace.refused_fetches.upsert(get_rejected_responses(validated))
    return validated


def ingest_responses(
    workspace: Workspace,
    payloads: DataFrame,
    symbols: Symbols = None,
    timeframe: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Overwrite each series in the raw stage with its latest valid response. Return the skipped symbols.

    ``limit`` keeps only the last candles of each response, as if it had been fetched with that limit.
    """
    responses = get_latest_valid_responses(
        validate_and_quarantine_responses(
            workspace, filter_series(payloads, symbols, timeframe)
        )
    )
    if limit is not None:
        responses = responses.withColumn(
            "rows",
            F.expr(f"slice(rows, greatest(size(rows) - {limit}, 0) + 1, {limit})"),
        )
    workspace.raw.replace(decode_responses(responses), worked_on=responses)
    return report_skipped(workspace, "ingest", symbols, responses, "no_good_response")


def write_raw_stage(workspace: Workspace, candles: DataFrame) -> None:
    """Write deduplicated candles to the raw stage."""
    workspace.raw.replace(
        candles.withColumns(
            {"fetch_id": F.expr("bigint(NULL)"), "position": F.expr("int(NULL)")}
        )
    )


def overwrite_fetched_series(workspace: Workspace, payloads: DataFrame) -> None:
    """Refresh the raw stage. Unlike ``ingest_responses``, this deduplicates by open time and never empties a series."""
    fetched = decode_responses(
        get_latest_valid_responses(
            validate_and_quarantine_responses(workspace, payloads)
        )
    )
    workspace.raw.replace(get_latest_records(fetched, CANDLE_KEY, ["position"]))


def initialize_history(workspace: Workspace, landing: DataFrame) -> int:
    """Initialize the candle history from the landing table. Return the revision written."""
    return workspace.history.upsert(
        get_stored_versions(landing).withColumn("action", F.lit("loaded"))
    )


def upsert_history(workspace: Workspace, payloads: DataFrame) -> int:
    """Upsert the candles from all valid responses into the history. Return the revision containing the changes."""
    decoded = decode_responses(validate_and_quarantine_responses(workspace, payloads))
    return workspace.history.upsert(
        get_fetched_changes(workspace.history.read(), decoded)
    )


def compact_landing(workspace: Workspace, landing: DataFrame) -> None:
    """Write a compacted copy of the landing table with only the current version of each candle."""
    workspace.compacted.replace(compact(landing), clustered=True)
