"""Jobs that build the processed and labeled stages. Jobs that take a symbol filter return the skipped symbols."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.blocks import join_lookup
from wickline.operators.candles import deduplicate_candles
from wickline.operators.indicators import compute_batch_features
from wickline.operators.labels import build_labeled_rows, with_labels
from wickline.operators.selection import Symbols, filter_series
from wickline.plans.reports import report_skipped
from wickline.schemas import RAW_FIELDS, SERIES_KEY, SERIES_FIELDS, validate_schema
from wickline.session import run_concurrently, materialize
from wickline.sources.raw_csv import (
    get_invalid_lines,
    get_conflicting_lines,
    get_valid_rows,
    list_raw_files,
    read_raw_lines,
    deduplicate_and_flag_conflicts,
)
from wickline.workspace import Workspace


def build_processed(
    workspace: Workspace,
    candles: DataFrame,
    symbols: Symbols = None,
    timeframe: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the selected series in the processed stage. ``candles`` must be unique, with finite or null values.

    Pass the stored table that the candles were read from as ``source`` to avoid an extra pass over the short series.
    """
    validate_schema(candles, RAW_FIELDS, "the candles")
    candles = filter_series(candles, symbols, timeframe)
    if source is not None:
        source = filter_series(source, symbols, timeframe)
    features_df = compute_batch_features(
        candles, workspace.labeling.horizon, source=source
    )
    workspace.processed.replace(features_df, worked_on=candles, clustered=True)
    return report_skipped(workspace, "process", symbols, candles, "no_candles")


def scan_csv_folder(workspace: Workspace, folder: str) -> DataFrame:
    """Read candles from a folder of raw CSV files without deduplicating them, and quarantine invalid lines."""
    lines = materialize(read_raw_lines(workspace.spark, folder))
    workspace.refused_lines.upsert(get_invalid_lines(lines))
    return get_valid_rows(lines)


def process_csv_folder(
    workspace: Workspace,
    folder: str,
    symbols: Symbols = None,
    timeframe: str | None = None,
) -> DataFrame:
    """Build the processed stage from a folder of raw CSV files, and quarantine invalid or conflicting lines."""
    spark = workspace.spark
    files = filter_series(list_raw_files(spark, folder), symbols, timeframe)
    lines = materialize(read_raw_lines(spark, folder, symbols, timeframe))
    candles = materialize(deduplicate_and_flag_conflicts(get_valid_rows(lines)))
    processed = compute_batch_features(
        candles.filter("NOT disputed"), workspace.labeling.horizon
    )
    run_concurrently(
        spark,
        lambda: workspace.refused_lines.upsert(
            get_invalid_lines(lines).unionByName(get_conflicting_lines(lines, candles))
        ),
        lambda: workspace.processed.replace(processed, worked_on=files),
    )
    return report_skipped(workspace, "process", symbols, files, "no_raw_file")


def build_labeled(
    workspace: Workspace, symbols: Symbols = None, timeframe: str | None = None
) -> DataFrame:
    """Rebuild the selected series in the labeled stage from processed rows, using the workspace's label config."""
    series = filter_series(
        workspace.processed.read(check=True, placeholders=True), symbols, timeframe
    )
    processed = series.filter("open_time IS NOT NULL")
    workspace.labeled.replace(
        with_labels(processed, workspace.labeling), worked_on=series, clustered=True
    )
    return report_skipped(workspace, "label", symbols, processed, "no_processed_rows")


def update_labeled(
    workspace: Workspace,
    landing: DataFrame,
    before: datetime | None = None,
    lag: timedelta = timedelta(0),
) -> DataFrame:
    """Incrementally update the labeled stage with rows ingested since the last run. Return the rebuilt series.

    A late or corrected candle changes the moving averages of all later rows and the targets of earlier ones, and can
    make rows complete or incomplete. Any series with new rows is therefore rebuilt in full; the rest are unchanged.
    The watermark is committed last, so a failed run can be retried. ``before`` is an exclusive ``ingested_at`` cutoff
    for rows that may still be in flight. ``lag`` is a lookback from the previous watermark, for rows that become
    visible up to that long after their ``ingested_at``.
    """
    watermarks = workspace.keyed(
        "labeled_progress", SERIES_FIELDS | {"read_through": "timestamp"}, SERIES_KEY
    )
    (watermark_micros,) = (
        watermarks.versions().agg(F.unix_micros(F.max("read_through"))).first()
    )
    if before is not None:
        landing = landing.filter(F.col("ingested_at") < before)
    new_rows = landing
    if watermark_micros is not None:
        new_rows = landing.filter(
            f"ingested_at > timestamp_micros({watermark_micros - lag // timedelta(microseconds=1)})"
        )
    aggregations = F.count("*").alias("n_new"), F.max("ingested_at").alias(
        "read_through"
    )
    changed_series = materialize(new_rows.groupBy(*SERIES_KEY).agg(*aggregations))
    if not changed_series.isEmpty():
        history = deduplicate_candles(
            join_lookup(
                landing, changed_series.select(*SERIES_KEY), SERIES_KEY, "left_semi"
            )
        )
        labeled_df = build_labeled_rows(history, workspace.labeling, source=landing)
        workspace.labeled.replace(labeled_df, worked_on=changed_series, clustered=True)
        watermarks.upsert(changed_series)
    return changed_series
