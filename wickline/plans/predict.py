"""Inference jobs that apply saved model bundles to the labeled history, the latest candles and requests."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.blocks import block_number, join_lookup
from wickline.operators.bundles import Bundles
from wickline.operators.candles import deduplicate_candles, get_earliest_candles
from wickline.operators.indicators import BATCH, PROFILES
from wickline.operators.labels import build_labeled_rows
from wickline.operators.requests import (
    score_requests,
    refused_requests,
    validate_requests,
)
from wickline.operators.scoring import SHARD_COLUMN, score_candles
from wickline.operators.selection import Symbols, filter_series, create_symbols_df
from wickline.operators.signals import compute_latest_signals
from wickline.operators.votes import compute_class_distribution, with_majority
from wickline.session import run_concurrently, materialize
from wickline.settings import DEFAULT_TIMEFRAME
from wickline.sources.model_input import write_model_input
from wickline.workspace import Workspace

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class PredictionReports:
    """Class counts and preview rows for each scored symbol, and the status of each skipped symbol."""

    counts: DataFrame
    preview: DataFrame
    skipped: DataFrame


def export_model_input(
    workspace: Workspace,
    labeled: DataFrame,
    manifests: DataFrame,
    symbols: Symbols = None,
    timeframe: str = DEFAULT_TIMEFRAME,
) -> DataFrame:
    """Export each symbol's stored ``labeled`` rows with its manifest's columns. Return skipped symbols and reasons."""
    spark = workspace.spark
    columns = workspace.labeled_columns
    selected_df = filter_series(labeled, symbols, timeframe)
    non_empty_manifests = filter_series(manifests, symbols).filter("size(features) > 0")
    all_features_known = F.size(F.array_except("features", F.lit(list(columns)))) == 0
    manifests = materialize(
        non_empty_manifests.select(
            "symbol", "features", all_features_known.alias("is_known")
        )
    )

    available_symbols = selected_df.select(
        "symbol", F.lit(True).alias("has_rows")
    ).distinct()
    requested_symbols = (
        available_symbols
        if symbols is None
        else create_symbols_df(spark, symbols).join(available_symbols, "symbol", "left")
    )
    reason_sql = """CASE WHEN has_rows IS NULL THEN 'no_labeled_rows' WHEN is_known IS NULL THEN 'no_manifest'
                     WHEN NOT is_known THEN 'unknown_feature' END AS reason"""
    skipped = (
        requested_symbols.join(manifests, "symbol", "left")
        .selectExpr("symbol", reason_sql)
        .filter("reason IS NOT NULL")
    )
    _, report = run_concurrently(
        spark,
        lambda: write_model_input(
            selected_df,
            columns,
            workspace.folder("model_input"),
            manifests.filter("is_known"),
        ),
        lambda: workspace.report("export_skipped", skipped),
    )
    return report


def predict_history(
    workspace: Workspace,
    labeled: DataFrame,
    bundles: Bundles,
    timeframe: str = DEFAULT_TIMEFRAME,
) -> PredictionReports:
    """Score all stored ``labeled`` rows and overwrite the predictions for each symbol with a usable bundle.

    Labeled rows contain batch profile features, so bundles trained on another profile are skipped as ``other_profile``.
    """
    df = filter_series(labeled, timeframe=timeframe)
    return _write_predictions(
        workspace,
        _compute_predictions(workspace, df, bundles),
        _get_bundle_statuses(workspace, df, bundles),
    )


def predict_landing(
    workspace: Workspace,
    landing: DataFrame,
    bundles: Bundles,
    timeframe: str = DEFAULT_TIMEFRAME,
) -> PredictionReports:
    """Like ``predict_history``, but read the landing table and compute features only for symbols that can be scored."""
    labeled, shards = _prepare_scoring_input(
        workspace, filter_series(landing, timeframe=timeframe), bundles
    )
    statuses = shards.drop(SHARD_COLUMN).distinct()
    return _write_predictions(
        workspace, _compute_predictions(workspace, labeled, bundles, shards), statuses
    )


def preview_landing(
    workspace: Workspace,
    landing: DataFrame,
    bundles: Bundles,
    timeframe: str = DEFAULT_TIMEFRAME,
) -> DataFrame:
    """Return the preview that ``predict_landing`` would report, without scoring other rows or writing output."""
    labeled, shards = _prepare_scoring_input(
        workspace, filter_series(landing, timeframe=timeframe), bundles
    )
    return _compute_predictions(
        workspace, get_earliest_candles(labeled, PREVIEW_ROWS), bundles, shards
    )


def predict_symbol(
    workspace: Workspace,
    bundles: Bundles,
    symbol: str,
    timeframe: str = DEFAULT_TIMEFRAME,
) -> PredictionReports:
    """Score one symbol's labeled rows. Raise an error if it has no usable bundle or no rows."""
    symbol_bundle = bundles.require(symbol, workspace.labeled_columns, BATCH.name)
    df = filter_series(workspace.labeled.read(), symbol, timeframe)
    if df.isEmpty():
        raise ValueError(f"There are no {timeframe} rows of {symbol!r} to score")
    return predict_history(workspace, df, symbol_bundle, timeframe)


def _get_bundle_statuses(
    workspace: Workspace, df: DataFrame, bundles: Bundles, *keys: str
) -> DataFrame:
    return bundles.with_status(
        df.select("symbol", *keys).distinct(), workspace.labeled_columns, BATCH.name
    )


def _prepare_scoring_input(
    workspace: Workspace, landing: DataFrame, bundles: Bundles
) -> tuple[DataFrame, DataFrame]:
    """Return lazily computed labeled rows for symbols with a usable bundle, and all shard keys with bundle status."""
    shards = materialize(
        _get_bundle_statuses(
            workspace,
            landing.withColumn(SHARD_COLUMN, block_number(landing)),
            bundles,
            SHARD_COLUMN,
        )
    )
    scorable_df = join_lookup(
        landing,
        shards.filter("status = 'ok'").select("symbol"),
        ["symbol"],
        "left_semi",
    )
    return (
        build_labeled_rows(deduplicate_candles(scorable_df), workspace.labeling),
        shards,
    )


def _compute_predictions(
    workspace: Workspace,
    df: DataFrame,
    bundles: Bundles,
    shards: DataFrame | None = None,
) -> DataFrame:
    columns = workspace.labeled_columns
    return with_majority(
        score_candles(
            df, bundles.trained_on(BATCH.name).within(columns), columns, shards=shards
        )
    )


def _write_predictions(
    workspace: Workspace, predictions: DataFrame, statuses: DataFrame
) -> PredictionReports:
    predictions = materialize(predictions)
    _, *reports = run_concurrently(
        workspace.spark,
        lambda: workspace.predictions.replace(predictions, clustered=True),
        lambda: workspace.report(
            "predict_counts", compute_class_distribution(predictions)
        ),
        lambda: workspace.report(
            "predict_preview", get_earliest_candles(predictions, PREVIEW_ROWS)
        ),
        lambda: workspace.report("predict_skipped", statuses.filter("status != 'ok'")),
    )
    return PredictionReports(*reports)


def write_latest_signals(
    workspace: Workspace,
    candles: DataFrame,
    bundles: Bundles,
    timeframe: str = DEFAULT_TIMEFRAME,
    profile: str | None = None,
) -> DataFrame:
    """Write and return the signal for each symbol's latest candle, and report symbols without a usable bundle.

    ``candles`` must be deduplicated. Features use ``profile`` if given, otherwise each bundle's training profile.
    """
    candles = filter_series(candles, timeframe=timeframe)
    bundles_by_profile = (
        {profile: bundles} if profile else bundles.by_profile() or {BATCH.name: bundles}
    )
    signals = [
        compute_latest_signals(candles, profile_bundles, PROFILES[name])
        for name, profile_bundles in bundles_by_profile.items()
    ]
    skipped = bundles.with_status(candles.select("symbol").distinct()).filter(
        "status != 'ok'"
    )
    stored_signals, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.report(
            "latest_signals", reduce(DataFrame.unionByName, signals)
        ),
        lambda: workspace.report("signal_skipped", skipped),
    )
    return stored_signals


def validate_and_quarantine_requests(
    workspace: Workspace, requests: DataFrame
) -> DataFrame:
    """Validate each request once, quarantine the rejected ones and return all requests with their status."""
    validated = materialize(validate_requests(requests))
    workspace.refused_requests.upsert(refused_requests(validated))
    return validated


def serve_requests(workspace: Workspace, requests: DataFrame, bundles: Bundles) -> None:
    """Upsert a response for each request, replacing any earlier response to the same request."""
    workspace.responses.upsert(
        score_requests(validate_and_quarantine_requests(workspace, requests), bundles)
    )
