"""Candle labeling queries and statistics for tuning the horizon and thresholds."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import labels
from wickline.operators.bars import bars
from wickline.plans.features import build_labeled, build_processed, update_labeled
from wickline.schemas import CANDLE_KEY, forward_columns
from wickline.session import materialize
from wickline.settings import DEFAULT_HORIZON
from wickline.sources.tables import read_candles, read_table
from wickline.workspace import Workspace


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward close, forward return and labels for every candle."""
    return labels.compute_forward_labels(read_candles(spark, data_dir))


def labeled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed and labeled stages from all stored candles and return the labeled stage."""
    workspace = Workspace.scratch(spark)
    build_processed(workspace, read_candles(spark, data_dir))
    build_labeled(workspace)
    return workspace.labeled.read()


def labeled_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 4, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the labeled stage as of ``first_run_at``, update it incrementally and flag rows from the first run."""
    workspace = Workspace.scratch(spark)
    landing_df = read_table(spark, data_dir, "candles")
    update_labeled(workspace, landing_df, before=first_run_at)
    first_run_df = materialize(
        workspace.labeled.read().select(*CANDLE_KEY, F.lit(True).alias("in_first_run"))
    )
    update_labeled(workspace, landing_df)
    labeled_df = workspace.labeled.read().join(
        first_run_df.hint("merge"), list(CANDLE_KEY), "left"
    )
    return labeled_df.fillna({"in_first_run": False})


def trades_to_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into four-hour candles and report count and mean RSI per symbol and class."""
    return labels.summarize_labels(bars(read_table(spark, data_dir, "trades"))).drop(
        "timeframe"
    )


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' class balance over a grid of four horizons and four thresholds."""
    return labels.sweep_thresholds(
        read_candles(spark, data_dir),
        horizons=(3, 6, 12, 24),
        thresholds_pct=(1, 2, 3, 5),
    )


def forward_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-wide forward return quantiles per timeframe to help choose label thresholds."""
    _, return_col = forward_columns(DEFAULT_HORIZON)
    returns_df = labels.compute_forward_labels(read_candles(spark, data_dir)).dropna(
        subset=[return_col]
    )
    return labels.compute_approx_quantiles(
        returns_df, ["timeframe"], [return_col], (1, 5, 25, 50, 75, 95, 99)
    ).drop("feature")


def indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-wide quantiles of scale-free indicators per timeframe and class, to see what precedes a move."""
    labeled_df = labels.build_labeled_rows(
        read_candles(spark, data_dir), averages=False
    )
    return labels.compute_approx_quantiles(
        labeled_df,
        ["timeframe", "label"],
        labels.SCALE_FREE_INDICATORS,
        (5, 25, 50, 75, 95),
    )
