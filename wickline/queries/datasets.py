"""Training data queries: per-series splits, class weights, scalers and feature checks."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import datasets
from wickline.plans.train import save_scalers
from wickline.queries.inputs import (
    build_feature_matrix,
    materialize_labeled_keys,
    materialize_labeled_table,
)
from wickline.schemas import CANDLE_KEY, FEATURES
from wickline.settings import DEFAULT_HORIZON, DEFAULT_TIMEFRAME, SplitConfig
from wickline.sources.tables import read_table
from wickline.workspace import Workspace


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each labeled series chronologically into train, validation and test rows."""
    return datasets.with_split(materialize_labeled_keys(spark, data_dir)).select(
        *CANDLE_KEY, "position", "split", "label"
    )


def split_summary_purged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each split's size, time range and class balance, purging rows whose label overlaps the next split."""
    return datasets.summarize_splits(
        materialize_labeled_keys(spark, data_dir), SplitConfig(gap=DEFAULT_HORIZON)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights from each series' train split."""
    return datasets.compute_class_weights(
        time_split(spark, data_dir).filter("split = 'train'")
    )


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on each series' train split, save it with its feature manifest and return its statistics."""
    labeled_df = materialize_labeled_table(spark, data_dir)
    scalers_df = save_scalers(
        Workspace.scratch(spark),
        datasets.with_split(labeled_df),
        datasets.feature_columns(labeled_df),
    )
    return datasets.explode_scalers(scalers_df)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled row's standardised feature vector, expanded into ``z_<feature>`` columns."""
    feature_exprs = [
        f"vector[{position}] AS z_{name}" for position, name in enumerate(FEATURES)
    ]
    return build_feature_matrix(spark, data_dir).selectExpr(
        *CANDLE_KEY, "split", "label", *feature_exprs
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from its training distribution in the validation and test splits."""
    return datasets.compute_feature_drift(
        build_feature_matrix(spark, data_dir), FEATURES
    )


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit columns for target leakage and flag those used by saved manifests."""
    labeled_df = materialize_labeled_table(spark, data_dir, timeframe=DEFAULT_TIMEFRAME)
    return datasets.audit_leakage(
        labeled_df, read_table(spark, data_dir, "model_bundles")
    )
