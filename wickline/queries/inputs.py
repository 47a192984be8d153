"""Intermediate tables shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.datasets import (
    fit_scalers,
    with_split_from_keys,
    with_feature_vector,
)
from wickline.operators.labels import build_labeled_rows
from wickline.operators.selection import Symbols, filter_series
from wickline.schemas import CANDLE_KEY, FEATURES
from wickline.session import materialize, new_scratch_dir
from wickline.settings import DEFAULT_TIMEFRAME
from wickline.sources.csv_files import write_files
from wickline.sources.tables import read_candles, read_table


def restore_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived raw CSV files into a scratch folder and return its path."""
    folder = new_scratch_dir(spark)
    write_files(read_table(spark, data_dir, "raw_csv_files"), folder)
    return folder


def materialize_labeled_table(
    spark: SparkSession,
    data_dir: str,
    symbols: Symbols = None,
    timeframe: str | None = None,
) -> DataFrame:
    """Materialize the labeled rows of the selected series."""
    source_df = filter_series(
        read_table(spark, data_dir, "candles"), timeframe=timeframe
    )
    return materialize(
        build_labeled_rows(
            read_candles(spark, data_dir, symbols, timeframe), source=source_df
        )
    )


def materialize_labeled_keys(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Materialize only the key and label columns of the labeled rows."""
    labeled_df = build_labeled_rows(
        read_candles(spark, data_dir, timeframe=timeframe), averages=False
    )
    return materialize(labeled_df.select(*CANDLE_KEY, "label"))


def materialize_watched_labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the labeled rows of the watchlist symbols at the timeframe used by the models."""
    return materialize_labeled_table(
        spark, data_dir, read_table(spark, data_dir, "watchlist"), DEFAULT_TIMEFRAME
    )


def build_feature_matrix(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Return each labeled row's split, label and feature ``vector``, standardised on its series' train split."""
    split_df = with_split_from_keys(
        materialize_labeled_table(spark, data_dir, timeframe=timeframe)
    )
    scalers_df = materialize(fit_scalers(split_df.filter("split = 'train'"), FEATURES))
    return with_feature_vector(split_df, scalers_df, FEATURES).select(
        *CANDLE_KEY, "split", "label", "vector"
    )
