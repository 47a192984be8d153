"""Experiments that train random forests for evaluation only: walk-forward validation and target leakage comparison."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.blocks import join_lookup
from wickline.operators.datasets import feature_columns, walk_forward_folds
from wickline.operators.scoring import score_candles
from wickline.operators.training import fit_bundles
from wickline.schemas import CANDLE_KEY, NEUTRAL, forward_columns
from wickline.session import materialize
from wickline.settings import DEFAULT_HORIZON, ENSEMBLE_CONFIGS, EnsembleConfig


def run_walk_forward(
    labeled_df: DataFrame,
    periods: int = 5,
    horizon: int = DEFAULT_HORIZON,
    recipe: EnsembleConfig = ENSEMBLE_CONFIGS["rf"],
) -> DataFrame:
    """Per symbol, predict each period after the first with a scaler and a forest fitted only on earlier periods."""
    folds_df = materialize(walk_forward_folds(labeled_df, periods, gap=horizon))
    predictions_df = _predict_test_rows(
        folds_df, feature_columns(labeled_df), recipe, ["symbol", "fold"]
    )
    return predictions_df.select(
        "symbol", "open_time", "fold", "n_train", "label", "prediction"
    )


def run_leakage_comparison(
    rows: DataFrame,
    features: Sequence[str],
    horizon: int = DEFAULT_HORIZON,
    recipe: EnsembleConfig = ENSEMBLE_CONFIGS["rf"],
) -> DataFrame:
    """Per symbol, compare a forest's test accuracy on ``features`` with and without the leaked forward return.

    ``rows`` must be materialized labeled rows with a ``split`` column.
    """
    _, forward_return_col = forward_columns(horizon)
    prediction_dfs = [
        _predict_test_rows(rows, columns, recipe, ["symbol"]).selectExpr(
            "symbol",
            f"'{name}' AS feature_set",
            f"{len(columns)} AS n_features",
            "n_train",
            "label",
            "prediction",
        )
        for name, columns in {
            "leak_free": features,
            "with_forward": (*features, forward_return_col),
        }.items()
    ]
    return (
        reduce(DataFrame.unionByName, prediction_dfs)
        .groupBy("symbol", "feature_set", "n_features", "n_train")
        .agg(
            F.count("*").alias("n_test"),
            F.expr(f"avg(int(label = {NEUTRAL})) AS baseline_accuracy"),
            F.expr("count_if(prediction = label) AS n_correct"),
            F.expr("avg(int(prediction = label)) AS accuracy"),
        )
    )


def _predict_test_rows(
    rows: DataFrame, features: Sequence[str], recipe: EnsembleConfig, keys: list[str]
) -> DataFrame:
    bundles = fit_bundles(
        rows.filter("split = 'train'"), features, {"rf": recipe}, keys, packed=True
    )
    test_df = rows.filter("split = 'test'").select(
        *dict.fromkeys([*keys, *CANDLE_KEY]), "label", *features
    )
    test_df = join_lookup(test_df, bundles.manifests.select(*keys, "n_train"), keys)
    return score_candles(test_df, bundles, features).withColumnRenamed(
        "vote_rf", "prediction"
    )
