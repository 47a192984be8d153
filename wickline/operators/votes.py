"""Combine model votes into a single class or signal, and evaluate them against realized returns.

Votes in wide format have the columns ``vote_rf``, ``vote_xgb`` and ``vote_lgbm``, null where a model didn't vote.
They come from pivoting a vote log or from scoring.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.classes import (
    majority_vote_first_column,
    majority_vote_lowest_class,
    signal_name,
    count_non_null_votes,
    count_votes_for,
)
from wickline.operators.labels import compute_forward_labels
from wickline.schemas import (
    CANDLE_KEY,
    CLASSES,
    MODELS,
    NEUTRAL,
    PREDICTION_COLUMNS,
    SERIES_KEY,
    VOTE_COLUMNS,
    forward_columns,
)
from wickline.settings import LabelConfig


def filter_valid_votes(vote_log: DataFrame) -> DataFrame:
    """Filter the vote log to known models and classes."""
    return vote_log.filter(F.col("model").isin(*MODELS) & F.col("vote").isin(*CLASSES))


def pivot_latest_votes(vote_log: DataFrame) -> DataFrame:
    """Pivot the vote log to one row per candle with each model's latest valid vote."""
    latest_votes = [
        F.expr(f"max_by(vote, IF(model = '{model}', vote_id, NULL)) AS {vote}")
        for model, vote in zip(MODELS, VOTE_COLUMNS)
    ]
    return filter_valid_votes(vote_log).groupBy(*CANDLE_KEY).agg(*latest_votes)


def unpivot_votes(votes_df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null vote, with ``model`` and ``prediction`` columns."""
    stack_args = ", ".join(
        f"'{model}', {vote}" for model, vote in zip(MODELS, VOTE_COLUMNS)
    )
    unpivoted_df = votes_df.selectExpr(
        "*", f"stack({len(MODELS)}, {stack_args}) AS (model, prediction)"
    )
    return unpivoted_df.filter("prediction IS NOT NULL").drop(*VOTE_COLUMNS)


def with_majority(votes_df: DataFrame) -> DataFrame:
    """Apply the batch rule: add ``pred_majority`` (ties go to the lowest class) and rename votes to ``pred_<model>``."""
    return votes_df.withColumn(
        "pred_majority", majority_vote_lowest_class(VOTE_COLUMNS)
    ).withColumnsRenamed(dict(zip(VOTE_COLUMNS, PREDICTION_COLUMNS)))


def with_signal(votes_df: DataFrame) -> DataFrame:
    """Apply the serving rule: add the majority class ``winner`` (ties go to the first model) and its ``signal`` name.

    ``confidence`` is the fraction of voting models that agree (``n_agree / n_models``), not a probability.
    """
    n_models = count_non_null_votes(VOTE_COLUMNS)
    n_agree = count_votes_for("winner", VOTE_COLUMNS)
    return votes_df.withColumn(
        "winner", majority_vote_first_column(VOTE_COLUMNS)
    ).withColumns(
        {
            "signal": signal_name(F.col("winner")),
            "n_models": n_models,
            "n_agree": n_agree,
            "confidence": F.try_divide(n_agree, n_models),
        }
    )


def compute_class_distribution(predictions: DataFrame) -> DataFrame:
    """Compute the candle count and share of each observed majority class within each series."""
    return (
        predictions.groupBy(*SERIES_KEY, "pred_majority")
        .count()
        .select(
            *SERIES_KEY,
            "pred_majority",
            signal_name(F.col("pred_majority")).alias("signal"),
            F.col("count").alias("n_candles"),
            (
                F.col("count") / F.sum("count").over(Window.partitionBy(*SERIES_KEY))
            ).alias("share"),
        )
    )


def compute_model_agreement(votes_df: DataFrame) -> DataFrame:
    """Compute the agreement rate and the number of opposite votes (pump vs. crash) per series and model pair."""
    pair_counts_sql = ", ".join(
        f"""struct('{model_a}' AS model_a, '{model_b}' AS model_b, count({a} + {b}) AS n_both,
                   count_if({a} = {b}) AS n_same, count_if({a} != {b} AND {NEUTRAL} NOT IN ({a}, {b})) AS n_opposite)"""
        for (model_a, a), (model_b, b) in combinations(zip(MODELS, VOTE_COLUMNS), 2)
    )
    return (
        votes_df.groupBy(*SERIES_KEY)
        .agg(F.expr(f"array({pair_counts_sql}) AS tallies"))
        .select(*SERIES_KEY, F.inline("tallies"))
        .filter("n_both > 0")
        .withColumn("agreement", F.expr("n_same / n_both"))
    )


def join_ground_truth(
    votes_df: DataFrame, candles: DataFrame, label_config: LabelConfig = LabelConfig()
) -> DataFrame:
    """Join votes to their candle's ``future_return`` and true ``label``, dropping those with no known outcome."""
    _, forward_return = forward_columns(label_config.horizon)
    ground_truth_df = (
        compute_forward_labels(candles, label_config)
        .select(*CANDLE_KEY, F.col(forward_return).alias("future_return"), "label")
        .filter("future_return IS NOT NULL")
    )
    return votes_df.join(ground_truth_df.hint("merge"), list(CANDLE_KEY))


def compare_to_baseline(labeled_votes_df: DataFrame) -> DataFrame:
    """Compare majority-vote accuracy with an always-neutral baseline for each series."""
    return (
        with_majority(labeled_votes_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_candles"),
            F.expr("count_if(pred_majority = label) AS n_correct"),
            F.expr(f"count_if(label = {NEUTRAL}) AS n_neutral"),
        )
        .selectExpr(
            "*",
            "n_correct / n_candles AS accuracy",
            "n_neutral / n_candles AS baseline_accuracy",
            "n_correct > n_neutral AS beats_baseline",
        )
    )


def compute_hit_rates(labeled_votes_df: DataFrame) -> DataFrame:
    """Compute the hit rate and mean forward return across symbols, by timeframe, signal and vote counts."""
    return (
        with_signal(labeled_votes_df)
        .groupBy("timeframe", "signal", "n_models", "n_agree")
        .agg(
            F.count("*").alias("n_candles"),
            F.expr("avg(int(winner = label)) AS hit_rate"),
            F.avg("future_return").alias("mean_future_return"),
        )
    )
