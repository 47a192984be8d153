"""Compute signals for stored candles using the serving rules, and compare them with batch predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.classes import (
    majority_vote_first_column,
    majority_vote_lowest_class,
)
from wickline.operators.bundles import Bundles
from wickline.operators.indicators import (
    SERVING_PREFIX,
    Profile,
    compute_profile_features,
)
from wickline.operators.scoring import HAS_VOTES, score, score_candles
from wickline.operators.votes import with_signal
from wickline.schemas import (
    CANDLE_KEY,
    INDICATORS,
    OHLCV,
    SERIES_KEY,
    SERVING_FEATURES,
    SIGNAL_FIELDS,
    VOTE_COLUMNS,
    numeric_columns,
)
from wickline.session import materialize


def has_all_features_sql(profile: Profile) -> str:
    """Return a SQL predicate that is true when all of the profile's features are non-null."""
    return " AND ".join(f"`{name}` IS NOT NULL" for name in profile.features)


def with_fallback(features: DataFrame) -> DataFrame:
    """Set all indicators to 0, even non-null ones, where ``fallback`` flags a history with no complete row."""
    return features.withColumns(
        {name: F.expr(f"IF(fallback, 0D, `{name}`)") for name in INDICATORS}
    )


def get_latest_features(candles: DataFrame, profile: Profile) -> DataFrame:
    """Return the features of the latest candle in each series, ready for scoring."""
    latest_values = [
        F.expr(f"max_by(`{name}`, open_time) AS `{name}`")
        for name in ("open_time", *profile.features)
    ]
    fallback = F.expr(f"NOT bool_or({has_all_features_sql(profile)}) AS fallback")
    return with_fallback(
        compute_profile_features(candles, profile)
        .groupBy(*SERIES_KEY)
        .agg(*latest_values, fallback)
    )


def compute_latest_signals(
    candles: DataFrame, bundles: Bundles, profile: Profile
) -> DataFrame:
    """Compute the signal for the latest candle of each series whose symbol has a usable bundle.

    ``n_absent`` counts the manifest features that the profile can't compute, which default to 0 before scaling.
    """
    bundles = bundles.counting_absent(profile.features)
    scored = score(
        get_latest_features(candles, profile),
        bundles,
        profile.features,
        carry=["n_absent"],
    ).filter(HAS_VOTES)
    return with_signal(scored).select(
        "symbol", "open_time", "close", *SIGNAL_FIELDS, "n_absent"
    )


def compare_profile_predictions(labeled_df: DataFrame, bundles: Bundles) -> DataFrame:
    """Count candles per symbol, batch class and serving class, using the same models for both predictions.

    ``labeled_df`` must be materialized and contain the labeled rows along with their serving indicator columns.
    """
    batch_columns = [
        name
        for name in numeric_columns(dict(labeled_df.dtypes))
        if not name.startswith(SERVING_PREFIX)
    ]
    serving_df = score_candles(
        labeled_df, bundles.within(batch_columns), batch_columns
    ).select(
        *CANDLE_KEY,
        *OHLCV,
        *[F.expr(f"{SERVING_PREFIX}{name} AS `{name}`") for name in INDICATORS],
        majority_vote_lowest_class(VOTE_COLUMNS).alias("batch_class"),
    )
    return (
        score_candles(materialize(serving_df), bundles, SERVING_FEATURES)
        .groupBy(
            "symbol",
            "batch_class",
            majority_vote_first_column(VOTE_COLUMNS).alias("serving_class"),
        )
        .agg(F.count("*").alias("n_candles"))
        .withColumn(
            "share",
            F.col("n_candles") / F.sum("n_candles").over(Window.partitionBy("symbol")),
        )
    )
