"""Training data preparation: chronological splits, class weights, scalers and the feature matrix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.blocks import join_lookup, with_position
from wickline.schemas import (
    CANDLE_KEY,
    CLASSES,
    FEATURE_VALUES,
    FORWARD_PREFIXES,
    LABEL_FIELDS,
    SERIES_KEY,
    SIGNALS,
    numeric_columns,
)
from wickline.session import materialize
from wickline.settings import SplitConfig

# Feature column names shared by all rows, or None if each row stores its features in the ``FEATURE_VALUES`` array.
Features = Sequence[str] | None


def feature_columns(
    labeled_df: DataFrame, exclude: Sequence[str] | None = None
) -> tuple[str, ...]:
    """Return the numeric columns to train on, in schema order.

    By default, the labels and the forward columns of every horizon are excluded: the label is a threshold on the
    forward return, so training on them would leak the target. An explicit ``exclude`` list overrides this default.
    """
    numeric_names = numeric_columns(dict(labeled_df.dtypes))
    if exclude is None:
        exclude = [
            name
            for name in numeric_names
            if name in LABEL_FIELDS or name.startswith(FORWARD_PREFIXES)
        ]
    return tuple(name for name in numeric_names if name not in exclude)


def with_split(df: DataFrame, split_config: SplitConfig = SplitConfig()) -> DataFrame:
    """Add ``position`` and a chronological train/validation/test ``split`` per series, dropping rows in the gaps."""
    df = _assign_splits(df, split_config)
    return (df.filter("NOT in_gap") if split_config.gap else df).drop("in_gap")


def with_split_from_keys(
    df: DataFrame, split_config: SplitConfig = SplitConfig()
) -> DataFrame:
    """Like ``with_split`` but without ``position``. Suited to wide stored tables, as only the keys are shuffled."""
    splits = "train", "validation", "test"
    bounds = [
        f"{agg}(IF(split = '{name}', open_time, NULL)) AS {agg}_{name}"
        for name in splits
        for agg in ("min", "max")
    ]
    bounds_df = materialize(
        with_split(df.select(*CANDLE_KEY), split_config)
        .groupBy(*SERIES_KEY)
        .agg(*map(F.expr, bounds))
    )
    cases = " ".join(
        f"WHEN open_time BETWEEN min_{name} AND max_{name} THEN '{name}'"
        for name in splits
    )
    split_df = join_lookup(df, bounds_df, SERIES_KEY).select(
        *df.columns, F.expr(f"CASE {cases} END AS split")
    )
    return split_df.filter("split IS NOT NULL") if split_config.gap else split_df


def _assign_splits(df: DataFrame, split_config: SplitConfig) -> DataFrame:
    position = F.col("position")
    series_length = F.col("series_rows")
    validation_end = series_length - F.floor(series_length * split_config.test_share)
    train_end = validation_end - F.floor(series_length * split_config.validation_share)
    split = (
        F.when(position < train_end, "train")
        .when(position < validation_end, "validation")
        .otherwise("test")
    )
    split_end = F.when(position < train_end, train_end).otherwise(validation_end)
    in_gap = (split_end - position).between(1, split_config.gap)
    return (
        with_position(df)
        .withColumns({"split": split, "in_gap": in_gap})
        .drop("series_rows")
    )


def summarize_splits(labeled_df: DataFrame, split_config: SplitConfig) -> DataFrame:
    """Per series and split, count the rows dropped in the gap and report the others' time range and class balance."""
    return (
        _assign_splits(labeled_df, split_config)
        .groupBy(*SERIES_KEY, "split")
        .agg(
            F.expr("count_if(in_gap) AS n_removed"),
            F.expr("count_if(NOT in_gap) AS n_rows"),
            F.expr("min(open_time) FILTER (WHERE NOT in_gap) AS first_open_time"),
            F.expr("max(open_time) FILTER (WHERE NOT in_gap) AS last_open_time"),
            *[
                F.expr(
                    f"count_if(NOT in_gap AND label = {class_id}) AS n_{SIGNALS[class_id]}"
                )
                for class_id in CLASSES
            ],
        )
    )


def walk_forward_folds(df: DataFrame, periods: int, gap: int) -> DataFrame:
    """Repeat each row once per walk-forward fold that uses it, adding ``fold`` and ``split``.

    Each series is divided into equal periods. Fold k tests on period k and trains on all earlier rows except the last
    ``gap``, whose labels depend on data in the test period.
    """
    return (
        with_position(df)
        .selectExpr("*", f"explode(sequence(1, {periods - 1})) AS fold")
        .selectExpr(
            "*",
            f"""CASE WHEN {periods} * position DIV series_rows = fold THEN 'test'
                     WHEN {periods} * (position + {gap}) DIV series_rows < fold THEN 'train' END AS split""",
        )
        .filter("split IS NOT NULL")
        .drop("position", "series_rows")
    )


def compute_class_weights(
    train_df: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute balanced class weights, so that every class present in a group has the same total weight."""
    group_window = Window.partitionBy(*keys)
    return (
        train_df.groupBy(*keys, "label")
        .agg(F.count("*").alias("n_class"))
        .withColumns(
            {
                "n_train": F.sum("n_class").over(group_window),
                "n_classes": F.count("*").over(group_window).cast("int"),
            }
        )
        .withColumn("weight", F.expr("n_train / (n_classes * n_class)"))
    )


def fit_scalers(
    train_df: DataFrame, features: Features, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Fit a standard scaler per group, returning ``n_train``, ``features`` and the means and scales in feature order.

    The scale is the population standard deviation, or 1 for a constant feature. Constants are detected by comparing min
    and max, because a standard deviation merged from partial aggregates may not be exactly 0. If ``features`` is None,
    the caller must add the feature names.
    """
    scaler_sql = """IF(min(value) = max(value) OR stddev_pop(value) = 0,
                   struct(slot, min(value) AS mean, 1D AS scale),
                   struct(slot, avg(value) AS mean, stddev_pop(value) AS scale)) AS scaler"""
    return (
        train_df.select(
            *keys, F.posexplode(_feature_values_array(features)).alias("slot", "value")
        )
        .groupBy(*keys, "slot")
        .agg(F.count("*").alias("n_train"), F.expr(scaler_sql))
        .groupBy(*keys)
        .agg(
            F.max("n_train").alias("n_train"),
            F.sort_array(F.collect_list("scaler")).alias("scalers"),
        )
        .select(
            *keys,
            "n_train",
            _feature_names_array(features).alias("features"),
            F.col("scalers.mean").alias("scaler_mean"),
            F.col("scalers.scale").alias("scaler_scale"),
        )
    )


def explode_scalers(scalers: DataFrame) -> DataFrame:
    """Explode scalers to long format, with one row per series and feature position."""
    return scalers.select(
        "*", F.posexplode("features").alias("position", "feature")
    ).selectExpr(
        *SERIES_KEY,
        "feature",
        "position",
        "n_train",
        "scaler_mean[position] AS mean",
        "scaler_scale[position] AS scale",
    )


def with_feature_vector(
    df: DataFrame,
    scalers: DataFrame,
    features: Features,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add ``n_train`` and ``vector``, the row's features in manifest order standardized by its group's scaler."""
    format_scaled = "({0} - scaler_mean[{1}]) / scaler_scale[{1}]".format
    if features is None:
        vector_sql = f"transform({FEATURE_VALUES}, (value, slot) -> {format_scaled('value', 'slot')})"
    else:
        vector_sql = "array({})".format(
            ", ".join(format_scaled(f"`{name}`", i) for i, name in enumerate(features))
        )
    joined_df = join_lookup(
        df, scalers.select(*keys, "n_train", "scaler_mean", "scaler_scale"), keys
    )
    return joined_df.withColumn("vector", F.expr(vector_sql)).drop(
        "scaler_mean", "scaler_scale"
    )


def compute_feature_drift(
    feature_matrix: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Summarize z-scores per series, held-out split and feature. The training baseline is mean 0 and stddev 1."""
    return (
        feature_matrix.filter("split != 'train'")
        .select(*SERIES_KEY, "split", F.posexplode("vector").alias("slot", "z"))
        .groupBy(*SERIES_KEY, "split", "slot")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("z").alias("mean_z"),
            F.stddev_pop("z").alias("stddev_z"),
            F.max(F.abs("z")).alias("max_abs_z"),
        )
        .withColumn("slot", F.get(_feature_names_array(features), "slot"))
        .withColumnRenamed("slot", "feature")
    )


def audit_leakage(labeled_df: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per symbol, correlate each numeric column with the signed label and flag lookahead and use in the manifest."""
    candidates = feature_columns(labeled_df, exclude=list(LABEL_FIELDS))
    correlation_sql = """IF(min(value) < max(value) AND min(label_binary) < max(label_binary),
                        try_divide(covar_pop(value, label_binary), stddev_pop(value) * stddev_pop(label_binary)),
                        NULL) AS correlation"""
    feature = F.get(_feature_names_array(candidates), "slot")
    return (
        labeled_df.select(
            "symbol",
            "label_binary",
            F.posexplode(_feature_values_array(candidates)).alias("slot", "value"),
        )
        .groupBy("symbol", "slot")
        .agg(F.count("*").alias("n_rows"), F.expr(correlation_sql))
        .join(manifests.select("symbol", "features"), "symbol", "left")
        .select(
            "symbol",
            feature.alias("feature"),
            "n_rows",
            "correlation",
            feature.isin(
                [name for name in candidates if name.startswith(FORWARD_PREFIXES)]
            ).alias("looks_ahead"),
            F.coalesce(F.array_contains("features", feature), F.lit(False)).alias(
                "in_manifest"
            ),
        )
    )


def _feature_values_array(columns: Features) -> Column:
    if columns is None:
        return F.col(FEATURE_VALUES)
    return F.expr(
        "array({})".format(", ".join(f"double(`{name}`)" for name in columns))
    )


def _feature_names_array(columns: Features) -> Column:
    return F.lit(columns and list(columns)).cast("array<string>")
