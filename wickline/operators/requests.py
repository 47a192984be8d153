"""Validate and score prediction requests. Each holds a short array of candles and is scored on the last one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import finite_or_null
from wickline.kernels.averages import Average, Ema
from wickline.operators.bundles import Bundles
from wickline.operators.indicators import SERVING, with_window_indicators
from wickline.operators.scoring import HAS_VOTES, SHARD_COLUMN, score
from wickline.operators.signals import has_all_features_sql, with_fallback
from wickline.operators.votes import with_signal
from wickline.schemas import (
    MODELS,
    OHLCV,
    RESPONSE_FIELDS,
    SERVING_FEATURES,
    VOTE_COLUMNS,
)
from wickline.session import materialize, repartition_for_compute
from wickline.settings import BLOCK_ROWS

REJECTED_REQUEST_FIELDS = {
    "request_id": "bigint",
    "coin": "string",
    "reason": "string",
    "first_bad": "int",
}

_FULL_HISTORY_LENGTH = 1 + max(indicator.behind for indicator in SERVING.windowed)
_IS_ACCEPTED = "status IN ('ok', 'short')"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``status``, ``n_candles``, ``n_bad`` and the index ``first_bad``.

    Requests with status ``no_coin``, ``no_candles`` or ``bad_candle`` (a null or non-finite value) are rejected. A
    ``short`` request is accepted, but has too few candles to compute the indicators.
    """
    is_finite_sql = " AND ".join(
        f"abs(candle.{name}) < double('inf')" for name in OHLCV
    )
    status_sql = f"""CASE WHEN coin IS NULL THEN 'no_coin' WHEN n_candles = 0 THEN 'no_candles'
                      WHEN n_bad > 0 THEN 'bad_candle' WHEN n_candles < {_FULL_HISTORY_LENGTH} THEN 'short' ELSE 'ok' END"""
    return (
        requests.dropDuplicates(["request_id"])
        .selectExpr(
            "*",
            f"array_compact(transform(candles, (candle, at) -> IF({is_finite_sql}, NULL, at))) AS bad",
        )
        .selectExpr(
            *requests.columns,
            "coalesce(array_size(candles), 0) AS n_candles",
            "coalesce(array_size(bad), 0) AS n_bad",
            "get(bad, 0) AS first_bad",
        )
        .withColumn("status", F.expr(status_sql))
    )


def refused_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests, with ``status`` renamed to ``reason``."""
    return validated.filter(f"NOT {_IS_ACCEPTED}").withColumnRenamed("status", "reason")


def compute_request_features(validated: DataFrame) -> DataFrame:
    """Compute serving features for each accepted request's last candle, applying ``fallback`` to short histories."""
    final_values = F.concat(
        *[
            _last_ema_values(average, F.col("candles.close"))
            for average in SERVING.averages
        ]
    )
    average_names = [name for average in SERVING.averages for name in average.columns]
    average_columns = [
        finite_or_null(f"averages[{index}]").alias(name)
        for index, name in enumerate(average_names)
    ]
    # Moving averages are defined from the first candle, so their final values suffice for null checks on earlier rows.
    candles = (
        repartition_for_compute(validated.filter(_IS_ACCEPTED), "request_id")
        .withColumn("averages", final_values)
        .select(
            "request_id",
            "coin",
            "n_candles",
            "averages",
            F.posexplode("candles").alias("position", "candle"),
        )
        .select(
            "request_id", "coin", "n_candles", "position", "candle.*", *average_columns
        )
    )
    window_spec = "PARTITION BY request_id ORDER BY position"
    last_candles = (
        with_window_indicators(candles, window_spec, SERVING.windowed)
        .selectExpr(
            "*",
            f"NOT bool_or({has_all_features_sql(SERVING)}) OVER ({window_spec}) AS fallback",
        )
        .filter("position = n_candles - 1")
    )
    return with_fallback(last_candles).select(
        "request_id", "coin", "fallback", *SERVING_FEATURES
    )


def _last_ema_values(average: Average, closes: Column) -> Column:
    """Return the final values of an adjusted EMA or MACD as an array. ``closes`` must not contain nulls."""
    zero = F.lit(0.0)

    def update_ema(previous: Column, value: Column, count: Column, span: int) -> Column:
        """Update the EMA with the latest of ``count`` values, weighted by its share of the total weight."""
        decay = Ema(span).decay
        return previous + (value - previous) * ((1 - decay) / (1 - F.pow(decay, count)))

    def ema_step(state: Column, close: Column) -> Column:
        count = state[0] + 1
        return F.array(count, update_ema(state[1], close, count, average.span))

    def macd_step(state: Column, close: Column) -> Column:
        count = state[0] + 1
        fast = update_ema(state[1], close, count, average.fast)
        slow = update_ema(state[2], close, count, average.slow)
        return F.array(
            count, fast, slow, update_ema(state[3], fast - slow, count, average.signal)
        )

    def finalize_macd(state: Column) -> Column:
        line, signal = state[1] - state[2], state[3]
        return F.array(line, signal, line - signal)

    if isinstance(average, Ema):
        return F.aggregate(
            closes, F.array_repeat(zero, 2), ema_step, lambda state: F.array(state[1])
        )
    return F.aggregate(closes, F.array_repeat(zero, 4), macd_step, finalize_macd)


def align_to_manifests(features: DataFrame, bundles: Bundles) -> DataFrame:
    """Return each request's model inputs by manifest position. Missing features default to 0 before scaling."""
    sharded_df = _shard_by_coin(features)
    manifests = bundles.usable_manifests().join(
        sharded_df.select("symbol", SHARD_COLUMN).distinct(), "symbol"
    )
    quoted_names = ", ".join(f"'{name}'" for name in SERVING_FEATURES)
    when_clauses = " ".join(f"WHEN '{name}' THEN `{name}`" for name in SERVING_FEATURES)
    return (
        sharded_df.join(manifests, ["symbol", SHARD_COLUMN])
        .selectExpr("*", "posexplode(features) AS (position, feature)")
        .selectExpr(
            "*",
            f"feature NOT IN ({quoted_names}) AS absent",
            f"CASE feature {when_clauses} ELSE 0D END AS value",
        )
        .withColumn(
            "scaled", F.expr("(value - scaler_mean[position]) / scaler_scale[position]")
        )
        .select("request_id", "position", "feature", "absent", "value", "scaled")
    )


def score_requests(validated: DataFrame, bundles: Bundles) -> DataFrame:
    """Return one response per request.

    ``ok`` responses include the signal, confidence and votes; ``no_model`` and ``invalid`` responses include a reason.
    """
    scored = score(
        _shard_by_coin(compute_request_features(validated)), bundles, SERVING_FEATURES
    )
    vote_entries = ", ".join(
        f"'{model}', {vote}" for model, vote in zip(MODELS, VOTE_COLUMNS)
    )
    accepted_df = with_signal(scored).selectExpr(
        "request_id",
        "symbol AS coin",
        f"IF({HAS_VOTES}, 'ok', 'no_model') AS status",
        f"IF({HAS_VOTES}, NULL, 'no_usable_bundle') AS reason",
        "signal",
        "confidence",
        f"IF({HAS_VOTES}, map_filter(map({vote_entries}), (model, vote) -> vote IS NOT NULL), NULL) AS model_votes",
    )
    rejected_df = refused_requests(validated).selectExpr(
        "request_id", "coin", "'invalid' AS status", "reason"
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True).select(
        *RESPONSE_FIELDS
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten the ``model_votes`` map into one column per model."""
    vote_exprs = [
        f"try_element_at(model_votes, '{model}') AS {vote}"
        for model, vote in zip(MODELS, VOTE_COLUMNS)
    ]
    return responses.selectExpr(
        "request_id", "coin", "status", "signal", "confidence", *vote_exprs
    )


def _shard_by_coin(features: DataFrame) -> DataFrame:
    """Rename ``coin`` to ``symbol`` and add a shard number that splits skewed coins into groups of bounded size.

    Requests are counted per coin and partition of the materialized rows, and a coin's partitions are packed into shards
    by cumulative count. A low-volume coin therefore has one shard, and no join key matches more than one partition.
    """
    df = materialize(
        features.withColumnRenamed("coin", "symbol").withColumn(
            "_part", F.spark_partition_id()
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("symbol").orderBy("_part")
    )
    shard_id = F.floor(cumulative_count / BLOCK_ROWS.of(features.sparkSession))
    shards = (
        df.groupBy("symbol", "_part")
        .count()
        .select("symbol", "_part", shard_id.alias(SHARD_COLUMN))
    )
    return df.join(shards, ["symbol", "_part"]).drop("_part")
