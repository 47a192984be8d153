"""Compute daily accuracy per model from the vote and label streams.

A vote can arrive or be updated at any time, so a stream-stream join could never evict its state. Votes and labels are
stored in a table instead, and each micro-batch recomputes the counts for the days it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.timeframes import utc_date
from wickline.operators.votes import filter_valid_votes
from wickline.schemas import CANDLE_KEY, MODELS, forward_columns
from wickline.session import materialize
from wickline.streaming.sinks import AVAILABLE_NOW, Trigger, start_foreach_batch
from wickline.streaming.tables import LiveTables

_GROUND_TRUTH = "truth"


def start_accuracy_stream(
    tables: LiveTables, vote_log_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates daily counts from ``vote_log_df`` and the output of ``start_labels_stream``."""
    _, change_col = forward_columns(tables.workspace.labeling.horizon)
    votes_df = filter_valid_votes(vote_log_df).selectExpr(
        *CANDLE_KEY, "model AS source", "vote AS class_id", "vote_id AS version"
    )
    labels_df = tables.labels.changes().selectExpr(
        *CANDLE_KEY,
        f"'{_GROUND_TRUTH}' AS source",
        f"nvl2({change_col}, label, NULL) AS class_id",
        "revision AS version",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.sortWithinPartitions("day"))
        tables.verdicts.upsert(batch_df, batch_id)
        # Safe to collect: at most one row per calendar day.
        days = [row["day"] for row in batch_df.select("day").distinct().collect()]
        tables.daily_accuracy.upsert(
            _count_outcomes_by_model(
                tables.verdicts.versions().filter(F.col("day").isin(days))
            ),
            batch_id,
        )

    votes_and_labels_df = votes_df.unionByName(labels_df).withColumn(
        "day", utc_date(F.col("open_time"))
    )
    return start_foreach_batch(
        votes_and_labels_df, tables.daily_accuracy, trigger, write_batch
    )


def _count_outcomes_by_model(votes_and_labels_df: DataFrame) -> DataFrame:
    """Count labeled and correct votes per model, including zeros to overwrite stale counts if a label is retracted."""
    latest_class_cols = [
        F.expr(f"max_by(class_id, IF(source = '{source}', version, NULL)) AS {source}")
        for source in (*MODELS, _GROUND_TRUTH)
    ]
    stack_args = ", ".join(f"'{model}', {model} = {_GROUND_TRUTH}" for model in MODELS)
    return (
        votes_and_labels_df.groupBy("day", *CANDLE_KEY)
        .agg(*latest_class_cols)
        .selectExpr(
            "day", "timeframe", f"stack({len(MODELS)}, {stack_args}) AS (model, is_hit)"
        )
        .groupBy("day", "timeframe", "model")
        .agg(
            F.count("is_hit").alias("n_votes"), F.count_if("is_hit").alias("n_correct")
        )
    )


def daily_accuracy(tables: LiveTables) -> DataFrame:
    """Return the vote count, correct count and accuracy for each day, timeframe and model with labeled votes."""
    counts_df = tables.daily_accuracy.read().filter("n_votes > 0").drop("revision")
    return counts_df.withColumn("accuracy", F.expr("n_correct / n_votes"))
