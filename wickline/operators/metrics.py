"""Classification metrics for any grouping of rows, derived from a 3x3 confusion matrix built in one aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.schemas import CLASSES

CLASS_METRICS = ("precision", "recall", "f1")
AVERAGED_METRICS = tuple(
    f"{metric}_{average}"
    for average in ("macro", "weighted")
    for metric in CLASS_METRICS
)

_CLASS_COUNTS_SQL = """transform(cells, (row, class_id) -> struct(
    class_id AS class_id,
    aggregate(row, 0L, (total, n) -> total + n) AS support,
    aggregate(cells, 0L, (total, other) -> total + other[class_id]) AS n_predicted,
    row[class_id] AS n_correct))"""

_CLASS_METRICS_SQL = f"""transform({_CLASS_COUNTS_SQL}, own -> struct(
    own.class_id AS class_id,
    own.support AS support,
    own.n_predicted AS n_predicted,
    own.n_correct AS n_correct,
    own.n_correct / greatest(own.n_predicted, 1) AS precision,
    own.n_correct / greatest(own.support, 1) AS recall,
    2 * own.n_correct / greatest(own.support + own.n_predicted, 1) AS f1))"""


def evaluate_predictions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Evaluate ``prediction`` against ``label`` per group. Per-class metrics with a zero denominator are 0.

    The result contains the keys, the row count ``n``, ``accuracy``, the ``AVERAGED_METRICS`` and three arrays:

    * ``cells``: the confusion matrix, indexed by true class and then predicted class;
    * ``per_class``: the counts and metrics for each class;
    * ``seen``: the ``per_class`` entries whose class occurs as a label or prediction. Averages use only these.
    """
    confusion_matrix = [
        F.array(
            *[
                F.expr(f"count_if(label = {actual} AND prediction = {predicted})")
                for predicted in CLASSES
            ]
        )
        for actual in CLASSES
    ]
    total_sql = _sum_over_classes("own.support")
    return (
        df.groupBy(*keys)
        .agg(F.array(*confusion_matrix).alias("cells"))
        .selectExpr("*", f"{_CLASS_METRICS_SQL} AS per_class")
        .selectExpr(
            "*", "filter(per_class, own -> own.support + own.n_predicted > 0) AS seen"
        )
        .selectExpr(
            "*",
            f"bigint({total_sql}) AS n",
            f"{_sum_over_classes('own.n_correct')} / {total_sql} AS accuracy",
            *[
                f"{_sum_over_classes(f'own.{metric}')} / size(seen) AS {metric}_macro"
                for metric in CLASS_METRICS
            ],
            *[
                f"{_sum_over_classes(f'own.{metric} * own.support')} / {total_sql} AS {metric}_weighted"
                for metric in CLASS_METRICS
            ],
        )
    )


def explode_confusion_matrix(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each group's confusion matrix to long format over its observed classes, including zero counts."""
    return (
        metrics_df.selectExpr("*", "explode(seen.class_id) AS true_class")
        .selectExpr("*", "explode(seen.class_id) AS predicted_class")
        .selectExpr(
            *keys,
            "true_class",
            "predicted_class",
            "cells[true_class][predicted_class] AS n",
        )
    )


def build_classification_report(
    metrics_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return precision, recall, F1 and support for each class observed in a group."""
    return metrics_df.select(*keys, F.inline("seen")).select(
        *keys, "class_id", *CLASS_METRICS, "support"
    )


def _sum_over_classes(expr: str) -> str:
    """Return SQL that sums ``expr`` over the ``seen`` array. ``expr`` refers to the current element as ``own``."""
    return f"aggregate(seen, 0D, (total, own) -> total + {expr})"
