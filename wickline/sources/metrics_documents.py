"""Per-symbol JSON documents of validation metrics by model, with test metrics nested under ``test_eval``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.metrics import CLASS_METRICS
from wickline.schemas import CLASSES, MODELS, Fields, to_ddl, fields_of_type
from wickline.session import repartition_for_compute
from wickline.sources.folders import overwrite_partitions
from wickline.sources.stages import unescape_partition_values, escape_partition_values


def _struct_type(fields: Fields) -> str:
    return f"struct<{to_ddl(fields)}>"


# Document schema, defined from the innermost struct outward.
_METRIC_KEYS = ("precision", "recall", "f1-score", "support")
_CLASS_METRICS_TYPE = _struct_type(fields_of_type(_METRIC_KEYS, "double"))
_REPORT_FIELDS = fields_of_type(map(str, CLASSES), _CLASS_METRICS_TYPE) | {
    "accuracy": "double"
}
_REPORT_FIELDS |= fields_of_type(("macro avg", "weighted avg"), _CLASS_METRICS_TYPE)
_SPLIT_FIELDS = {
    "accuracy": "double",
    "f1_macro": "double",
    "classification_report": _struct_type(_REPORT_FIELDS),
    "confusion_matrix": "array<array<bigint>>",
}
_DOCUMENT_FIELDS = fields_of_type(
    MODELS, _struct_type(_SPLIT_FIELDS | {"test_eval": _struct_type(_SPLIT_FIELDS)})
)


def write_documents(metrics_df: DataFrame, path: str) -> None:
    """Overwrite each symbol's document from ``evaluate_predictions`` output grouped by symbol, model and split."""

    def get_split_metrics(split: str) -> Column:
        return F.any_value(
            F.when(F.col("split") == split, F.col("section")), ignoreNulls=True
        )

    documents_df = (
        repartition_for_compute(
            metrics_df.select(
                "symbol", "model", "split", _build_split_metrics().alias("section")
            ),
            "symbol",
        )
        .groupBy("symbol", "model")
        .agg(
            get_split_metrics("validation").alias("validation"),
            get_split_metrics("test").alias("test_eval"),
        )
        .select("symbol", "model", F.struct("validation.*", "test_eval").alias("entry"))
        .groupBy("symbol")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("model", "entry"))).alias(
                "entries"
            )
        )
        .select(
            "symbol",
            *[
                F.try_element_at("entries", F.lit(model)).alias(model)
                for model in MODELS
            ],
        )
    )
    documents_df = escape_partition_values(documents_df, "symbol").sortWithinPartitions(
        "symbol"
    )
    overwrite_partitions(
        documents_df, path, ["symbol"], "json", {"ignoreNullFields": "true"}
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the summary metrics from all documents, one row per symbol, model and split."""
    documents_df = spark.read.schema(
        to_ddl({"symbol": "string"} | _DOCUMENT_FIELDS)
    ).json(path, mode="FAILFAST")
    entry = F.col("entry")
    metrics_by_split = F.create_map(
        F.lit("validation"),
        entry.dropFields("test_eval"),
        F.lit("test"),
        entry["test_eval"],
    )
    report = F.col("section.classification_report")
    classes = [F.when(report[name].isNotNull(), name) for name in map(str, CLASSES)]
    return (
        unescape_partition_values(documents_df, "symbol")
        .unpivot("symbol", list(MODELS), "model", "entry")
        .select(
            "symbol", "model", F.explode(metrics_by_split).alias("split", "section")
        )
        .filter("section.accuracy IS NOT NULL")
        .select(
            "symbol",
            "model",
            "split",
            report["weighted avg"]["support"].cast("bigint").alias("support"),
            "section.accuracy",
            "section.f1_macro",
            report["weighted avg"]["f1-score"].alias("f1_weighted"),
            F.concat_ws(",", *classes).alias("classes"),
            F.to_json("section.confusion_matrix").alias("confusion_matrix"),
        )
    )


def _build_split_metrics() -> Column:
    """Build the metrics struct for one model and split, matching the ``_SPLIT_FIELDS`` schema."""

    def build_metrics_struct(*values: Column) -> Column:
        return F.struct(
            *[
                value.cast("double").alias(key)
                for key, value in zip(_METRIC_KEYS, values)
            ]
        )

    def build_class_metrics(class_id: int) -> Column:
        class_stats = F.col("per_class")[class_id]
        metrics = build_metrics_struct(
            *[class_stats[metric] for metric in CLASS_METRICS], class_stats["support"]
        )
        return F.when(F.array_contains("seen.class_id", class_id), metrics).alias(
            str(class_id)
        )

    def build_avg_metrics(average: str) -> Column:
        return build_metrics_struct(
            *[F.col(f"{metric}_{average}") for metric in CLASS_METRICS], F.col("n")
        ).alias(f"{average} avg")

    report = F.struct(
        *map(build_class_metrics, CLASSES),
        "accuracy",
        build_avg_metrics("macro"),
        build_avg_metrics("weighted"),
    )
    classes = F.col("seen.class_id")
    cells = F.col("cells")
    matrix = F.transform(
        classes,
        lambda actual: F.transform(classes, lambda predicted: cells[actual][predicted]),
    )
    return F.struct(
        "accuracy",
        "f1_macro",
        report.alias("classification_report"),
        matrix.alias("confusion_matrix"),
    )
