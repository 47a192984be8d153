"""Queries that aggregate logged model votes and evaluate them against realized price moves."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import metrics, votes
from wickline.operators.datasets import with_split
from wickline.queries.inputs import materialize_labeled_keys
from wickline.schemas import CANDLE_KEY, SERIES_KEY, SIGNAL_FIELDS
from wickline.settings import DEFAULT_TIMEFRAME
from wickline.sources.metrics_documents import read_documents, write_documents
from wickline.sources.tables import read_candles, read_table
from wickline.workspace import Workspace

_PER_MODEL = (*SERIES_KEY, "model")


def _ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    return votes.pivot_latest_votes(read_table(spark, data_dir, "vote_log"))


def _read_labeled_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    return votes.join_ground_truth(
        _ballots(spark, data_dir), read_candles(spark, data_dir)
    )


def _evaluate_logged_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.evaluate_predictions(
        votes.unpivot_votes(_read_labeled_ballots(spark, data_dir)), _PER_MODEL
    )


def vote_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle's logged votes and their majority class, using the batch tie-breaking rule."""
    return votes.with_majority(_ballots(spark, data_dir))


def vote_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each candle's signal and confidence from its logged votes, using the serving tie-breaking rule."""
    return votes.with_signal(_ballots(spark, data_dir)).select(
        *CANDLE_KEY, *SIGNAL_FIELDS
    )


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of majority-vote classes per series."""
    return votes.compute_class_distribution(vote_majority(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement per series, which indicates whether ensembling adds value."""
    return votes.compute_model_agreement(_ballots(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes by true and predicted class, per series and model."""
    return metrics.explode_confusion_matrix(
        _evaluate_logged_votes(spark, data_dir), _PER_MODEL
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per series, model and class."""
    return metrics.build_classification_report(
        _evaluate_logged_votes(spark, data_dir), _PER_MODEL
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and the macro and weighted averages of precision, recall and F1, per series and model."""
    return _evaluate_logged_votes(spark, data_dir).select(
        *_PER_MODEL, "n", "accuracy", *metrics.AVERAGED_METRICS
    )


def ensemble_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' majority-vote accuracy with a baseline that always predicts neutral."""
    return votes.compare_to_baseline(_read_labeled_ballots(spark, data_dir))


def signal_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate and mean forward return of signals, by the number of models that agree."""
    return votes.compute_hit_rates(_read_labeled_ballots(spark, data_dir))


def metrics_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back each symbol's metrics document for the logged votes on its validation and test splits."""
    holdout_df = with_split(
        materialize_labeled_keys(spark, data_dir, DEFAULT_TIMEFRAME)
    ).filter("split != 'train'")
    labeled_votes_df = votes.unpivot_votes(
        _ballots(spark, data_dir).join(holdout_df.hint("merge"), list(CANDLE_KEY))
    )
    metrics_dir = Workspace.scratch(spark).folder("metrics")
    write_documents(
        metrics.evaluate_predictions(labeled_votes_df, ["symbol", "model", "split"]),
        metrics_dir,
    )
    return read_documents(spark, metrics_dir)
