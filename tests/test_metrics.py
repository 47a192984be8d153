"""Tests for ensemble voting and classification metrics against known values."""

import json
from collections import Counter
from itertools import product

import pytest

from wickline.operators.metrics import evaluate_predictions
from wickline.operators.votes import with_majority, with_signal
from wickline.schemas import VOTE_COLUMNS, to_ddl, fields_of_type
from wickline.sources.metrics_documents import write_documents


def evaluate_confusion_matrices(spark, **matrices):
    rows = [
        ("AAA", "rf", split, label, prediction)
        for split, matrix in matrices.items()
        for label, prediction in product(range(3), repeat=2)
        for _ in range(matrix[label][prediction])
    ]
    predictions_df = spark.createDataFrame(
        rows, "symbol string, model string, split string, label int, prediction int"
    )
    return evaluate_predictions(predictions_df, ["symbol", "model", "split"])


def test_both_tie_breaking_rules_for_all_vote_combinations(spark):
    votes_df = spark.createDataFrame(
        list(product([None, 0, 1, 2], repeat=3)),
        to_ddl(fields_of_type(VOTE_COLUMNS, "int")),
    )
    for row in with_majority(with_signal(votes_df)).collect():
        counts = Counter(vote for vote in row[:3] if vote is not None)
        top_classes = [vote for vote in counts if counts[vote] == max(counts.values())]
        expected = (
            (min(top_classes), top_classes[0], counts[top_classes[0]] / counts.total())
            if counts
            else (None, None, None)
        )
        assert (row["pred_majority"], row["winner"], row["confidence"]) == expected


@pytest.mark.parametrize(
    ("matrix", "expected"),
    [
        (
            [[80, 0, 0], [1, 3, 0], [10, 0, 0]],
            (0.8829787234042553, 0.5976051239209134, 0.832791197852788),
        ),
        (
            [[84, 0, 0], [0, 22, 0], [20, 0, 15]],
            (0.8581560283687943, 0.8312056737588652, 0.837332126150596),
        ),
        ([[58, 0, 0], [0, 0, 0], [0, 0, 24]], (1.0, 1.0, 1.0)),
    ],
)
def test_accuracy_and_averaged_f1(spark, matrix, expected):
    metrics = (
        evaluate_confusion_matrices(spark, test=matrix)
        .select("accuracy", "f1_macro", "f1_weighted")
        .first()
    )
    assert tuple(metrics) == pytest.approx(expected)


def test_json_document_nests_test_metrics_under_validation_metrics(spark, tmp_path):
    matrices = {
        "validation": [[3, 0, 1], [0, 0, 0], [0, 0, 4]],
        "test": [[0, 0, 0], [0, 2, 0], [0, 0, 0]],
    }
    write_documents(evaluate_confusion_matrices(spark, **matrices), str(tmp_path))
    (file,) = tmp_path.glob("symbol=AAA/*.json")
    ((model, entry),) = json.loads(file.read_text()).items()
    assert model == "rf"
    assert list(entry) == [
        "accuracy",
        "f1_macro",
        "classification_report",
        "confusion_matrix",
        "test_eval",
    ]
    assert list(entry["classification_report"]) == [
        "0",
        "2",
        "accuracy",
        "macro avg",
        "weighted avg",
    ]
    assert entry["classification_report"]["0"] == {
        "precision": 1.0,
        "recall": 0.75,
        "f1-score": 6 / 7,
        "support": 4.0,
    }
    assert (entry["confusion_matrix"], entry["test_eval"]["confusion_matrix"]) == (
        [[3, 1], [0, 4]],
        [[2]],
    )
