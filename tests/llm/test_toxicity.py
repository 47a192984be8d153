import random

import numpy as np
import pytest

from tests.llm.corpus import generate_text, table
from wickline.llm.pu_learning import (
    SparseRows,
    fit_non_negative_pu,
    compute_risk_terms,
    sigmoid,
)
from wickline.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    TrainingLimits,
    drop_toxic,
)

# Synthetic insults: two whole words and a stem that takes an arbitrary suffix.
INSULTS = ["grobz", "wuxx", "dregpf{ending}"]


def make_document(seed: int) -> str:
    """Generate a document, which is toxic if ``seed`` is a multiple of five."""
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(30, 200)).split()
    for _ in range(3 if seed % 5 == 0 else 0):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(INSULTS).format(ending=generate_text(seed, 1)),
        )
    return " ".join(words)


def score_texts(spark, model, texts):
    return np.array(
        [
            row[0]
            for row in table(spark, enumerate(texts))
            .select(model.score("text"))
            .collect()
        ]
    )


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(seed, make_document(seed)) for seed in range(1500)] + [
        (None, "x"),
        (2000, None),
        (2001, ""),
        (5, make_document(5)),
    ]
    return table(spark, rows).selectExpr(
        "*", "1 AS id", "2 AS is_positive", "3 AS score", "4 AS toxic"
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    return ToxicityModel.fit(
        docs,
        table(spark, zip([*range(0, 1500, 20), None, 20]), "doc_id long"),
        prior=0.2,
    )


def test_model_generalizes_from_partial_positive_labels_without_negatives(spark, model):
    holdout_seeds = np.arange(5000, 5500)
    predicted = (
        score_texts(spark, model, [make_document(int(seed)) for seed in holdout_seeds])
        >= TOXICITY_THRESHOLD
    )
    assert (predicted == (holdout_seeds % 5 == 0)).mean() > 0.99


def test_drop_toxic_preserves_clean_rows_and_columns(docs, model):
    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns
    assert {row.doc_id for row in clean_df.collect()} == {
        None,
        2000,
        2001,
        *(seed for seed in range(1500) if seed % 5),
    }


def test_scores_null_empty_numeric_and_long_texts(spark, model):
    long_text = generate_text(1, 400_000)
    *clean_scores, toxic_suffix_score = score_texts(
        spark, model, [None, "", "123", long_text, long_text + " GROBZ wuxx" * 20]
    )
    assert (
        all(0 <= score < 0.1 for score in clean_scores)
        and clean_scores[0] == clean_scores[1]
    )
    assert TOXICITY_THRESHOLD < toxic_suffix_score <= 1


def test_training_sample_is_independent_of_partitioning(spark, docs):
    labels = table(
        spark,
        [(n, int(n % 5 == 0)) for n in range(900)] + [(901, None), (-1, 1)],
        "doc_id long, toxic int",
    )
    limits = TrainingLimits(positives=60, unlabelled=400, cues=8)
    baseline, repartitioned = (
        ToxicityModel.from_labels(df, labels, limits)
        for df in (docs, docs.repartition(7))
    )
    assert (
        len(baseline.cues) == 8
        and baseline.cues.tolist() == repartitioned.cues.tolist()
    )
    assert baseline.weights == pytest.approx(repartitioned.weights)


def test_model_trained_without_labels_flags_nothing(spark, docs):
    empty_labels = table(spark, [], "doc_id long, toxic int")
    assert score_texts(
        spark, ToxicityModel.from_labels(docs, empty_labels), [make_document(0), None]
    ).tolist() == [0, 0]
    assert (
        drop_toxic(
            docs.limit(0), ToxicityModel.from_labels(docs.limit(0), empty_labels)
        ).count()
        == 0
    )


def test_model_trained_on_empty_texts_flags_nothing(spark):
    docs = table(spark, [(1, None), (2, ""), (3, None), (4, None)])
    model = ToxicityModel.fit(docs, docs.filter("doc_id = 1"), prior=0.25)
    assert drop_toxic(docs, model).count() == 4


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    is_positive = np.arange(300) < 100
    one_hot_features = SparseRows(
        300, 300, np.arange(300), np.arange(300), np.ones(300)
    )
    weights, bias = fit_non_negative_pu(one_hot_features, is_positive, prior=0.3)
    assert (
        compute_risk_terms(
            sigmoid(one_hot_features.times(weights) + bias), is_positive, 0.3
        )[1]
        > -0.01
    )
    assert compute_risk_terms(is_positive.astype(float), is_positive, 0.3)[
        1
    ] == pytest.approx(-0.3)
