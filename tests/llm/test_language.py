import numpy as np
import pytest

from tests.llm.corpus import get_physical_plan, generate_text, table
from wickline.llm.arrays import counts_to_offsets
from wickline.llm.language import LanguageModel
from wickline.llm.viterbi import decode_spans

SCHEMA = "text string, lang string"
# Synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": "ka lo mi nu te ra",
    "bb": "str ung ach ein pfl te",
    "cy": "жи ло му на ре",
    "hi": "कि ना मु रे लो",
    "zh": "山 水 火 木 人",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    rows += [(None, "aa"), ("123", "none"), (generate_text(0, 50), None), rows[0]]
    return LanguageModel.fit(
        table(spark, rows, SCHEMA).selectExpr("*", "1 AS cell", "2 AS count")
    )


def identify(spark, model, texts):
    return [
        row[0]
        for row in table(spark, zip(texts), "text string")
        .select(model.identify("text"))
        .collect()
    ]


def test_identifies_language_of_unseen_text(spark, model):
    assert model.languages == tuple(SYLLABLES)
    predictions = identify(
        spark,
        model,
        [generate_text(99, 12, syllables).upper() for syllables in SYLLABLES.values()],
    )
    assert [row.lang for row in predictions] == list(SYLLABLES)
    assert all(0.95 < row.score <= 1 and len(row.spans) == 1 for row in predictions)


def test_segments_mixed_language_text_into_spans(spark, model):
    segments = [
        (lang, generate_text(7, size, SYLLABLES[lang]))
        for lang, size in [("aa", 30), ("bb", 90), ("cy", 1), ("aa", 20)]
    ]
    text = "İ😀 " + ". ".join(segment for _, segment in segments)
    (prediction,) = identify(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in prediction.spans][
        1:
    ] == segments[1:]
    assert prediction.lang == "bb" and 0.5 < prediction.score < 0.9


def test_single_foreign_word_in_same_script_does_not_start_span(spark, model):
    (prediction,) = identify(
        spark,
        model,
        [
            f"{generate_text(1, 20, SYLLABLES['aa'])} strungachein {generate_text(2, 20, SYLLABLES['aa'])}"
        ],
    )
    assert [span.lang for span in prediction.spans] == ["aa"]


def test_identify_edge_cases(spark, model):
    long_text = (
        generate_text(1, 1000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 300_000, SYLLABLES["bb"])
    )
    predictions = identify(
        spark, model, [None, "", "12 + 3 ́", "γράμματα", long_text, "ka" * 100_000]
    )
    assert predictions[:3] == [("und", 0.0, [])] * 3
    assert predictions[3].lang in SYLLABLES and predictions[3].score < 0.9
    assert [row.lang for row in predictions[4:]] == ["bb", "aa"]


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageModel.fit(table(spark, [], SCHEMA))
    assert identify(spark, model, ["some text", None]) == [("und", 0.0, [])] * 2
    assert identify(spark, model, []) == []


def test_prediction_does_not_shuffle(spark, model):
    assert "Exchange" not in get_physical_plan(
        table(spark, [(1, "a")]).select(model.identify("text"))
    )


@pytest.mark.parametrize("penalty", [0, 5, 40, 3000])
def test_vectorized_viterbi_matches_sequential_best_score(penalty):
    rng = np.random.default_rng(penalty)
    offsets = counts_to_offsets([0, 1, 700, 0, 3, 128, 2000, 0])
    scores = rng.integers(-9, 1, (offsets[-1], 3))
    spans, labels = decode_spans(scores, offsets, penalty)
    path = np.repeat(labels, np.diff(spans))
    for start, end in zip(offsets, offsets[1:]):
        best_scores = np.zeros(3, int)
        for pos in range(start, end):
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + scores[pos]
            )
        emission_score = scores[np.arange(start, end), path[start:end]].sum()
        assert (
            emission_score - penalty * np.count_nonzero(np.diff(path[start:end]))
            == best_scores.max()
        )
