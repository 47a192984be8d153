import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import apply_random_edits, generate_words, table, reference_words
from wickline.llm.arrays import mix64, run_offsets
from wickline.llm.panels import PANEL_BYTES
from wickline.llm.recompression import iter_levels, window_anchors
from wickline.llm.repeats import remove_duplicate_spans
from wickline.llm.words import split_words, word_hashes


def reference_retained_words(rows, window):
    seen, retained = set(), {}
    for doc_id, text in sorted(rows):
        words = reference_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        retained[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        seen.update(ngrams)
    return retained


@pytest.mark.parametrize("window", [1, 7, 50])
def test_span_removal_matches_brute_force(spark, configure, window):
    configure(PANEL_BYTES.key, 10_000)
    passage = generate_words(1, 200)
    texts = [
        generate_words(n, n % 30) + passage[n : n + 40 + n % 25] + generate_words(-n, 9)
        for n in range(2, 99)
    ]
    texts += [
        apply_random_edits(generate_words(200, 400), seed, seed % 8)
        for seed in range(30)
    ]
    texts += [
        generate_words(seed, 3) + generate_words(300, 1 + seed % 4, 3) * (10 + seed)
        for seed in range(40)
    ]
    texts += [generate_words(seed, 200, vocabulary=2) for seed in range(10)]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    rows = [
        (doc_id, " \n\t"[doc_id % 3].join(words)) for doc_id, words in zip(ids, texts)
    ]
    expected = reference_retained_words(rows, window)
    result = remove_duplicate_spans(table(spark, rows), window).collect()
    assert {row.doc_id: reference_words(row.text) for row in result} == expected
    for row in result:
        words = reference_words(dict(rows)[row.doc_id])
        removed_positions = {
            pos for start, end in row.removed for pos in range(start, end)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ] == expected[row.doc_id]


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na b  c y\tz "),
        (3, "a b c\nend"),
        (4, "start\n a b c\n"),
        (5, "A b c"),
    ]
    texts = dict(
        remove_duplicate_spans(table(spark, rows), window=3)
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {1: "a b c", 2: " x\n\ny\tz ", 3: "end", 4: "start", 5: "A b c"}


def test_span_removal_edge_cases(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    long_text = " ".join(generate_words(1, 200_000))
    repeated_text = " ".join(generate_words(2, 60) * 2)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, repeated_text),
        (4, repeated_text),
        (None, repeated_text),
        (5, long_text),
        (6, "new " + long_text),
    ]
    extra_columns = [
        "1 AS id",
        "2 AS panel",
        "'x' AS n_words",
        "3 AS `a.b`",
        "timestamp_seconds(5) AS at",
        "map(1, 2) AS m",
    ]
    result = remove_duplicate_spans(table(spark, rows).selectExpr("*", *extra_columns))
    assert Counter(
        map(tuple, result.select("doc_id", "text", "n_words", "n_removed").collect())
    ) == Counter(
        [
            (1, None, 0, 0),
            (2, "", 0, 0),
            (3, " ", 0, 0),
            (4, repeated_text, 120, 0),
            (4, repeated_text, 120, 0),
            (None, "", 120, 120),
        ]
        + [(5, long_text, 200_000, 0), (6, "new", 200_001, 200_000)]
    )
    passthrough_df = result.selectExpr(
        "id", "panel", "`a.b`", "unix_seconds(at)", "m[1]"
    )
    assert passthrough_df.distinct().collect() == [(1, 2, 3, 5, 2)]


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_spans(table(spark, [])).count() == 0


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=80),
    *[st.lists(st.integers(1, 3), max_size=30)] * 2,
)
def test_window_anchor_is_independent_of_context(window, prefix, suffix):
    def compute_anchors(words):
        return window_anchors(mix64(np.array(words, np.uint64)), len(window))

    assert (
        compute_anchors(prefix + window + suffix)[len(prefix)]
        == compute_anchors(window)[0]
    )


def test_levels_preserve_word_count_and_anchors_are_sparse_and_mostly_unique():
    words = mix64(np.random.default_rng(0).zipf(1.3, 100_000).astype(np.uint64))
    level_sizes = [
        (len(symbols.names), symbols.n_words.sum())
        for symbols, _ in iter_levels(words, 6)
    ]
    assert {n_words for _, n_words in level_sizes} == {len(words)}
    assert level_sizes[-1][0] < len(words) / 4
    anchors = window_anchors(words, 50)
    n_runs = len(run_offsets(anchors))
    assert n_runs < len(words) / 8
    assert len(np.unique(anchors)) > 0.95 * n_runs


@given(st.lists(st.text("ab\0é \t\n\x0b\x1c\xa0", max_size=60), max_size=8))
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = split_words([text.encode() for text in texts])
    expected = [word for text in texts for word in reference_words(text)]
    assert np.diff(words.offsets).tolist() == [
        len(reference_words(text)) for text in texts
    ]
    hashes = word_hashes(words).tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
