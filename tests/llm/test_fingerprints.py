import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    apply_random_edits,
    generate_words,
    get_physical_plan,
    reference_shingles,
    table,
)
from wickline.llm.fingerprints import MinHash, fingerprint_to_hex, densify_bins


def likeness(spark, pairs, sketch=MinHash()):
    df = table(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in df.select(
            sketch.likeness(*map(sketch.fingerprint, df.columns))
        ).collect()
    ]


@pytest.mark.parametrize(
    "sketch",
    [MinHash(), MinHash(bins=512, bits=1), MinHash(bins=128, bits=16, width=2)],
)
@pytest.mark.parametrize("n_words", [20, 2000])
def test_jaccard_estimate_is_unbiased(spark, sketch, n_words):
    originals = [generate_words(seed, n_words) for seed in range(150)]
    edited = [
        apply_random_edits(words, seed, 1 + seed % 5 * n_words // 50)
        for seed, words in enumerate(originals)
    ]
    pairs = [
        (" ".join(left), " ".join(right)) for left, right in zip(originals, edited)
    ]
    shingle_sets = [
        [reference_shingles(text, sketch.width) for text in pair] for pair in pairs
    ]
    errors = np.array(likeness(spark, pairs, sketch)) - [
        len(a & b) / len(a | b) for a, b in shingle_sets
    ]
    assert abs(errors.mean()) < 0.015
    assert errors.std() < 0.06


def test_similarity_edge_cases(spark):
    long_words = generate_words(0, 400_000)
    equivalent = [
        (None, ""),
        (" \n", ""),
        ("One  word", "one word"),
        (" ".join(long_words), "\t".join(long_words)),
    ]
    unrelated = [("", "a"), *((f"a{i}", f"b{i}") for i in range(60))]
    shared_prefix = (
        " ".join(long_words),
        " ".join(long_words[:200_000] + generate_words(1, 200_000)),
    )
    *similarities, shared_prefix_similarity = likeness(
        spark, [*equivalent, *unrelated, shared_prefix]
    )
    assert similarities[: len(equivalent)] == [1.0] * len(equivalent)
    assert all(0 <= similarity < 0.1 for similarity in similarities[len(equivalent) :])
    assert shared_prefix_similarity == pytest.approx(1 / 3, abs=0.1)


def test_fingerprint_is_compact_and_independent_of_other_rows(spark):
    sketch = MinHash()
    rows = [(0, "a b"), (0, "a b"), *((n, f"text {n}") for n in range(1, 500))]
    docs = table(spark, rows).selectExpr("*", "1 AS bins")
    batch_df = docs.select("doc_id", fingerprint_to_hex(sketch.fingerprint("text")))
    expected = (
        table(spark, [(0, "a b")])
        .select(fingerprint_to_hex(sketch.fingerprint("text")))
        .first()[0]
    )
    assert len(expected) == 256 and [
        row[1] for row in batch_df.collect() if row.doc_id == 0
    ] == [expected, expected]
    assert "Exchange" not in get_physical_plan(batch_df)
    assert docs.limit(0).select(sketch.fingerprint("text")).collect() == []
    assert (
        docs.select(
            sketch.likeness(F.lit(None).cast("array<long>"), sketch.fingerprint("text"))
        ).first()[0]
        is None
    )


def test_densify_fills_empty_bins_uniformly_from_non_empty_bins():
    min_hashes = np.full((1, 4096), np.iinfo(np.uint64).max)
    min_hashes[0, [10, 11, 12, 3000]] = [1, 2, 3, 4]
    densified = densify_bins(min_hashes)[0]
    assert densified[[10, 11, 12, 3000]].tolist() == [1, 2, 3, 4]
    assert np.bincount(densified.astype(int))[1:] == pytest.approx([1024] * 4, rel=0.1)


def test_rejects_fingerprint_size_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        MinHash(bins=10, bits=4)
