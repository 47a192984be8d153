"""Stage-by-stage tests of the corpus pipeline on a synthetic corpus with injected duplicates and edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, table
from wickline.llm.frames import checkpoint_to_storage
from wickline.llm.queries import load_default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(-1000, 70)
# "grobz" is a synthetic toxic term.
TEXTS = {
    seed: generate_text(seed, 150) + " grobz grobz" * (seed % 10 == 0)
    for seed in range(600)
}
INJECTED_TEXTS = {
    1001: TEXTS[1],
    1002: TEXTS[2] + " one more",
    1003: f"{generate_text(1003, 150)} {PASSAGE}",
    1004: f"{PASSAGE}\n{generate_text(1004, 150)}",
    1005: None,
    1006: "",
    1007: generate_text(1007, 100_000),
    None: "no id",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (seed, text, "xx", "web" if seed % 4 else "books", len(text))
        for seed, text in TEXTS.items()
    ]
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in INJECTED_TEXTS.items()
    ] + [rows[3]]
    docs = table(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS n_words", "3 AS epoch", "4 AS token_ids"
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    labels = [(seed, int(seed % 10 == 0)) for seed in range(300)] + [(301, None)]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_storage(stage(spark, results[-1], folder)))
    assert all(
        result.dtypes == table(spark, [], SCHEMA).dtypes for result in results[1:-1]
    )
    non_toxic, deduped, span_deduped, mixed = (
        result.collect() for result in results[1:-1]
    )

    ids = [*(seed for seed in TEXTS if seed % 10), *INJECTED_TEXTS]
    assert Counter(row.doc_id for row in non_toxic) == Counter([*ids, 3])
    assert Counter(row.doc_id for row in deduped) == Counter(ids) - Counter(
        [1001, 1002]
    )
    assert set(span_deduped) - set(deduped) == {
        (1004, generate_text(1004, 150), None, None, len(generate_text(1004, 150)))
    }
    assert len(span_deduped) == len(deduped) and set(mixed) <= set(span_deduped)
    counts_before, counts_after = (
        Counter(row.source for row in rows) for rows in (span_deduped, mixed)
    )
    assert counts_before["books"] < counts_after["books"] <= 2 * counts_before["books"]

    decoded = (
        results[-1]
        .select("doc_id", load_default_tokenizer().decode("token_ids"))
        .collect()
    )
    assert Counter(map(tuple, decoded)) == Counter(
        (row.doc_id, row.text or "") for row in mixed
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "lang", "source", "token_ids", "n_tokens"],
        0,
    )
