"""Validate the built-in queries on the sample tables against SQL, the tokenizers library and held-out labels."""

import html
import os
import re
import zlib
from hashlib import sha256
from pathlib import Path

import pytest
import tokenizers

from tests.compare import assert_tables_equal
from tests.llm.corpus import run_corpus_sql
from wickline.llm import queries, queries_sql


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "name", ["jaccard_groups", "nearest_vectors", "repeated_passages"]
)
def test_exact_queries_match_reference_sql(spark, sample, name):
    assert_tables_equal(
        getattr(queries, name)(spark, sample),
        run_corpus_sql(Path(sample), getattr(queries_sql, name.upper())),
    )


def test_language_accuracy_on_held_out_documents(spark, sample):
    predictions = (
        queries.document_languages(spark, sample)
        .join(queries.read_corpus(spark, sample), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    sf_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, sf_dir).join(
        queries.read_corpus(spark, sf_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.01


def test_token_digests_match_reference_tokenizer(spark, sample):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    expected = []
    for row in queries.read_corpus(spark, sample).collect():
        ids = reference_tokenizer.encode(row.text, add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert sorted(queries.token_digests(spark, sample).collect()) == sorted(expected)


def test_page_texts_match_article_text_blocks(spark, sample):
    expected = []
    for row in queries.read_corpus(spark, sample, "pages").collect():
        parts = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((row.page_id, row.url, text, len(text)))
    assert sorted(queries.page_texts(spark, sample).collect()) == sorted(expected)


def test_source_mixture_preserves_total_tokens_and_rebalances_sources(spark, sample):
    token_count_sql = r"SELECT sum(len(regexp_extract_all(text, '\S+')) + 1) FROM documents GROUP BY source"
    source_sizes = run_corpus_sql(Path(sample), token_count_sql)
    sizes_before = [int(size) for size in source_sizes[0].to_pylist()]
    sizes_after = [
        size
        for _, size in queries.source_mixture(spark, sample)
        .groupBy("source")
        .sum("n_tokens")
        .collect()
    ]
    assert sum(sizes_after) == pytest.approx(sum(sizes_before), rel=0.02)
    assert max(sizes_after) / min(sizes_after) < max(sizes_before) / min(sizes_before)


def test_every_document_is_assigned_a_shard_with_size_and_checksum(spark, sample):
    texts = dict(queries.read_corpus(spark, sample).select("doc_id", "text").collect())
    rows = queries.document_shards(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert {row.shard for row in rows} == set(range(40))
    for row in rows:
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(content) + 16,
            zlib.crc32(content),
            "key",
        )
        assert row.grown_shard in (row.shard, 40)
