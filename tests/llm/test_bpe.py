import gc
import os
import random
import sys
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import get_physical_plan, generate_text, table
from wickline.llm.bpe import Tokenizer, _Codec, pretokenize
from wickline.llm.bpe_prefixes import PrefixEncoder
from wickline.llm.queries import load_default_tokenizer

FRAGMENTS = [
    *"'stdmrevl '  \n\t\xa0\x1c\x85é0١!<|😀\0",
    "<|endoftext|>",
    "'ll",
    "'re",
    " the",
    "漢字",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )


def test_encode_matches_reference_tokenizer_and_round_trips(spark, tokenizer, library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        None,
        "",
        " ",
        "a" * 200_000,
        "=" * 5001,
        " " * 3000 + "x",
        generate_text(0, 400_000),
        "same",
        "same",
    ]
    docs = table(spark, enumerate(texts)).selectExpr("*", "1 AS ids", "2 AS decoded")
    encoded_df = docs.select(
        "doc_id",
        tokenizer.encode("text").alias("ids"),
        tokenizer.round_trip("text").alias("both"),
    )
    for row in (
        encoded_df.withColumn("text", tokenizer.decode("ids")).toArrow().to_pylist()
    ):
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert (row["text"], row["both"]) == (
            text,
            {"ids": row["ids"], "decoded": text},
        )


def test_pretokenize_matches_reference_tokenizer_across_unicode(tokenizer, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE1000),
        sys.maxunicode,
    ]
    text = "".join(f"a{chr(code_point)}1!" for code_point in code_points)
    pieces, _ = pretokenize([text], tokenizer)
    expected = [
        text[start:end]
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [piece.decode() for piece in pieces.to_pylist()] == expected


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer, library):
    partial_char_ids = library.encode("😀").ids[:1]
    id_lists = [None, [], [64, None, -3, 99_999, 65], partial_char_ids + [64], [50256]]
    decoded = (
        table(spark, zip(id_lists), "ids array<int>")
        .select(tokenizer.decode("ids"))
        .collect()
    )
    assert [row[0] for row in decoded] == [
        "",
        "",
        "ab",
        library.decode(partial_char_ids + [64]),
        "<|endoftext|>",
    ]


def test_encode_handles_empty_input_and_does_not_shuffle(spark, tokenizer):
    encoded_df = table(spark, []).select(tokenizer.encode("text"))
    assert encoded_df.collect() == []
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_load_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.load(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


@settings(deadline=None, max_examples=200)
@given(st.randoms(), st.lists(st.text("ab", max_size=25), max_size=10))
def test_prefix_encoder_matches_naive_bpe_for_any_merge_table(rng, pieces):
    tokens, merges = [b"a", b"b"], []
    for _ in range(14):
        left, right = rng.randrange(len(tokens)), rng.randrange(len(tokens))
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    merge_map = {(left, right): token for left, right, token in merges}

    def encode_naive(piece):
        ids = [tokens.index(char.encode()) for char in piece]
        while candidates := [
            (merge_map[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in merge_map
        ]:
            token, pos = min(candidates)
            ids[pos : pos + 2] = [token]
        return ids

    encoded = PrefixEncoder(tokens, merges).encode_sorted(
        [piece.encode() for piece in pieces]
    )
    assert list(encoded) == [encode_naive(piece) for piece in pieces]


def test_codec_memory_is_bounded_and_released_without_gc(tokenizer):
    texts = pa.array(["Plain words, as any text has them. " * 100] * 500)
    gc.disable()
    tracemalloc.start()
    try:
        assert len(_Codec(tokenizer).encode(texts)) == len(texts)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert retained_bytes < 2 * 2**20
    assert peak_bytes < 32 * 2**20
