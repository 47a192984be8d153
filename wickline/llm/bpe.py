"""Byte-level BPE encoding and decoding of a text column, producing the same token ids as the tokenizers library.

Each task pre-tokenizes its texts into pieces, encodes each distinct piece once (see ``bpe_prefixes``) and gathers the
ids. The vocabulary is serialized with the tasks, and no shuffle is needed.
"""

import json
import re
import unicodedata
import weakref
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from wickline.llm.arrays import (
    bounded_slices,
    from_blobs,
    counts_to_offsets,
    to_blobs,
    to_lists,
    to_structs,
)
from wickline.llm.bpe_prefixes import PrefixEncoder
from wickline.llm.frames import SLICE_BYTES, map_text_slices, text_slices
from wickline.llm.letters import CharacterRanges, code_points
from wickline.llm.words import to_strings

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Suffixes that form a separate piece together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Size limit of each worker's cache of encoded pieces, and the estimated overhead per entry.
_CACHE_BYTES, _ENTRY_BYTES = 32 * 2**20, 160
# Bytes of text pre-tokenized at a time. Pre-tokenization uses far more memory than its output does.
_SPLIT_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. Encoding is deterministic, and null text is treated as empty."""

    tokens: tuple[bytes, ...]
    # Rows of (left, right, merged) token ids, ordered by rank.
    merges: np.ndarray
    # Added tokens: strings that always encode to a single token, wherever they occur.
    added: dict[str, int]
    characters: CharacterRanges

    @classmethod
    def load(cls, path: str | Path) -> "Tokenizer":
        """Load a tokenizers JSON file. Truncation and padding are ignored; other BPE variants are rejected."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        symbol_to_byte = _byte_symbols()
        added_tokens = {
            token["content"]: token["id"] for token in config.get("added_tokens", ())
        }
        id_to_bytes = {
            id_: bytes(map(symbol_to_byte.get, token))
            for token, id_ in vocabulary.items()
            if token not in added_tokens
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in added_tokens.items()}
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        if (
            len({merged for *_, merged in merges}) < len(merges)
            or not symbol_to_byte.keys() <= vocabulary.keys()
        ):
            raise ValueError(
                f"{path} must have a token for every byte, and one merge for each other token"
            )
        tokens = tuple(id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1))
        return cls(
            tokens,
            np.array(merges, np.int32).reshape(-1, 3),
            added_tokens,
            _character_classes(),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an ``array<int>`` of token ids."""
        return map_text_slices(self._per_worker(_Codec.encode), "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        return F.arrow_udf(self._per_worker(_Codec.decode), "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the ``ids`` and their ``decoded`` text in one pass, to verify encoding is lossless."""
        return map_text_slices(
            self._per_worker(_Codec.round_trip), "ids array<int>, decoded string", text
        )

    def _per_worker(
        self, method: Callable[["_Codec", pa.Array], pa.Array]
    ) -> Callable[[pa.Array], pa.Array]:
        """Bind ``method`` to a codec that is reused across tasks, relying on workers caching broadcast values."""
        worker_cache = SparkSession.active().sparkContext.broadcast({})

        def call_with_codec(values: pa.Array) -> pa.Array:
            return method(worker_cache.value.setdefault("codec", _Codec(self)), values)

        return call_with_codec


class _Codec:
    """Per-worker state: the automaton and a cache of encoded pieces, both populated lazily and bounded in size."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = _CACHE_BYTES

    @cached_property
    def encoder(self) -> PrefixEncoder:
        encoder = PrefixEncoder(self.tokenizer.tokens, self.tokenizer.merges)
        weakref.finalize(self, encoder.close)
        return encoder

    @cached_property
    def spellings(self) -> pa.Array:
        return pa.array([*self.tokenizer.tokens, b""], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces, offsets = self._pieces(texts)
        distinct_pieces = pieces.dictionary.to_pylist()
        if self.known_bytes >= _CACHE_BYTES:
            self.known = {
                token.encode(): array("i", [id_]).tobytes()
                for token, id_ in self.tokenizer.added.items()
            }
            self.known_bytes = 0
        cache = self.known
        uncached = sorted(piece for piece in distinct_pieces if piece not in cache)
        encoded = [
            array("i", ids).tobytes() for ids in self.encoder.encode_sorted(uncached)
        ]
        cache.update(zip(uncached, encoded))
        self.known_bytes += sum(map(len, uncached + encoded)) + _ENTRY_BYTES * len(
            uncached
        )
        packed_ids = pa.array(
            [cache[piece] for piece in distinct_pieces], pa.large_binary()
        )
        ids, id_offsets = from_blobs(packed_ids.take(pieces.indices), np.int32)
        return to_lists(ids, id_offsets[offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        empty_id = len(self.spellings) - 1
        for chunk in bounded_slices(lengths, SLICE_BYTES):
            ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
            data, offsets = from_blobs(
                self.spellings.take(
                    np.where(ids < 0, empty_id, ids).clip(max=empty_id)
                ),
                np.uint8,
            )
            texts += to_strings(
                to_blobs(data, offsets[counts_to_offsets(lengths[chunk])])
            )
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return to_structs(ids=ids, decoded=self.decode(ids))

    def _pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        results = [
            pretokenize(to_strings(texts[chunk]), self.tokenizer)
            for chunk in text_slices(texts, _SPLIT_CHUNK_BYTES)
        ]
        counts = np.concatenate([np.diff(offsets) for _, offsets in results])
        return pa.concat_arrays(
            [pieces for pieces, _ in results]
        ).dictionary_encode(), counts_to_offsets(counts)


def pretokenize(
    texts: list[str], tokenizer: Tokenizer
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into independently encoded pieces, returning the pieces and each text's offset into them.

    A piece is an added token, a contraction, or a run of letters, numbers, whitespace or other characters. The last
    whitespace character before a run is split off, and is prepended to that run if it is a plain space.
    """
    joined = "".join(texts)
    text_offsets = counts_to_offsets([len(text) for text in texts])
    codes = np.pad(code_points(joined), (0, 3))
    added_spans = _find_added_token_spans(texts, text_offsets, list(tokenizer.added))
    is_boundary = np.zeros(len(codes), bool)
    is_boundary[text_offsets] = is_boundary[added_spans.ravel()] = True

    char_classes = tokenizer.characters.table().take(codes)
    is_start = is_boundary | (char_classes != np.roll(char_classes, 1))
    is_last_space = (
        (char_classes[:-1] == _SPACE) & (char_classes[1:] != _SPACE) & ~is_boundary[1:]
    )
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (codes[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_start & (codes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (codes[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
    for start, end in added_spans:
        is_start[start + 1 : end] = False

    # From here on, positions are byte offsets. The trailing NUL is a sentinel for the end of the last text.
    data = np.frombuffer((joined + "\0").encode(), np.uint8)
    is_start_byte = np.zeros(len(data), bool)
    is_start_byte[(data & 0xC0) != 0x80] = is_start[: len(joined) + 1]
    piece_offsets = np.flatnonzero(is_start_byte)
    return to_blobs(data, piece_offsets), np.searchsorted(
        piece_offsets, counts_to_offsets([len(text.encode()) for text in texts])
    )


def _find_added_token_spans(
    texts: list[str], text_offsets: np.ndarray, added_tokens: list[str]
) -> np.ndarray:
    """Return the (start, end) spans of added tokens in the concatenated texts, using leftmost-longest matching."""
    pattern = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
    )
    spans = [
        (offset + match.start(), offset + match.end())
        for text, offset in zip(texts if added_tokens else (), text_offsets)
        for match in pattern.finditer(text)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _character_classes() -> CharacterRanges:
    """Classify code points as letters, numbers or whitespace.

    Libraries disagree on recently added Unicode characters, so those are checked against the tokenizers library.
    """
    table = CharacterRanges.matching([r"\p{L}", r"\p{N}", r"\s"]).table()
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1")):
        for code in np.flatnonzero(table == char_class).tolist():
            if (
                unicodedata.category(chr(code)) == "Cn"
                and len(pre_tokenizer.pre_tokenize_str(example + chr(code))) > 1
            ):
                table[code] = _OTHER
    return CharacterRanges.of_table(table)


def _byte_symbols() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Visible Latin-1 characters represent themselves; the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        config.get("normalizer"),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(key)
            for token in config.get("added_tokens", ())
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, dropout or word markers"
        )
