"""Word tokenization and shingle hashing for a bounded batch of texts. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickline.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets, concat_ranges

# The same definition of a word as a Spark regular expression.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Odd multipliers of two independent polynomial hashes.
_HASH_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``origins[t]`` and word ``offsets[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the bytes of each text, with nulls as empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode each text, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def split_words(texts: list[bytes]) -> Words:
    data = b" ".join([b"", *texts, b" " * 8])
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == 0x20) | (codes - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
    return Words(data, starts, ends, text_starts, np.searchsorted(starts, text_starts))


def word_hashes(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading eight bytes at a time."""
    chunks = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    lengths = words.ends - words.starts
    hashes = mix64(
        (chunks[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    chunk_idx = concat_ranges(1, n_tail_chunks)
    chunk_starts = np.repeat(words.starts[long_words], n_tail_chunks) + 8 * chunk_idx
    tails = (
        chunks[chunk_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(
                np.repeat(words.ends[long_words], n_tail_chunks) - chunk_starts, 8
            )
        ]
    )
    tails = mix64(mix64(tails) + chunk_idx.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_words] = mix64(
        hashes[long_words]
        + np.add.reduceat(tails, counts_to_offsets(n_tail_chunks)[:-1])
    )
    return hashes


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, family: int = 0
) -> np.ndarray:
    """Compute a polynomial hash of each span that depends only on its words. ``family`` (0 or 1) selects the base."""
    base = _HASH_BASES[family]
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text offsets of all ``width``-word shingles, after lowercasing ASCII letters.

    A text with fewer than ``width`` words forms a single shingle, and a null or blank text has none.
    """
    words = split_words([text.lower() for text in to_utf8_bytes(texts)])
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    lengths = np.repeat(np.minimum(n_words, width), counts)
    return span_hashes(
        word_hashes(words), concat_ranges(words.offsets[:-1], counts), lengths
    ), counts_to_offsets(counts)
