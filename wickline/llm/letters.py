"""Split text in any language into single-script words and hash the character n-grams of the distinct words."""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from wickline.llm.arrays import (
    GOLDEN_GAMMA,
    from_blobs,
    mix64,
    counts_to_offsets,
    run_offsets,
    to_blobs,
)
from wickline.llm.words import to_strings

# The Unicode scripts that are distinguished. Letters from all other scripts share one fallback category.
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Thaana",
    "Devanagari",
    "Bengali",
    "Gurmukhi",
    "Gujarati",
    "Oriya",
    "Tamil",
    "Telugu",
    "Kannada",
    "Malayalam",
    "Sinhala",
    "Thai",
    "Lao",
    "Tibetan",
    "Myanmar",
    "Georgian",
    "Hangul",
    "Ethiopic",
    "Khmer",
    "Mongolian",
    "Hiragana",
    "Katakana",
    "Han",
)
# Character kinds: 0 is a non-word character, 1 a combining mark, 2 a letter of an unlisted script, then ``SCRIPTS``.
_MARK_KIND = 1
N_KINDS = 3 + len(SCRIPTS)


class CharacterRanges(NamedTuple):
    """A lookup table from code point to character kind, run-length encoded so that it is cheap to serialize."""

    kinds: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_table(cls, table: np.ndarray) -> "CharacterRanges":
        runs = run_offsets(table)
        return cls(table[runs[:-1]], np.diff(runs))

    @classmethod
    def matching(cls, patterns: Sequence[str]) -> "CharacterRanges":
        """Map each code point to the 1-based index of the last character class it matches, or 0 if none match."""
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        table = np.zeros(len(all_chars), np.uint8)
        for kind, pattern in enumerate(patterns, 1):
            for match in regex.finditer(f"{pattern}+", all_chars):
                table[match.start() : match.end()] = kind
        return cls.of_table(table)

    def table(self) -> np.ndarray:
        return np.repeat(self.kinds, self.lengths)


def script_ranges() -> CharacterRanges:
    return CharacterRanges.matching(
        [r"\p{M}", r"\p{L}", *(rf"[^\P{{Script={name}}}\P{{L}}]" for name in SCRIPTS)]
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Lexicon(NamedTuple):
    """The lowercased, dictionary-encoded words of a batch of texts.

    Text ``t`` contains word occurrences ``offsets[t]`` to ``offsets[t + 1]``. For each occurrence, ``starts`` is its
    code point offset in the text and ``entries`` is its dictionary index. For each dictionary word, ``scripts`` is its
    character kind and ``letter_offsets`` locates its code points in ``letters``.
    """

    offsets: np.ndarray
    starts: np.ndarray
    entries: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, scripts: CharacterRanges) -> "Lexicon":
        # The dotted capital I is the only letter that lowercases to two code points, which would shift offsets.
        lowercased = [text.replace("İ", "i").lower() for text in to_strings(texts)]
        text_starts = counts_to_offsets([len(text) + 1 for text in lowercased]) + 1
        codes = code_points(" ".join(["", *lowercased, ""]))
        kind_table = scripts.table()
        kinds = kind_table.take(codes)
        if (is_mark := kinds == _MARK_KIND).any():
            kinds = kinds[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(kinds))))
            ]
        runs = run_offsets(kinds)
        is_word = kinds[runs[:-1]] > 0
        starts = runs[:-1][is_word]
        lengths = np.diff(runs)[is_word]
        encoded = to_blobs(
            codes[kinds > 0], counts_to_offsets(lengths)
        ).dictionary_encode()
        letters, letter_offsets = from_blobs(encoded.dictionary, np.uint32)
        offsets = np.searchsorted(starts, text_starts)
        starts -= np.repeat(text_starts[:-1], np.diff(offsets))
        first_letters = letters[letter_offsets[:-1]]
        return cls(
            offsets,
            starts,
            encoded.indices.to_numpy(),
            kind_table[first_letters],
            letters,
            letter_offsets,
        )

    @property
    def gram_offsets(self) -> np.ndarray:
        """Offsets of each distinct word's n-grams. Per order, one ends at each letter and one at the end marker."""
        return self.letter_offsets + np.arange(len(self.letter_offsets))

    def grams(self, max_order: int) -> Iterator[np.ndarray]:
        """Yield the character n-gram hashes of the padded distinct words for each order from 1 to ``max_order``."""
        codes = np.insert(self.letters, self.letter_offsets[1:], 0).astype(np.uint64)
        hashes = np.zeros(len(codes), np.uint64)
        for order in range(1, max_order + 1):
            hashes = np.roll(hashes, 1)
            hashes[self.gram_offsets[:-1]] = order
            hashes = mix64(hashes * GOLDEN_GAMMA + codes + np.uint64(1))
            yield hashes
