"""Recompression (Jeż, 2015): locally consistent parsing of a word sequence into a hierarchy of symbols.

Each level replaces every run of a repeated symbol with a new symbol, then partitions the alphabet into left and right
halves and replaces every left-right pair. A new symbol is identified by a hash of its contents, and a symbol's half is
derived from its hash and the level. All tasks therefore produce the same symbols and pairs without shuffling a shared
dictionary. Two occurrences of a passage are parsed differently only near their boundaries.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wickline.llm.arrays import GOLDEN_GAMMA, mix64, run_offsets

# A symbol spanning this many words is rare enough to be as good an anchor as any longer one.
_RARE_NGRAM_WORDS = 7


class SymbolLevel(NamedTuple):
    """One level of the hierarchy. Symbol ``i`` is determined by its *context*, words ``first[i]`` to ``last[i]``.

    The context covers the symbol's own ``n_words[i]`` words and the neighbours it was compared with. Every occurrence
    of those words produces the same symbol with the same context.
    """

    names: np.ndarray
    n_words: np.ndarray
    first: np.ndarray
    last: np.ndarray


def iter_levels(
    words: np.ndarray, height: int
) -> Iterator[tuple[SymbolLevel, np.ndarray]]:
    """Yield the sequence and the indices of its new symbols after each of ``2 * height`` replacement steps."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = SymbolLevel(words, np.ones(len(words), np.int32), positions, positions)
    for level in range(height):
        symbols, new_indices = _replace_runs(symbols, len(words))
        yield symbols, new_indices
        symbols, new_indices = _replace_pairs(symbols, len(words), level)
        yield symbols, new_indices


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each ``window`` consecutive words, return the key of the top-priority symbol whose context lies within them.

    Identical windows get identical keys regardless of the surrounding text, and adjacent windows usually share a key.
    A window that contains no symbol's full context, such as a single repeated word, gets key 0.
    """
    n_windows = len(words) - window + 1
    if n_windows <= 0:
        return np.zeros(0, np.uint64)
    # Sparse table: max_keys[j, w] is the largest key among symbols valid for all 2^j windows starting at w.
    max_keys = np.zeros((window.bit_length(), n_windows), np.uint64)
    # Each level shortens the sequence by a quarter, and a context is about nine symbols wide.
    height = max(1, math.ceil(math.log(window / 9, 4 / 3)))
    for symbols, new_indices in iter_levels(words, height):
        first = symbols.first[new_indices]
        last = symbols.last[new_indices]
        valid_indices = np.flatnonzero(
            (last - first < window) & (first >= 0) & (last < len(words))
        )
        first = first[valid_indices]
        last = last[valid_indices]
        new_indices = new_indices[valid_indices]
        # Prefer long symbols, which are rare, then narrow contexts, which fit in more windows.
        priority = (
            np.minimum(symbols.n_words[new_indices], _RARE_NGRAM_WORDS) * 256
            + 255
            - np.minimum(last - first, 255)
        )
        keys = (priority.astype(np.uint64) << 53) | (symbols.names[new_indices] >> 11)
        first_window = np.maximum(last - window + 1, 0)
        last_window = np.minimum(first, n_windows - 1)
        scale = np.frexp(last_window - first_window + 1)[1].astype(np.int64) - 1
        for start in (first_window, last_window + 1 - (1 << scale)):
            np.maximum.at(max_keys.reshape(-1), scale * n_windows + start, keys)
    for scale in range(len(max_keys) - 1, 0, -1):
        half = 1 << (scale - 1)
        np.maximum(max_keys[scale - 1], max_keys[scale], out=max_keys[scale - 1])
        np.maximum(
            max_keys[scale - 1, half:],
            max_keys[scale, :-half],
            out=max_keys[scale - 1, half:],
        )
    return max_keys[0].copy()


def _replace_runs(symbols: SymbolLevel, n_words: int) -> tuple[SymbolLevel, np.ndarray]:
    runs = run_offsets(symbols.names)
    run_starts, run_lengths = runs[:-1], np.diff(runs)
    new_indices = np.flatnonzero(run_lengths > 1)
    hashes = symbols.names[run_starts]
    lengths = symbols.n_words[run_starts]
    hashes[new_indices] = mix64(
        mix64(hashes[new_indices]) + run_lengths[new_indices].view(np.uint64)
    )
    lengths[new_indices] *= run_lengths[new_indices]
    # A run's boundaries depend on both of its neighbours, so the context includes them.
    return (
        SymbolLevel(
            hashes,
            lengths,
            *_merge_contexts(symbols, run_starts - 1, runs[1:], n_words)
        ),
        new_indices,
    )


def _replace_pairs(
    symbols: SymbolLevel, n_words: int, level: int
) -> tuple[SymbolLevel, np.ndarray]:
    is_left = (symbols.names & np.uint64(1 << level)) == 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    new_indices = np.flatnonzero(is_pair_start[starts])
    hashes = symbols.names[starts]
    lengths = symbols.n_words[starts]
    right_indices = starts[new_indices] + 1
    hashes[new_indices] = mix64(
        hashes[new_indices] * GOLDEN_GAMMA + symbols.names[right_indices]
    )
    lengths[new_indices] += symbols.n_words[right_indices]
    # A left symbol depends on the next one, paired or not; an unpaired right symbol depends on the previous one.
    context_ends = starts + is_left[starts]
    return (
        SymbolLevel(
            hashes,
            lengths,
            *_merge_contexts(symbols, context_ends - 1, context_ends, n_words)
        ),
        new_indices,
    )


def _merge_contexts(
    symbols: SymbolLevel, starts: np.ndarray, ends: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the contexts of symbols ``starts`` to ``ends``, inclusive. Out-of-range bounds map to -1 or ``n_words``."""
    return (
        np.append(symbols.first, np.int32(-1))[starts],
        np.append(symbols.last, np.int32(n_words))[ends],
    )
