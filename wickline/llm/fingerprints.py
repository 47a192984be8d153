"""Compact document fingerprints for estimating the Jaccard similarity of word shingles.

One-permutation MinHash hashes each shingle once and keeps the minimum hash in each bin. An empty bin copies the first
non-empty bin in its probe sequence (optimal densification; Shrivastava, 2017). Only a few low bits per bin are stored,
and the estimate is corrected for chance collisions (b-bit MinHash; Li and König, 2010). No shuffle is needed.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_segment_ids,
    hash_to_bucket,
    to_lists,
)
from wickline.llm.frames import map_text_slices
from wickline.llm.words import shingle_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max
# Number of probes evaluated per iteration once only a few empty bins remain.
_PROBES = 2**14


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bins`` bins of ``bits`` bits each, over ``width``-word shingles with ASCII letters lowercased."""

    bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or min(self.bins, self.width) < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                f"{self} must have 1, 2, 4, 8 or 16 bits per bin and fill whole 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the bit-packed fingerprint of the full text, as ``array<long>``.

        Identical texts get identical fingerprints. A text with fewer than ``width`` words is treated as one shingle.
        Null and blank texts share a fingerprint that is dissimilar to all others.
        """
        return map_text_slices(self._packed, "array<long>", text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints, or null if either is null. Runs in the JVM."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatched_bins(word: Column) -> Column:
            folded = reduce(
                lambda acc, shift: acc.bitwiseOR(F.shiftrightunsigned(word, shift)),
                range(1, self.bits),
                word,
            )
            return F.bit_count(folded.bitwiseAND(F.lit(low_bit_mask).cast("long")))

        mismatch_counts = F.transform(
            F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b)), count_mismatched_bins
        )
        mismatch_rate = (
            F.aggregate(mismatch_counts, F.lit(0), lambda acc, count: acc + count)
            / self.bins
        )
        estimate = 1 - mismatch_rate / (1 - 2.0**-self.bits)
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _packed(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, self.width)
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN)
        np.minimum.at(
            min_hashes.reshape(-1),
            offsets_to_segment_ids(offsets) * self.bins
            + hash_to_bucket(hashes, self.bins),
            hashes >> 1,
        )
        min_hashes[np.diff(offsets) == 0] = 0
        # Salt with the bin index so that collisions are uncorrelated across bins densified from the same value.
        values = mix64(
            densify_bins(min_hashes)
            + np.arange(1, self.bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        low_bits = (values & np.uint64(2**self.bits - 1)).reshape(-1, 64 // self.bits)
        words = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=1
        )
        return to_lists(
            words.view(np.int64),
            np.arange(len(texts) + 1) * (self.bins * self.bits // 64),
        )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )


def densify_bins(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each row's empty bins from its non-empty bins, using the same probe sequences for all rows.

    Every row must have at least one non-empty bin.
    """
    n_bins = min_hashes.shape[1]
    result = min_hashes.copy()
    rows, bins = np.nonzero(min_hashes == _EMPTY_BIN)
    attempt = 0
    while len(rows):
        n_probes = min(_PROBES // len(rows) + 1, n_bins)
        probes = np.arange(
            attempt * n_bins, (attempt + n_probes) * n_bins, dtype=np.uint64
        ).reshape(n_probes, n_bins)
        probed = min_hashes[
            rows[:, None], hash_to_bucket(mix64(probes.T * GOLDEN_GAMMA), n_bins)[bins]
        ]
        probed = (
            probed[np.arange(len(rows)), (probed != _EMPTY_BIN).argmax(axis=1)]
            if n_probes > 1
            else probed[:, 0]
        )
        result[rows, bins] = probed
        rows = rows[probed == _EMPTY_BIN]
        bins = bins[probed == _EMPTY_BIN]
        attempt = attempt + n_probes
    return result
