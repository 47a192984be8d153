"""Multiplication of two row blocks of a sparse binary matrix within a single task."""

from dataclasses import dataclass

import numpy as np

from wickline.llm.arrays import (
    bounded_slices,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)

# Number of cells or index pairs to materialize at a time.
_CHUNK_SIZE = 2**20
# Approximate cost of a sparse multiply-add relative to a dense one.
_DENSE_SPEEDUP = 200


@dataclass(frozen=True)
class Incidence:
    """A block in compressed sparse column layout: ``columns[i]`` is set in ``rows[offsets[i]:offsets[i + 1]]``."""

    n_rows: int
    columns: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray

    @classmethod
    def of_rows(cls, columns: np.ndarray, row_offsets: np.ndarray) -> "Incidence":
        order = np.argsort(columns)
        col_offsets = run_offsets(columns[order])
        return cls(
            len(row_offsets) - 1,
            columns[order[col_offsets[:-1]]],
            col_offsets,
            offsets_to_segment_ids(row_offsets)[order],
        )

    def heights(self, col_indices: np.ndarray) -> np.ndarray:
        return self.offsets[col_indices + 1] - self.offsets[col_indices]

    def rows_of(self, col_indices: np.ndarray) -> np.ndarray:
        return self.rows[
            concat_ranges(self.offsets[col_indices], self.heights(col_indices))
        ]

    def dense(self, col_indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.n_rows, len(col_indices)), np.float32)
        matrix[
            self.rows_of(col_indices),
            np.repeat(np.arange(len(col_indices)), self.heights(col_indices)),
        ] = 1
        return matrix


def count_overlaps(left: Incidence, right: Incidence) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of rows.

    Each shared column adds its outer product to the counts. Dense columns are batched into a dense matrix product.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.columns, right.columns, assume_unique=True, return_indices=True
    )
    counts = np.zeros((left.n_rows, right.n_rows), np.int32)
    n_products = left.heights(left_indices) * right.heights(right_indices)
    is_dense = n_products * _DENSE_SPEEDUP > counts.size
    dense_cols = np.flatnonzero(is_dense)
    sparse_cols = np.flatnonzero(~is_dense)
    for chunk in bounded_slices(
        np.full(len(dense_cols), left.n_rows + right.n_rows), _CHUNK_SIZE
    ):
        counts += (
            left.dense(left_indices[dense_cols[chunk]])
            @ right.dense(right_indices[dense_cols[chunk]]).T
        ).astype(np.int32)
    for chunk in bounded_slices(n_products[sparse_cols], _CHUNK_SIZE):
        left_cols = left_indices[sparse_cols[chunk]]
        right_cols = np.repeat(
            right_indices[sparse_cols[chunk]], left.heights(left_cols)
        )
        flat_indices = np.repeat(
            left.rows_of(left_cols), right.heights(right_cols)
        ) * right.n_rows + right.rows_of(right_cols)
        np.add.at(counts.reshape(-1), flat_indices, np.int32(1))
    return counts
