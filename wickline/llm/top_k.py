"""Exact top-k search by integer inner product, using score-at-a-time evaluation over an impact-ordered index.

The index is split into shards of bounded size. Within a shard, a *segment* lists the vectors that share a quantised
value (the *impact*) in one dimension. Segments are stored, and added to the score accumulators, in descending order of
absolute impact. By Cauchy-Schwarz, a vector's remaining score is at most the query norm times the norm of its residual,
including quantisation error. A query terminates early once this bound rules out all but a few candidates for its top k,
and those are rescored exactly. Query blocks are cogrouped with shards, so neither side is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    bounded_slices,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from wickline.llm.frames import checkpoint_to_storage
from wickline.session import get_parallelism
from wickline.settings import SizeLimit

# Average number of vectors per index shard and of queries per block.
SHARD_ROWS = SizeLimit("spark.wickline.llm.indexShardRows", 4096)
_INDEX_SCHEMA = "shard int, ids binary, vectors binary, impacts binary, dimensions binary, offsets binary, postings binary"
# Number of impact levels per sign. A component that rounds to 0 has no posting.
_QUANTIZATION_LEVELS = 31
# Query batch size, and the number of candidates (as a multiple of k) at which a query stops early and is rescored.
_BATCH, _RESCORED = 128, 16
_INT64_INFO = np.iinfo(np.int64)


def to_fixed_point(vector: Column | str, scale: float = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null, NaN or infinite."""
    vector = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(vector, lambda x: F.floor(x * scale)))


@dataclass(frozen=True)
class ImpactIndex:
    """A materialized index with one row per shard, reusable across searches.

    Vectors and queries are integer arrays; missing trailing components are treated as 0. Rows with a null id, vector or
    component are dropped, and duplicate ids keep the lexicographically smallest vector. Other columns are ignored.
    """

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector"
    ) -> "ImpactIndex":
        rows, n_shards = _assign_groups(vectors, id_col, vector_col, "shard")
        grouped = rows.repartitionById(
            min(n_shards, get_parallelism(rows.sparkSession)), "shard"
        ).groupBy("shard")
        return cls(
            checkpoint_to_storage(
                grouped.applyInArrow(_build_index_shard, _INDEX_SCHEMA)
            ),
            n_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "vector",
        skip_own: bool = True,
    ) -> DataFrame:
        """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by the smaller id. ``skip_own`` excludes the vector with the same id as the query. Scores
        saturate at the int64 limits. The result is empty if the index is empty or there are no queries.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        queries, n_blocks = _assign_groups(queries, id_col, vector_col, "block")
        n_tasks = min(self.n_shards * n_blocks, get_parallelism(queries.sparkSession))
        blocks = queries.groupBy("block").agg(
            F.collect_list(F.struct("id", "vector")).alias("queries")
        )

        def group_by_tile(rows: DataFrame, replica_col: str, n_replicas: int):
            rows = rows.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            task_id = F.pmod(
                F.col("shard").cast("long") * n_blocks + F.col("block"), F.lit(n_tasks)
            ).cast("int")
            return (
                rows.withColumn("task", task_id)
                .repartitionById(n_tasks, "task")
                .groupBy("task", "shard", "block")
            )

        tiles = group_by_tile(self.shards, "block", n_blocks).cogroup(
            group_by_tile(blocks, "shard", self.n_shards)
        )
        search = partial(_search_tile, k=k, skip_own=skip_own)
        hits = tiles.applyInArrow(
            lambda shard, block: search(shard, block),
            "query_id long, vec_id long, score long",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


def _assign_groups(
    rows: DataFrame, id_col: str, vector_col: str, group_col: str
) -> tuple[DataFrame, int]:
    """Hash the valid rows into groups of bounded size. Return the rows with their group id, and the group count."""
    n_groups = rows.count() // SHARD_ROWS.of(rows.sparkSession) + 1
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    rows = rows.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return (
        rows.withColumn(
            group_col, F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int")
        ),
        n_groups,
    )


def _to_padded_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors, zero-padded to a common length."""
    ids = rows["id"].to_numpy()
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    vectors = np.zeros((len(ids), max(lengths.max(), 1)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    order = np.lexsort((*vectors.T[::-1], ids))
    unique_idx = order[run_offsets(ids[order])[:-1]]
    return ids[unique_idx], vectors[unique_idx]


def _build_index_shard(rows: pa.Table) -> pa.Table:
    ids, vectors = _to_padded_matrix(rows)
    step = max(np.abs(vectors.astype(float)).max() / _QUANTIZATION_LEVELS, 1.0)
    levels = np.rint(vectors / step).astype(np.int64)
    postings, dimensions = np.nonzero(levels)
    levels = levels[postings, dimensions]
    segment_keys = (
        (_QUANTIZATION_LEVELS - np.abs(levels)) * vectors.shape[1] + dimensions
    ) * 2 + (levels < 0)
    order = np.argsort(segment_keys, kind="stable")
    offsets = run_offsets(segment_keys[order])
    first_idx = order[offsets[:-1]]
    arrays = {
        "ids": ids,
        "vectors": vectors,
        "impacts": levels[first_idx] * step,
        "dimensions": dimensions[first_idx],
        "offsets": offsets,
        "postings": postings[order].astype(np.int32),
    }
    return pa.table(
        {"shard": rows["shard"][:1]}
        | {name: [values.tobytes()] for name, values in arrays.items()}
    )


class IndexShard:
    """One row of the index, deserialized for searching."""

    def __init__(self, row: dict) -> None:
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"], np.int64).reshape(
            len(self.ids), -1
        )
        self.norms = np.linalg.norm(self.vectors.astype(float), axis=1)
        self.tiers = list(self._tiers(row))

    def _tiers(self, row: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group segments into power-of-two impact tiers. Yield each tier's matrix and the residual norms after it."""
        impacts = np.frombuffer(row["impacts"])
        offsets = np.frombuffer(row["offsets"], np.int64)
        dimensions = np.frombuffer(row["dimensions"], np.int64)
        postings = np.frombuffer(row["postings"], np.int32)
        segment_ids = offsets_to_segment_ids(offsets)
        residual = self.vectors.T.astype(float)
        tier_ends = offsets[run_offsets(np.frexp(np.abs(impacts))[1])[1:-1]]
        for tier_segments, tier_postings in zip(
            np.split(segment_ids, tier_ends), np.split(postings, tier_ends)
        ):
            tier = np.zeros(residual.shape)
            tier[dimensions[tier_segments], tier_postings] = impacts[tier_segments]
            residual -= tier
            # The margin covers floating-point error in the accumulators.
            yield tier, np.linalg.norm(residual, axis=0) + 1e-9 * self.norms

    def possible_members(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """After each tier, yield the (query, top-k candidate) index pairs of the queries that terminate there."""
        active = np.arange(len(queries))
        scores = np.where(excluded, -np.inf, 0.0)
        n_top = min(k, len(self.ids))
        for tier_number, (tier, residual_norms) in enumerate(self.tiers, 1):
            weights = queries[active].astype(float)
            scores += weights @ tier
            top_idx = np.argpartition(scores, -n_top, axis=1)[:, -n_top:]
            exact_scores = self.rescore(
                queries, np.repeat(active, n_top), top_idx.ravel()
            ).reshape(top_idx.shape)
            is_invalid = excluded[active[:, None], top_idx] | (
                exact_scores == _INT64_INFO.min
            )
            threshold = np.where(is_invalid, -np.inf, exact_scores).min(
                axis=1, keepdims=True
            )
            is_candidate = (
                scores + np.outer(np.linalg.norm(weights, axis=1), residual_norms)
                >= threshold
            ) & ~excluded[active]
            is_done = (is_candidate.sum(axis=1) <= _RESCORED * k) | (
                tier_number == len(self.tiers)
            )
            rows, candidates = np.nonzero(is_candidate[is_done])
            yield active[is_done][rows], candidates
            active = active[~is_done]
            scores = scores[~is_done]
            if not len(active):
                return

    def rescore(
        self, queries: np.ndarray, rows: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Compute the exact inner product of each (query row, candidate) pair."""
        fits_int64 = (
            np.linalg.norm(queries.astype(float), axis=1).max() * self.norms.max()
            < 2**62
        )
        scores = np.empty(len(rows), np.int64)
        for chunk in bounded_slices(np.full(len(rows), queries.shape[1]), 2**20):
            products = (
                queries[rows[chunk]].astype(np.int64 if fits_int64 else object)
                * self.vectors[candidates[chunk]]
            )
            scores[chunk] = products.sum(axis=1).clip(_INT64_INFO.min, _INT64_INFO.max)
        return scores


def _search_tile(index: pa.Table, block: pa.Table, k: int, skip_own: bool) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if len(index) and len(block):
        shard = IndexShard(index.to_pylist()[0])
        ids, queries = _to_padded_matrix(
            pa.Table.from_struct_array(pc.list_flatten(block["queries"]))
        )
        n_dims = shard.vectors.shape[1]
        queries = np.pad(
            queries[:, :n_dims], [(0, 0), (0, max(n_dims - queries.shape[1], 0))]
        )
        for batch in bounded_slices(np.ones(len(ids)), _BATCH):
            excluded = (ids[batch, None] == shard.ids) & skip_own
            for rows, candidates in shard.possible_members(queries[batch], excluded, k):
                scores = shard.rescore(queries[batch], rows, candidates)
                top_idx = np.lexsort((candidates, ~scores, rows))[
                    concat_ranges(0, np.diff(run_offsets(rows))) < k
                ]
                hits.append(
                    np.stack(
                        [
                            ids[batch][rows[top_idx]],
                            shard.ids[candidates[top_idx]],
                            scores[top_idx],
                        ]
                    )
                )
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])
