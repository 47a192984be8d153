"""Exact Jaccard similarity self-join on word n-grams, implemented as a blocked sparse matrix product.

If ``A`` is the binary document-by-n-gram matrix, ``A @ A.T`` contains every pairwise overlap. It is computed in
*tiles*, each the product of two size-bounded row blocks. For threshold ``t``, bounds on the set sizes prune the work:

* A set of size ``n`` must share ``ceil(t * n)`` n-grams with any match. Rows that share fewer with the entire corpus
  are dropped, as are columns with a single entry. Identical rows are deduplicated before multiplication.
* Prefix filter: with columns ordered rarest first, matching rows share a column within the first
  ``n - ceil(t * n) + 1`` columns of each, their *prefix* (``leading``). A row is only sent to tiles whose other block
  has one of its prefix columns, so a passage quoted by many documents generates no candidate pairs.
* Positional filter: from their first shared column onward, matching rows each have at least ``t / (1 + t)`` of their
  combined size remaining. A prefix entry that fails this even against the smallest set in its column is dropped.
* Within a tile, a pair is discarded if its overlap is below that fraction of the combined size.

No capping or sampling is applied. N-grams are compared by their 64-bit hashes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import from_blobs, segment_sums, counts_to_offsets
from wickline.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from wickline.llm.frames import (
    broadcast_if_small,
    pack_passthrough_columns,
    prepare_lookup,
    checkpoint_to_storage,
)
from wickline.llm.incidence import Incidence, count_overlaps
from wickline.llm.panels import PanelResponse, Panels, PanelRequest, KeyAggregation
from wickline.llm.words import shingle_hashes
from wickline.session import repartition_for_compute, get_parallelism
from wickline.settings import SizeLimit

# Target average number of matrix entries per row block.
BLOCK_ENTRIES = SizeLimit("spark.wickline.llm.blockEntries", 2**18)
# Per-row overhead added to the entry count, so that the block size also bounds the row count.
_ROW_ENTRIES = 512
# Returns log-scaled document frequency, which is 0 for an n-gram found in only one document. Collisions on the short
# key only overestimate frequencies, so no matches are lost.
_FREQUENCY_AGGREGATION = KeyAggregation(
    np.uint32,
    np.uint32,
    np.add,
    lambda _, total: np.ceil(4 * np.log2(total, dtype=np.float32)),
    2,
)


@dataclass(frozen=True)
class JaccardJoin:
    """The materialized incidence matrix of a corpus, used to compute pairs and groups of similar documents.

    Each document is represented by its distinct ``width``-word shingles, ASCII-lowercased, or by its whole word
    sequence if it is shorter. Null or blank texts have an empty set and match nothing. Rows with a null id also match
    nothing. Rows with the same id are treated as one document with the union of their matches. Other columns are
    ignored, and empty input produces empty results.
    """

    threshold: Fraction
    # One row per input row: id, size and, for candidate rows (those that may have a match), digest, columns, leading.
    matrix: DataFrame
    # Maps each candidate id to the minimum id with an identical set: id, row.
    members: DataFrame
    # Prefix entries that may be the first column a row shares with a match: column, row, size, home.
    entries: DataFrame
    # Number of candidate rows. This bounds every lookup keyed by row, which avoids having to count them.
    n_rows: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "JaccardJoin":
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                f"Need a threshold in (0, 1] and at least one word, not {threshold} and {width}"
            )
        rational_threshold = Fraction(threshold).limit_denominator(10**6)
        panels = Panels.deal(
            docs.select(
                F.col(id_col).cast("long").alias("id"),
                F.col(text_col).cast("string").alias("text"),
            )
        )
        frequencies = panels.ask(
            partial(_build_frequency_request, width=width), _FREQUENCY_AGGREGATION
        )
        schema = (
            "id long, size long, digest binary, columns binary, leading array<long>"
        )
        matrix = checkpoint_to_storage(
            panels.apply(
                partial(_build_pruned_rows, width=width, threshold=rational_threshold),
                schema,
                frequencies,
            )
        )

        candidates = matrix.filter(F.col("digest").isNotNull())
        n_rows, n_prefix_entries = candidates.agg(
            F.count("*"), F.coalesce(F.sum(F.size("leading")), F.lit(0))
        ).first()
        candidates = candidates.join(
            prepare_lookup(
                candidates.groupBy("digest").agg(F.min("id").alias("row")), n_rows
            ),
            "digest",
        )
        entries = _select_candidate_entries(
            candidates.filter("id = row"), rational_threshold, n_prefix_entries
        )
        return cls(
            rational_threshold,
            matrix,
            candidates.select("id", "row"),
            checkpoint_to_storage(entries),
            n_rows,
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id`` and ``representative_id`` for each document whose set duplicates that of a smaller id."""
        return (
            self.members.filter("id != row")
            .distinct()
            .toDF("doc_id", "representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives: ``left_id`` < ``right_id``, ``overlap`` and ``similarity``.

        Unlike ``groups``, the output grows quadratically with the size of a near-duplicate group.
        """
        schema = "left_id long, right_id long, overlap long, similarity double"
        return self._multiply(self._tiles(self.entries), lambda links: links, schema)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum connected id) for each input row.

        Diagonal tiles are computed first and connect most near-duplicates at linear cost. Other tiles are computed only
        if they can still merge two components. Each tile emits a spanning forest instead of all its pairs.
        """
        block_assignments = self._diagonal_blocks()
        diagonal_tiles = prepare_lookup(
            _build_diagonal_tiles(block_assignments), 3 * self.n_rows
        )
        components = connected_components(
            self._multiply(diagonal_tiles, _spanning_edges, EDGE_SCHEMA)
        )

        row_components = prepare_lookup(
            self._with_component(block_assignments, "row", components).select(
                "row", "block", "component"
            ),
            self.n_rows,
        )
        can_merge = (F.min("component") < F.max("component")) & (
            F.min("block") < F.max("block")
        )
        unresolved = (
            self.entries.join(row_components, "row")
            .groupBy("column")
            .agg(can_merge.alias("varied"))
            .filter("varied")
        )
        unresolved = checkpoint_to_storage(
            self.entries.join(
                prepare_lookup(unresolved, self.entries.count() // 2),
                "column",
                "left_semi",
            )
        )
        remaining_edges = self._multiply(
            self._tiles(unresolved, components), _spanning_edges, EDGE_SCHEMA
        )

        duplicate_edges = self._with_component(
            self.members.filter("id != row"), "row", components
        ).select("id", "component")
        components = connected_components(
            components.union(remaining_edges).union(duplicate_edges)
        )
        result = self._with_component(
            self.matrix.select("id", "size"), "id", components
        )
        return result.toDF("doc_id", "n_shingles", "component_id")

    def _diagonal_blocks(self) -> DataFrame:
        """Assign rows to blocks by ``home``. Large groups are salted with two seeds so their parts overlap and connect."""
        spark = self.matrix.sparkSession
        rows, total_weight = _assign_home_rows(self.entries)
        n_blocks = max(get_parallelism(spark), total_weight // BLOCK_ENTRIES.of(spark))
        first_block, second_block = (
            F.pmod(F.xxhash64("home", _hash_partition_id(seed)), F.lit(n_blocks))
            for seed in (0, 1)
        )
        rows = self._with_parts(rows, "home", total_weight / n_blocks)
        return rows.select(
            "row",
            "home",
            first_block.alias("block"),
            second_block.alias("second_block"),
        )

    def _tiles(
        self, entries: DataFrame, components: DataFrame | None = None
    ) -> DataFrame:
        """Pair each row with the blocks that have one of its prefix columns, returning row, block, other.

        Rows of a known component that spans several blocks are marked ``settled`` and are not paired with each other.
        """
        spark = self.matrix.sparkSession
        rows, total_weight = _assign_home_rows(entries)
        # Keep blocks small enough that even a single group produces a tile for every task.
        target_weight = min(
            BLOCK_ENTRIES.of(spark),
            total_weight / math.sqrt(2 * get_parallelism(spark)),
        )
        settled_component = F.lit(None).cast("long")
        if components is not None:
            rows = self._with_parts(
                self._with_component(rows, "row", components),
                "component",
                target_weight,
            )
            settled_component = F.when(F.col("n_parts") > 1, F.col("component"))
        group_key = F.xxhash64(
            F.coalesce(settled_component, "home"), settled_component.isNull()
        ).alias("kin")
        # Wrap the component in a struct to make the join key null-safe.
        rows = rows.select(
            "row",
            "weight",
            group_key,
            F.struct(settled_component.alias("component")).alias("settled"),
        )
        block_id = F.xxhash64("kin", _hash_partition_id(0)).alias("block")
        block_assignments = self._with_parts(rows, "kin", target_weight).select(
            "row", "settled", block_id
        )
        entries = checkpoint_to_storage(
            entries.select("column", "row").join(
                prepare_lookup(block_assignments, self.n_rows), "row"
            )
        )

        column_blocks = (
            entries.select("column", "settled", "block")
            .distinct()
            .toDF("column", "other_settled", "other")
        )
        target_blocks = column_blocks.join(
            prepare_lookup(
                entries.select("column", "settled").distinct(), entries.count()
            ),
            "column",
        )
        target_blocks = target_blocks.filter(
            "settled.component IS NULL OR settled != other_settled"
        ).drop("other_settled")
        return prepare_lookup(
            entries.join(target_blocks, ["column", "settled"])
            .select("row", "block", "other")
            .distinct()
        )

    def _with_parts(self, df: DataFrame, key: str, target_weight: float) -> DataFrame:
        """Add ``n_parts``, the number of partitions of about ``target_weight`` needed for the row's group."""
        partition_counts = df.groupBy(key).agg(
            F.ceil(F.sum("weight") / target_weight).alias("n_parts")
        )
        return df.join(
            prepare_lookup(partition_counts.filter("n_parts > 1"), self.n_rows),
            key,
            "left",
        ).fillna(1, "n_parts")

    def _with_component(
        self, df: DataFrame, key: str, components: DataFrame
    ) -> DataFrame:
        joined = df.join(
            broadcast_if_small(components, self.n_rows).toDF(key, "component"),
            key,
            "left",
        )
        return joined.withColumn("component", F.coalesce("component", key))

    def _multiply(
        self, tiles: DataFrame, postprocess: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Compute each tile in the ``tiles`` lookup (row, block, other) and apply ``postprocess`` to its pairs."""
        threshold = self.threshold
        rows = self.matrix.filter(F.col("digest").isNotNull()).select(
            F.col("id").alias("row"), "size", "columns"
        )
        tile_rows = rows.join(tiles, "row").select(
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            *rows.columns,
        )
        grouped = repartition_for_compute(tile_rows, "low", "high").groupBy(
            "low", "high"
        )
        return grouped.applyInArrow(
            lambda tile: postprocess(_find_similar_pairs(tile, threshold)), schema
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Among rows with the same id, the one whose text sorts first is kept. Rows with a null id or blank text are never
    treated as near-duplicates.
    """
    groups = (
        JaccardJoin.of(docs, threshold, width, id_col, text_col)
        .groups()
        .filter(F.col("doc_id").isNotNull())
    )
    duplicate_flags = groups.groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_or(F.col("doc_id") != F.col("component_id")).alias("dropped"),
        (F.count("*") > 1).alias("repeated"),
    )
    duplicate_flags = prepare_lookup(
        duplicate_flags.filter("dropped OR repeated").select("id", "dropped")
    )
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(text_col).alias("text"),
        pack_passthrough_columns(docs),
    )
    unique_rows = rows.join(duplicate_flags, "id", "left_anti")
    repeated_id_rows = rows.join(
        duplicate_flags.filter("NOT dropped"), "id", "left_semi"
    )
    deduplicated_rows = repeated_id_rows.groupBy("id").agg(
        F.min_by("carried", "text").alias("carried")
    )
    return unique_rows.select("carried.*").union(deduplicated_rows.select("carried.*"))


def _select_candidate_entries(
    rows: DataFrame, threshold: Fraction, n_prefix_entries: int
) -> DataFrame:
    """Return the shared prefix entries that pass the positional filter, with their column's minimum row as ``home``."""
    numerator, denominator = threshold.as_integer_ratio()
    entries = rows.selectExpr(
        "row", "size", "posexplode(reverse(leading)) AS (spare, column)"
    )
    column_stats = entries.groupBy("column").agg(
        F.min("row").alias("home"),
        F.max("row").alias("last"),
        F.min("size").alias("smallest"),
    )
    entries = entries.join(
        prepare_lookup(
            column_stats.filter("home < last").drop("last"), n_prefix_entries // 2
        ),
        "column",
    )
    n_remaining = F.expr(
        f"({numerator} * size + {denominator - 1}) DIV {denominator} + spare"
    )
    can_reach_threshold = n_remaining * (numerator + denominator) >= numerator * (
        F.col("size") + F.col("smallest")
    )
    return entries.filter(can_reach_threshold).select("column", "row", "size", "home")


def _assign_home_rows(entries: DataFrame) -> tuple[DataFrame, int]:
    """Return each row's ``weight`` and ``home``, along with the total weight.

    ``home`` is the minimum row that shares a prefix column with the row, so similar rows tend to have the same one.
    """
    rows = entries.groupBy("row").agg(
        F.min("home").alias("home"), (F.max("size") + _ROW_ENTRIES).alias("weight")
    )
    return rows, rows.agg(F.sum("weight")).first()[0] or 1


def _hash_partition_id(seed: int) -> Column:
    return F.pmod(F.xxhash64("row", F.lit(seed)), F.col("n_parts"))


def _build_diagonal_tiles(block_assignments: DataFrame) -> DataFrame:
    """Assign each row to both of its blocks, and add its ``home`` row to the first."""
    row_block_cols = [("row", "block"), ("row", "second_block"), ("home", "block")]
    tile_assignments = F.array(
        *[
            F.struct(F.col(row_col).alias("row"), F.col(block_col).alias("block"))
            for row_col, block_col in row_block_cols
        ]
    )
    return (
        block_assignments.select(F.inline(tile_assignments))
        .distinct()
        .withColumn("other", F.col("block"))
    )


def _build_shingle_sets(panel: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes and their offsets."""
    hashes, offsets = shingle_hashes(panel["text"], width)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return hashes[is_first_occurrence[:-1]], counts_to_offsets(
        segment_sums(is_first_occurrence[:-1], offsets, np.int64)
    )


def _build_frequency_request(panel: pa.Table, width: int) -> PanelRequest:
    columns, counts = np.unique(
        _build_shingle_sets(panel, width)[0], return_counts=True
    )
    return PanelRequest(columns, columns, counts)


def _build_pruned_rows(
    panel: pa.Table, response: PanelResponse, width: int, threshold: Fraction
) -> pa.Table:
    """Build the panel's matrix rows without single-entry columns. Rows that cannot match keep only their id and size."""
    hashes, offsets = _build_shingle_sets(panel, width)
    frequencies = response.replies[np.unique(hashes, return_inverse=True)[1]]
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    slack = segment_sums(frequencies > 0, offsets, np.int64) - min_overlap
    digests, columns, prefixes = ([None] * len(panel) for _ in range(3))
    for row in np.flatnonzero(
        (sizes > 0) & (slack >= 0) & panel["id"].is_valid().to_numpy()
    ):
        row_hashes = hashes[offsets[row] : offsets[row + 1]]
        row_frequencies = frequencies[offsets[row] : offsets[row + 1]]
        shared_hashes = row_hashes[row_frequencies > 0]
        digests[row], columns[row] = (
            sha256(row_hashes).digest()[:16],
            shared_hashes.tobytes(),
        )
        prefixes[row] = shared_hashes[
            np.argsort(row_frequencies[row_frequencies > 0], kind="stable")[
                : slack[row] + 1
            ]
        ].view(np.int64)
    return pa.table(
        {
            "id": panel["id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "columns": pa.array(columns, pa.binary()),
            "leading": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )


def _find_similar_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the pairs in a tile whose Jaccard similarity is at least ``threshold``."""
    on_diagonal = tile["low"][0] == tile["high"][0]
    left_ids, left_sizes, left_block = _unpack_block(tile, "low")
    right_ids, right_sizes, right_block = (
        (left_ids, left_sizes, left_block)
        if on_diagonal
        else _unpack_block(tile, "high")
    )
    counts = count_overlaps(left_block, right_block)
    left_rows, right_rows = np.nonzero(
        counts >= (left_sizes * threshold.numerator // threshold.denominator)[:, None]
    )
    overlap = counts[left_rows, right_rows].astype(np.int64)
    union = left_sizes[left_rows] + right_sizes[right_rows] - overlap
    left_rows = left_ids[left_rows]
    right_rows = right_ids[right_rows]
    is_match = overlap * threshold.denominator >= union * threshold.numerator
    is_match &= left_rows < right_rows if on_diagonal else left_rows != right_rows
    pairs = {
        "left_id": np.minimum(left_rows, right_rows),
        "right_id": np.maximum(left_rows, right_rows),
    }
    return pa.table(pairs | {"overlap": overlap, "similarity": overlap / union}).filter(
        is_match
    )


def _unpack_block(
    tile: pa.Table, side: str
) -> tuple[np.ndarray, np.ndarray, Incidence]:
    rows = tile.filter(pc.equal(tile["block"], tile[side]))
    rows = rows.group_by(["row", "size", "columns"], use_threads=False).aggregate([])
    return (
        rows["row"].to_numpy(),
        rows["size"].to_numpy(),
        Incidence.of_rows(*from_blobs(rows["columns"], np.uint64)),
    )


def _spanning_edges(links: pa.Table) -> pa.Table:
    return to_star_edges(links["left_id"].to_numpy(), links["right_id"].to_numpy())
