"""Temperature sampling: weight each source by a power of its token share and sample up to a token budget.

The exponent is found by bisection: 1 gives the natural distribution and 0 gives uniform weights. Each source's
documents are hashed into blocks, and every epoch reads the blocks in a new seeded permutation until the source's budget
is exhausted. The cutoff in the last epoch is computed from keys and token counts alone. Joining with the per-source
plan then determines how often each document is sampled, so texts are only shuffled if the plan is too big to broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.frames import (
    broadcast_if_small,
    pack_passthrough_columns,
    prepare_lookup,
    checkpoint_to_storage,
)
from wickline.llm.words import WORD_PATTERN

_ADDED_COLUMNS = ("n_tokens", "weight", "epoch", "block", "turn")


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings. Weights are flattened until their entropy is ``target_entropy`` times the uniform entropy.

    ``max_epochs`` caps how often a source is repeated and takes precedence; without a target, the weights are as
    uniform as that cap allows. ``budget`` is the number of tokens to sample and defaults to the corpus size.
    """

    target_entropy: float | None = 0.999
    max_epochs: float | None = 2.0
    budget: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        limits = [
            limit for limit in (self.max_epochs, self.budget) if limit is not None
        ]
        if not 0 <= (self.target_entropy or 0) <= 1 or min(limits, default=1) <= 0:
            raise ValueError(
                f"{self} needs an entropy from 0 to 1, and a positive budget and number of epochs"
            )

    def solve(self, sizes: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
        """Return the exponent and token budget, given ``counts[i]`` sources of ``sizes[i]`` tokens each.

        The budget is capped at what the natural distribution can supply within ``max_epochs``.
        """
        total_tokens = float(sizes @ counts)
        budget = min(
            self.budget or total_tokens,
            self.max_epochs * total_tokens if self.max_epochs else np.inf,
        )
        if counts.sum() < 2:
            return 1.0, budget

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (sizes**exponent @ counts)

        def is_below_target_entropy(exponent: float) -> bool:
            entropy = (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ counts
            )
            return (
                self.target_entropy is None
                or entropy < self.target_entropy * np.log(counts.sum())
            )

        def is_within_max_epochs(exponent: float) -> bool:
            return (
                self.max_epochs is None
                or (budget * compute_weights(exponent) / sizes).max() <= self.max_epochs
            )

        return (
            max(
                _find_min_exponent(is_below_target_entropy),
                _find_min_exponent(is_within_max_epochs),
            ),
            budget,
        )


def count_word_tokens(text: Column | str = "text") -> Column:
    """Count a text's words plus one separator, so that null and blank texts still count as one token."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)) + 1


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return one row for each time a document is sampled. Each source meets its budget to within half a document.

    Adds ``n_tokens`` (from ``tokens``, default ``count_word_tokens``, and at least 1), the source's ``weight``, the
    0-based ``epoch``, the ``block`` and its ``turn``, the sort key for reading a source's epoch. Input columns with
    these names are replaced and all others are preserved. Null is treated as a separate source. Rows of a source that
    share an id, including null, are sampled together. Empty input gives empty output, and the result does not depend
    on partitioning.
    """
    keyed_df = docs.select(
        # Wrapping the source in a struct makes the join key null-safe.
        F.struct(F.col(source_col).alias("name")).alias("source"),
        F.xxhash64(F.lit(config.seed), id_col).alias("key"),
        F.greatest(
            (count_word_tokens() if tokens is None else tokens).cast("long"), F.lit(1)
        ).alias("n_tokens"),
        pack_passthrough_columns(docs, *_ADDED_COLUMNS),
    )
    token_counts = checkpoint_to_storage(
        keyed_df.groupBy("source", "key").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    budgets = _compute_token_budgets(token_counts, config)
    plan = prepare_lookup(
        budgets.join(
            _find_last_epoch_cutoffs(token_counts, budgets, config.seed),
            "source",
            "left",
        )
    )
    epochs_df = keyed_df.join(plan, "source").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "last_epoch"))
    )
    epochs_df = _with_block_order(epochs_df, "epoch", config.seed)
    in_budget = "epoch < last_epoch OR turn < last_turn OR (turn = last_turn AND key <= last_key)"
    return epochs_df.filter(in_budget).select("carried.*", *_ADDED_COLUMNS)


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] that satisfies ``predicate``. Return 1 if none does."""
    low, high = 0.0, 1.0
    if predicate(low):
        return low
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_token_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each source's ``weight``, ``n_blocks``, partial ``last_epoch`` and that epoch's token budget, ``rest``."""
    # Using sqrt(n) blocks of sqrt(n) documents keeps both counts small, even if one source dominates the corpus.
    n_blocks = F.ceil(F.sqrt(F.count("*")))
    sources = checkpoint_to_storage(
        token_counts.groupBy("source").agg(
            F.sum("n_tokens").alias("size"), n_blocks.alias("n_blocks")
        )
    )
    # Safe to collect: T tokens allow fewer than sqrt(2 T) distinct sizes, regardless of the number of sources.
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    sizes, counts = (
        histogram[name].to_numpy().astype(float) for name in ("size", "count")
    )
    exponent, budget = config.solve(sizes, counts)
    weighted_df = sources.withColumn(
        "weight", F.pow("size", exponent) / (float(sizes**exponent @ counts) or 1.0)
    )
    weighted_df = weighted_df.withColumn(
        "budget", F.round(F.col("weight") * budget).cast("long")
    )
    return weighted_df.selectExpr(
        "source",
        "weight",
        "n_blocks",
        "int(budget DIV size) AS last_epoch",
        "budget % size AS rest",
    )


def _find_last_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return the last block (``last_turn``) and last document (``last_key``) sampled in each source's last epoch."""

    def cumulative_tokens(order_col: str) -> Column:
        return F.sum("n_tokens").over(Window.partitionBy("source").orderBy(order_col))

    assigned_df = _with_block_order(
        token_counts.join(broadcast_if_small(budgets), "source"), "last_epoch", seed
    )
    blocks = assigned_df.groupBy("source", "turn", "rest").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    blocks = blocks.withColumn(
        "room", F.col("rest") - cumulative_tokens("turn") + F.col("n_tokens")
    )
    last_blocks = prepare_lookup(
        blocks.filter("room > 0 AND room <= n_tokens").select("source", "turn", "room")
    )
    candidates = assigned_df.join(last_blocks, ["source", "turn"])
    candidates = candidates.withColumn(
        "fits", cumulative_tokens("key") - F.col("n_tokens") / 2 <= F.col("room")
    )
    return candidates.groupBy("source").agg(
        F.max("turn").alias("last_turn"),
        F.max(F.when(F.col("fits"), F.col("key"))).alias("last_key"),
    )


def _with_block_order(df: DataFrame, epoch_col: str, seed: int) -> DataFrame:
    """Add each row's ``block`` and ``turn``, the sort key that defines the epoch's permutation of blocks."""
    block = F.pmod("key", "n_blocks")
    return df.withColumns(
        {"block": block, "turn": F.xxhash64(F.lit(seed), "source", epoch_col, block)}
    )
