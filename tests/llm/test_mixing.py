from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import get_physical_plan, table
from wickline.llm.frames import MAX_BROADCAST_LOOKUP_ROWS
from wickline.llm.mixing import MixtureConfig, mix_sources

SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([100.0, 1000.0, 20_000.0])
COUNTS = np.array([3.0, 2.0, 1.0])
SOURCES = ["web"] * 1500 + ["books"] * 300 + ["code"] * 80 + [None] * 120
ROWS = [
    (doc_id, "word " * (doc_id % 19), source) for doc_id, source in enumerate(SOURCES)
]


def weights(exponent):
    powers = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return powers / powers.sum()


def test_bisection_converges_to_target_entropy():
    exponent, budget = MixtureConfig(target_entropy=0.8, max_epochs=None).solve(
        SIZES, COUNTS
    )
    assert -(weights(exponent) * np.log(weights(exponent))).sum() == pytest.approx(
        0.8 * np.log(6)
    )
    assert budget == 22_300


@pytest.mark.parametrize("target", [None, 1.0])
def test_max_epochs_takes_precedence_over_target_entropy(target):
    exponent, budget = MixtureConfig(target, max_epochs=3).solve(SIZES, COUNTS)
    assert budget * weights(exponent)[0] / SIZES[0] == pytest.approx(3)


def test_exponent_and_budget_are_clamped():
    assert MixtureConfig(0.1).solve(SIZES, COUNTS)[0] == 1
    assert MixtureConfig(None, None).solve(SIZES, COUNTS)[0] == 0
    assert MixtureConfig(max_epochs=2, budget=10**6).solve(
        SIZES, COUNTS
    ) == pytest.approx((1, 44_600))


def test_sources_are_sampled_to_budget_in_whole_blocks(spark):
    sampled_df = mix_sources(
        table(spark, ROWS, SCHEMA), MixtureConfig(0.95, max_epochs=4, budget=15_000)
    )
    assert "hashpartitioning" not in get_physical_plan(sampled_df)
    by_source = defaultdict(list)
    for row in sampled_df.collect():
        by_source[row.source].append(row)
    assert sum(rows[0].weight for rows in by_source.values()) == pytest.approx(1)
    for source, rows in by_source.items():
        assert sum(row.n_tokens for row in rows) == pytest.approx(
            15_000 * rows[0].weight, abs=10
        )
        sample_counts = Counter(row.doc_id for row in rows)
        counts = [
            sample_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        assert max(counts) - min(counts) == 1
    block_sizes = Counter((row.epoch, row.block) for row in by_source["code"])
    assert (
        sum(size != block_sizes[0, block] for (_, block), size in block_sizes.items())
        <= 1
    )
    first_epoch, second_epoch = (
        [
            r.block
            for r in sorted(by_source["code"], key=lambda r: r.turn)
            if r.epoch == e
        ]
        for e in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_sample_depends_on_seed_but_not_partitioning_or_join_strategy(spark, configure):
    def collect_sample(docs, seed):
        return sorted(
            mix_sources(docs, MixtureConfig(seed=seed))
            .select("doc_id", "epoch")
            .collect()
        )

    docs = table(spark, ROWS, SCHEMA)
    expected = collect_sample(docs, 0)
    configure(MAX_BROADCAST_LOOKUP_ROWS.key, -1)
    assert expected == collect_sample(docs.repartition(5), 0) != collect_sample(docs, 1)


def test_mix_sources_edge_cases(spark):
    rows = [
        (1, None, None),
        (2, "", None),
        (None, "a b", None),
        (3, "x " * 300_000, None),
        (4, "a", None),
    ] * 2
    docs = table(spark, rows, SCHEMA).selectExpr(
        "*", "'k' AS key", "'e' AS epoch", "1 AS `a.b`", "2 AS carried"
    )
    sampled_rows = (
        mix_sources(docs)
        .select("doc_id", "n_tokens", "epoch", "key", "`a.b`", "carried")
        .collect()
    )
    token_counts = [(1, 1), (2, 1), (None, 3), (3, 300_001), (4, 2)]
    assert Counter(map(tuple, sampled_rows)) == {
        (doc_id, n_tokens, 0, "k", 1, 2): 2 for doc_id, n_tokens in token_counts
    }
    assert mix_sources(docs.limit(0)).count() == 0


def test_accepts_custom_token_count_column(spark):
    sampled_df = mix_sources(
        table(spark, ROWS, SCHEMA),
        MixtureConfig(None, None, budget=400),
        tokens=F.lit(1),
    )
    assert [row["count"] for row in sampled_df.groupBy("source").count().collect()] == [
        100
    ] * 4
