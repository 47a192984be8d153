import numpy as np
import pytest

from tests.llm.corpus import table
from wickline.llm.top_k import SHARD_ROWS, ImpactIndex, IndexShard, to_fixed_point

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("shard_rows", [30, 4096])
@pytest.mark.parametrize("spread", [1, 300])
def test_search_matches_brute_force(spark, configure, shard_rows, spread):
    configure(SHARD_ROWS.key, shard_rows)
    vectors = np.rint(np.random.default_rng(spread).normal(0, spread, (700, 8))).astype(
        int
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    hits = ImpactIndex.build(table(spark, rows, SCHEMA)).search(
        table(spark, rows[::10], SCHEMA), 5
    )
    assert sorted(hits.collect()) == brute_force_top_k(rows, rows[::10], 5)


def test_query_terminates_early_when_remaining_tiers_cannot_change_top_k(spark):
    vectors = np.random.default_rng(0).integers(-60, 60, (2000, 16))
    vectors[:5, 0] = 1000
    index = ImpactIndex.build(table(spark, enumerate(vectors.tolist()), SCHEMA))
    shard = IndexShard(index.shards.toArrow().to_pylist()[0])
    candidate_batches = list(
        shard.possible_members(np.eye(1, 16, dtype=int), np.zeros((1, 2000), bool), 5)
    )
    assert len(candidate_batches) == 1 < len(shard.tiers)
    assert candidate_batches[0][1].tolist() == [0, 1, 2, 3, 4]


def test_search_handles_edge_case_rows_and_column_names(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [2**31, -1]),
        (4, [3, 4, 5]),
        (5, [-2]),
        (6, [3, 4]),
    ]
    rows = valid_rows + [
        (6, [3, 4]),
        (6, [9, 9]),
        (7, None),
        (8, [1, None]),
        (None, [1, 1]),
    ]
    vectors = table(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS shard", "3 AS score", "4 AS block"
    )
    assert sorted(
        ImpactIndex.build(vectors).search(vectors, 9).collect()
    ) == brute_force_top_k(valid_rows, valid_rows, 9)


def test_scores_saturate_at_int64_limits_and_self_matches_can_be_included(spark):
    vectors = table(spark, [(1, [2**40]), (2, [-(2**40)]), (3, [1])], SCHEMA)
    hits = ImpactIndex.build(vectors).search(
        vectors.filter("vec_id = 1"), 3, skip_own=False
    )
    assert sorted(hits.collect()) == [
        (1, 1, 1, 2**63 - 1),
        (1, 2, 3, 2**40),
        (1, 3, 2, -(2**63)),
    ]


def test_empty_tables_return_no_hits(spark):
    empty_df = table(spark, [], SCHEMA)
    single_row_df = table(spark, [(1, [1])], SCHEMA)
    for vectors, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert ImpactIndex.build(vectors).search(queries, 5).count() == 0


def test_to_fixed_point_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [1.0, None], [float("nan")], [float("-inf")], None, []]
    result = table(spark, zip(vectors), "embedding array<float>").select(
        to_fixed_point("embedding")
    )
    assert [row[0] for row in result.collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
        [],
    ]
