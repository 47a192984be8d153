import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    apply_random_edits,
    generate_words,
    reference_shingles,
    table,
)
from wickline.llm.arrays import counts_to_offsets
from wickline.llm.components import connected_components, to_star_edges
from wickline.llm.frames import MAX_BROADCAST_LOOKUP_ROWS
from wickline.llm.incidence import Incidence, count_overlaps
from wickline.llm.jaccard import BLOCK_ENTRIES, JaccardJoin, drop_near_duplicates
from wickline.llm.panels import PANEL_BYTES


def brute_force_similar_pairs(rows, threshold=Fraction(4, 5), width=5):
    shingle_sets = sorted(
        (doc_id, reference_shingles(text, width)) for doc_id, text in rows
    )
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    return {
        (a, b): overlap
        for a, b, overlap, union in pairs
        if overlap and overlap >= threshold * union
    }


def reference_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def make_near_duplicate_corpus():
    """Build near duplicates on both sides of the threshold, a transitive chain, exact duplicates and a shared passage."""
    texts = [
        apply_random_edits(generate_words(1, 120), seed, seed % 5)
        for seed in range(120)
    ]
    texts += [generate_words(2, 400)[start : start + 100] for start in range(0, 300, 8)]
    texts += [generate_words(3, 60)] * 20
    texts += [
        generate_words(4, 50) + generate_words(100 + seed, seed % 12)
        for seed in range(60)
    ]
    texts += [generate_words(seed, 12 + seed % 20, vocabulary=2) for seed in range(60)]
    ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


@pytest.mark.parametrize("small_bounds", [False, True])
def test_groups_and_pairs_match_brute_force(spark, configure, small_bounds):
    if small_bounds:
        configure(BLOCK_ENTRIES.key, 6000)
        configure(PANEL_BYTES.key, 8000)
        configure(MAX_BROADCAST_LOOKUP_ROWS.key, -1)
    rows = make_near_duplicate_corpus()
    similar_pairs = brute_force_similar_pairs(rows)
    join = JaccardJoin.of(table(spark, rows))

    roots = reference_components(dict(rows), similar_pairs)
    assert sorted(join.groups().collect()) == sorted(
        (i, len(reference_shingles(text)), roots[i]) for i, text in rows
    )

    duplicates = dict(join.membership().collect())
    assert all(
        reference_shingles(dict(rows)[dup_id])
        == reference_shingles(dict(rows)[canonical_id])
        for dup_id, canonical_id in duplicates.items()
    )
    expected = [
        (a, b, overlap)
        for (a, b), overlap in similar_pairs.items()
        if a not in duplicates and b not in duplicates
    ]
    assert sorted(join.pairs().drop("similarity").collect()) == sorted(expected)


def test_threshold_is_inclusive_and_configurable(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e f"),
        (3, "a b c x"),
        (4, "A b\tc\n\nd e f g h i"),
    ]
    pairs_df = JaccardJoin.of(table(spark, rows), threshold=0.6, width=2).pairs()
    assert sorted(pairs_df.collect()) == [(1, 2, 3, 0.6), (2, 4, 5, 0.625)]


def test_groups_edge_cases(spark):
    long_words = generate_words(5, 150_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two Words"),
        (6, "two  words"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, " ".join(long_words)),
        (10, " ".join(apply_random_edits(long_words, 0, 100))),
        (6, "two  words"),
        (None, "two words"),
    ]
    rows += [
        (20, "one id"),
        (20, "with two texts"),
        (21, "with two texts"),
        (19, "one id"),
    ]
    docs = table(spark, rows).selectExpr(
        "*", "1 AS id", "'x' AS panel", "2 AS `size.of`", "3 AS carried"
    )
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (6, 1, 5),
        (6, 1, 5),
        (7, 1, 7),
        (8, 1, 8),
    ]
    expected += [
        (9, 149_996, 9),
        (10, 149_996, 9),
        (None, 1, None),
        (19, 1, 19),
        (20, 1, 19),
        (20, 1, 19),
        (21, 1, 19),
    ]
    assert Counter(map(tuple, JaccardJoin.of(docs).groups().collect())) == Counter(
        expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A B C"),
        (3, None),
        (4, None),
        (None, "a b c"),
        (5, "other"),
    ]
    docs = table(spark, rows).selectExpr(
        "*", "1 AS id", "true AS dropped", "2 AS `a.b`", "3 AS carried"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 3, 4, None, 5]
    )


def test_empty_input_returns_no_groups_or_pairs(spark):
    join = JaccardJoin.of(table(spark, []))
    assert join.groups().count() == join.pairs().count() == 0


@pytest.mark.parametrize("n_columns", [10, 5000])
def test_count_overlaps_matches_matrix_product(n_columns):
    rng = np.random.default_rng(n_columns)
    left, right = (
        rng.random((n_rows, n_columns)) < np.linspace(0.005, 0.3, n_columns)
        for n_rows in (90, 70)
    )
    blocks = [
        Incidence.of_rows(np.nonzero(matrix)[1], counts_to_offsets(matrix.sum(axis=1)))
        for matrix in (left, right)
    ]
    assert (count_overlaps(*blocks) == left.astype(int) @ right.T).all()


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15))))
def test_star_edges_link_each_node_to_component_minimum(edges):
    star_edges = to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T).to_pydict()
    roots = reference_components({node for edge in edges for node in edge}, edges)
    assert dict(zip(*star_edges.values())) == {
        node: root for node, root in roots.items() if node != root
    }


def test_connected_components_resolves_long_paths_and_hubs_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(1).sample(range(300), 300)
    edges = [(max(edge), min(edge)) for edge in zip(path, path[1:])] + [
        (2000, leaf) for leaf in range(1000, 1200)
    ]
    parents = connected_components(
        table(spark, edges, "node long, parent long").repartition(8)
    ).collect()
    assert sorted(parents) == [(node, 0) for node in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 1200), 2000]
    ]
