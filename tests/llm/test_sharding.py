from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import get_physical_plan, table
from wickline.llm.sharding import (
    Shard,
    assign_shards,
    make_uniform_layout,
    shard_for_key,
    write_shards,
)

N_KEYS = 60_000


def count_shard_assignments(spark, *layouts):
    """Count the keys for each combination of assigned shards, with one shard per layout."""
    shard_cols = [
        shard_for_key("id", layout).alias(f"layout{i}")
        for i, layout in enumerate(layouts)
    ]
    return {
        tuple(row[:-1]): row[-1]
        for row in spark.range(N_KEYS).groupBy(*shard_cols).count().collect()
    }


@pytest.mark.parametrize("n_shards", [1, 3, 16, 40, 41])
def test_adding_shard_rebalances_evenly_and_only_moves_keys_to_new_shard(
    spark, n_shards
):
    sizes = Counter()
    for (before, after), count in count_shard_assignments(
        spark, make_uniform_layout(n_shards), make_uniform_layout(n_shards + 1)
    ).items():
        assert before < n_shards and after in (before, n_shards)
        sizes[after] += count
    assert [sizes[n] for n in range(n_shards + 1)] == pytest.approx(
        [N_KEYS / (n_shards + 1)] * (n_shards + 1), rel=0.1
    )


def test_shard_sizes_are_proportional_to_weight(spark):
    layout = [
        Shard(7, "eu", "a", 1),
        Shard(3, "eu", "a", 3),
        Shard(5, "eu", "b", 2),
        Shard(9, "us", "a", 4),
    ]
    sizes = count_shard_assignments(
        spark, [*layout, Shard(1, "eu", "b", 20, is_open=False)]
    )
    assert sizes == pytest.approx(
        {(shard.number,): N_KEYS * shard.weight / 10 for shard in layout}, rel=0.05
    )


def test_increasing_shard_weight_only_moves_keys_into_subtrees_containing_it(spark):
    layout = make_uniform_layout(48)
    reweighted_layout = [replace(layout[0], weight=3), *layout[1:]]
    moves = [
        (before, after)
        for before, after in count_shard_assignments(spark, layout, reweighted_layout)
        if before != after
    ]
    assert moves
    for before, after in moves:
        level = next(
            level
            for level in range(3)
            if layout[before].path[level] != layout[after].path[level]
        )
        assert layout[after].path[: level + 1] == layout[0].path[: level + 1]


def test_closing_shard_only_reassigns_its_keys(spark):
    layout = make_uniform_layout(20)
    assignments = count_shard_assignments(
        spark, layout, [*layout[:6], replace(layout[6], is_open=False), *layout[7:]]
    )
    assert all((before == 6) == (before != after) for before, after in assignments)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    docs = spark.range(5000).toDF("doc_id")
    sharded_df = assign_shards(docs, make_uniform_layout(5))
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    rows = sorted(sharded_df.collect())
    for shard in range(5):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    configure("spark.sql.shuffle.partitions", 64)
    assert (
        sorted(assign_shards(docs.repartition(3), make_uniform_layout(5)).collect())
        == rows
    )


def test_skewed_group_stays_in_one_shard_but_is_numbered_in_parallel(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = spark.range(6000).selectExpr("id AS doc_id", "'one copy of many' AS text")
    rows = (
        assign_shards(docs, make_uniform_layout(2), group_col="text")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.shard for row in rows}) == 1 and sorted(
        row.slot for row in rows
    ) == list(range(6000))
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_sharding_handles_edge_case_rows_and_column_names(spark, tmp_path):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "x" * 3_000_000)]
    docs = table(spark, rows).selectExpr(
        "*", "'s' AS shard", "'t' AS turn", "1 AS part", "2 AS `a.b`"
    )
    write_shards(docs, make_uniform_layout(1), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(
        written_df.select("slot", "shard", "turn", "part", "`a.b`").collect()
    ) == [(slot, 0, "t", 1, 2) for slot in range(5)]
    assert Counter(
        map(tuple, written_df.select("doc_id", "text").collect())
    ) == Counter(rows)
    assert assign_shards(docs.limit(0), make_uniform_layout(3)).count() == 0


@pytest.mark.parametrize(
    "layout", [[], [Shard(1, "a", "a", 0)], [Shard(1, "a", "a"), Shard(1, "b", "a")]]
)
def test_invalid_layout_raises(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key("id", layout)
