"""Assign rows to shards by weighted rendezvous hashing over regions, racks and shards, using only SQL functions.

At each level, every child draws an exponential waiting time from a hash of the row's key and the child's name, with its
weight as the rate, and the child with the shortest time is selected. Shards therefore fill in proportion to their
weights, a row costs one draw per child along its path, and changing a weight only moves rows into, out of or within the
subtrees whose weights change.

A layout may also contain shards that are closed or not yet open. A node with such shards is delayed by the gap between
its earliest shard and its earliest open shard. Because exponential waiting times are memoryless, open shards still fill
proportionally, and opening or closing a shard only moves rows into or out of that shard.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.frames import pack_passthrough_columns
from wickline.session import get_parallelism

_NODE_SCHEMA = "struct<index: int, name: string, weight: double, all_open: boolean, any_open: boolean>"
_HIERARCHY_DEPTH = 3


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0
    is_open: bool = True

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def make_uniform_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 4
) -> list[Shard]:
    """Build equal-weight shards that fill racks and regions in order. Adding a shard only moves rows into it."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            number,
            f"region{number // shards_per_region}",
            f"rack{number // shards_per_rack}",
            is_open=number < n_shards,
        )
        for number in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    ]


def shard_for_key(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return the key's shard number, which depends only on its string value and the layout. Null is a valid key."""
    if (
        not any(shard.is_open for shard in layout)
        or min(shard.weight for shard in layout) <= 0
    ):
        raise ValueError("A layout needs an open shard, and positive weights")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("The shards of a layout need distinct numbers")
    key = F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    children = [_children_by_parent(layout, depth) for depth in range(_HIERARCHY_DEPTH)]

    def draw_wait_time(node: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + 1
        ) / 2.0**53
        return -F.log(uniform) / node["weight"]

    def compute_delay(node: Column, depth: int) -> Column:
        base_delay = F.when(node["all_open"], 0.0).when(~node["any_open"], math.inf)
        if depth + 1 == _HIERARCHY_DEPTH:
            return base_delay
        min_wait_time = F.array_min(
            F.transform(children[depth + 1][node["index"]], draw_wait_time)
        )
        return base_delay.otherwise(
            select_child(node["index"], depth + 1)["time"] - min_wait_time
        )

    def select_child(parent_index: Column, depth: int) -> Column:
        def compute_arrival(node: Column) -> Column:
            return F.struct(
                (draw_wait_time(node) + compute_delay(node, depth)).alias("time"),
                node["index"].alias("index"),
            )

        return F.array_min(F.transform(children[depth][parent_index], compute_arrival))

    node_index = F.lit(0)
    for depth in range(_HIERARCHY_DEPTH):
        node_index = select_child(node_index, depth)["index"]
    return node_index


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    id_col: str = "doc_id",
    group_col: str | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's 0-based position in its shard in a deterministic pseudo-random id order.

    The shard key is the id, or ``group_col`` if given, which colocates each group. Slots are numbered per range of the
    id's hash, so a shard is never numbered by a single task, however large a group is. Input columns with the added
    names are replaced and all others are preserved. Rows that share an id, including null, get adjacent slots. Empty
    input gives empty output.
    """
    n_open = sum(shard.is_open for shard in layout)
    sharded_df = docs.select(
        shard_for_key(group_col or id_col, layout).alias("shard"),
        F.xxhash64(F.lit("slot"), id_col).alias("turn"),
        F.col(id_col).alias("id"),
        pack_passthrough_columns(docs, "shard", "slot"),
    )
    range_bits = max(1, (4 * get_parallelism(docs.sparkSession) // n_open).bit_length())
    sharded_df = sharded_df.withColumn(
        "part", F.struct("shard", F.shiftright("turn", 64 - range_bits).alias("range"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("part.shard").orderBy("part.range")
    ) - F.col("count")
    slot_offsets = (
        sharded_df.groupBy("part")
        .count()
        .select("part", preceding_count.alias("first_slot"))
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("part").orderBy("turn", "id"))
        - 1
    )
    return sharded_df.join(slot_offsets, "part").select(
        "carried.*", "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame, layout: Sequence[Shard], path: str, **columns: str
) -> None:
    """Write ``assign_shards`` output as new ``shard=N`` Parquet partitions, in evenly sized files sorted by slot."""
    sharded_df = assign_shards(docs, layout, **columns).hint("rebalance", "shard")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _children_by_parent(layout: Sequence[Shard], depth: int) -> Column:
    """Return one level's nodes as a literal array of arrays, indexed by parent. A shard's index is its number."""
    nodes_by_parent: dict[tuple, list[dict]] = {}
    sorted_shards = sorted(layout, key=lambda shard: shard.path)
    for index, (path, members) in enumerate(
        groupby(sorted_shards, lambda shard: shard.path[: depth + 1])
    ):
        shards = list(members)
        node = {
            "index": path[-1] if depth + 1 == _HIERARCHY_DEPTH else index,
            "name": json.dumps(path),
            "weight": math.fsum(shard.weight for shard in shards),
            "all_open": all(shard.is_open for shard in shards),
            "any_open": any(shard.is_open for shard in shards),
        }
        nodes_by_parent.setdefault(path[:-1], []).append(node)
    return F.from_json(
        F.lit(json.dumps(list(nodes_by_parent.values()))),
        f"array<array<{_NODE_SCHEMA}>>",
    )
