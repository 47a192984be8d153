"""Corpus-wide aggregation over high-cardinality keys, such as shingles, without a Spark row per key.

Documents are hash-partitioned once into *panels*, batches of bounded size. Each panel sends its distinct keys, packed
by hash range, to the *blocks* (reducers) that own those ranges. A block aggregates each key's values across all panels
and replies with one byte per key, and the replies are cogrouped with the panel. A key costs at most one entry per panel
regardless of its frequency, so hot keys cause no skew on either side. Every pass reuses the same shuffle of the texts,
which Spark recomputes if an executor is lost.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.llm.arrays import from_blobs, run_offsets, hash_to_bucket, to_blobs
from wickline.llm.frames import ROW_BYTES
from wickline.session import get_parallelism
from wickline.settings import SizeLimit

# Target average size of a panel, in bytes of text.
PANEL_BYTES = SizeLimit("spark.wickline.llm.panelBytes", 4 * 2**20)
# Maximum number of panels that one task sorts, even if few shuffle partitions are configured.
_PANELS_PER_TASK = 64


class KeyAggregation(NamedTuple):
    """A per-key aggregation: ``combine`` reduces the values, and ``reply`` maps a value and the aggregate to a byte."""

    key_type: type
    value_type: type
    combine: np.ufunc
    reply: Callable[[np.ndarray, np.ndarray], np.ndarray]
    panels_per_block: int


class PanelRequest(NamedTuple):
    """A panel's keys and values, sorted by ``routes``, the hashes that determine each key's block.

    ``memo`` is opaque state that is returned with the response so that the panel doesn't have to recompute it.
    """

    routes: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    memo: bytes = b""


class PanelResponse(NamedTuple):
    """One reply byte for each key of a request, in request order."""

    replies: np.ndarray
    memo: bytes


@dataclass(frozen=True)
class Panels:
    rows: DataFrame
    count: int
    tasks: int

    @classmethod
    def deal(cls, docs: DataFrame) -> "Panels":
        """Assign rows to panels by hashing both ``id`` and ``text``, so that duplicate texts are spread out."""
        spark = docs.sparkSession
        n_bytes = (
            docs.agg(
                F.sum(
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                    + ROW_BYTES
                )
            ).first()[0]
            or 0
        )
        n_tasks = max(
            get_parallelism(spark),
            n_bytes // (_PANELS_PER_TASK * PANEL_BYTES.of(spark)),
        )
        n_panels = n_tasks * (n_bytes // (n_tasks * PANEL_BYTES.of(spark)) + 1)
        return cls(
            docs.withColumn(
                "panel", F.pmod(F.xxhash64("id", "text"), F.lit(n_panels)).cast("int")
            ),
            n_panels,
            n_tasks,
        )

    def ask(
        self,
        build_request: Callable[..., PanelRequest],
        aggregation: KeyAggregation,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate the keys of each panel's request across the corpus and return the responses.

        Calls ``build_request(panel)``, or ``build_request(panel, response)`` if earlier ``responses`` are given.
        """
        n_blocks = self.tasks * -(
            -self.count // (self.tasks * aggregation.panels_per_block)
        )

        def build_messages(panel: pa.Table, *response: PanelResponse) -> pa.Table:
            return _build_request_messages(
                panel["panel"][0].as_py(),
                build_request(panel, *response),
                aggregation,
                n_blocks,
            )

        schema = "panel int, block int, keys binary, values binary"
        if responses is None:
            requests = self._grouped(self.rows, "panel").applyInArrow(
                lambda panel: build_messages(_sort_panel(panel)), schema
            )
        else:
            requests = self.apply(build_messages, schema, responses)
        return self._grouped(requests, "block").applyInArrow(
            lambda messages: _build_replies(messages, aggregation),
            "panel int, block int, values binary",
        )

    def apply(
        self,
        func: Callable[[pa.Table, PanelResponse], pa.Table],
        schema: StructType | str,
        responses: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each panel and its response. A panel's rows have the same order in every pass."""
        cogrouped = self._grouped(self.rows, "panel").cogroup(
            self._grouped(responses, "panel")
        )
        return cogrouped.applyInArrow(
            lambda panel, replies: func(
                _sort_panel(panel), _assemble_response(replies)
            ),
            schema,
        )

    def _grouped(self, df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(self.tasks, partition_col).groupBy(partition_col)


def _sort_panel(panel: pa.Table) -> pa.Table:
    return panel.sort_by([("id", "ascending"), ("text", "ascending")])


def _build_request_messages(
    panel_id: int, request: PanelRequest, aggregation: KeyAggregation, n_blocks: int
) -> pa.Table:
    """Return a row for the memo, under a negative block id unique to the panel, then one row per destination block."""
    blocks = hash_to_bucket(request.routes, n_blocks)
    offsets = run_offsets(blocks)
    keys = request.keys.astype(aggregation.key_type)
    values = request.values.astype(aggregation.value_type)
    columns = {
        "panel": np.full(len(offsets), panel_id, np.int32),
        "block": np.append(-1 - panel_id, blocks[offsets[:-1]]).astype(np.int32),
        "keys": pa.concat_arrays([pa.array([b""]), to_blobs(keys, offsets)]),
        "values": pa.concat_arrays(
            [pa.array([request.memo]), to_blobs(values, offsets)]
        ),
    }
    return pa.table(columns)


def _build_replies(messages: pa.Table, aggregation: KeyAggregation) -> pa.Table:
    if messages["block"][0].as_py() < 0:
        return messages.drop_columns("keys")
    keys, offsets = from_blobs(messages["keys"], aggregation.key_type)
    values, _ = from_blobs(messages["values"], aggregation.value_type)
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    values = values[order]
    aggregates = aggregation.combine.reduceat(values, runs[:-1], dtype=np.int64)
    replies = np.empty(len(keys), np.uint8)
    replies[order] = aggregation.reply(values, np.repeat(aggregates, np.diff(runs)))
    return pa.table(
        {
            "panel": messages["panel"],
            "block": messages["block"],
            "values": to_blobs(replies, offsets),
        }
    )


def _assemble_response(replies: pa.Table) -> PanelResponse:
    values = replies["values"].take(pc.sort_indices(replies["block"]))
    return PanelResponse(from_blobs(values[1:], np.uint8)[0], values[0].as_py())
