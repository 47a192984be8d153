"""Exact substring deduplication: use recompression to remove long passages that occur in an earlier document.

Three passes reuse one shuffle of the texts (see ``panels``):

1. Recompress the texts, choose each window's *anchor* from the high-level symbols that depend only on that window, and
   count the documents per anchor across the corpus. Identical windows have the same anchor, so no duplicate is missed.
2. Verify only the windows with a shared anchor: fingerprint each with two 64-bit hashes of all its words, and find the
   minimum document id per fingerprint.
3. Remove the words covered by any window that occurs in an earlier document.

Documents are never compared pairwise, so a passage found in a third of all documents costs no more than any other text.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.arrays import (
    segment_sums,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    to_lists,
    to_structs,
)
from wickline.llm.frames import pack_passthrough_columns
from wickline.llm.panels import PanelResponse, Panels, PanelRequest, KeyAggregation
from wickline.llm.recompression import window_anchors
from wickline.llm.words import (
    Words,
    span_hashes,
    split_words,
    to_utf8_bytes,
    word_hashes,
)

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_IS_SHARED_AGGREGATION = KeyAggregation(
    np.uint32, np.uint8, np.add, lambda _, n_documents: n_documents > 1, 8
)
_IS_DUPLICATE_AGGREGATION = KeyAggregation(
    np.uint64, np.int64, np.minimum, lambda doc_id, min_id: min_id < doc_id, 2
)


def remove_duplicate_spans(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are matched exactly, ignoring the whitespace between them, and always against the original input rather than
    the deduplicated text. Returns every row with its deduplicated text plus ``n_words``, ``n_removed`` and ``removed``,
    the half-open spans of removed word positions. Input columns with these names are replaced and all others are
    preserved. The remaining text keeps its whitespace.

    Null, blank and short texts are returned unchanged, as are repeats within a single document. Rows that share an id
    are not deduplicated against each other. A null id sorts last. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    input_df = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        pack_passthrough_columns(docs, text_col, "n_words", "n_removed", "removed"),
    )
    panels = Panels.deal(input_df)
    shared_flags = panels.ask(
        partial(_build_anchor_count_request, window=window), _IS_SHARED_AGGREGATION
    )
    duplicate_flags = panels.ask(
        partial(_build_min_id_request, window=window),
        _IS_DUPLICATE_AGGREGATION,
        shared_flags,
    )
    schema = StructType(
        [input_df.schema["carried"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    result = panels.apply(
        partial(_trim_panel_texts, window=window, schema=to_arrow_schema(schema)),
        schema,
        duplicate_flags,
    )
    return result.select(
        "carried.*", F.col("text").alias(text_col), "n_words", "n_removed", "removed"
    )


def _build_anchor_count_request(panel: pa.Table, window: int) -> PanelRequest:
    """Build a request with each anchor's document count in the panel, capped at 2. The memo maps windows to anchors."""
    words = split_words(to_utf8_bytes(panel["text"]))
    anchors = window_anchors(word_hashes(words), window)
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - window + 1, 0)
    )
    anchors = anchors[starts]
    row_indices = offsets_to_segment_ids(words.offsets)[starts]
    runs = np.union1d(run_offsets(anchors), run_offsets(row_indices))
    run_starts = runs[:-1]
    routes, key_indices, min_rows, max_rows = _min_max_by_key(
        mix64(anchors[run_starts]), row_indices[run_starts]
    )
    memo = np.stack(
        [np.diff(starts[run_starts], prepend=0), np.diff(runs), key_indices]
    ).astype(np.int32)
    return PanelRequest(routes, routes, 1 + (min_rows < max_rows), memo.tobytes())


def _build_min_id_request(
    panel: pa.Table, response: PanelResponse, window: int
) -> PanelRequest:
    """Build a request with the panel's minimum id per window with a shared anchor. The memo is a bitmap of those."""
    start_deltas, run_lengths, key_indices = np.frombuffer(
        response.memo, np.int32
    ).reshape(3, -1)
    is_shared = response.replies[key_indices] > 0
    starts = concat_ranges(np.cumsum(start_deltas)[is_shared], run_lengths[is_shared])
    words = split_words(to_utf8_bytes(panel["text"]))
    hashes = word_hashes(words)
    routes, key_indices, min_ids, _ = _min_max_by_key(
        span_hashes(hashes, starts, window), _get_doc_ids_at(panel, words, starts)
    )
    keys = np.empty(len(routes), np.uint64)
    keys[key_indices] = span_hashes(hashes, starts, window, family=1)
    is_candidate = np.zeros(len(hashes), bool)
    is_candidate[starts] = True
    return PanelRequest(routes, keys, min_ids, np.packbits(is_candidate).tobytes())


def _trim_panel_texts(
    panel: pa.Table, response: PanelResponse, window: int, schema: pa.Schema
) -> pa.Table:
    texts = to_utf8_bytes(panel["text"])
    words = split_words(texts)
    starts = np.flatnonzero(np.unpackbits(np.frombuffer(response.memo, np.uint8)))
    doc_ids = _get_doc_ids_at(panel, words, starts)
    _, key_indices, min_ids, _ = _min_max_by_key(
        span_hashes(word_hashes(words), starts, window), doc_ids
    )
    starts = starts[
        (response.replies[key_indices] > 0) | (min_ids[key_indices] < doc_ids)
    ]

    row_indices = offsets_to_segment_ids(words.offsets)[starts]
    is_span_start = (np.diff(starts, prepend=0) > window) | (
        np.diff(row_indices, prepend=-1) > 0
    )
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + window
    row_indices = row_indices[is_span_start]
    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    for row, (start, stop) in enumerate(pairwise(span_offsets.tolist())):
        if start < stop:
            texts[row] = _remove_word_spans(
                words, row, span_starts[start:stop], span_ends[start:stop]
            )
    removed = to_structs(
        start=span_starts - words.offsets[row_indices],
        end=span_ends - words.offsets[row_indices],
    )
    columns = [
        panel["carried"],
        pa.array(texts, pa.binary(), mask=panel["text"].is_null().to_numpy()).view(
            pa.string()
        ),
        np.diff(words.offsets),
        segment_sums(span_ends - span_starts, span_offsets, np.int64),
        to_lists(removed, span_offsets),
    ]
    return pa.table(columns, names=schema.names).cast(schema)


def _remove_word_spans(
    words: Words, row: int, span_starts: np.ndarray, span_ends: np.ndarray
) -> bytes:
    """Remove each word span and the whitespace after it, or the whitespace before it if the span ends the text."""
    reaches_end = span_ends[-1] == words.offsets[row + 1]
    keep_starts = [
        words.origins[row],
        *words.starts[span_ends[:-1] if reaches_end else span_ends],
    ]
    keep_stops = [*words.starts[span_starts], words.origins[row + 1] - 1]
    remaining_text = b"".join(
        words.data[start:stop] for start, stop in zip(keep_starts, keep_stops)
    )
    return remaining_text.rstrip() if reaches_end else remaining_text


def _get_doc_ids_at(panel: pa.Table, words: Words, positions: np.ndarray) -> np.ndarray:
    return np.repeat(panel["id"].to_numpy(), np.diff(words.offsets))[positions]


def _min_max_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, each input key's index among them, and the minimum and maximum value per key."""
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    values = values[order]
    key_indices = np.empty(len(keys), np.int64)
    key_indices[order] = offsets_to_segment_ids(runs)
    run_starts = runs[:-1]
    return (
        keys[order[run_starts]],
        key_indices,
        np.minimum.reduceat(values, run_starts),
        np.maximum.reduceat(values, run_starts),
    )
