"""A positive-unlabelled (PU) toxicity classifier, trained on confirmed toxic examples, a corpus and a class prior.

Its features are *cues*: words and word prefixes, in any language, that are far more frequent in the positives than in
the corpus. Spark selects the cues and converts a bounded sample to sparse rows, on which ``pu_learning`` fits the
weights. Scoring reads the full text and needs no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    from_blobs,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from wickline.llm.frames import map_text_slices, checkpoint_to_storage, text_slices
from wickline.llm.letters import CharacterRanges, Lexicon, script_ranges
from wickline.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from wickline.llm.words import span_hashes

# Texts that score at or above this threshold are rejected.
TOXICITY_THRESHOLD = 0.3

# Prefix lengths considered as cues, in addition to the whole word.
_STEM_LENGTHS = (3, 4, 5, 6, 8)
# Maximum number of candidate cues, and the number of them that each positive example votes for.
_SHORTLIST, _NOMINATIONS = 200_000, 20
# Minimum factor by which a cue must raise the odds of toxicity. This excludes common words, keeping the rows sparse.
_MIN_ODDS_RATIO = 4
# Maximum number of words per scored passage, so that incidental cues don't accumulate over a long text.
_PASSAGE_WORDS = 500


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the training rows of each class, sampled by id hash, and on the number of cues in the model."""

    positives: int = 10_000
    unlabelled: int = 30_000
    cues: int = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    # Sorted cue hashes. Each cue has two weights: one for its count in a text and one for its density.
    cues: np.ndarray
    weights: np.ndarray
    bias: float
    scripts: CharacterRanges

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        positives: DataFrame,
        prior: float,
        limits: TrainingLimits = TrainingLimits(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ToxicityModel":
        """Fit on the ``docs`` whose id is in ``positives``, with all ``docs`` as the unlabelled set.

        ``prior`` is the toxic fraction of ``docs``. Null ids are skipped, and duplicate ids keep their minimum text.
        With no positive documents, or a prior of 0 or 1, there is nothing to learn and the model scores every text 0.
        """
        if not 0 <= prior <= 1:
            raise ValueError(f"The prior is a share from 0 to 1, not {prior}")
        scripts = script_ranges()
        docs = docs.select(
            F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
        )
        sample = _sample_training_docs(
            docs, positives.select(F.col(id_col).alias("id")), limits
        )
        class_counts = dict(sample.groupBy("is_positive").count().collect())
        if True not in class_counts or prior in (0, 1):
            return cls(np.zeros(0, np.int64), np.zeros(0), -np.inf, scripts)
        cues = _select_supported_cues(
            sample,
            *_select_candidate_cues(
                sample, class_counts[True] / class_counts[False], prior, scripts
            ),
            limits.cues,
            scripts,
        )
        return cls(
            cues,
            *fit_non_negative_pu(*_build_training_set(sample, cues, scripts), prior),
            scripts,
        )

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: TrainingLimits = TrainingLimits(),
    ) -> "ToxicityModel":
        """Fit on a labelled random sample (``doc_id``, ``toxic`` 0 or 1), which is also used to estimate the prior.

        Null labels and labels for documents not in ``docs`` are ignored.
        """
        labels = labels.select("doc_id", "toxic").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        prior = labels.agg(F.avg("toxic")).first()[0]
        return cls.fit(docs, labels.filter("toxic = 1"), prior or 0.0, limits)

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, higher if more likely toxic. Null and empty texts score like texts without cues.

        A long text is scored by the mean odds of its passages, so one clearly toxic passage dominates the score but a
        borderline one doesn't.
        """
        return map_text_slices(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        lexicon = Lexicon.of(texts, self.scripts)
        n_words = np.diff(lexicon.offsets)
        n_passages = n_words // _PASSAGE_WORDS + 1
        passage_offsets = counts_to_offsets(n_passages)
        text_idx = offsets_to_segment_ids(passage_offsets)
        starts = (
            lexicon.offsets[text_idx]
            + concat_ranges(0, n_passages) * n_words[text_idx] // n_passages[text_idx]
        )
        _, *counts = _count_cues(
            lexicon._replace(offsets=np.append(starts, lexicon.offsets[-1])), self.cues
        )
        margins = (
            _build_features(len(starts), len(self.cues), *counts)
            .times(self.weights)
            .astype(float)
        )
        return pa.array(
            sigmoid(
                np.logaddexp.reduceat(margins, passage_offsets[:-1])
                - np.log(n_passages)
                + self.bias
            )
        )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score(text_col) < threshold)


def _sample_training_docs(
    docs: DataFrame, positives: DataFrame, limits: TrainingLimits
) -> DataFrame:
    """Sample training rows (``id``, ``is_positive``, ``text``). A document may be both positive and unlabelled."""

    def sample_ids(ids: DataFrame, limit: int, is_positive: bool) -> DataFrame:
        ids = (
            ids.select("id")
            .dropna()
            .distinct()
            .orderBy(F.xxhash64("id"), "id")
            .limit(limit)
        )
        return ids.withColumn("is_positive", F.lit(is_positive))

    ids = sample_ids(positives, limits.positives, True).union(
        sample_ids(docs, limits.unlabelled, False)
    )
    sample = (
        docs.join(F.broadcast(ids), "id")
        .groupBy("id", "is_positive")
        .agg(F.min("text").alias("text"))
    )
    return checkpoint_to_storage(sample)


def _map_slices(
    sample: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                yield pa.record_batch(func(batch[chunk]))

    return sample.mapInArrow(map_batches, schema)


def _select_candidate_cues(
    sample: DataFrame, class_ratio: float, prior: float, scripts: CharacterRanges
) -> tuple[np.ndarray, ...]:
    """Return the sorted cues most over-represented in positives relative to unlabelled text, and their scores."""

    def sum_densities(batch: pa.RecordBatch) -> dict:
        cues, text_idx, cue_idx, counts, n_words = _count_cues(
            Lexicon.of(batch["text"], scripts)
        )
        density = _cue_density(counts, n_words)
        is_positive = batch["is_positive"].to_numpy(zero_copy_only=False)[text_idx]
        observed, baseline = (
            np.bincount(cue_idx, density * mask, len(cues))
            for mask in (is_positive, ~is_positive)
        )
        return {
            "cue": cues,
            "seen": observed.astype(float),
            "usual": baseline.astype(float),
        }

    totals = _map_slices(
        sample, sum_densities, "cue long, seen double, usual double"
    ).groupBy("cue")
    # Round so that the ranking doesn't depend on floating-point summation order.
    observed, baseline = (F.round(F.sum(name), 6) for name in ("seen", "usual"))
    totals = totals.agg(
        observed.alias("seen"), ((baseline + 1) * class_ratio).alias("due")
    )
    min_lift = _MIN_ODDS_RATIO / (1 + (_MIN_ODDS_RATIO - 1) * prior)
    candidates = totals.filter(F.col("seen") > min_lift * F.col("due"))
    scored = candidates.selectExpr(
        "cue", "seen * ln(seen / due) - seen + due AS surprise"
    )
    top_cues = (
        scored.orderBy(F.desc("surprise"), "cue")
        .limit(_SHORTLIST)
        .toArrow()
        .sort_by("cue")
    )
    return top_cues["cue"].to_numpy(), top_cues["surprise"].to_numpy()


def _select_supported_cues(
    sample: DataFrame,
    cues: np.ndarray,
    cue_scores: np.ndarray,
    limit: int,
    scripts: CharacterRanges,
) -> np.ndarray:
    """Select cues that rank among the top in at least two positives, so duplicates of one text can't dominate."""

    def select_top_cues(batch: pa.RecordBatch) -> dict:
        _, text_idx, cue_idx, *_ = _count_cues(Lexicon.of(batch["text"], scripts), cues)
        top_idx = np.lexsort((-cue_scores[cue_idx], text_idx))[
            concat_ranges(0, np.diff(run_offsets(text_idx))) < _NOMINATIONS
        ]
        return {"cue": cues[cue_idx[top_idx]]}

    votes = (
        _map_slices(sample.filter("is_positive"), select_top_cues, "cue long")
        .groupBy("cue")
        .count()
    )
    return np.sort(
        votes.filter("count > 1")
        .orderBy(F.desc("count"), "cue")
        .limit(limit)
        .toArrow()["cue"]
        .to_numpy()
    )


def _build_training_set(
    sample: DataFrame, cues: np.ndarray, scripts: CharacterRanges
) -> tuple[SparseRows, np.ndarray]:
    """Return the sample's feature matrix and positive mask, in a row order that doesn't depend on partitioning."""

    def pack_cue_counts(batch: pa.RecordBatch) -> dict:
        _, text_idx, *entries = _count_cues(Lexicon.of(batch["text"], scripts), cues)
        packed = np.split(
            np.stack(entries, axis=1).astype(np.int32),
            np.searchsorted(text_idx, np.arange(1, len(batch))),
        )
        return {
            "id": batch["id"],
            "is_positive": batch["is_positive"],
            "entries": [part.tobytes() for part in packed],
        }

    sample = sample.withColumn("id", F.xxhash64("id"))
    table = _map_slices(
        sample, pack_cue_counts, "id long, is_positive boolean, entries binary"
    ).toArrow()
    table = table.sort_by([("is_positive", "ascending"), ("id", "ascending")])
    entries, offsets = from_blobs(table["entries"], np.int32)
    features = _build_features(
        len(table),
        len(cues),
        offsets_to_segment_ids(offsets // 3),
        *entries.reshape(-1, 3).T,
    )
    return features, table["is_positive"].to_numpy()


def _count_cues(
    lexicon: Lexicon, cues: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Count the occurrences of ``cues`` in each text. By default, every cue found is counted.

    Return the sorted cues and, per (text, cue) pair, the text index, cue index, count and the text's word count.
    """
    lengths = np.diff(lexicon.letter_offsets)
    # The last column is the whole word. Its lowest hash bit is flipped to distinguish it from an identical prefix.
    prefix_lengths = np.column_stack(
        [np.broadcast_to(_STEM_LENGTHS, (len(lengths), len(_STEM_LENGTHS))), lengths]
    )
    word_idx, prefix_idx = np.nonzero(prefix_lengths <= lengths[:, None])
    hashes = span_hashes(
        mix64(lexicon.letters.astype(np.uint64)),
        lexicon.letter_offsets[word_idx],
        prefix_lengths[word_idx, prefix_idx],
    )
    hashes = hashes.view(np.int64) ^ (prefix_idx == len(_STEM_LENGTHS))
    cues = np.unique(hashes) if cues is None else cues
    cue_idx = pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()
    word_idx = word_idx[cue_idx >= 0]
    cue_idx = cue_idx[cue_idx >= 0]

    cues_per_word = np.bincount(word_idx, minlength=len(lengths))
    matched_idx = np.flatnonzero(cues_per_word[lexicon.entries])
    entries = lexicon.entries[matched_idx]
    pair_keys = (
        np.repeat(
            offsets_to_segment_ids(lexicon.offsets)[matched_idx], cues_per_word[entries]
        )
        << 32
    )
    pair_keys |= cue_idx[
        concat_ranges(counts_to_offsets(cues_per_word)[entries], cues_per_word[entries])
    ]
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    return (
        cues,
        pair_keys >> 32,
        pair_keys & 0xFFFFFFFF,
        counts,
        np.diff(lexicon.offsets)[pair_keys >> 32],
    )


def _cue_density(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return log-scaled occurrences per 100 words, smoothed because very short texts give unreliable rates."""
    return np.log1p(100 * counts / (n_words + 100))


def _build_features(
    n_texts: int,
    n_cues: int,
    text_idx: np.ndarray,
    cue_idx: np.ndarray,
    counts: np.ndarray,
    n_words: np.ndarray,
) -> SparseRows:
    values = np.concatenate(
        [np.log1p(counts) / 2, _cue_density(counts.astype(float), n_words)]
    )
    return SparseRows(
        n_texts,
        2 * n_cues,
        np.tile(text_idx, 2),
        np.concatenate([cue_idx, cue_idx + n_cues]),
        values,
    )
