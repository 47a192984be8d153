"""Span-level language identification for mixed-language text.

A word's candidate languages are those that used its script in the training data. The word is scored for each candidate
using character n-gram counts, and Viterbi decoding with a penalty per language switch labels the text. The model is a
fixed-size table per language, fitted on all labelled texts. Prediction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    segment_sums,
    offsets_to_segment_ids,
    hash_to_bucket,
    to_lists,
    to_structs,
)
from wickline.llm.frames import SLICE_BYTES, map_text_slices, text_slices
from wickline.llm.letters import N_KINDS, CharacterRanges, Lexicon, script_ranges
from wickline.llm.viterbi import decode_spans

UNDETERMINED = "und"
# Maximum number of languages per model, which caps its size at 128 MiB. Exceeding it raises an error.
MAX_LANGUAGES = 256

_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"
_ORDERS, _BUCKETS = 4, 2**17
# Fixed-point units per nat. Scores are integers so that Viterbi paths compare exactly.
_SCORE_SCALE = 16
# Maximum evidence, in nats, from one word against a language, so that a name or loanword doesn't start a new span.
_WORD_EVIDENCE = 6
# Minimum fraction of a language's words that must use a script for the language to be a candidate for that script.
_SCRIPT_SHARE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    # Indexed by n-gram bucket and language.
    log_probabilities: np.ndarray
    # Boolean mask indexed by script type and language.
    candidates: np.ndarray
    scripts: CharacterRanges

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> "LanguageModel":
        """Fit a model on the full text of all rows.

        Rows with a null language or no letters are ignored. Duplicate rows are counted each time they occur.
        """
        scripts = script_ranges()
        training_df = labelled_df.select(
            F.col(text_col).cast("string"), F.col(lang_col).cast("string")
        ).toDF("text", "lang")
        training_df = training_df.filter(F.col("lang").isNotNull())
        if training_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"Column {lang_col} names more than {MAX_LANGUAGES} languages"
            )
        partial_counts = training_df.mapInArrow(
            partial(_count_ngrams_and_scripts, scripts=scripts),
            "lang string, cell long, count double",
        )
        totals = (
            partial_counts.groupBy("lang", "cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = pc.unique(totals["lang"]).sort()
        counts = np.zeros((_BUCKETS + N_KINDS, len(languages)))
        counts[
            totals["cell"].to_numpy(), pc.index_in(totals["lang"], languages).to_numpy()
        ] = totals["count"]
        ngram_counts = counts[:_BUCKETS]
        script_counts = counts[_BUCKETS:]
        candidates = script_counts >= _SCRIPT_SHARE * script_counts.sum(axis=0)
        candidates[~candidates.any(axis=1)] = True
        # Smooth so that an unseen n-gram has the same probability in every language, regardless of training set size.
        smoothed_probs = (
            0.99 * ngram_counts / ngram_counts.sum(axis=0) + 0.01 / _BUCKETS
        )
        return cls(
            tuple(languages.to_pylist()),
            np.log(smoothed_probs).astype(np.float32),
            candidates,
            scripts,
        )

    def identify(self, text: Column | str, switch_penalty: float = 12.0) -> Column:
        """Return a struct of the text's overall ``lang``, a ``score`` from 0 to 1, and its ``spans`` in code points.

        ``lang`` is the language whose spans contain the most letters, with ties broken by name. ``score`` is its share
        of the letters, with each span weighted by the probability of its label. ``switch_penalty`` is in nats. If the
        text is null or has no letters, or the model has no languages, the result is ``und`` with score 0 and no spans.
        """
        max_bytes = min(SLICE_BYTES, 8 * SLICE_BYTES // (len(self.languages) + 1))
        return map_text_slices(
            partial(self._identify, penalty=round(switch_penalty * _SCORE_SCALE)),
            _RESULT_SCHEMA,
            text,
            max_bytes,
        )

    def _word_scores(self, lexicon: Lexicon, penalty: int) -> np.ndarray:
        """Score each distinct word for each language. The best scores 0; non-candidates cost more than two switches."""
        ngram_log_probs = sum(
            self.log_probabilities.take(hash_to_bucket(ngrams, _BUCKETS), axis=0)
            for ngrams in lexicon.grams(_ORDERS)
        )
        candidates = self.candidates[lexicon.scripts]
        scores = np.where(
            candidates,
            segment_sums(ngram_log_probs, lexicon.gram_offsets, np.float32) / _ORDERS,
            -np.inf,
        )
        scores = np.maximum(
            scores - scores.max(axis=1, keepdims=True, initial=-np.inf), -_WORD_EVIDENCE
        )
        return np.where(
            candidates,
            np.rint(scores * _SCORE_SCALE),
            -2 * (penalty + _WORD_EVIDENCE * _SCORE_SCALE),
        ).astype(np.int32)

    def _identify(self, texts: pa.Array, penalty: int) -> pa.Array:
        lexicon = Lexicon.of(
            texts if self.languages else pa.nulls(len(texts), pa.string()), self.scripts
        )
        scores = self._word_scores(lexicon, penalty).take(lexicon.entries, axis=0)
        span_offsets, labels = decode_spans(scores, lexicon.offsets, penalty)
        text_span_offsets = np.searchsorted(span_offsets[:-1], lexicon.offsets)

        span_scores = segment_sums(scores, span_offsets, np.int64) / _SCORE_SCALE
        likelihoods = np.exp(
            span_scores - span_scores.max(axis=1, keepdims=True, initial=-np.inf)
        )
        confidence = likelihoods[np.arange(len(labels)), labels] / likelihoods.sum(
            axis=1
        )
        word_lengths = np.diff(lexicon.letter_offsets)[lexicon.entries]
        n_letters = segment_sums(word_lengths, span_offsets, np.int64)
        # Column 0 is the undetermined language, which is only selected for texts with no letters.
        letter_counts, weighted_counts = np.zeros(
            (2, len(texts), len(self.languages) + 1)
        )
        np.add.at(
            letter_counts,
            (offsets_to_segment_ids(text_span_offsets), labels + 1),
            n_letters,
        )
        np.add.at(
            weighted_counts,
            (offsets_to_segment_ids(text_span_offsets), labels + 1),
            n_letters * confidence,
        )
        top_languages = letter_counts.argmax(axis=1)

        language_names = pa.array([UNDETERMINED, *self.languages])
        last_word_indices = span_offsets[1:] - 1
        labelled_spans = to_structs(
            start=lexicon.starts[span_offsets[:-1]],
            end=lexicon.starts[last_word_indices] + word_lengths[last_word_indices],
            lang=language_names.take(labels + 1),
        )
        score = weighted_counts[np.arange(len(texts)), top_languages] / np.maximum(
            letter_counts.sum(axis=1), 1
        )
        return to_structs(
            lang=language_names.take(top_languages),
            score=score,
            spans=to_lists(labelled_spans, text_span_offsets),
        )


def _count_ngrams_and_scripts(
    batches: Iterator[pa.RecordBatch], scripts: CharacterRanges
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts per language: n-grams in the first ``_BUCKETS`` cells, words by script in the rest."""
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_language.setdefault(
                language, np.zeros(_BUCKETS + N_KINDS)
            )
            for text_slice in text_slices(texts):
                lexicon = Lexicon.of(texts[text_slice], scripts)
                word_counts = np.bincount(lexicon.entries)
                counts[_BUCKETS:] += np.bincount(lexicon.scripts, word_counts, N_KINDS)
                ngram_weights = np.repeat(
                    word_counts.astype(float), np.diff(lexicon.gram_offsets)
                )
                for ngrams in lexicon.grams(_ORDERS):
                    counts[:_BUCKETS] += np.bincount(
                        hash_to_bucket(ngrams, _BUCKETS), ngram_weights, _BUCKETS
                    )
    for language, counts in counts_by_language.items():
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_cells)),
                "cell": nonzero_cells,
                "count": counts[nonzero_cells],
            }
        )
