"""Language identification with a mixture model, based on Lui, Lau and Baldwin (2014).

Each language is a distribution over hashed character n-grams, counted across all training documents. Each short span
of a document is assumed to be monolingual. Expectation-maximisation (EM) estimates the language proportions, and a
language is added to a document's mixture only if the log-likelihood gain exceeds a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from lendmart.llm import arrays
from lendmart.llm.letters import NGRAM_HASH_BITS, SPAN_LENGTH, Letters
from lendmart.llm.workers import (
    prepare_text_workers,
    slice_by_bytes,
    text_or_empty,
    with_computed_columns,
)

UNDETERMINED = "und"
# Limits the model to 64 MB, since it is collected to the driver and broadcast.
MAX_LANGUAGES = 255

_NUM_BUCKETS = 1 << NGRAM_HASH_BITS
# Fraction of each language's probability mass that is distributed uniformly over all n-grams.
_SMOOTHING = 0.01
# EM has converged once no proportion changes by more than this.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """``log_ratios[bucket, i]`` is an n-gram's log-likelihood ratio for ``languages[i]`` against a uniform baseline.

    The last language, ``und``, is the baseline itself. It accounts for text in scripts not seen during training.
    """

    languages: list[str]
    log_ratios: np.ndarray

    def proportions(self, letters: Letters, penalty: float = 12.0) -> np.ndarray:
        """Return the fraction of each text's letters per language: 0 if not selected, all 0 if it has no letters."""
        ngrams = letters.grams()
        char_scores = sum(self.log_ratios.take(buckets, axis=0) for buckets in ngrams)
        # N-grams of different lengths cover the same characters, so average their scores instead of summing.
        span_scores = np.full(
            SPAN_LENGTH, 1 / len(ngrams), np.float32
        ) @ char_scores.reshape(-1, SPAN_LENGTH, len(self.languages))
        weights = (
            np.count_nonzero(letters.codes.reshape(-1, SPAN_LENGTH), axis=1)
            / SPAN_LENGTH
        )
        return select_mixtures(
            span_scores.astype(np.float64),
            weights,
            letters.offsets // SPAN_LENGTH,
            penalty,
        )

    def main_languages(self, proportions: np.ndarray) -> np.ndarray:
        """Return the index of each text's dominant trained language, or of ``und`` if the text has no letters."""
        known_proportions = proportions[:, : max(len(self.languages) - 1, 1)]
        return np.where(
            proportions.any(axis=1),
            known_proportions.argmax(axis=1),
            len(self.languages) - 1,
        )

    @property
    def slice_bytes(self) -> int:
        """Bytes of text per slice, sized so that the character-by-language score matrix fits in the CPU cache."""
        return (1 << 20) // max(len(self.languages), 4)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of each full ``text``, grouped by ``lang``. Rows missing either are ignored."""
    prepare_text_workers(docs.sparkSession)
    labelled = docs.select(text_or_empty().alias("text"), col("lang").cast("string"))
    ngram_counts = (
        labelled.filter(col("lang") != UNDETERMINED)
        .mapInArrow(_count_ngrams, "lang string, bucket long, occurrences long")
        .groupBy("lang", "bucket")
        .agg(F.sum("occurrences").alias("occurrences"))
        .groupBy("lang")
        .agg(collect_list(struct("bucket", "occurrences")).alias("grams"))
        .select("lang", "grams.bucket", "grams.occurrences")
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(ngram_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The documents are labelled with more than {MAX_LANGUAGES} languages."
        )
    log_ratios = np.zeros((_NUM_BUCKETS, len(ngram_counts) + 1), np.float32)
    for lang_idx, (buckets, occurrences) in enumerate(
        zip(ngram_counts["bucket"], ngram_counts["occurrences"])
    ):
        counts = np.bincount(
            buckets.values.to_numpy(), occurrences.values.to_numpy(), _NUM_BUCKETS
        )
        log_ratios[1:, lang_idx] = np.log(
            (1 - _SMOOTHING) * _NUM_BUCKETS * counts[1:] / counts.sum() + _SMOOTHING
        )
    return LanguageModel([*ngram_counts["lang"].to_pylist(), UNDETERMINED], log_ratios)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred`` (the dominant language), ``score`` (its proportion) and ``proportions`` (a map of all detected
    languages to their proportions), using only the full ``text``. ``penalty`` is in log-likelihood units.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no trained language.
    Text in an unknown script gets a trained language with a score near 0. Ties are broken by language name.
    Duplicate rows get identical results, empty input returns no rows, and existing output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        names = pa.array(broadcast_model.value.languages)
        proportions = broadcast_model.value.proportions(Letters.of(texts), penalty)
        dominant = broadcast_model.value.main_languages(proportions)
        scores = np.where(
            dominant < len(names) - 1,
            proportions[np.arange(len(dominant)), dominant],
            0.0,
        )
        row_idx, lang_idx = np.nonzero(proportions)
        offsets = pa.array(
            np.searchsorted(row_idx, np.arange(len(dominant) + 1)), pa.int32()
        )
        mixtures = pa.MapArray.from_arrays(
            offsets, names.take(lang_idx), pa.array(proportions[row_idx, lang_idx])
        )
        return [names.take(dominant), pa.array(scores.clip(0, 1)), mixtures]

    schema = "lang_pred string, score double, proportions map<string, double>"
    return with_computed_columns(
        docs, text_or_empty(), predict_batch, schema, model.slice_bytes
    )


def select_mixtures(
    span_scores: np.ndarray, weights: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate each document's language proportions from span weights and log-likelihoods ``span_scores[span, language]``.

    Uses greedy forward selection, starting from the most likely language. The language with the highest potential gain
    is kept if refitting improves the log-likelihood by more than ``penalty`` plus half the log of the document length.
    """
    span_counts = np.diff(offsets)
    doc_lengths = np.add.reduceat(weights, offsets[:-1])
    span_scores = np.maximum(
        span_scores - span_scores.max(axis=1, keepdims=True), -200.0
    )
    monolingual_scores = np.add.reduceat(span_scores * weights[:, None], offsets[:-1])
    proportions = np.eye(span_scores.shape[1])[monolingual_scores.argmax(axis=1)]
    current_scores = span_scores[
        np.arange(len(span_scores)),
        np.repeat(monolingual_scores.argmax(axis=1), span_counts),
    ]
    min_gain = penalty + np.log1p(doc_lengths) / 2

    is_active = np.ones(len(span_counts), bool)
    while is_active.any():
        gain_bounds = np.add.reduceat(
            np.maximum(span_scores - current_scores[:, None], 0) * weights[:, None],
            offsets[:-1],
        )
        gain_bounds[proportions > 0] = 0
        is_active &= gain_bounds.max(axis=1) > min_gain
        active_idx = np.flatnonzero(is_active)
        if not len(active_idx):
            break
        spans = arrays.concat_ranges(offsets[active_idx], span_counts[active_idx])
        starts = arrays.lengths_to_offsets(span_counts[active_idx])
        initial_proportions = (
            0.8 * proportions[active_idx]
            + 0.2 * np.eye(proportions.shape[1])[gain_bounds[active_idx].argmax(axis=1)]
        )
        new_proportions, new_scores = _estimate_mixture_weights(
            np.exp(span_scores[spans]), weights[spans], starts, initial_proportions
        )
        gain = np.add.reduceat(
            (new_scores - current_scores[spans]) * weights[spans], starts[:-1]
        )
        is_active[active_idx] = is_better = gain > min_gain[active_idx]
        proportions[active_idx[is_better]] = new_proportions[is_better]
        current_scores[spans] = np.where(
            np.repeat(is_better, span_counts[active_idx]),
            new_scores,
            current_scores[spans],
        )
    return proportions * (doc_lengths > 0)[:, None]


def _estimate_mixture_weights(
    likelihoods: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    proportions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from the given proportions. Return the fitted proportions and each span's log-likelihood under them.

    Convergence is checked per document, so a result doesn't depend on the other documents in the batch.
    """
    is_active = np.ones(len(proportions), bool)
    while True:
        joint = likelihoods * np.repeat(proportions, np.diff(offsets), axis=0)
        marginal = joint.sum(axis=1)
        if not is_active.any():
            return proportions, np.log(marginal)
        expected_counts = np.add.reduceat(
            joint * (weights / marginal)[:, None], offsets[:-1]
        )
        updated = np.where(
            is_active[:, None],
            expected_counts / expected_counts.sum(axis=1, keepdims=True),
            proportions,
        )
        is_active = np.abs(updated - proportions).max(axis=1) > _TOLERANCE
        proportions = updated


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for lang_idx, language in enumerate(languages.dictionary.to_pylist()):
            counts = counts_by_language.setdefault(
                language, np.zeros(_NUM_BUCKETS, np.int64)
            )
            if len(counts_by_language) > MAX_LANGUAGES:
                raise ValueError(
                    f"The documents are labelled with more than {MAX_LANGUAGES} languages."
                )
            for texts in slice_by_bytes(
                batch["text"].filter(languages.indices.to_numpy() == lang_idx), 1 << 18
            ):
                for buckets in Letters.of(texts).grams():
                    counts += np.bincount(buckets, minlength=_NUM_BUCKETS)
    for language, counts in counts_by_language.items():
        seen = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen)),
                "bucket": seen,
                "occurrences": counts[seen],
            }
        )
