"""Toxicity scoring with a convolutional classifier and a decision threshold per language.

The classifier is fitted on a bounded sample of the labelled documents and then broadcast. The thresholds are
calibrated on all labelled texts that the network wasn't trained on. A score depends only on the text, because the
language that selects the threshold is also inferred from it.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from lendmart.llm import arrays, text_cnn
from lendmart.llm.language import LanguageModel, fit_language_model
from lendmart.llm.letters import Letters
from lendmart.llm.steps import (
    bounded_sample,
    store_with_count,
    store_with_metrics,
    uniform,
)
from lendmart.llm.text_cnn import NUM_WORD_FORMS, Network, WordFeatures, sigmoid
from lendmart.llm.workers import (
    release_freed_memory,
    text_or_empty,
    with_computed_columns,
)
from lendmart.operators.joins import BROADCAST_ROWS

THRESHOLD = 0.5

_WORD_HASH_BITS = 22
# Only the words with the highest document frequency get an embedding. Together with the number of hash buckets,
# this limits the model to about 25 MB.
_VOCABULARY_SIZE = 1 << 17
# Priors: the fraction of words that are abusive, and how often an abusive word's document is toxic.
_ABUSIVE_WORD_PRIOR = 1 / 300
_P_TOXIC_GIVEN_ABUSIVE = 0.85
_CALIBRATION_STRIDE = 5
# Calibration bins logits on this grid, so the data collected to the driver doesn't grow with the number of labels.
_LOGIT_GRID = np.linspace(-20, 20, 801)


@dataclass(frozen=True)
class ToxicityModel:
    """``rows`` maps a word's hash bucket to its index in ``marks`` and the embeddings; ``thresholds`` are logits."""

    rows: np.ndarray
    marks: np.ndarray
    network: Network
    languages: LanguageModel
    thresholds: np.ndarray

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logit and language id."""
        buckets, offsets, language_ids = _read(texts, self.languages)
        word_ids = self.rows.take(buckets)
        return (
            self.network.logits(
                WordFeatures(word_ids, self.marks.take(word_ids), offsets)
            ),
            language_ids,
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits, language_ids = self.logits(texts)
        return sigmoid(logits - self.thresholds[language_ids])


def fit_toxicity_model(
    docs_df: DataFrame,
    labels: DataFrame,
    most_examples: int = 12_000,
    max_bytes: int = 48 << 20,
) -> ToxicityModel:
    """Fit a model on the full ``text`` and ``lang`` of the documents whose ``doc_id`` has a ``toxic`` label (0 or 1).

    At most ``most_examples`` labels are sampled for the network, or fewer if their texts would exceed about
    ``max_bytes``. A fifth of the sample is held out to calibrate the thresholds, along with all labelled texts outside
    the sample. Texts are deduplicated, and count as toxic if any duplicate is. Null labels are ignored; without any
    toxic labels, nothing is classified as toxic.
    """
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"), "lang")
    labels = labels.selectExpr("doc_id", "int(int(toxic) > 0) AS toxic").dropna()
    sample_df, metrics = store_with_metrics(
        texts_df.join(broadcast(bounded_sample(labels, most_examples)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("lang").alias("lang"))
        .withColumn("draw", uniform("text")),
        "toxicity-sample",
        F.sum(octet_length("text")).alias("bytes"),
    )
    sample_df = sample_df.filter(col("draw") * (metrics["bytes"] or 0) < max_bytes)
    languages = fit_language_model(sample_df)

    def extract_features(batch: pa.Array) -> list[pa.Array]:
        buckets, offsets, language_ids = _read(batch, languages)
        return [
            arrays.pack(buckets.ravel(), offsets * NUM_WORD_FORMS),
            pa.array(language_ids),
        ]

    examples_df = with_computed_columns(
        sample_df,
        col("text"),
        extract_features,
        "buckets binary, language long",
        languages.slice_bytes,
    )
    model, holdout_counts = _fit_uncalibrated_model(
        examples_df.select("draw", "buckets", "language", "toxic").toArrow(), languages
    )
    release_freed_memory()
    logit_counts = pa.concat_tables(
        [
            holdout_counts,
            _count_out_of_sample_logits(texts_df, labels, sample_df, model),
        ],
        promote_options="permissive",
    )
    logits, toxic, language_ids, counts = (
        logit_counts[name].to_numpy()
        for name in ("logit", "toxic", "language", "count")
    )
    return replace(
        model,
        thresholds=calibrate(
            logits, toxic, language_ids, len(languages.languages), counts
        ),
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the full ``text``. Each language's decision threshold maps to ``THRESHOLD``.

    Null text is treated as empty, and empty text scores like harmless text. Identical texts get identical scores, an
    empty DataFrame stays empty, and other columns pass through, except that an existing ``score`` is replaced.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(broadcast_model.value.scores(texts))]

    return with_computed_columns(
        docs_df,
        text_or_empty(),
        score_batch,
        "score double",
        model.languages.slice_bytes,
    )


def calibrate(
    logits: np.ndarray,
    labels: np.ndarray,
    languages: np.ndarray,
    language_count: int,
    counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Return each language's logit threshold, above which a text is more likely toxic than not.

    Entries are weighted by ``counts``. A standard normal prior shrinks each threshold towards the global threshold,
    so rare languages fall back to it.
    """
    histogram = np.zeros((2, language_count, len(_LOGIT_GRID)))
    np.add.at(
        histogram,
        (labels.astype(np.int64), languages, _nearest_logit_index(logits)),
        counts,
    )
    candidates = np.linspace(-10, 10, 401)
    margins = _LOGIT_GRID[:, None] - candidates
    losses = histogram[0] @ np.logaddexp(0, margins) + histogram[1] @ np.logaddexp(
        0, -margins
    )

    def select_threshold(loss: np.ndarray, prior_mean: float) -> np.ndarray:
        return candidates[np.argmin(loss + (candidates - prior_mean) ** 2 / 2, axis=-1)]

    return select_threshold(losses, select_threshold(losses.sum(axis=0), 0.0))


def _nearest_logit_index(logits: np.ndarray) -> np.ndarray:
    return np.searchsorted((_LOGIT_GRID[:-1] + _LOGIT_GRID[1:]) / 2, logits)


def _count_out_of_sample_logits(
    texts_df: DataFrame, labels: DataFrame, sample_df: DataFrame, model: ToxicityModel
) -> pa.Table:
    """Count the distinct labelled texts outside the sample, grouped by binned ``logit``, ``toxic`` and ``language``.

    Texts are scored before their labels are attached, so the text column is never shuffled.
    """
    broadcast_model = texts_df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.Array) -> list[pa.Array]:
        logits, language_ids = broadcast_model.value.logits(batch)
        return [
            pa.array(_LOGIT_GRID[_nearest_logit_index(logits)]),
            pa.array(language_ids),
        ]

    labels, num_labels = store_with_count(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "toxicity-labels"
    )
    if num_labels <= BROADCAST_ROWS:
        texts_df = texts_df.join(broadcast(labels), "doc_id", "left_semi")
    out_of_sample_df = texts_df.withColumn("draw", uniform("text")).join(
        broadcast(sample_df.select("draw")), "draw", "left_anti"
    )
    logit_counts = (
        with_computed_columns(
            out_of_sample_df,
            col("text"),
            predict_batch,
            "logit double, language long",
            model.languages.slice_bytes,
        )
        .join(labels, "doc_id")
        .groupBy("draw")
        .agg(*(F.max(name).alias(name) for name in ("logit", "toxic", "language")))
        .groupBy("logit", "toxic", "language")
        .count()
        .toArrow()
    )
    broadcast_model.unpersist()
    return logit_counts


def _read(
    texts: pa.Array, languages: LanguageModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = Letters.of(texts)
    return *letters.words(_WORD_HASH_BITS), languages.main_languages(
        languages.proportions(letters)
    )


def _fit_uncalibrated_model(
    examples: pa.Table, languages: LanguageModel
) -> tuple[ToxicityModel, pa.Table]:
    """Return a model with all thresholds at 0, and holdout counts in the format of ``_count_out_of_sample_logits``."""
    order = np.argsort(examples["draw"].to_numpy())
    hashed_texts = [
        np.frombuffer(examples["buckets"][i].as_buffer(), np.int32) for i in order
    ]
    labels = (examples["toxic"].to_numpy()[order] > 0).astype(np.int64)
    counts = np.zeros((2, 1 << _WORD_HASH_BITS), np.int32)
    for hashed_text, label in zip(hashed_texts, labels):
        counts[label, hashed_text] += 1
    toxic_rate = min((counts[1].sum() + 1) / (counts.sum() + 2), 0.5)

    candidates = np.flatnonzero(counts[0] + counts[1] > 1)
    vocabulary = candidates[
        np.argsort(-counts[:, candidates].sum(axis=0), kind="stable")[
            : _VOCABULARY_SIZE - 1
        ]
    ]
    bucket_to_word_id = np.zeros(1 << _WORD_HASH_BITS, np.int32)
    bucket_to_word_id[vocabulary] = np.arange(1, len(vocabulary) + 1)

    def get_features(indices: np.ndarray) -> WordFeatures:
        """Build features with leave-one-out target encoding, so the network learns their reliability on unseen text."""
        lengths = np.array([len(hashed_texts[i]) for i in indices])
        buckets = np.concatenate([hashed_texts[i] for i in indices])
        own_labels = np.repeat(labels[indices], lengths)
        clean, toxic = counts[:, buckets]
        abuse_probs = _estimate_abuse_probability(
            clean - (1 - own_labels), toxic - own_labels, toxic_rate
        )
        return WordFeatures(
            bucket_to_word_id[buckets].reshape(-1, NUM_WORD_FORMS),
            abuse_probs.reshape(-1, NUM_WORD_FORMS),
            arrays.lengths_to_offsets(lengths // NUM_WORD_FORMS),
        )

    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    train_indices = np.flatnonzero(~is_holdout)
    holdout_indices = np.flatnonzero(is_holdout)
    network = text_cnn.train(get_features, labels, train_indices, len(vocabulary) + 1)
    logits = np.array(
        [network.logits(get_features(i[None]))[0] for i in holdout_indices]
    )
    language_ids = examples["language"].to_numpy()[order[holdout_indices]]
    holdout_counts = pa.table(
        {
            "logit": logits,
            "toxic": labels[holdout_indices],
            "language": language_ids,
            "count": np.ones_like(language_ids),
        }
    )
    vocabulary_abuse_probs = np.append(
        0, _estimate_abuse_probability(*counts[:, vocabulary], toxic_rate)
    ).astype(np.float32)
    return (
        ToxicityModel(
            bucket_to_word_id,
            vocabulary_abuse_probs,
            network,
            languages,
            np.zeros(len(languages.languages)),
        ),
        holdout_counts,
    )


def _estimate_abuse_probability(
    clean: np.ndarray, toxic: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Return the posterior probability that a word is abusive, given its clean and toxic document frequencies."""
    toxic_log_ratio = np.log(_P_TOXIC_GIVEN_ABUSIVE / toxic_rate)
    clean_log_ratio = np.log((1 - _P_TOXIC_GIVEN_ABUSIVE) / (1 - toxic_rate))
    return sigmoid(
        np.log(_ABUSIVE_WORD_PRIOR) + toxic * toxic_log_ratio + clean * clean_log_ratio
    )
