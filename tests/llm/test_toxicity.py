from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from lendmart.llm import toxicity
from lendmart.llm.text_cnn import Network, WordFeatures, sigmoid
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic toxic words for each test language.
TOXIC_WORDS = {
    "ka": ["grokka", "snarfu", "blugo"],
    "el": ["vexil", "quorp", "fnord"],
    "zg": ["hrumpf", "xyzzy", "jabber"],
}


def make_post(rng: Random, language: str, is_toxic: bool) -> str:
    words = generate_text(rng, rng.randint(20, 120), language).split() + rng.choices(
        TOXIC_WORDS[language], k=4 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


def make_labelled_posts(
    seed: int, count: int
) -> tuple[list[str], list[str], list[int]]:
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    labels = rng.choices([0, 1], [4, 1], k=count)
    return (
        [
            make_post(rng, language, bool(label))
            for language, label in zip(languages, labels)
        ],
        languages,
        labels,
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    texts, languages, labels = make_labelled_posts(8, 400)
    edge_case_labels = [(400, 0), (400, 0), (401, None), (None, 1), (999, 1)]
    docs_df = make_documents_df(
        spark, [*texts, None, "unjudged"], lang=[*languages, None, None]
    )
    labels_df = make_df(
        spark, "doc_id bigint, toxic int", [*enumerate(labels), *edge_case_labels]
    )
    return toxicity.fit_toxicity_model(
        with_conflicting_columns(docs_df, "toxic"), labels_df
    )


def test_classifies_held_out_posts_accurately(spark, model):
    texts, _, labels = make_labelled_posts(9, 300)
    scores = [
        row.score
        for row in collect_sorted_by_id(
            toxicity.score_toxicity(make_documents_df(spark, texts), model)
        )
    ]
    assert np.mean((np.array(scores) >= toxicity.THRESHOLD) == labels) >= 0.99


def test_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, model):
    rng = Random(10)
    long_text = generate_text(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {' '.join(make_post(rng, 'ka', True) for _ in range(500))}",
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts), "score")
    scores = [
        row.score
        for row in collect_sorted_by_id(toxicity.score_toxicity(docs_df, model))
    ]
    assert (
        all(0 <= score < toxicity.THRESHOLD for score in scores[:-1])
        and scores[-1] >= toxicity.THRESHOLD
    )
    assert scores[5] == scores[6]
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_model_fitted_on_empty_data_predicts_non_toxic(spark):
    untrained_model = toxicity.fit_toxicity_model(
        make_documents_df(spark, [], lang=[]),
        make_df(spark, "doc_id bigint, toxic int", []),
    )
    assert (
        toxicity.score_toxicity(make_documents_df(spark, ["grokka"]), untrained_model)
        .first()
        .score
        < toxicity.THRESHOLD
    )


def test_calibrates_per_language_thresholds_with_global_fallback():
    rng = np.random.default_rng(0)
    logits = rng.uniform(-6, 6, 6000)
    languages = rng.integers(2, size=6000)
    labels = rng.random(6000) < sigmoid(logits - np.array([-1, 2])[languages])
    assert toxicity.calibrate(logits, labels, languages, 3) == pytest.approx(
        [-1, 2, 0.5], abs=0.2
    )


def test_weighted_calibration_matches_repeated_samples():
    rng = np.random.default_rng(2)
    samples = (
        rng.uniform(-30, 30, 200),
        rng.integers(2, size=200),
        rng.integers(2, size=200),
    )
    counts = rng.integers(1, 9, 200)
    expected = toxicity.calibrate(*(np.repeat(column, counts) for column in samples), 2)
    assert toxicity.calibrate(*samples, 2, counts).tolist() == expected.tolist()


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_calibration_uses_each_labelled_text_outside_training_set_once(
    spark, monkeypatch, broadcast_rows
):
    texts, languages, labels = make_labelled_posts(11, 300)
    docs_df = make_documents_df(spark, [*texts, "unjudged"], lang=[*languages, None])
    labels_df = make_df(spark, "doc_id bigint, toxic int", 2 * [*enumerate(labels)])
    calibrate_spy = Mock(wraps=toxicity.calibrate)
    monkeypatch.setattr(toxicity, "calibrate", calibrate_spy)
    monkeypatch.setattr(toxicity, "BROADCAST_ROWS", broadcast_rows)
    toxicity.fit_toxicity_model(docs_df.union(docs_df), labels_df, most_examples=100)
    held_out_count, unsampled_count = 20, 200
    assert calibrate_spy.call_args.args[-1].sum() == held_out_count + unsampled_count


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(
            param.astype(float)
            for param in vars(Network.untrained(9, 0.0, rng)).values()
        )
    )
    network.weights += rng.normal(size=network.weights.shape)
    network.filter_biases -= 0.1
    features = WordFeatures(
        rng.integers(1, 9, (70, 2)), rng.random((70, 2)), np.array([0, 14, 14, 15, 70])
    )
    logit_gradient = rng.normal(size=4)
    gradient = network.forward(features)[1](logit_gradient)
    for name, value in vars(network).items():
        perturbation = (
            1e-7 * rng.normal(size=value.shape) * (getattr(gradient, name) != 0)
        )
        perturbed_network = Network(**vars(network) | {name: value + perturbation})
        delta = logit_gradient @ (
            perturbed_network.logits(features) - network.logits(features)
        )
        assert (
            delta
            == pytest.approx((getattr(gradient, name) * perturbation).sum(), rel=1e-4)
            and delta != 0
        )
