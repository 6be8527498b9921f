from random import Random

import numpy as np
import pytest

from lendmart.llm import language
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rng, labels = Random(5), [*SYLLABLES] * 20
    texts = [*(generate_text(rng, 100, lang) for lang in labels), None, "unlabelled"]
    return language.fit_language_model(
        make_documents_df(spark, texts, lang=[*labels, "textless", None])
    )


def test_fit_ignores_rows_with_null_text_or_label(model):
    assert model.languages == ["el", "ka", "zg", "und"]


def test_identifies_short_held_out_texts(spark, model):
    rng, labels = Random(6), [*SYLLABLES] * 50
    docs_df = make_documents_df(
        spark, [generate_text(rng, rng.randint(3, 40), lang) for lang in labels]
    )
    predictions = collect_sorted_by_id(language.identify_languages(docs_df, model))
    assert [(row.lang_pred, row.score) for row in predictions] == [
        (lang, 1) for lang in labels
    ]


def test_estimates_languages_and_proportions_of_multilingual_text(spark, model):
    rng = Random(7)
    text_by_lang = {
        lang: generate_text(rng, num_words, lang)
        for lang, num_words in (("ka", 10_000), ("el", 40_000), ("zg", 150_000))
    }
    loanword_text = f"{generate_text(rng, 200)} {generate_text(rng, 1, 'el')} {generate_text(rng, 200)}"
    docs_df = make_documents_df(
        spark, ["\n".join(text_by_lang.values()), loanword_text]
    )
    multilingual_row, monolingual_row = collect_sorted_by_id(
        language.identify_languages(docs_df, model)
    )
    letter_counts = {
        lang: len(text.replace(" ", "")) for lang, text in text_by_lang.items()
    }
    expected_proportions = {
        lang: count / sum(letter_counts.values())
        for lang, count in letter_counts.items()
    }
    assert multilingual_row.proportions == pytest.approx(expected_proportions, abs=0.01)
    assert (multilingual_row.lang_pred, multilingual_row.score) == (
        "zg",
        multilingual_row.proportions["zg"],
    )
    assert monolingual_row.proportions == {"ka": 1}


@pytest.mark.parametrize(("penalty", "expected"), [(20, [0.75, 0.25]), (30, [1, 0])])
def test_adds_language_only_if_likelihood_gain_exceeds_penalty(penalty, expected):
    log_likelihoods = np.array([[0, -30.0]] * 3 + [[-30, 0]])
    assert language.select_mixtures(
        log_likelihoods, np.ones(4), np.array([0, 4]), penalty
    )[0] == pytest.approx(expected)


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "совсем другие буквы " * 20]
    rows = collect_sorted_by_id(
        language.identify_languages(
            with_conflicting_columns(make_documents_df(spark, texts), "score", "lang"),
            model,
        )
    )
    assert [(row.lang_pred, row.score, row.proportions) for row in rows[:5]] == [
        ("und", 0, {})
    ] * 5
    assert all(
        row.lang_pred in SYLLABLES and 0 <= row.score <= 1 and row.lang == "lang"
        for row in rows[5:]
    )
    assert rows[5][1:] == rows[6][1:] and rows[-1].score == 0
    assert (
        language.identify_languages(make_documents_df(spark, []), model).collect() == []
    )


@pytest.mark.parametrize(
    ("names", "expected"), [([], ("und", 0)), (["second", "first"], ("first", 1))]
)
def test_handles_empty_training_set_and_ties(spark, names, expected):
    fitted_model = language.fit_language_model(
        make_documents_df(spark, ["same words"] * len(names), lang=names)
    )
    assert (
        language.identify_languages(
            make_documents_df(spark, ["same words"]), fitted_model
        ).first()[2:4]
        == expected
    )
