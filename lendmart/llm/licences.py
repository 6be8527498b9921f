"""Licence detection using a paragraph classifier, with predictions confirmed by template matching.

A sparse logistic regression over word unigrams and bigrams assigns each paragraph to a licence family or a calibrated
unknown class. It is trained on augmented templates and a bounded sample of corpus paragraphs. Its few hundred weights
are inlined into a single Spark expression, so scanning needs neither a Python UDF nor a shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice, pairwise
from random import Random

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    flatten,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lendmart.llm import logistic
from lendmart.llm.licence_templates import (
    HARD_NEGATIVES,
    Templates,
    build_default_templates,
)
from lendmart.llm.steps import bounded_sample, nested_literal, let

# Split on blank lines and on line breaks after a sentence, but not on line wraps within a sentence.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"
_WORD_PATTERN = r"[\p{L}\p{N}]++"
_EXAMPLES_PER_FAMILY = 120
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LicenceModel:
    """Intercepts and template bigrams for each family, plus per-family weights for n-grams with any nonzero weight."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]


def fit_licence_model(
    docs: DataFrame, templates: Templates | None = None, max_paragraphs: int = 1000
) -> LicenceModel:
    """Fit a classifier on each family's ``templates``, hard negatives and up to ``max_paragraphs`` sampled from ``text``.

    Sampled paragraphs with at least half of a template's bigrams are excluded. An empty corpus still gives a usable model.
    """
    tokenized = {
        family: [_split_words(text) for text in texts]
        for family, texts in (templates or build_default_templates()).items()
    }
    if not all(texts and min(map(len, texts)) > 1 for texts in tokenized.values()):
        raise ValueError(
            "Every family needs a template, and every template at least two words."
        )
    template_bigrams = [
        [sorted(set(_make_bigrams(words))) for words in texts]
        for texts in tokenized.values()
    ]
    vocabulary = sorted(
        {
            ngram
            for texts in tokenized.values()
            for words in texts
            for ngram in (*words, *_make_bigrams(words))
        }
    )

    background = [
        ngrams
        for ngrams in _sample_paragraphs(docs, vocabulary, max_paragraphs)
        if not any(
            2 * len(ngrams.intersection(bigrams)) >= len(bigrams)
            for family in template_bigrams
            for bigrams in family
        )
    ]
    examples, labels = zip(
        *_generate_training_examples(list(tokenized.values()), vocabulary, background)
    )
    features = np.array(
        [[ngram in ngrams for ngram in vocabulary] for ngrams in examples]
    )
    labels = np.array(labels)

    is_held_out = (
        np.random.default_rng(0).integers(_CALIBRATION_STRIDE, size=len(labels)) == 0
    )
    weights, intercepts = logistic.fit(
        features[~is_held_out], labels[~is_held_out], len(tokenized) + 1
    )
    scale, shift = logistic.calibrate(
        features[is_held_out] @ weights + intercepts, labels[is_held_out]
    )
    sparse_weights = {
        ngram: (row * scale).round(4).tolist()
        for ngram, row in zip(vocabulary, weights)
        if row.any()
    }
    return LicenceModel(
        list(tokenized),
        (intercepts * scale + shift).tolist(),
        sparse_weights,
        template_bigrams,
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.75
) -> DataFrame:
    """Add ``notices``, for each paragraph of the full ``text`` that is more likely a licence than unknown text, and
    ``licences``, the sorted distinct families of the confirmed notices.

    Each notice has a ``paragraph`` index, ``family``, ``probability``, ``similarity`` (the maximum fraction of bigrams
    matched in any of the family's templates) and ``is_confirmed`` (``similarity >= min_similarity``). The most likely
    family always gets a notice, with ties going to the first. Other families get one if they outscore the unknown class
    and are confirmed by more than shared wording, so an LGPL notice isn't also reported as GPL.

    Null or empty texts have no notices. Duplicate rows get identical results, and empty input returns no rows. Existing
    output columns are overwritten; all other columns pass through.
    """
    weights = nested_literal(model.weights, "map<string, array<double>>")
    intercepts = nested_literal(model.intercepts, "array<double>")
    families = nested_literal(model.families, "array<string>")
    templates = nested_literal(model.templates, "array<array<array<string>>>")
    distinctive_bigrams = nested_literal(
        _find_distinctive_bigrams(model.templates), "array<array<array<string>>>"
    )

    def compute_logits(ngrams: Column) -> Column:
        known_ngrams = _filter_to_vocabulary(ngrams, list(model.weights))
        return aggregate(
            known_ngrams,
            intercepts,
            lambda acc, ngram: zip_with(acc, weights[ngram], lambda a, b: a + b),
        )

    def build_notices(paragraph_idx: Column, ngrams: Column, logits: Column) -> Column:
        max_logit = array_max(logits)
        licence_mass = aggregate(
            logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
        )
        unknown_mass = exp(-max_logit)

        def compute_similarity(bigrams: Column) -> Column:
            return size(array_intersect(ngrams, bigrams)) / size(bigrams)

        def build_family_notice(logit: Column, family_idx: Column) -> Column:
            def ranks_higher(_: Column, other_idx: Column) -> Column:
                return (logits[other_idx] > logit) | (
                    (logits[other_idx] == logit) & (other_idx < family_idx)
                )

            def matches_template(bigrams: Column, distinctive: Column) -> Column:
                exclusive_bigrams = array_except(
                    distinctive, flatten(flatten(F.filter(templates, ranks_higher)))
                )
                return (compute_similarity(bigrams) >= min_similarity) & arrays_overlap(
                    ngrams, exclusive_bigrams
                )

            is_top_family = family_idx == array_position(logits, max_logit) - 1
            is_secondary_match = (logit > 0) & array_contains(
                zip_with(
                    templates[family_idx],
                    distinctive_bigrams[family_idx],
                    matches_template,
                ),
                True,
            )
            notice = struct(
                paragraph_idx.alias("paragraph"),
                families[family_idx].alias("family"),
                (exp(logit - max_logit) / (licence_mass + unknown_mass)).alias(
                    "probability"
                ),
                array_max(transform(templates[family_idx], compute_similarity)).alias(
                    "similarity"
                ),
            )
            return when(is_top_family | is_secondary_match, notice)

        return when(
            licence_mass > unknown_mass, transform(logits, build_family_notice)
        ).otherwise(array())

    def classify(paragraph: Column, paragraph_idx: Column) -> Column:
        return let(
            _extract_ngrams(paragraph),
            lambda ngrams: let(
                compute_logits(ngrams),
                lambda logits: build_notices(paragraph_idx, ngrams, logits),
            ),
        )

    candidates = F.filter(
        flatten(transform(_split_paragraphs(), classify)),
        lambda notice: notice.isNotNull(),
    )
    notices = transform(
        candidates,
        lambda notice: notice.withField(
            "is_confirmed", notice.similarity >= min_similarity
        ),
    )
    confirmed_families = F.filter("notices", lambda notice: notice.is_confirmed)[
        "family"
    ]
    return docs.withColumn("notices", notices).withColumn(
        "licences", sort_array(array_distinct(confirmed_families))
    )


def _find_distinctive_bigrams(
    templates: list[list[list[str]]],
) -> list[list[list[str]]]:
    """Return each template's bigrams that are unique to its family, falling back to all its bigrams if none are."""
    family_counts = Counter(
        bigram for family in templates for bigram in set().union(*family)
    )
    return [
        [
            [bigram for bigram in bigrams if family_counts[bigram] == 1] or bigrams
            for bigrams in family
        ]
        for family in templates
    ]


def _split_paragraphs() -> Column:
    return split(
        coalesce(col("text").cast("string"), lit("")), _PARAGRAPH_BREAK_PATTERN
    )


def _extract_ngrams(paragraph: Column) -> Column:
    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return concat(
            words,
            zip_with(
                words,
                next_words,
                lambda word, next_word: concat_ws(" ", word, next_word),
            ),
        )

    return let(
        regexp_extract_all(lower(paragraph), lit(_WORD_PATTERN), 0), append_bigrams
    )


def _filter_to_vocabulary(ngrams: Column, vocabulary: list[str]) -> Column:
    return array_distinct(F.filter(ngrams, lambda ngram: ngram.isin(vocabulary)))


def _sample_paragraphs(
    docs: DataFrame, vocabulary: list[str], max_paragraphs: int
) -> list[set[str]]:
    """Return the in-vocabulary n-grams of one paragraph from each sampled document."""
    paragraph = let(
        _split_paragraphs(),
        lambda paragraphs: paragraphs[pmod(F.hash("text"), size(paragraphs))],
    )
    sample = bounded_sample(docs.select("text"), max_paragraphs).select(
        sort_array(_filter_to_vocabulary(_extract_ngrams(paragraph), vocabulary))
    )
    return [set(ngrams) for (ngrams,) in sorted(sample.collect())]


def _split_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _make_bigrams(words: list[str]) -> list[str]:
    return [" ".join(pair) for pair in pairwise(words)]


def _generate_training_examples(
    family_templates: list[list[list[str]]],
    vocabulary: list[str],
    background: list[set[str]],
) -> Iterator[tuple[set[str], int]]:
    """Yield (n-grams, label) for templates with random word dropout, then negatives, some mixed with background text."""
    rng = Random(0)

    def featurize_with_context(words: list[str]) -> set[str]:
        return {
            *words,
            *_make_bigrams(words),
            *(rng.choice(background) if background and rng.random() < 0.5 else ()),
        }

    for label, templates in enumerate(family_templates, start=1):
        for words in islice(
            cycle(templates), max(_EXAMPLES_PER_FAMILY, 4 * len(templates))
        ):
            drop_idx = rng.randrange(3 * len(words)) if len(words) > 4 else None
            yield featurize_with_context(
                ["" if i == drop_idx else word for i, word in enumerate(words)]
            ), label
    yield from (
        (featurize_with_context(_split_words(text)), 0)
        for text in HARD_NEGATIVES * 10 + vocabulary * 2
    )
    yield from ((ngrams, 0) for ngrams in background)
