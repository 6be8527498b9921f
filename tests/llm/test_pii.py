"""Tests for PII detection and sanitisation. All addresses, numbers and names are synthetic."""

import math
import re
from collections import Counter
from itertools import product
from random import Random

from lendmart.llm import pii
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_entity(kind: str, value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    if kind == "card":
        luhn_checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def entities_of(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_entity(kind, match[0])
    ]


def masked(text: str | None, terms: tuple = ()) -> str | None:
    parts, last_end = [], 0
    spans = [
        *((f"[{kind.upper()}]", start, end) for kind, start, end in entities_of(text)),
        *terms,
    ]
    for replacement, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if end > last_end:
            parts = [*parts, text[last_end:start], replacement]
            last_end = end
    return text and "".join(parts) + text[last_end:]


def brute_force_sanitise(texts: list[str]) -> dict[str, str]:
    """Map each text to its sanitised form, using co-occurrence counts for all entity-term pairs."""
    parsed = {}
    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    for text in set(texts):
        blanked_text, entities = text, set()
        for kind, start, end in entities_of(text):
            blanked_text = (
                blanked_text[:start] + " " * (end - start) + blanked_text[end:]
            )
            entities.add(
                re.sub(r"\D", "", text[start:end])
                if kind in ("card", "phone")
                else text[start:end].lower()
            )
        words = [
            (match[0].lower(), *match.span())
            for match in re.finditer(r"[^\W_]+", blanked_text)
        ]
        terms = {word for word, *_ in words} | {
            f"{word[:3]}*" for word, *_ in words if len(word) > 3
        }
        parsed[text] = entities, words
        entity_counts.update(entities)
        term_counts.update(terms)
        pair_counts.update(product(entities, terms))

    def is_risky(entity: str, term: str) -> bool:
        information_content = math.log(len(parsed) / entity_counts[entity])
        return (
            information_content
            + math.log(pair_counts[entity, term] / term_counts[term])
            >= 0.9 * information_content
            > 0
        )

    def iter_replacements(entities: set[str], words: list[tuple]):
        for word, start, end in words:
            if disclosed_entities := [
                entity for entity in entities if is_risky(entity, word)
            ]:
                should_redact = len(word) <= 3 or any(
                    is_risky(entity, f"{word[:3]}*") for entity in disclosed_entities
                )
                yield "[REDACTED]" if should_redact else f"{word[:3]}*", start, end

    return {
        text: masked(text, tuple(iter_replacements(*parts)))
        for text, parts in parsed.items()
    }


def sanitise_with_background_docs(spark, texts: list[str]) -> list[str]:
    background_texts = [
        f"Write to the market at noon today, stall {i % 8}, row {i}" for i in range(80)
    ]
    return [
        row.sanitised
        for row in collect_sorted_by_id(
            pii.sanitise(make_documents_df(spark, texts + background_texts))
        )[: len(texts)]
    ]


def test_entity_detection_and_masking_match_reference_patterns(spark, plan_of):
    rng = Random(13)
    fragments = [*" .-_@+(\n😀é1", "ab", "256", "000", "x " * 200]
    fragments += ["a@b.co", "10.0.0.255", "4111 1111-1111 1111", "+1 (555) 010-9999"]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)),
    ]
    sanitised_df = pii.sanitise(
        make_documents_df(spark, texts), least_documents=len(texts)
    )
    rows = collect_sorted_by_id(sanitised_df)
    assert [list(map(tuple, row.spans)) for row in rows] == list(
        map(entities_of, texts)
    )
    assert [row.sanitised for row in rows] == list(map(masked, texts))
    assert "Python" not in plan_of(sanitised_df)


def test_generalises_or_redacts_terms_that_disclose_an_entity(spark):
    filler = " and so on" * 10
    texts = [
        "Write to Marwick Zyx of Quillby at mz@example.org today",
        f"MARWICK is back{filler}. Ask Marwick Zyx, Quillby: MZ@example.org",
        "Write to Onlyonce at other@example.org today",
        *(f"Write to the market at noon today, stall {i}" for i in range(30)),
    ]
    first_row, second_row, *other_rows = collect_sorted_by_id(
        pii.sanitise(make_documents_df(spark, texts))
    )
    redacted = " [REDACTED]"
    assert first_row.sanitised == f"Write to mar*{redacted * 3} at [EMAIL] today"
    assert (
        second_row.sanitised
        == f"mar*{redacted * 32}.{redacted} mar*{redacted},{redacted}: [EMAIL]"
    )
    removed_spans = [("removed", 17, 20), ("removed", 21, 23), ("removed", 24, 31)]
    assert first_row.spans == [
        ("email", 35, 49),
        ("generalised", 9, 16),
        *removed_spans,
    ]
    assert [row.sanitised for row in other_rows] == [
        "Write to [REDACTED] at [EMAIL] today",
        *texts[3:],
    ]


def test_sanitises_single_occurrence_name_without_leaking_entity(spark):
    texts = [
        "Write to Onlyonce at other@example.org today",
        "at 4111111111111111Marwick",
    ]
    assert sanitise_with_background_docs(spark, texts) == [
        "Write to [REDACTED] at [EMAIL] today",
        "at [CARD]mar*",
    ]


def test_sanitises_every_name_in_long_address_list(spark):
    address_list = " ".join(f"Marwick{i} at m{i}@example.org" for i in range(10_000))
    assert sanitise_with_background_docs(spark, [address_list]) == [
        " ".join(["mar* at [EMAIL]"] * 10_000)
    ]


def test_sanitises_risky_term_regardless_of_distance_from_entity(spark):
    filler = " at the market today" * 20
    texts = [
        "Marwick at mz@example.org",
        "Write to Marwick at mz@example.org",
        f"Marwick{filler} mz@example.org",
    ]
    texts += [f"İlkbey{filler} 10.0.0.1", f"10.0.0.1{filler} İlkbey"]
    assert sanitise_with_background_docs(spark, texts) == [
        *["mar* at [EMAIL]", "Write to mar* at [EMAIL]", f"mar*{filler} [EMAIL]"],
        *[f"[REDACTED]{filler} [IP]", f"[IP]{filler} [REDACTED]"],
    ]


def test_duplicate_texts_are_counted_once(spark):
    texts = [f"Marwick at mz@example.org, stall {i}" for i in range(8)]
    expected = [f"mar* at [EMAIL], stall {i}" for i in range(8)]
    duplicates = ["Marwick at the market"] * 49
    assert (
        sanitise_with_background_docs(spark, texts * 3 + duplicates)
        == expected * 3 + duplicates
    )


def test_handles_long_runs_many_entities_duplicate_rows_and_conflicting_columns(spark):
    long_runs_text = f"{'1' * 200_000} {'a' * 200_000} a@{'b.' * 100_000}c"
    many_emails_text = " ".join(f"é{i}@example.org" for i in range(20_000))
    conflicting_columns = ["doc", "row", "kind", "start", "terms"]
    docs_df = make_documents_df(
        spark,
        [long_runs_text, many_emails_text, "at 10.0.0.1", "at 10.0.0.1"],
        ids=[1, 2, None, None],
    )
    rows = collect_sorted_by_id(
        pii.sanitise(
            with_conflicting_columns(docs_df, "spans", *conflicting_columns),
            least_documents=3,
        )
    )
    assert [len(row.spans) for row in rows] == [1, 20_000, 1, 1]
    expected = [
        long_runs_text[:400_002] + "[EMAIL]",
        " ".join(["é[EMAIL]"] * 20_000),
        "at [IP]",
        "at [IP]",
    ]
    assert [row.sanitised for row in rows] == expected
    assert all(row[name] == name for row in rows for name in conflicting_columns)


def test_empty_input_returns_no_rows(spark):
    assert pii.sanitise(make_documents_df(spark, [])).collect() == []
