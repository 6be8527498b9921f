import re
from itertools import combinations
from random import Random

import pytest

from lendmart.llm import licences
from lendmart.llm.licence_templates import HARD_NEGATIVES, build_default_templates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark) -> licences.LicenceModel:
    rng = Random(11)
    texts = [
        f"the {generate_text(rng, 20)} of a {generate_text(rng, 5)} is in the {generate_text(rng, 5)}."
        for _ in range(100)
    ]
    return licences.fit_licence_model(
        make_documents_df(
            spark, [*texts, *["Released under the MIT License."] * 50, None]
        )
    )


def test_detects_every_default_template(spark, model):
    families, texts = zip(
        *(
            (family, text)
            for family, texts in build_default_templates().items()
            for text in texts
        )
    )
    predictions = [
        row.licences
        for row in collect_sorted_by_id(
            licences.scan_licences(make_documents_df(spark, texts), model)
        )
    ]
    assert [
        text
        for text, family, predicted in zip(texts, families, predictions)
        if predicted != [family]
    ] == []


def test_detects_unseen_wording_and_rejects_hard_negatives(spark, model):
    expected = {
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except': [
            "Apache"
        ],
        "redistribute it and/or modify it under the terms of the GNU\n * Lesser General Public License": [
            "LGPL"
        ],
        "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 3.": [
            "GPL"
        ],
        "Photos are available under CC BY-SA 3.0.\n\n© 1999 Example. All rights reserved.": [
            "CC-BY-SA",
            "proprietary",
        ],
        "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
        "Licensed under the Homemade Community License.": [],
        "They studied the GPL, a BSD kernel and the Apache helicopter at MIT.": [],
        **dict.fromkeys(HARD_NEGATIVES, []),
    }
    scanned_df = licences.scan_licences(make_documents_df(spark, expected), model)
    assert {row.text: row.licences for row in scanned_df.collect()} == expected


def test_detects_both_notices_in_one_paragraph(spark, model):
    notice_by_family = {
        family: texts[0] for family, texts in build_default_templates().items()
    }
    expected = {
        f"{notice_by_family[first]}. {notice_by_family[second]}.": [first, second]
        for first, second in combinations(sorted(notice_by_family), 2)
    }
    expected[
        "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    ] = ["Apache", "MIT"]
    expected["// SPDX-License-Identifier: MIT\n// SPDX-License-Identifier: GPL-2.0"] = [
        "GPL",
        "MIT",
    ]
    rows = licences.scan_licences(make_documents_df(spark, expected), model).collect()
    assert [
        (row.text, row.licences) for row in rows if row.licences != expected[row.text]
    ] == []
    assert all(
        [notice.paragraph for notice in row.notices if notice.is_confirmed] == [0, 0]
        for row in rows
    )


def test_falls_back_to_next_family_when_top_prediction_is_unconfirmed(spark):
    stub_model = licences.LicenceModel(
        ["house", "yard"], [-1, -1], {"use": [5, 3]}, [[["house use"]], [["yard use"]]]
    )
    row = licences.scan_licences(
        make_documents_df(spark, ["For yard use."]), stub_model
    ).first()
    assert [(notice.family, notice.is_confirmed) for notice in row.notices] == [
        ("house", False),
        ("yard", True),
    ]


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    row = licences.scan_licences(
        make_documents_df(spark, ["A history of the GNU GPL"]), model
    ).first()
    assert [(notice.family, notice.is_confirmed) for notice in row.notices] == [
        ("GPL", False)
    ] and row.licences == []


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark, model, plan_of):
    long_text = (
        f"{generate_text(Random(12), 100_000)}.\n" * 2
        + "Released under the MIT License."
    )
    scanned_df = licences.scan_licences(
        with_conflicting_columns(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, long_text]), "notices", "family"
        ),
        model,
    )
    *edge_case_rows, long_text_row = collect_sorted_by_id(scanned_df)
    assert all(
        (row.notices, row.licences, row.family) == ([], [], "family")
        for row in edge_case_rows
    )
    assert [
        (notice.paragraph, notice.family, notice.similarity)
        for notice in long_text_row.notices
    ] == [(2, "MIT", 1)]
    assert 0.9 < long_text_row.notices[0].probability <= 1
    assert not re.search("Python|Exchange", plan_of(scanned_df))


def test_custom_templates_work_with_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    fitted_model = licences.fit_licence_model(
        empty_df, dict.fromkeys(["house", "twin"], ["for use within the house only"])
    )
    assert licences.scan_licences(empty_df, fitted_model).collect() == []
    tied_df = licences.scan_licences(
        make_documents_df(spark, ["For use within the house only!"]), fitted_model
    )
    assert len(tied_df.first().licences) == 1
