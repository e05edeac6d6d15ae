"""Tests for license detection. The documents and reworded notices defined here are synthetic."""

import textwrap
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sitesieve.llm import jobs
from sitesieve.llm.license_templates import CUE_WORDS, TEMPLATES, LicenseTemplate
from sitesieve.llm.licenses import (
    TemplateGroup,
    LicenseScanner,
    align,
    scan_licenses,
    normalize_words,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    get_sample_path,
    with_duplicate_and_null_id,
)


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, CUE_WORDS, 0.2, 0.8)


@cache
def edit_distance(first, second):
    if not (first and second):
        return len(first + second)
    substitution_cost = edit_distance(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost,
        edit_distance(first[1:], second) + 1,
        edit_distance(first, second[1:]) + 1,
    )


@given(st.text("abc", min_size=1, max_size=6), st.text("abc", min_size=1, max_size=9))
def test_align_finds_span_with_minimum_edit_distance(template, block):
    span, edits, missing, added = align(list(template), list(block))
    matched = block[span.start : span.stop]
    substrings = [
        block[start:end] for end in range(len(block) + 1) for start in range(end + 1)
    ]
    assert (
        edits
        == edit_distance(template, matched)
        == min(edit_distance(template, substring) for substring in substrings)
    )
    assert sorted([*template, *added]) == sorted([*matched, *missing])


@pytest.mark.parametrize(
    "around", ["", prose(1, 400), "la " * 400], ids=["alone", "prose", "repetition"]
)
def test_every_template_matches_itself_regardless_of_formatting(scanner, around):
    for template in TEMPLATES:
        text = (
            f"{around}\n"
            + "\n * ".join(textwrap.wrap(template.text.upper(), 30))
            + f"\n{around}"
        )
        [match] = scanner.scan(text)
        assert (match.license_id, match.similarity) == (template.license_id, 1)
        assert normalize_words(text[match.start : match.end]) == normalize_words(
            template.text
        )


def test_compression_ranks_the_contained_template_first():
    long_templates = [
        template
        for template in TEMPLATES
        if len(template.text) > 150 and "BSD-2" not in template.license_id
    ]
    group = TemplateGroup(long_templates, 0.2, 0.8)
    for template in long_templates:
        assert (
            group.ranked(normalize_words(f"{prose(2, 30)} {template.text}"))[0][0]
            == template
        )
    assert group.ranked(normalize_words(prose(3, 60))) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under the MIT licence", [("MIT", ["released"], [])]),
        (
            "Licensed under the Apache Software License, Version 2.0",
            [("Apache-2.0", [], ["software"])],
        ),
        ("Licensed as CC BY-NC 4.0", [("CC-BY-NC-4.0", ["under"], ["as"])]),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("Released under the Imaginary License.", []),
        ("This is not licensed under CC BY 4.0.", []),
        ("Seats are reserved for holders of a driving licence, with permission.", []),
    ],
)
def test_tolerates_minor_edits_and_rejects_false_positives(scanner, text, expected):
    assert [
        (match.license_id, match.missing, match.added) for match in scanner.scan(text)
    ] == expected


@pytest.mark.parametrize("around", ["", prose(5, 400)], ids=["alone", "prose"])
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Content is available under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
        ("Released under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("Released under the MIT terms", ["MIT"]),
        (
            "This is free and unrestricted software released into the public sphere",
            ["Unlicense"],
        ),
        ("Content is not available under CC BY-SA 4.0", []),
    ],
)
def test_detects_notice_with_replaced_cue_word(scanner, around, text, expected):
    assert [
        match.license_id for match in scanner.scan(f"{around} {text} {around}")
    ] == expected


def test_cue_word_prefilter_matches_full_scan(scanner):
    unfiltered_scanner = LicenseScanner(TEMPLATES, CUE_WORDS, 0.2, 0.8)
    unfiltered_scanner._cues = [""]
    for group in unfiltered_scanner._families:
        group.may_match = lambda present: True
        group.blocks = (
            lambda cues, count, original_blocks=group.blocks: original_blocks(
                range(count), count
            )
        )
    for template in TEMPLATES:
        words = normalize_words(template.text)
        for replaced_word in dict.fromkeys(words):
            text = " ".join(
                [
                    prose(6, 12),
                    *("other" if word == replaced_word else word for word in words),
                    prose(7, 12),
                ]
            )
            assert [match[:4] for match in scanner.scan(text)] == [
                match[:4] for match in unfiltered_scanner.scan(text)
            ]


def test_finds_all_notices_in_long_run_of_cue_words(scanner):
    text = " ".join(f"{'licence ' * (i % 23)}All rights reserved." for i in range(200))
    assert len(scanner.scan(text)) == 200


def test_reports_most_restrictive_license_and_null_for_edge_case_texts(spark):
    notices = [
        "Released under the MIT License.",
        "Licensed under CC BY-ND 3.0.",
        "Licensed under CC BY-NC 4.0",
    ]
    multi_license_text = f" {prose(4, 75_000)} ".join(notices)
    rows = collect_sorted(
        scan_licenses(
            with_duplicate_and_null_id(
                documents(spark, [multi_license_text, *EDGE_CASE_TEXTS]), 0
            )
        )
    )
    expected_row = (
        "CC-BY-ND-3.0",
        "restricted",
        ["MIT", "CC-BY-ND-3.0", "CC-BY-NC-4.0"],
    )
    actual = [(row["license"], row["category"], row["licenses"]) for row in rows]
    assert actual == [
        expected_row,
        expected_row,
        *[(None, None, [])] * len(EDGE_CASE_TEXTS),
        expected_row,
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_custom_templates_require_a_cue_word(spark):
    custom_templates = [
        LicenseTemplate(
            "LicenseRef-House", "restricted", "For the eyes of club members only."
        )
    ]
    assert (
        scan_licenses(
            documents(spark, ["for the eyes of club members only"]),
            custom_templates,
            ["members"],
        )
        .first()
        .license
    )
    with pytest.raises(ValueError, match="cue"):
        LicenseScanner(custom_templates, CUE_WORDS, 0.2, 0.8)


def test_job_finds_every_notice_in_sample_data(spark):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    texts = [
        row["text"]
        for row in collect_sorted(
            jobs.read_corpus_table(spark, get_sample_path("sf0.01"), "documents")
        )
    ]
    expected = [
        {license_id for notice, license_id in notices.items() if notice in text}
        for text in texts
    ]
    assert [
        set(row["licenses"])
        for row in collect_sorted(
            jobs.document_licenses(spark, get_sample_path("sf0.01"))
        )
    ] == expected
    assert set().union(*expected) == set(notices.values())
