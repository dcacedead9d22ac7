import random
from itertools import combinations, pairwise

import pytest

from quaywatch.llm.licenses.patience import align, longest_increasing_subsequence
from quaywatch.llm.licenses.scan import scan_licenses
from quaywatch.llm.licenses.templates import TEMPLATES, Template
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_by_key


def ascends(pairs) -> bool:
    return all(
        left[0] < right[0] and left[1] < right[1] for left, right in pairwise(pairs)
    )


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(1)
    for size in list(range(9)) * 10:
        pairs = list(enumerate(rng.sample(range(20), size)))
        max_length = max(
            length
            for length in range(size + 1)
            if any(map(ascends, combinations(pairs, length)))
        )
        subsequence = longest_increasing_subsequence(pairs)
        assert (
            ascends(subsequence)
            and set(subsequence) <= set(pairs)
            and len(subsequence) == max_length
        )


def test_align_pairs_equal_words_in_order_and_fully_matches_exact_copy():
    rng = random.Random(2)
    for _ in range(300):
        text, template = (
            rng.choices("abcdefg", k=rng.randint(0, 25)) for _ in range(2)
        )
        pairs = align(text, template)
        assert ascends(pairs) and all(
            text[left] == template[right] for left, right in pairs
        )
        assert len(align(["x", *template, "y"], template)) == len(template)


def test_align_matches_repeated_words_between_anchors():
    text = "A x the y B z the w C".split()
    template = "A the B the C".split()
    assert align(text, template) == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]
    assert align("D A B C".split(), "A B C D".split()) == [(1, 0), (2, 1), (3, 2)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(1, 30)} the {template.text}. The {generate_text(2, 30)}"
        for template in TEMPLATES
    ]
    results = collect_by_key(scan_licenses(create_documents_df(spark, texts)), "doc_id")
    for doc_id, template in enumerate(TEMPLATES):
        assert (
            results[doc_id]["license"],
            results[doc_id]["coverage"],
            len(results[doc_id]["notices"]),
        ) == (template.license, 1, 1)


def test_locates_notices_and_ignores_scattered_keywords(spark):
    edited_license = (
        TEMPLATES[0]
        .text.replace("free of charge", "gratis")
        .replace("any person", "any good person")
        .upper()
    )
    texts = [
        f"İ \N{WRENCH} {generate_text(1, 100_000)}\nReleased under the MIT-License. ALL RIGHTS RESERVED",
        edited_license,
        "Released under the MIT License. " * 3,
        f"under the {generate_text(2, 40)} mit {generate_text(3, 40)} license",
        "Released under the Boost License. Licensed under the Apache License, Version 1.0. All rights",
        "reserved",
        *EDGE_CASE_TEXTS,
    ]
    results = collect_by_key(
        scan_licenses(create_documents_df(spark, texts).coalesce(1)),
        "doc_id",
        "license",
        "coverage",
        "notices",
    )
    notice_texts = [
        texts[0][notice["start"] : notice["end"]] for notice in results[0][2]
    ]
    assert notice_texts == ["under the MIT-License", "ALL RIGHTS RESERVED"]
    assert results[1][0] == "MIT" and 0.9 < results[1][1] < 1
    assert [notice["start"] for notice in results[2][2]] == [9, 41, 73]
    assert all(results[doc_id] == (None, 0, []) for doc_id in range(3, len(texts)))


def test_custom_templates_match_at_minimum_coverage(spark):
    custom_templates = [Template("Own", "one two three four five", "three")]
    docs_df = create_documents_df(
        spark, ["one two three five", "one three five", "one two four five"]
    )
    assert collect_by_key(
        scan_licenses(docs_df, custom_templates), "doc_id", "coverage"
    ) == {0: 0.8, 1: 0, 2: 0}
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(docs_df, [Template("Own", "one two", "three")])


def test_detects_spdx_license_identifiers(spark):
    license_by_line = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "/* SPDX-License-Identifier: LGPL-3.0-only */": "LGPL-3.0",
        "<!-- spdx-license-identifier: CC-BY-NC-SA-4.0 -->": "CC-BY-NC-SA-4.0",
        "# SPDX-License-Identifier: Apache-1.1": None,
    }
    result_df = scan_licenses(
        create_documents_df(
            spark, [f"{line}\n{generate_text(1, 30)}" for line in license_by_line]
        )
    )
    assert collect_by_key(result_df, "doc_id", "license") == dict(
        enumerate(license_by_line.values())
    )
