"""Test license scanning against a brute-force phrase search."""

import pytest

from flagwright.llm.license_templates import NOTICE_TEMPLATES, Template
from flagwright.llm.licenses import scan_licenses
from flagwright.llm.queries import license_scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    plain_words,
    generate_text,
)
from tests.support import assert_rows_equal, data_dir, records

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIT_LICENSE_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction"""


def reference_scan(doc_id, text):
    words = plain_words(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_matches_license_names_as_consecutive_tokens(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "cc cc by by CC-BY cc_by",
        "the MIT",
        "License of the next document",
        "gnu general public licence, GNU\nGeneral  Public--License; apache licenseé apache 2 license",
        f"{generate_text(1, 250_000)} mit license {generate_text(2, 10)} Apache License",
        *(row.text for row in records("sf0.01", "documents")),
    ]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = license_scan(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:6] for row in rows], [reference_scan(*row) for row in enumerate(texts)]
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )


def test_scan_adds_more_specific_labels(spark):
    labels = {row.labels for row in license_scan(spark, data_dir("sf0.01")).collect()}
    assert {"", "all-rights-reserved", "cc-by,cc-by-nc", "mit"} <= labels


def test_every_notice_template_matches_its_own_text(spark):
    texts = [
        f"{generate_text(3, 5)} {notice.wording} {generate_text(4, 5)}"
        for notice in NOTICE_TEMPLATES
    ]
    for notice, row in zip(
        NOTICE_TEMPLATES, collect_sorted_by_id(scan_licenses(make_corpus(spark, texts)))
    ):
        assert (notice.name, notice.label, 5, row.n_words - 5, 1.0) in row.matches


def test_labels_include_every_license_restriction(spark):
    expected = {
        "CC BY-NC-ND 4.0": ["cc-by", "cc-by-nc", "cc-by-nc-nd"],
        "Creative Commons Attribution-NoDerivs 3.0": ["cc-by", "cc-by-nd"],
        "see https://creativecommons.org/licenses/by-nc-sa/4.0/": [
            "cc-by",
            "cc-by-nc",
            "cc-by-nc-sa",
        ],
        "// SPDX-License-Identifier: AGPL-3.0-only": ["agpl"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
    }
    assert [
        row.licenses
        for row in collect_sorted_by_id(scan_licenses(make_corpus(spark, expected)))
    ] == list(expected.values())


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    edited = MIT_LICENSE_TEXT.replace(
        "any person", "any natural or legal person"
    ).replace("documentation", "manual")
    negated_grant = MIT_LICENSE_TEXT.replace("without restriction", "with restriction")
    phrases_only = f"Permission is hereby granted, free of charge, {generate_text(5, 20)} without restriction"
    shuffled = " ".join(sorted(MIT_LICENSE_TEXT.split()))
    rows = collect_sorted_by_id(
        scan_licenses(
            make_corpus(
                spark, [MIT_LICENSE_TEXT, edited, negated_grant, phrases_only, shuffled]
            )
        )
    )
    assert [row.licenses for row in rows] == [["mit"], ["mit"], [], [], []]
    assert rows[0].score == 1 > rows[1].score > 0.7 and rows[2].score == 0


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(
            make_corpus(spark, ["a"]), [Template("loose", "loose", "free for all")]
        )
