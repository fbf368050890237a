import pytest

from loanshelf.llm import jobs
from loanshelf.llm.equivalent_sql import BASE_NOTICES_SQL
from loanshelf.llm.license_expressions import evaluate, to_postfix
from loanshelf.llm.licenses import scan_licenses
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    run_reference_sql,
    table,
)

# Maps each input text to its expected (labels, binding labels, score).
LICENSE_CASES = {
    "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], ["cc-by-nc"], 0.9),
    "GNU Lesser\nGeneral  Public LICENSE": (["gpl", "lgpl"], ["lgpl"], 0.4),
    "MIT License. All rights reserved": (["mit", "reserved"], ["mit", "reserved"], 1.0),
    "acc by, cc bye, écc by, cc by": ([], [], 0.0),
    "/* SPDX-License-Identifier: GPL-2.0+ OR MIT */": (
        ["gpl-2.0+", "mit"],
        ["mit"],
        0.1,
    ),
    "SPDX-License-Identifier: MIT\nAND GPL-3.0": (["mit"], ["mit"], 0.1),
    "SPDX-License-Identifier: ISC SPDX-License-Identifier: 0BSD.": (
        ["0bsd", "isc"],
        ["0bsd", "isc"],
        0.1,
    ),
    "SPDX-License-Identifier: (MIT OR": (["unreadable-tag"], ["unreadable-tag"], 0.8),
    "SPDX-License-Identifier": (["unreadable-tag"], ["unreadable-tag"], 0.8),
}


@pytest.mark.parametrize(
    ("expression", "postfix", "restriction", "binding"),
    [
        ("MIT OR GPL-3.0 AND ISC", "mit gpl-3.0 isc and or", 0.1, {"mit"}),
        ("(MIT OR ISC) AND GPL-3.0", "mit isc or gpl-3.0 and", 0.6, {"mit", "gpl-3.0"}),
        (
            "Zlib and GPL-2.0 with Font-exception",
            "zlib gpl-2.0 font-exception with and",
            0.45,
            {"zlib", "gpl-2.0"},
        ),
        (
            "LicenseRef-own or CC-BY-NC-SA-4.0 -->",
            "licenseref-own cc-by-nc-sa-4.0 or",
            0.8,
            {"licenseref-own"},
        ),
        pytest.param(
            "(" * 5_000 + "CC0-1.0" + ")" * 5_000,
            "cc0-1.0",
            0.0,
            {"cc0-1.0"},
            id="deep",
        ),
    ],
)
def test_expressions_follow_operator_precedence(
    expression, postfix, restriction, binding
):
    assert to_postfix(expression) == postfix.split()
    terms = evaluate(to_postfix(expression))
    assert (terms.restriction, terms.licenses) == (pytest.approx(restriction), binding)


@pytest.mark.parametrize(
    "expression",
    ["", "()", "AND MIT", "MIT OR", "(MIT", "(a OR b) WITH c", "a WITH b WITH c"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(to_postfix(expression))


def test_detects_license_notices_and_spdx_tags(spark):
    actual = collect_sorted_rows(
        scan_licenses(table(spark, enumerate(LICENSE_CASES))),
        "doc_id",
        "labels",
        "binding",
        "score",
    )
    assert actual == [
        (doc_id, *expected) for doc_id, expected in enumerate(LICENSE_CASES.values())
    ]


def test_finds_all_matches_without_crossing_document_boundaries(spark):
    rows = [
        (1, f"cc by cc cc by {generate_text(1, 300_000)} cc-by cc"),
        (2, "by all rights"),
        (3, "reserved"),
    ]
    adjacent_docs_df = table(spark, rows).coalesce(1).orderBy("doc_id")
    actual = collect_sorted_rows(
        scan_licenses(adjacent_docs_df), "doc_id", "n_words", "notices.word"
    )
    assert actual == [(1, 300_008, [0, 3, 300_005]), (2, 3, []), (3, 1, [])]


def test_edge_cases_and_empty_input(spark):
    result_df = scan_licenses(table(spark, make_edge_case_rows(), clashing=True))
    assert collect_sorted_rows(result_df, "labels", "score") == [([], 0.0)] * len(
        make_edge_case_rows()
    )
    assert scan_licenses(table(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample):
    result_df = jobs.license_findings(spark, sample).drop("labels", "score", "binding")
    assert collect_sorted_rows(result_df) == run_reference_sql(BASE_NOTICES_SQL, sample)
