import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    collect_records,
    read_table_rows,
    with_conflicting_columns,
)
from tickscale.llm import licenses, queries
from tickscale.llm.license_templates import TEMPLATES

SCANNER = licenses._LicenseScanner(
    TEMPLATES, licenses.LICENSE_KEYWORD_PATTERN, 0.15, 0.15
)
MIT = next(t.text for t in TEMPLATES if t.text.startswith("Permission is hereby"))


def scan_findings(text: str) -> list[licenses.LicenseFinding]:
    return SCANNER.scan_all(pa.array([text]))[0][0]


def confirmed(text: str) -> list[str]:
    return [finding.license for finding in scan_findings(text) if finding.confirmed]


def test_detects_every_template_standalone_and_in_comment():
    for seed, template in enumerate(TEMPLATES):
        comment = "\n".join(f" * {line.strip()}" for line in template.text.splitlines())
        embedded = f"{prose(seed, 80)}\n{comment}\n{prose(seed + 1, 80)}"
        assert (
            confirmed(template.text) == confirmed(embedded) == [template.license]
        ), template.text


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("RELEASED UNDER THE MIT LICENCE", ["MIT"]),
        ("Distributed under the GPLv3.", ["GPL-3.0"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("This file is not licensed under the MIT License.", []),
        ("Like it or not.\nLicensed under the MIT License.", ["MIT"]),
        ("She lost her driving license at MIT last year.", []),
        (
            "Licensed under CC BY 4.0. Released under the MIT License.",
            ["CC-BY-4.0", "MIT"],
        ),
    ],
)
def test_confirms_licenses_based_on_notice_wording(text, wanted):
    assert confirmed(text) == wanted


def test_reports_template_differences_and_does_not_confirm_material_changes():
    # Both license variants are synthetic.
    (minor_change,) = scan_findings(MIT.replace("any person", "anybody"))
    assert minor_change.confirmed
    assert (minor_change.missing, minor_change.added) == (
        ["any", "person"],
        ["anybody"],
    )
    (material_change,) = scan_findings(
        MIT.replace("rights to use", "rights to non-commercial use")
    )
    assert not material_change.confirmed
    assert (material_change.license, material_change.added) == (
        "MIT",
        ["non", "commercial"],
    )


def test_detects_each_notice_once_in_long_text_with_many_keywords():
    filler = " license ".join(prose(n, 10) for n in range(70))
    text = f"{filler} {MIT} {filler} All rights reserved"
    matched_texts = [
        text[finding.start : finding.end]
        for finding in scan_findings(text)
        if finding.confirmed
    ]
    assert matched_texts == [MIT[:-1], "All rights reserved"]


def test_query_detects_license_notices_in_corpus(spark, corpus_dir):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    licenses_by_id = dict(
        queries.license_findings(spark, corpus_dir).drop("findings").collect()
    )
    assert any(licenses_by_id.values()) and licenses_by_id == {
        doc["doc_id"]: [
            spdx for spdx, phrase in phrases.items() if phrase in doc["text"]
        ]
        for doc in read_table_rows(corpus_dir)
    }


def test_edge_case_rows_and_empty_input_have_no_findings(spark):
    actual = collect_records(
        licenses.scan_licenses(
            with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
        )
    )
    assert [(row["licenses"], row["findings"]) for row in actual] == [([], [])] * len(
        make_edge_case_rows()
    )
    assert licenses.scan_licenses(make_documents_df(spark, [])).isEmpty()
