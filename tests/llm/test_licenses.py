"""Tests for license detection. The license notices in these documents are synthetic."""

import pytest

from quayside.llm.license_templates import build_standard_templates
from quayside.llm.licenses import UNKNOWN, train_license_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    make_docs_df,
    generate_text,
    texts_by_id,
)
from tests.support import get_physical_plan

# Notices that do not match any template verbatim.
REWORDED_NOTICES = {
    'Licensed under the Apache License, Version 2.0 (the "License"); see the file for details.': "Apache-2.0",
    "THIS PACKAGE IS RELEASED UNDER THE MIT LICENSE": "MIT",
    "Text is available under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    "Photo licensed under CC BY-NC-SA 4.0, some changes made.": "CC-BY-NC-SA-4.0",
    "You may modify it under the terms of the GNU Lesser General Public License, version 3.": "LGPL-3.0",
    "© 2031 Example Press. All Rights Reserved": "LicenseRef-Proprietary",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
}
NON_LICENSE_TEXTS = [
    "She was licensed to drive at 16 and lost her license at 17.",
    "The Apache and other nations defended their rights; no seats were reserved.",
    "Er kam mit der Bahn, version 2 of the general public timetable in hand.",
    "Licensed under the Example Corporation agreement.",
]


@pytest.fixture(scope="module")
def model(session):
    return train_license_model(
        make_docs_df(
            session, [*EDGE_CASE_ROWS, make_doc(1, "Released under the MIT License.")]
        )
    )


def test_every_template_is_recognised_inside_other_text(model, session):
    templates = build_standard_templates()
    rows = [
        make_doc(
            n, f"{generate_text(n, 30)} {template.text} {generate_text(n + 5000, 30)}"
        )
        for n, template in enumerate(templates)
    ]
    actual = sorted(model.scan(make_docs_df(session, rows)).collect())
    assert [(row.family, row.license) for row in actual] == [
        template[:2] for template in templates
    ]
    assert all(
        [(f.paragraph, f.template_match) for f in row.findings] == [(1, 1)]
        for row in actual
    )


def test_detects_reworded_notices_and_ignores_incidental_mentions(model, distributed):
    result = model.scan(
        make_docs_df(
            distributed,
            map(make_doc, range(99), [*REWORDED_NOTICES, *NON_LICENSE_TEXTS]),
        )
    )
    assert [row.license for row in sorted(result.collect())] == [
        *REWORDED_NOTICES.values(),
        *[None] * len(NON_LICENSE_TEXTS),
    ]
    assert not any(
        node in get_physical_plan(result)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_handles_edge_cases_trailing_notice_and_tied_licenses(model, session):
    trailing_notice_doc = make_doc(
        1, generate_text(1, 30_000) + "\nAll rights reserved."
    )
    tied_licenses_doc = make_doc(
        2, "Released under the GPLv3.\n\nReleased under the MIT License."
    )
    actual = {
        row.doc_id: row
        for row in model.scan(
            make_docs_df(
                session, [*EDGE_CASE_ROWS, trailing_notice_doc, tied_licenses_doc]
            )
        ).collect()
    }
    assert [(f.paragraph, f.family, f.confirmed) for f in actual.pop(1).findings] == [
        (2000, "proprietary", True)
    ]
    assert [f.family for f in actual[2].findings] == ["gpl", "mit"] and actual.pop(
        2
    ).family == "gpl"
    assert sorted(map(tuple, actual.values())) == [
        (n, UNKNOWN, None, None, []) for n in texts_by_id(EDGE_CASE_ROWS)
    ]


def test_empty_table(session):
    empty_df = make_docs_df(session, [])
    assert train_license_model(empty_df).scan(empty_df).collect() == []
