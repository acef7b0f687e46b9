"""The notices here are made up for the tests, in other words than the classifier learns from."""

import pytest

from castmart.llm import licenses
from castmart.llm.license_notices import NOTICES
from tests.llm.corpus import BLANK_TEXTS, TEXT_SCHEMA, TextGenerator, assert_native_plan
from tests.support import assert_same_rows

UNSEEN_LICENSE_TEXTS = {
    '# Licensed under the Apache License,\n# version 2.0 (the "License"); see LICENSE': "Apache",
    "THIS LIBRARY IS RELEASED UNDER THE MIT LICENSE (C) 2019 ACME": "MIT",
    "(c) Acme. All rights reserved. Licensed under the BSD 3-Clause license.": "BSD",
    "Our code is licensed under the GNU General Public License v3 or later.": "GPL",
    "It is licensed under the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "Photo by Ada, licensed under CC BY 2.0.": "CC-BY",
    "Text is available under CC BY-SA 4.0; additional terms may apply.": "CC-BY-SA",
    "These slides are licensed under CC BY-NC-SA 3.0.": "CC-BY-NC",
    "The data is dedicated to the public domain.": "public-domain",
    "© 2021 Acme Ltd. All Rights Reserved.": "proprietary",
    "He lost his license, and the general public was glad.": "unknown",
    "Licensed under the Acme Community License, version 9.": "unknown",
    "MIT released a report on Apache helicopters under pressure.": "unknown",
    "Human rights are not reserved for all.": "unknown",
}


@pytest.fixture(scope="module")
def model(frame):
    generator = TextGenerator()
    texts = [
        f"{generator.text(20)} under the {generator.text(9)} version" for _ in range(60)
    ]
    return licenses.train_license_model(
        frame(TEXT_SCHEMA, enumerate([*texts, "All rights reserved."]))
    )


def test_classifies_license_family_of_unseen_and_known_notices(frame, model):
    expected = UNSEEN_LICENSE_TEXTS | {
        line: family for family, lines in NOTICES.items() for line in lines
    }
    licenses_df = licenses.scan_licenses(frame(TEXT_SCHEMA, enumerate(expected)), model)
    assert {
        list(expected)[row.doc_id]: row.license for row in licenses_df.collect()
    } == expected


def test_prediction_without_notice_wording_is_unconfirmed(frame, model):
    docs = frame(
        TEXT_SCHEMA,
        [(1, "Apache License"), (2, "Licensed under the Apache License 2.0")],
    )
    notices_df = licenses.find_notices(docs, model)
    assert_native_plan(notices_df)
    expected = [(1, "Apache", False), (2, "Apache", True)]
    assert_same_rows(notices_df.select("doc_id", "family", "confirmed"), expected)


def test_handles_long_blank_and_duplicate_texts_with_column_collisions(frame, model):
    filler = TextGenerator().text(100_000)
    long_text = (
        f"{filler}\nAll rights reserved.\n\n{filler} Released under the MIT License."
    )
    rows = [
        *enumerate(BLANK_TEXTS),
        (7, long_text),
        (7, long_text),
        (None, "All rights reserved"),
    ]
    docs = frame(f"{TEXT_SCHEMA}, paragraph string", [(*row, "mine") for row in rows])
    licenses_df = licenses.scan_licenses(docs, model).select("doc_id", "families")
    expected = [(0, []), (1, []), (2, []), *[(7, ["MIT", "proprietary"])] * 2]
    assert_same_rows(licenses_df, [*expected, (None, ["proprietary"])])
