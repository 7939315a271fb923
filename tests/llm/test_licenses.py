"""Test license detection on notices not seen during training. All notices are synthetic."""

import pyarrow as pa
import pytest

from orderflow.llm.corpus import read_table
from orderflow.llm.licenses import scan_licenses, train_license_model
from orderflow.llm.queries import document_licenses
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_words, table
from tests.support import values

HELD_OUT = {
    "Our widget library is open source and comes under the MIT license, see the file.": "MIT",
    " * Permission is hereby granted, free of charge, to any person obtaining a\n"
    " * copy of this software and associated documentation files, to deal in it.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "You may share the tool under the GNU General Public License, version 2 or later.": "GPL",
    "The parser is covered by the GNU Lesser General Public License.": "LGPL",
    "Server code: GNU Affero General Public License v3.": "AGPL",
    "These files fall under the Mozilla Public License 2.0.": "MPL",
    "Photo by a reader, licensed under CC BY 4.0.": "CC-BY",
    "Wiki content is available under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Slides shared under a Creative Commons Attribution-NonCommercial license.": "CC-BY-NC",
    "The data set is released under CC0.": "public-domain",
    "© 2031 Example Widgets Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "This font is licensed under the Frobnitz Open Font License, Version 1.1.": "unknown",
    "Distributed under the terms of the Quuxware Public License.": "unknown",
    "He went to MIT in the autumn and took the bus to work.": None,
    "Sie fährt mit dem Rad in die Stadt und mit der Bahn zurück.": None,
    "The pub lost its license after a public hearing.": None,
    "All the tables were reserved, so we ate outside.": None,
}


@pytest.fixture(scope="module")
def model():
    return train_license_model()


@pytest.mark.parametrize(("paragraph", "family"), HELD_OUT.items())
def test_classifies_held_out_paragraphs(model, paragraph, family):
    (findings,) = model.scan(pa.array([paragraph]), 0.75)["findings"].to_pylist()
    assert [finding["family"] for finding in findings] == [family] * bool(family)


def test_prediction_without_template_match_is_unknown(model):
    partial_notice = "Redistribution and use in source and binary forms, with or without modification"
    texts = pa.array([f"{partial_notice}, is fine."])
    lenient, strict = (
        model.scan(texts, threshold)["findings"][0][0]["family"]
        for threshold in (0.1, 0.75)
    )
    assert (lenient.as_py(), strict.as_py()) == ("BSD", "unknown")


def test_scans_every_paragraph_of_every_row(spark, model):
    filler = ".\n".join(generate_random_words(0, 20_000))
    text = f"All rights reserved.\n\n\n{filler}.\nReleased under the\nMIT License"
    rows = [(None, text), (None, text), *enumerate(EDGE_CASE_TEXTS)]
    result = values(scan_licenses(table(spark, rows), model))
    for _, top_license, licenses, paragraph_count, findings in result[:2]:
        assert (
            top_license in licenses == ["MIT", "proprietary"]
            and paragraph_count == 20_002
        )
        assert [finding.paragraph for finding in findings] == [0, 20_001]
    assert [row[1:4] for row in result[2:]] == [
        ("none", [], n) for n in (0, 0, 0, 1, 0, 1, 1)
    ]
    assert scan_licenses(table(spark, []), model).collect() == []


def test_detects_sample_licenses_without_false_positives(spark, sample_dir):
    keywords = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    docs = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, [name for name in keywords if keywords[name] in text])
        for doc_id, text in docs
    ]
    assert (
        values(document_licenses(spark, sample_dir), "doc_id", "licenses") == expected
    )
