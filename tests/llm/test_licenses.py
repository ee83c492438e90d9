"""Tests for the licence classifier on unseen wordings. All notices are synthetic."""

from random import Random

import pytest

from tests.llm.corpora import make_corpus, random_words, has_python_stage
from tillscope.llm import licenses
from tillscope.llm.corpus import read_table

HELD_OUT_TEXTS = {
    "Copyright 2021 Example Ltd. This project is"
    " released under the MIT license, see the file.": "MIT",
    "# Licensed under the Apache License, Version 2.0 (the\n"
    "# 'License'); you may not use this file": "Apache",
    "This library is free software; you can redistribute it and/or modify it under the terms"
    " of\nthe GNU Lesser General Public License as published by the"
    " Free Software Foundation.": "LGPL",
    "The engine is licensed under the GNU General Public License v3.": "GPL",
    "PHOTO!! LICENSED!! UNDER!! CC!! BY-SA!! 4.0.!!": "CC-BY-SA",
    "Our maps are licensed under CC BY 4.0": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 1999 Example Press. All Rights Reserved": "proprietary",
    "Licensed under the Eclipse Public License.": "unknown",
    "She studied at MIT and later lost her driving license.": "unknown",
    "Er kam mit dem Zug.": "unknown",
    "": "unknown",
    None: "unknown",
}
SAMPLE_LICENSE_PHRASES = {
    "MIT": "mit license",
    "Apache": "apache",
    "GPL": "general public",
    "CC-BY-NC": "by nc",
    "proprietary": "rights reserved",
}


@pytest.fixture(scope="module")
def model(spark, small):
    return licenses.train(read_table(spark, small, "documents"))


def test_classifies_held_out_texts_by_family_or_as_unknown(spark, model):
    scanned = licenses.scan_licenses(make_corpus(spark, HELD_OUT_TEXTS), model)
    assert [row.license for row in sorted(scanned.collect())] == list(
        HELD_OUT_TEXTS.values()
    )
    assert not has_python_stage(scanned)


def test_detects_all_notices_in_long_text_and_scores_duplicates_equally(spark, model):
    filler = ".\n".join(" ".join(random_words(Random(n), 50)) for n in range(2000))
    docs = make_corpus(
        spark, [f"All rights reserved.\n{filler}\n\nReleased under the MIT License."]
    )
    (single_row,), duplicate_rows = (
        licenses.scan_licenses(df, model).collect() for df in (docs, docs.union(docs))
    )
    assert single_row.families == ["MIT", "proprietary"]
    assert [row.probability for row in duplicate_rows] == [
        pytest.approx(single_row.probability)
    ] * 2


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    (row,) = licenses.scan_licenses(make_corpus(spark, ["GNU Affero"]), model).collect()
    assert (row.license, row.families, row.unconfirmed) == ("unknown", [], ["AGPL"])


def test_detects_notices_in_medium_corpus_without_false_positives(spark, model, medium):
    docs = read_table(spark, medium, "documents")
    families_by_doc = {
        row.doc_id: row.families
        for row in licenses.scan_licenses(docs, model).collect()
    }
    for doc_id, text, *_ in docs.collect():
        normalized = " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )
        assert families_by_doc[doc_id] == sorted(
            family
            for family, phrase in SAMPLE_LICENSE_PHRASES.items()
            if phrase in normalized
        )


def test_trains_and_scans_empty_corpus(spark):
    docs = make_corpus(spark, [])
    assert licenses.scan_licenses(docs, licenses.train(docs)).isEmpty()
