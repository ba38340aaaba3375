"""Licence detections in short invented notices."""

import pytest

from tests.llm.texts import SCHEMA, odd_corpus
from vitalwatch.llm import licenses


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
        ("The Apache License applies.", {"apache"}),
        ("Released under the MIT License.", {"mit"}),
        ("mit freundlichen Grüßen", set()),
        ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
        ("under the GNU General Public License, version 3.", {"gpl", "gpl-3.0"}),
        ("GNU Lesser General Public License", {"gpl", "lgpl"}),
        ("CC BY-NC-SA 4.0", {"cc-by", "cc-by-nc-sa-4.0"}),
        ("CC BY-NC", {"cc-by", "cc-by-nc"}),
        ("© 2020. Some rights reserved", {"reserved"}),
        ("Redistributions of source code must retain the above copyright notice; a BSD-style license", {"bsd"}),
        ("all of the rights, reserved", set()),
        ("", set()),
    ],
)
def test_labels(text, labels):
    assert {d[0] for d in licenses.detections(text.encode())[1]} == labels


def test_the_wider_notice_hides_what_lies_inside():
    size, found = licenses.detections(b"x Licensed under the Apache License, Version 2.0 and the Apache License")
    assert size == 13
    assert [d[:3] for d in found] == [("apache-2.0", 1, 9), ("apache", 11, 13)]


def test_places_of_base_phrases_are_all_found():
    _, found = licenses.detections(b"CC-BY cc by, all rights reserved all rights. reserved")
    assert [(d[0], d[1]) for d in found if d[4]] == [("cc-by", 0), ("cc-by", 2), ("reserved", 4), ("reserved", 7)]


def test_rules_can_all_be_reached():
    """Every keyword is one lower-case word, as texts are searched for it."""
    assert all(len(key.translate(licenses._WORDS).split()) == 1 for key in licenses.rules())
    assert sum(map(len, licenses.rules().values())) > 300


def test_odd_rows(spark):
    docs = odd_corpus(spark)
    rows = licenses.find_licenses(spark, docs).collect()
    assert len(rows) == docs.count()
    assert {r.n_words for r in rows if r.doc_id in (37, 40, 41)} == {0}
    assert not any(r.detections for r in rows)
    assert licenses.find_licenses(spark, spark.createDataFrame([], SCHEMA)).count() == 0
