"""Licence phrases and templates against a plain word-by-word search."""

from __future__ import annotations

import re

import pytest

from listlens.llm.license_scan import PHRASES, scan_licenses
from listlens.llm.license_templates import TEMPLATES, compile_template

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_search(text: str | None) -> tuple:
    words = WORD.findall(lower(text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


# Made-up texts around real licence wording.
ODD = [
    None, "", "...", "CC BY", "cc", "by cc by-nc 4.0", "ALL RIGHTS. reserved! all rights reserved", "General Public\nLicense",
    "é" * 50 + " cc-by É", "all rights", "reserved", "Licensed under CC BY-NC 4.0.", "x " * 30_000 + "cc by",
]


def test_base_columns_equal_a_plain_search(spark, llm_documents):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(1000 + r.doc_id, r.text) for r in llm_documents.collect()]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_search(texts[r.doc_id]), r
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert (r.score > 0) == bool(r.labels)


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the Apache License, Version 2.0.", "apache-2.0"),
    ("Licensed under the Apache Licence, Version 2.0.", ""),
    ("Copyright (c) 2019 A. Writer. All rights reserved.", "all-rights-reserved,reserved"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
    ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0"),
    ("Licensed under CC BY 4.0.", "cc-by,cc-by-4.0"),
    ("Licensed under a Creative Commons Attribution 4.0 International License", "cc-by-4.0"),
])
def test_template_labels(spark, text, labels):
    assert scan_licenses(spark.createDataFrame([(1, f"Before it. {text} After.")], "doc_id bigint, text string")).first().labels == labels


def test_templates_take_optional_and_replaceable_parts():
    a = compile_template("x", "one [[two [[three]]]] {{name:2}} end")
    assert [a.longest_match(t.split()) for t in ("one end", "one two end", "one two three a b end x", "one a b c end", "one", "")] == [2, 3, 6, 0, 0, 0]
    assert a.first_words() == {"one"}
    for bad in ("a [[b", "a ]] b", "[[a]]"):
        with pytest.raises(ValueError):
            compile_template("x", bad)
    assert all(compile_template(*t).n_mandatory >= 3 for t in TEMPLATES)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id bigint, text string, labels string")).collect() == []


def plain_wording(label: str) -> str:
    """A licence text by its template: optional parts stay, a made-up owner fills the gaps."""
    template = next(t for name, t in TEMPLATES if name == label and len(t) > 500)
    return re.sub(r"\{\{.*?\}\}", "the made-up authors", template.replace("[[", "").replace("]]", ""))


@pytest.mark.parametrize("label", ["bsd-2-clause", "bsd-3-clause", "bsd-4-clause", "isc", "mit"])
def test_whole_licence_texts_and_altered_ones(spark, label):
    text = plain_wording(label).replace("3 4 Neither", "4 Neither")
    texts = [text, text.replace("\n", " ").upper(), text[: len(text) // 2], text.replace("IN NO EVENT", "It shall be used for Good, not Evil. IN NO EVENT"),
             text.replace("copyright notice", "notice", 1)]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r.labels for r in sorted(found, key=lambda r: r.doc_id)] == [label, label, "", "", ""]
