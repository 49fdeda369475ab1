"""Quality rules against a plain count, and held-out accuracy of both classifiers."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from listlens.llm.graded_quality import grade_documents, thresholds
from listlens.llm.quality_rules import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up odd texts.
ODD = [
    None, "", " ", "\n\n", "a\na\na \n a\n\n", "é#ü *\n" * 30, "x " * 7, "x " * 8, "x " * 9, "a b c d e f g h " * 2 + "i j k l m n o p q r s t",
    "A b c d e f g h a b c d e f g h", "one\rtwo\x0bthree<|>", "w" * 10_000, " ".join(f"w{i}" for i in range(60_000)),
]


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {j for i, w in enumerate(windows) if w in often for j in range(i, i + 8)}
    lines = Counter(x for x in text.split("\n") if WORD.search(x))
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(covered))


def test_counts_equal_plain_ones(spark, llm_documents):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(1000 + r.doc_id, r.text) for r in llm_documents.collect()]
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    found = judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), none).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, r
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert r.kept == (not r.base_failed)


def held_out(tables: str, spark):
    """Documents of a larger extract; half of their labels are shown to the classifiers."""
    folder = os.path.join(os.path.dirname(tables), "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    shown = F.xxhash64("doc_id", F.lit("split")) % 2 == 0
    return documents, labels.where(shown), labels.where(~shown)


def test_classifier_rejects_bad_documents_and_keeps_good_ones(spark, tables):
    documents, shown, hidden = held_out(tables, spark)
    found = judge_quality(documents, shown).join(hidden, "doc_id").where("n_words >= 20").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = {r[0]: r[1] for r in found}
    assert kept[1] > 0.98 and kept[0] < 0.05, kept


def test_grades_order_documents(spark, tables):
    documents, shown, hidden = held_out(tables, spark)
    grade = F.expr("if(quality = 0, 0, if(toxic = 1, 1, 2))").alias("grade")
    graded = grade_documents(documents, shown.select("doc_id", grade)).join(hidden.select("doc_id", grade), "doc_id")
    rows = {r.grade: r for r in graded.groupBy("grade").agg(F.avg("expected_grade").alias("mean"), F.avg(F.col("selected").cast("int")).alias("share")).collect()}
    assert rows[0]["mean"] < 0.4 < 1 < rows[1]["mean"] + 0.1 < rows[2]["mean"], rows
    assert rows[0].share < 0.02 and rows[1].share < 0.1 and rows[2].share > 0.9, rows
    assert np.all(np.diff(thresholds(np.array([1.0, -3.0, 0.5]))) > 0)


def test_few_rated_rows_teach_a_telling_word(spark):
    # Made-up texts: ten of the rated ones have the word that marks the lower grade.
    words = np.random.default_rng(5).choice([f"word{i}" for i in range(300)], (240, 60))
    rows = [(i, " ".join(w) + (" awful" if i % 8 == 0 else "")) for i, w in enumerate(words)]
    ratings = spark.createDataFrame([(i, int(i % 8 > 0)) for i in range(80)], "doc_id bigint, grade int")
    found = grade_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), ratings, n_grades=2).where("doc_id >= 80").collect()
    assert not any(r.selected for r in found if r.doc_id % 8 == 0) and np.mean([r.selected for r in found if r.doc_id % 8]) > 0.8


def test_grades_without_ratings_and_of_empty_texts(spark):
    none = spark.createDataFrame([], "doc_id bigint, grade int")
    rows = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (1, "a b", "z")], "doc_id int, text string, grade string")
    assert [r.expected_grade for r in grade_documents(rows, none).collect()] == [1.0] * 3
    assert grade_documents(rows.limit(0), none).collect() == []
