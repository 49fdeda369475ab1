"""Raking meets its targets, and the sample follows them."""

from __future__ import annotations

from pyspark.sql import functions as F

from listlens.llm.mixing import mix_sources, rake, target_sums


def test_raked_weights_meet_all_targets(spark):
    rows = [(s, t, 10 * (s + 1) * (t + 2) + 7 * (s == t)) for s in range(5) for t in range(4)]
    cells = spark.createDataFrame(rows, "source int, topic int, tokens bigint")
    targets = {n: target_sums(cells, n, 500.0, 0.5) for n in ("source", "topic")}
    raked = rake(cells, ["source", "topic"], targets)
    for n, target in targets.items():
        wanted = {r[0]: r.target for r in target.collect()}
        assert abs(sum(wanted.values()) - 500) < 1e-6
        for r in raked.groupBy(n).agg(F.sum(F.col("weight") * F.col("tokens")).alias("now")).collect():
            assert abs(r.now - wanted[r[0]]) < 1e-3 * wanted[r[0]]


def test_sample_of_documents(spark, llm_documents):
    mixed = mix_sources(llm_documents).cache()
    assert mixed.count() == llm_documents.count() and set(llm_documents.columns) < set(mixed.columns)
    total, expected, kept = mixed.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("probability")), F.sum(F.expr("if(kept, tokens, 0)"))).first()
    assert abs(expected - total / 2) < 0.01 * total and abs(kept - expected) < 0.1 * total
    shares = mixed.groupBy("source").agg(F.sum("tokens").alias("own"), F.sum(F.col("tokens") * F.col("probability")).alias("kept")).collect()
    largest = max(shares, key=lambda r: r.own)
    assert largest.kept / expected < largest.own / total


def test_a_notice_is_one_wherever_its_wording_stands(spark):
    df = spark.createDataFrame([(1, "word " * 300 + "All rights reserved.", "s", "en"), (2, "word " * 300, "s", "en")], "doc_id int, text string, source string, lang string")
    assert {r.doc_id: r.topic for r in mix_sources(df).collect()} == {1: "notice", 2: "article"}


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, None, None, None, "x"), (None, "a b c", "s", None, "y"), (3, "", "none", "en", "z"), (4, "w " * 50_000, "=", "none", "z")]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string, tokens string")
    found = mix_sources(df).collect()
    assert sorted(r.tokens for r in found) == [0, 0, 0, 3, 50_000] and all(0 <= r.probability <= 1 for r in found)
    assert mix_sources(df.limit(0)).collect() == []


def test_given_shares_are_met(spark):
    """Made-up documents: 4 sources, 3 languages and two lengths, in uneven numbers."""
    rows = [(i, "word " * (50 if i % 5 else 400), f"s{i % 7 % 4}", ("en", "de", None)[i % 11 % 3], i) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string, _source int")
    shares = {"source": {"s0": 0.4, "s3": 0.1}, "lang": {"en": 0.5, None: 0.2}, "topic": {"short": 0.45}}
    mixed = mix_sources(df, 0.3, shares=shares).cache()
    for column, wanted in shares.items():
        weighted = F.sum(F.col("tokens") * F.col("probability"))
        got = {r[0]: r.own for r in mixed.groupBy(column).agg(weighted.alias("own")).collect()}
        for value, share in wanted.items():
            assert abs(got[value] / sum(got.values()) - share) < 0.02 * share, (column, value)
