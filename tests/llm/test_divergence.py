"""Source divergence against SQL, and the quadtree against a plain double loop."""

import random

import duckdb
import numpy as np
import pytest

import starstream.llm.divergence as module
from starstream.llm.divergence import SOURCE_DIVERGENCE_SQL, pair_sums, source_divergence


def check(docs):
    documents = docs.select("text", "lang", "source").toPandas()
    con = duckdb.connect()
    con.register("documents", documents)
    expected = sorted(con.sql(SOURCE_DIVERGENCE_SQL).fetchall())
    assert sorted(tuple(r) for r in source_divergence(docs).collect()) == expected
    return expected


@pytest.mark.parametrize("sources,comparisons", [(256, 1_000_000), (3, 40)])
def test_matches_sql(spark, monkeypatch, sources, comparisons):
    monkeypatch.setattr(module, "TASK_SOURCES", sources)
    monkeypatch.setattr(module, "TASK_COMPARISONS", comparisons)
    monkeypatch.setattr(module, "HELD_COUNTS", 50)
    pick = random.Random(2)
    words = ["Über", "the", "The", "x1y", "end.", "日本", "a-b", "so", "rare"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(pick.choices(words, k=pick.randrange(12))), pick.choice(["en", "de", None]),
             pick.choice(["web", "books", None, "", "é", "news", "wiki", "code", "mail"]), "t", 1) for _ in range(500)]
    rows += [(None, "en", "silent", "t", 1), ("lonely word", "fr", "a", "t", 1), ("", "fr", "b", "t", 1), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term string, number int")
    parts = {(row[0], row[2]) for row in check(docs)}
    assert {("en", "pair"), ("en", "term"), ("", "term"), ("fr", "pair")} <= parts and ("fr", "term") not in parts


def test_matches_sql_on_given_documents(spark, tiny):
    check(spark.read.parquet(f"{tiny}/documents.parquet"))


def test_quadtree_matches_double_loop():
    pick = np.random.default_rng(4)
    for sources, terms, filled in [(1, 1, 1.0), (2, 1, 0.5), (5, 37, 0.1), (9, 100, 0.02), (3, 64, 0.0), (16, 5, 0.9)]:
        shares = pick.integers(1, 10**9, (sources, terms)) * (pick.random((sources, terms)) < filled)
        absent = pick.integers(1, 10**6, sources)
        full = np.where(shares > 0, shares, absent[:, None]).tolist()
        sums = pair_sums(shares, absent)
        for a in range(sources):
            for b in range(a + 1, sources):
                assert sums[a, b] == sum((p - q) ** 2 // (p + q) for p, q in zip(full[a], full[b]))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
