"""Mixing to weights against a plain version of the resharing rule."""

import random
import re

from starstream.llm.mixing import mix_sources


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, budget = set(), share * sum(sizes.values())
    while True:
        rest = budget - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / total for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_sources_meet_their_targets(spark):
    pick = random.Random(2)
    rows = [(i, "w x\t" * pick.randrange(300), pick.choice(["a", "a", "a", "a", "b", "Z", None, "é"]), "x")
            for i in range(900)]
    rows += [(2000, None, "a", "x"), (2001, "", "empty", "x"), (2002, None, "empty", "x"), (2003, "word " * 90_000, "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    sizes = {}
    for i, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + size[i]
    targets = plain_targets(sizes)
    source_of = {i: s for i, _, s, _ in rows}
    got = mix_sources(docs).collect()
    taken = dict.fromkeys(sizes, 0)
    assert len(got) == len(rows)
    for r in got:
        source = source_of[r.doc_id]
        assert r.size == size[r.doc_id] and r.source_size == sizes[source]
        assert abs(r.target - targets[source]) <= 1e-6 * max(1, targets[source])
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 5 for s in sizes)
    assert sorted(got) == sorted(mix_sources(docs.repartition(7)).collect())


def test_empty_table_and_texts(spark):
    docs = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [(r.size, r.taken) for r in mix_sources(docs).collect()] == [(0, 0), (0, 0)]
    assert mix_sources(docs.limit(0)).count() == 0
