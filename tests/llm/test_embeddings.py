"""Vector groups against all cosines."""

import numpy as np
import starstream.llm.embeddings as module
from starstream.llm.embeddings import near_duplicate_vectors


def plain(vectors):
    usable = {i: np.array(v, float) for i, v in vectors.items()
              if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: {j for j, w in usable.items() if i != j and len(v) == len(w)
                 and v @ w >= 0.9 * np.linalg.norm(v) * np.linalg.norm(w)} for i, v in usable.items()}
    group = {i: i for i in vectors}
    for _ in vectors:
        for i, others in links.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    return {i: (len(links.get(i, ())), group[i], group[i] == i) for i in vectors}


def test_links_and_groups(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 40)
    pick = np.random.default_rng(3)
    vectors = {int(i): pick.normal(size=24).tolist() for i in range(500, 900)}
    centre = pick.normal(size=24)
    vectors |= {i: (centre + 0.1 * pick.normal(size=24)).tolist() for i in range(1000, 1150)}
    vectors |= {i: centre.tolist() for i in range(1200, 1230)} | {1300: (3 * centre).tolist()}
    vectors |= {1: None, 2: [], 3: [0.0] * 24, 4: [None] + [1.0] * 23, 5: [float("nan")] * 24, 6: [float("inf")] + [1.0] * 23,
                7: [1.0, 2.0], 8: [1.0, 2.1], 9: [1e300] * 24, 10: [1e300] * 24}
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<double>, id int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    with np.errstate(over="ignore", invalid="ignore"):
        expected = plain({i: v if v is None or 1e300 not in v else [1.0] * 24 for i, v in vectors.items()})
    assert set(got) == set(expected)
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert sum(n for n, *_ in got.values()) >= 0.99 * sum(n for n, *_ in expected.values())
    assert {i: g[1:] for i, g in got.items()} == {i: e[1:] for i, e in expected.items()}


def test_recall_near_the_threshold(spark):
    pick = np.random.default_rng(4)
    base = pick.normal(size=(1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = pick.normal(size=base.shape)
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    angle = np.arccos(0.905)
    vectors = np.concatenate((base, np.cos(angle) * base + np.sin(angle) * side))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    assert near_duplicate_vectors(table).where("n_links > 0").count() >= 0.9 * len(vectors)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in near_duplicate_vectors(table).collect()] == [(1, 0, 1, True)]
    assert near_duplicate_vectors(table.limit(0)).count() == 0
