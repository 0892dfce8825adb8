"""Benchmark windows in texts against a brute-force search."""

import random
import re

import numpy as np
import starstream.llm.contamination as module
from starstream.llm.contamination import contamination
from starstream.llm.fm_index import FmIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    out = {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, item_text in items:
            phrase = words_of(item_text)
            size = min(13, len(phrase))
            for s in range(len(phrase) - size + 1 if phrase else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == phrase[s:s + size]:
                        hit.update(range(at, at + size))
                        found.update([str(item)] if item is not None else [])
        out[doc] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return out


def rows():
    pick = random.Random(3)
    vocabulary = ["a", "b", "É", "9", "C"]
    text = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    items = [(1, text(30)), (10, text(13)), (2, "short Item, here"), (3, ""), (4, None), (None, text(14)),
             (1, text(16)), (5, "a-b/a"), (6, "a b a b a b a b a b a b a b a b")]
    docs = [(0, None), (1, ""), (2, "!!"), (3, "xx SHORT item. HERE yy"), (4, "a b a b a b a b a b a b a b " * 4)]
    for i, (_, t) in enumerate(items):
        docs += [(10 + i, f"{text(40)} | {t} | {text(9)}"), (30 + i, "zz " * 700 + (t or "") + " zz" * 30)]
    return docs + [(99, items[0][1]), (98, items[0][1])], items


def collected(frame):
    return {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in frame.collect()}


def test_matches_brute_force_in_one_or_many_passes(spark, monkeypatch):
    docs, items = rows()
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, spans string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = plain(docs, items)
    assert collected(contamination(table, bench)) == expected
    monkeypatch.setattr(module, "BLOCK_CHARACTERS", 40)
    assert collected(contamination(table, bench)) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert collected(contamination(docs, bench)) == {1: (2, 0, [], False)}
    assert contamination(docs.limit(0), bench).count() == 0


def test_index_finds_every_occurrence():
    pick = np.random.default_rng(1)
    symbols = np.append(pick.integers(0, 4, 600), 0).astype(np.int32)
    index = FmIndex(symbols, 9)
    phrases = np.array([[a, b, c] for a in range(1, 5) for b in range(1, 5) for c in range(1, 5)], np.int32)
    which, places = index.search(phrases)
    expected = {(n, i) for n, p in enumerate(phrases) for i in range(599) if (symbols[i:i + 3] == p).all()}
    assert set(zip(which.tolist(), places.tolist())) == expected and len(which) == len(expected)
