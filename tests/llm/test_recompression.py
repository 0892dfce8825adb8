"""Repeated passages against a dictionary of all windows."""

import random

import numpy as np

import starstream.llm.recompression as module
from starstream.llm.recompression import WINDOW, filing_ranges, remove_repeated_passages


def plain(texts):
    first = {}
    split = {i: [w for w in (texts[i] or "").encode().split()] for i in texts}
    for i in sorted(split):
        for start in range(len(split[i]) - WINDOW + 1):
            first.setdefault(tuple(split[i][start:start + WINDOW]), i)
    out = {}
    for i, words in split.items():
        gone = [False] * len(words)
        for start in range(len(words) - WINDOW + 1):
            if first[tuple(words[start:start + WINDOW])] < i:
                gone[start:start + WINDOW] = [True] * WINDOW
        runs = [j for j in range(len(words)) if gone[j] and not (j and gone[j - 1])]
        out[i] = (len(words), sum(gone), runs, b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


def made_texts():
    pick = random.Random(3)
    vocabulary = ["the", "of", "né", "and", "a", "in", "to", "run", "x"]
    prose = lambda n: " ".join(pick.choice(vocabulary) + pick.choice(["", "s", "ing"]) for _ in range(n))
    passages = [prose(n) for n in (49, 50, 51, 60, 200)] + ["so " * 70, "on and " * 40]
    texts = {i: f"{prose(pick.randrange(40))} {pick.choice(passages)}\n{prose(pick.randrange(40))}" for i in range(-20, 150)}
    texts |= {i: texts[i - 200] for i in range(200, 230)}
    edited = prose(400).split(" ")
    for i in range(300, 340):
        edited[pick.randrange(len(edited))] = "#"
        texts[i] = "  ".join(edited)
    long = prose(3_000)
    return texts | {400: None, 401: "", 402: " \t\n", 403: "so " * 49, 404: "so " * 50, 405: "so " * 500, 406: "a b " * 300,
                    407: long + " " + long, 408: "x " + long, 409: "so " * 60, 410: "w" * 100_000}


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "PART_WORDS", 700)
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, spans string")
    expected = plain(texts)
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    got = {i: (r.n_words, sum(s.end - s.start for s in r.spans), [s.start for s in r.spans], r.kept) for i, r in rows.items()}
    assert got.keys() == expected.keys()
    assert [i for i in got if got[i] != expected[i]] == []


def test_windows_are_filed_alike_in_any_surroundings():
    pick = np.random.default_rng(5)
    for letters in (1, 2, 3, 50):
        for _ in range(60):
            window = pick.integers(1, letters + 1, WINDOW).astype(np.uint64)
            around = [pick.integers(1, letters + 1, pick.integers(0, 40)).astype(np.uint64) for _ in range(4)]
            first, second = (np.concatenate((a, window, b)) for a, b in (around[:2], around[2:]))
            begin, end = filing_ranges(first, np.array([len(around[0])]))
            again, _ = filing_ranges(second, np.array([len(around[2])]))
            assert begin - len(around[0]) == again - len(around[2]) and WINDOW // 2 <= end - begin <= WINDOW


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
