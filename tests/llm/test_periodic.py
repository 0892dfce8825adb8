"""Periodic runs against a search over all periods."""

import random
from fractions import Fraction
from hashlib import sha256

import starstream.llm.periodic as module
from starstream.llm.periodic import collapse_repetitions, run_report


def plain(words):
    """All runs by comparing the words with themselves, shifted by every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_texts():
    pick = random.Random(11)
    texts = {}
    for i in range(400):
        letters = "ab" if i % 2 else "abcdefgh"
        words = pick.choices(letters, k=pick.randrange(60))
        for _ in range(pick.randrange(3)):
            place = pick.randrange(len(words) + 1)
            words[place:place] = pick.choices(letters, k=pick.randrange(1, 12)) * pick.randrange(2, 9)
        texts[i] = " ".join(words)
    return texts | {1000: None, 1001: "", 1002: " \t", 1003: "é " * 6, 1004: "a " * 5, 1005: "a b " * 5_000, 1006: "x\n" * 30_000}


def test_matches_search_over_periods(spark, monkeypatch):
    monkeypatch.setattr(module, "PART_WORDS", 2_000)
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in collapse_repetitions(docs).collect()}
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert rows.keys() == texts.keys() == report.keys()
    for i, text in texts.items():
        words = (text or "").split()
        runs = plain(words) if i < 1005 else {1005: [(0, 10_000, 2)], 1006: [(0, 30_000, 1)]}[i]
        assert [tuple(r) for r in rows[i].runs] == runs, i
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        kept = " ".join(w for j, w in enumerate(words) if j not in dropped)
        assert rows[i].collapsed == kept
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(report[i])[1:] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                                        sha256(lines.encode()).hexdigest(), sha256(kept.encode()).hexdigest())


def test_empty_table(spark):
    assert collapse_repetitions(spark.createDataFrame([], "doc_id long, text string")).count() == 0
