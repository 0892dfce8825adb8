"""Repeated byte strings against a dictionary of all strings."""

import random

import starstream.llm.repeats as module
from starstream.llm.repeats import anchor_rows, merged_spans, remove_repeats


def plain(texts):
    seen, out = set(), {}
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        gone = bytearray(len(text))
        for start in range(len(text) - 99):
            string = text[start:start + 100]
            if string in seen:
                gone[start:start + 100] = b"\1" * 100
            seen.add(string)
        runs = sum(gone[j] and not (j and gone[j - 1]) for j in range(len(text)))
        out[i] = (len(text), runs, bytes(b for b, g in zip(text, gone) if not g))
    return out


def made_texts():
    pick = random.Random(6)
    words = ["the", "of", "né", "and", "a", "in", "to", "repeat", "x"]
    prose = lambda n: " ".join(pick.choice(words) + pick.choice(["", "s", "ing"]) for _ in range(n))
    passages = [prose(n) for n in (16, 22, 30, 60, 200)]
    texts = {i: prose(pick.randrange(5, 60)) + pick.choice(passages) + prose(pick.randrange(30)) for i in range(-20, 120)}
    texts |= {i: texts[i - 200] for i in range(200, 220)}
    edited = list(prose(300))
    for i in range(300, 330):
        edited[pick.randrange(len(edited))] = "#"
        texts[i] = "".join(edited)
    return texts | {400: None, 401: "", 402: "x" * 99, 403: "x" * 100, 404: "x" * 101, 405: "ab" * 900, 406: "é" * 700,
                    407: "abc" * 40, 408: prose(30_000)}


def test_matches_brute_force(spark, monkeypatch):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, spans string")
    expected = plain(texts)
    for large in (10_000, 3):
        monkeypatch.setattr(module, "BUCKET_ROWS", large)
        monkeypatch.setattr(module, "BROADCAST_SPANS", 10 * large)
        got = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(docs).collect()}
        assert got.keys() == expected.keys()
        assert [i for i in got if got[i] != expected[i]] == []


def test_rows_to_count_are_narrow(spark):
    texts = spark.createDataFrame(list(made_texts().items()), "id long, text string")
    counted = anchor_rows(texts, to_count=True)
    assert counted.columns == ["bucket", "tied"]
    assert sorted(r.bucket for r in counted.collect()) == sorted(r.bucket for r in anchor_rows(texts).collect())
    # "ab" and "é" over and over: every string has several equal anchors.
    periodic = texts.where("id in (405, 406)")
    assert {r.tied for r in anchor_rows(periodic, to_count=True).collect()} == {True}
    assert {r.tied for r in anchor_rows(texts.where("id = 408"), to_count=True).collect()} == {False}


def test_spans_merge_where_they_touch_or_overlap(spark):
    pick = random.Random(3)
    spans = [(i, a, a + pick.randrange(1, 30)) for i in range(-5, 60) for a in pick.choices(range(400), k=pick.randrange(1, 40))]
    spans += [(100, 0, 50), (100, 10, 20), (100, 30, 51), (100, 51, 60), (100, 61, 70), (101, 0, 2**31 - 1), (101, 5, 6), (102, 0, 1), (102, 0, 1)]
    expected = {}
    for i, start, end in sorted(spans):
        merged = expected.setdefault(i, [])
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    table = spark.createDataFrame(spans, "id long, start int, end int")
    assert {r.id: [tuple(s) for s in r.spans] for r in merged_spans(table).collect()} == expected
    assert expected[100] == [(0, 60), (61, 70)]
    assert merged_spans(table.limit(0)).count() == 0


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
