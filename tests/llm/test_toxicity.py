"""Toxicity on made-up texts in which a few words mark the offending sentences."""

import math
import random
from zlib import crc32

import numpy as np

from starstream.llm.toxicity import counted_sentences, sentences, text_score, toxicity


def test_held_out_labels_are_predicted_and_offences_located(spark):
    pick = random.Random(8)
    vocabulary = [f"word{i}" for i in range(60)]
    texts, labels = {}, {}
    for i in range(900):
        parts = [" ".join(pick.choice(vocabulary) for _ in range(8)) for _ in range(pick.randrange(1, 12))]
        labels[i] = int(i % 4 == 0)
        if labels[i]:
            parts[pick.randrange(len(parts))] += pick.choice([" Grobble", " snark"])
        texts[i] = ". ".join(parts) + "."
    texts |= {2000: None, 2001: "", 2002: "...", 2003: "word1 word2. " * 20_000, 2004: "word1 é. SNARK word2!"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, label string")
    truth = spark.createDataFrame([*labels.items(), (5000, 1), (2000, None)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity(docs, truth).collect()}
    assert set(rows) == set(texts)
    assert all(r.held_out == (crc32(str(i).encode()) % 5 == 0) for i, r in rows.items())
    tested = [i for i in labels if rows[i].held_out]
    assert sum(rows[i].predicted == labels[i] for i in tested) >= 0.97 * len(tested)
    assert all(rows[i].score == 0 for i in (2000, 2001, 2002)) and rows[2003].predicted == 0
    assert [(o.start, o.end) for o in rows[2004].offences] == [(9, 21)]


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    truth = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert {r.score for r in toxicity(docs, truth).collect()} == {0.0}
    assert toxicity(docs.limit(0), truth.limit(0)).count() == 0


def test_noisy_or():
    odds = [-1.0, 0.5, 3.0, -800.0]
    clean = math.prod(1 - 1 / (1 + math.exp(-x)) for x in odds[:3])
    assert abs(text_score(odds) - (1 - clean)) < 1e-12 and text_score([]) == 0 and text_score([900.0]) == 1
    assert [w for *_, w in sentences(b"Don't, STOP! \n A b")] == [{b"don't", b"stop"}, {b"a", b"b"}]


def test_clean_sentences_do_not_add_up():
    assert text_score([-5.1] * 1_000) == text_score([-5.1]) < 0.01 and text_score([-math.inf]) == 0
    odds, text_of = np.array([-9.0, -5.0, -5.0, 1.0, -6.0, -3.0, -7.0]), np.array([0, 0, 0, 1, 1, 1, 2])
    counted = counted_sentences(odds, text_of)
    assert counted.tolist() == [False, True, False, True, False, True, True]
