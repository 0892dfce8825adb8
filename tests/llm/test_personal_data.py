"""Personal data in texts made up for the test."""

import random
import re

from pyspark.sql import functions as F
from starstream.llm import personal_data as module
from starstream.llm.personal_data import base_spans, calibrate, personal_data, redact, span_lists

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def plain_spans(text):
    """The patterns as they stand, slow on long runs."""
    yield from (("email", *m.span()) for m in EMAIL.finditer(text))
    yield from (("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split(".")))
    for m in module.CARD.finditer(text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            yield "card", *m.span()
    yield from (("phone", *m.span()) for m in module.PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15)


def test_base_spans_are_the_patterns_matches():
    pick = random.Random(4)
    pieces = ["a", "b.c", "@", "@x.y", ".", "-", " ", "1", "12", "255", "256", "+1 (555) 010-0199", "4111 1111 1111 1111",
              "10.0.0.1", "%", "é", "(", ")", "\n", "٣"]
    for _ in range(3000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(1, 25)))
        assert sorted(base_spans(text)) == sorted(plain_spans(text)), text
    assert list(base_spans("a" * 300_000 + "1" * 300_000 + " x@y.z")) == [("email", 600_001, 600_006)]


def test_thresholds_don_t_part_equal_scores():
    assert calibrate([(0.9, 1.0)] * 30 + [(0.1, 0.0)] * 5) == 0.9
    assert calibrate([(0.5, 1.0), (0.5, 0.0)]) == 2.0 and calibrate([]) == 2.0


def test_spans_and_redaction(spark):
    texts = {1: None, 2: "", 3: "é mail jo.doe@mail.example.com, IP 10.1.2.3", 4: "no data here", 5: "a@b.c a@b.c 1.2.3.400"}
    texts |= {i: f"phone +1 (555) 010-{i:04d} or card 4111 1111 1111 1111 ok" for i in range(100, 160)}
    texts |= {i: f"we met at noon. Then order 12345678{i} went out" for i in range(200, 260)}
    texts[300] = "phone (555) 010-0199 x"
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kind string")
    spans = personal_data(docs).cache()
    rows = {r.doc_id: r for r in span_lists(docs, spans).collect()}
    assert set(rows) == set(texts)
    assert rows[3].base_spans == "email:7:30,ip:35:43" and rows[3].n_email == 1 and rows[5].n_email == 2
    assert rows[100].n_phone == rows[100].n_card == 1
    assert (rows[1].spans, rows[2].spans, rows[4].spans) == ("", "", "")
    clean = {r.doc_id: r for r in redact(docs, spans).collect()}
    assert clean[3].text == "é mail [EMAIL], IP [IP]" and clean[3].kind == "x"
    assert clean[100].text == "phone [PHONE] or card [CARD] ok"
    assert all(clean[i].text == texts[i] for i in (1, 2, 4, 200, 259))
    assert spans.where(~F.col("base") & F.col("id").between(200, 260)).count() == 0
    assert span_lists(docs.limit(0), personal_data(docs.limit(0))).count() == 0


def test_overlapping_spans_are_replaced_once(spark):
    docs = spark.createDataFrame([(1, "0123456789")], "doc_id long, text string")
    spans = spark.createDataFrame([(1, "card", 2, 6), (1, "phone", 4, 8), (1, "ip", 3, 5)], "id long, kind string, start int, end int")
    assert redact(docs, spans).first().text == "01[CARD]89"


def test_common_unusual_forms_are_found(spark):
    forms = {"email": ["jo at example dot com", "jo.doe (at) mail.example.com", "ann[at]example[dot]org"],
             "phone": ["555-123-4567", "(555) 010-0199", "030/12345678"],
             "card": ["4111 1111 1111 1112", "4111111111111112", "5500.0055.5555.5559"], "ip": ["10 . 1 . 2 . 3"]}
    other = ["2024-01-05 12:30", "order 12345678901", "sum 1.234.567.890", "they met at noon. Then", "read at docs.example.org"]
    wanted = [(kind, form) for kind, those in forms.items() for form in those]
    texts = [f"so we took {form} with us" for _, form in wanted] + [f"so we took {text} with us" for text in other]
    for copies, extra in ((1, []), (40, ["ask +1 (555) 010-0199 or jo@example.com"])):  # no base spans, then few
        rows = list(enumerate(texts * copies + extra))
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = {(r.id, r.kind, dict(rows)[r.id][r.start:r.end]) for r in personal_data(docs).where("not base").collect()}
        missed = [(i, *wanted[i % len(texts)]) for i, _ in rows[:len(texts) * copies] if i % len(texts) < len(wanted)
                  and (i, *wanted[i % len(texts)]) not in found]
        assert not missed
        assert not [span for span in found if span[0] % len(texts) >= len(wanted)]


def test_numbers_side_by_side_are_parted(spark):
    texts = {1: ("555-123-4567 555-765-4321", ["555-123-4567", "555-765-4321"]),
             2: ("4111 1111 1111 1112 5500 0055 5555 5558", ["4111 1111 1111 1112", "5500 0055 5555 5558"]),
             3: ("10.1.2.3 555-123-4567", ["555-123-4567"]), 4: ("sum 12 345 678 901 on 2024-01-05 12:30:45", [])}
    docs = spark.createDataFrame([(i, text) for i, (text, _) in texts.items()], "doc_id long, text string")
    found = personal_data(docs).where("not base").orderBy("id", "start").collect()
    assert {i: [text[r.start:r.end] for r in found if r.id == i] for i, (text, _) in texts.items()} == \
        {i: wanted for i, (_, wanted) in texts.items()}
