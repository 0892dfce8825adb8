"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks give base spans, which always count.  Loose
generators also propose spans of a wider shape: addresses with a spelled-out
at sign, numbers with unusual separators, cards with a mistyped digit.  Boosted
trees judge them by format and surroundings.  They learn from base spans
rewritten into the loose forms, which are right, and from loose spans that are
known to be something else, such as dates, which are wrong.  A few built-in
examples stand for kinds that a corpus lacks.  Loose spans that nothing rules out
are added from a score on that is calibrated per kind on held-out examples.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.llm.texts import map_texts, read_table, to_arrow
from starstream.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
# Examples of each kind, right and wrong ones apart, that the trees are trained on, about.
SAMPLE_ROWS = 2_500
# Share of held-out examples above the threshold that must be right, if right and wrong ones are as common.
PRECISION = 0.95
SCORE_STEPS = 1000

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Addresses are looked for inside runs of digits and dots, and can only begin where digits begin.
DOTTED = re.compile(r"[0-9][0-9.]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SPELLED_AT = (" at ", " AT ", "(at)", "[at]", "{at}", "(AT)", "[AT]", "{AT}")
SPELLED_HOST = re.compile(
    # A full stop, a space and a capital letter end a sentence.
    r" ?[a-z0-9-]{1,63}(?:(?: ?(?:\(dot\)|\[dot\]|\{dot\}) ?| dot | ?\.(?: (?-i:(?![A-Z])))?)[a-z0-9-]{1,63}){1,4}",
    re.IGNORECASE)
DIGITS = re.compile("[0-9]+")
# What may stand between the digits of one number, and what doesn't part two numbers.
LINK = re.compile(r"[ ().:/-]+")
TIGHT = (".", "-", ":")
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "call", "tel", "mobile", "fax")}
CONTEXT = 24
SPELLED_OUT = re.compile(r"[(\[{](?:at|dot)[)\]}]| dot ", re.IGNORECASE)
DATE_OR_TIME = re.compile(
    r"(?<![0-9])(?:[12][0-9]{3}([-./])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./])[0-9]{1,2}\2[12][0-9]{3}"
    r"|[0-9]{1,2}:[0-9]{2})(?![0-9])")
DECIMAL = re.compile(r"[0-9]+\.[0-9]+")
THOUSANDS = re.compile(r"(?<![0-9])(?<![0-9][ .])[0-9]{1,2}(?:[ .][0-9]{3}){2,}(?![ .]?[0-9])")
# First digits that card issuers use.
ISSUER = re.compile(r"4|5[1-5]|2(?:2[2-9]|[3-6]|7[01])|3[04-9]|6[0245]")
# Made-up texts with personal data and with what resembles it; # stands for any digit, ? for a card's check digit.
BUILT_IN = (
    "mail jo.doe#@mail#.example.com", "write to ann@example.org", "then k_lee##@example.net", "see notes at docs#.example.org",
    "they meet at noon. then", "host 10.1##.#.##", "and 8#.2##.4#.7#", "release #.3##.4##.5##", "release 7.#.2.9##",
    "call +1 (5##) 5##-01##", "and +1 5## 5## 01##", "phone +4# ## #### ####", "or +3# # ## ## ## ##", "or +155501#####",
    "order ##########", "order #############", "on 20##-0#-1# 1#:##", "on 1#.0#.20## 0#:##", "on 0#/1#/19## 1#:##:##",
    "sum #.###.###.###", "sum ## ### ### ###", "ratio #.##########", "key a#############b", "key ##########c",
    "card 4### #### #### ###?", "with 4##############?", "and 52##-####-####-###?", "parcel 9###############", "parcel 17##############")
BUILT_IN_COPIES = 30


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def local_part(text: str, end: int, reach: int) -> int:
    """Where the mail name before ``end`` starts, at ``reach`` or later."""
    while end > reach and text[end - 1] in LOCAL_PART:
        end -= 1
    return end


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Leftmost matches per kind that pass their check, as kind, start, end."""
    reach, at = 0, text.find("@")
    while at >= 0:
        start = local_part(text, at, reach)
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            reach = host.end()
            yield "email", start, reach
        at = text.find("@", at + 1)
    for match in (m for run in DOTTED.finditer(text) for m in IP.finditer(text, *run.span())):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *match.span()
    for match in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()


def number_runs(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of whole digit groups that may be one number, in all ways to part a list of numbers."""
    groups = [match.span() for match in DIGITS.finditer(text)]
    gaps = ["", *(text[end:min(start, end + 42)] for (_, end), (start, _) in zip(groups, groups[1:])), ""]
    for first, (start, _) in enumerate(groups):
        if gaps[first] in TIGHT:
            continue
        for mark in "(+":
            start -= text[start - 1:start] == mark
        digits = 0
        for last in range(first, len(groups)):
            begin, end = groups[last]
            digits += end - begin
            if digits > 19 or end - start > 42 or last > first and not LINK.fullmatch(gaps[last]):
                break
            if digits >= 4 and end - start >= 8 and gaps[last + 1] not in TIGHT:
                yield start, end


def loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that might be personal data; kinds may overlap."""
    for mark in SPELLED_AT:
        at = text.find(mark)
        while at >= 0:
            name_end = at - (text[at - 1:at] == " ")
            start, host = local_part(text, name_end, max(0, name_end - 64)), SPELLED_HOST.match(text, at + len(mark))
            if start < name_end and host:
                yield "email", start, host.end()
            at = text.find(mark, at + 1)
    for start, end in number_runs(text):
        digits = sum(map(str.isdigit, text[start:end]))
        if 13 <= digits <= 19:
            yield "card", start, end
        if 9 <= digits <= 15:
            yield "phone", start, end
        if text.count(".", start, end) == 3:
            yield "ip", start, end


def touches(pattern: re.Pattern, text: str, start: int, end: int) -> bool:
    """Whether a match of ``pattern`` shares characters with a span."""
    return any(match.start() < end and match.end() > start
               for match in pattern.finditer(text, max(0, start - CONTEXT), end + CONTEXT))


def mentioned(text: str, kind: str, start: int) -> bool:
    """Whether a word for the kind stands shortly before a span."""
    before = text[max(0, start - CONTEXT):start].lower()
    return any(word in before for word in CONTEXT_WORDS[kind])


def ruled_out(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a loose span is known to be something else than its kind."""
    span, named = text[start:end], mentioned(text, kind, start)
    if kind == "email":  # the end of a sentence, or a place on the web
        return not SPELLED_OUT.search(span) and (". " in span or not named and span.partition(" ")[0].isalpha())
    groups = re.findall("[0-9]+", span)
    if text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum() or touches(DATE_OR_TIME, text, start, end):
        return True
    if kind == "ip":
        return len(groups) != 4 or any(int(group) > 255 for group in groups)
    if kind == "card":
        return not named and len(groups) == 1 and not ISSUER.match(span)
    return bool(DECIMAL.fullmatch(span)) or touches(THOUSANDS, text, start, end) or not named and len(groups) == 1


def rewritten(kind: str, span: str) -> Iterator[str]:
    """A base span in the loose forms of its kind."""
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    if kind == "email":
        name, host = span.split("@")
        for at, dot in ((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), ("(at)", "."), (" at ", ".")):
            yield name + at + host.replace(".", dot)
    elif kind == "ip":
        yield from (dot.join(groups) for dot in (" . ", ". ", " ."))
    elif kind == "card":
        middle = len(digits) // 2
        mistyped = f"{digits[:middle]}{(int(digits[middle]) + 1) % 10}{digits[middle + 1:]}"
        yield mistyped
        for number, separators in ((mistyped, " -"), (digits, "./:")):
            yield from (separator.join(re.findall("[0-9]{1,4}", number)) for separator in separators)
        yield " - ".join(re.findall("[0-9]{1,4}", digits))
    else:
        yield from (span[1:], digits)
        if len(groups) < 3:
            groups = [digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:]]
        area, *rest = groups[1:]
        for national in (area, f"0{area}"):
            if len(national) + sum(map(len, rest)) >= 9:
                yield from (separator.join((national, *rest)) for separator in " -./")
                yield from (f"({national}) {'-'.join(rest)}", f"{national}/{''.join(rest)}")


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a span."""
    span, before = text[start:end], text[max(0, start - 1):start]
    after = text[end:end + 1]
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    return [*(float(kind == k) for k in KINDS), float(sum(groups)), float(len(groups)), float(max(groups)),
            float(min(groups)), float(groups[0]), float(groups[-1]), *(float(span.count(mark)) for mark in " -./:"),
            float(". " in span), float(span.count("(") == span.count(")")), float(bool(SPELLED_OUT.search(span))),
            float(span.partition(" ")[0].isalpha()), float(touches(DATE_OR_TIME, text, start, end)),
            float(bool(DECIMAL.fullmatch(span)) or touches(THOUSANDS, text, start, end)), float(bool(ISSUER.match(span))),
            float(before.isalnum() or after.isalnum()), float(mentioned(text, kind, start))]


def right_examples(text: str, kind: str, start: int, end: int) -> Iterator[list[float]]:
    """Features of a base span's loose forms, in its place and without words before it."""
    after = text[end:end + 1]
    for before in dict.fromkeys((text[max(0, start - CONTEXT):start], " ")):
        for span in rewritten(kind, text[start:end]):
            place = before + span + after, kind, len(before), len(before) + len(span)
            if not ruled_out(*place):
                yield features(*place)


def spans_and_examples(text: str) -> Iterator[tuple[str, int, int, bool | None, float | None, list[float] | None]]:
    """Kind, start, end, ``base``, ``label`` and ``features`` of what ``candidates`` lists for one text."""
    base = list(base_spans(text))
    covered = sorted((start, end) for _, start, end in base)
    for span in base:
        yield *span, True, None, None
        for example in right_examples(text, *span):
            yield *span, None, 1.0, example
    position = 0
    for span in sorted(loose_spans(text), key=lambda span: span[1]):
        while position < len(covered) and covered[position][1] <= span[1]:
            position += 1
        if position == len(covered) or covered[position][0] >= span[2]:
            yield *span, False, 0.0 if ruled_out(text, *span) else None, features(text, *span)


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Base and loose spans of every text, and examples to learn from.

    ``base`` is null for an example made from a base span.  ``label`` is 1 for
    those, 0 for loose spans that are ruled out, and null for spans to be judged.
    A loose span equal to or crossing a base span of any kind is not proposed again.
    """
    def compute(ids: list, texts: list[bytes]) -> Iterator[dict]:
        out: dict[str, list] = {name: [] for name in ("id", "kind", "start", "end", "base", "label", "features")}
        for row, raw in zip(ids, texts):
            for found in spans_and_examples(raw.decode("utf-8", "replace")):
                for name, value in zip(out, (row, *found)):
                    out[name].append(value)
        yield out

    return map_texts(docs, id_column, text_column, "id long, kind string, start int, end int, base boolean, "
                     "label double, features array<double>", compute)


def built_in_examples(seed: int) -> list[tuple[str, float, list[float]]]:
    """Kind, label and features of examples from ``BUILT_IN`` with digits drawn by ``seed``."""
    pick, out = random.Random(seed), []
    for text in BUILT_IN * BUILT_IN_COPIES:
        text = re.sub("#", lambda _: pick.choice("0123456789"), text)
        if text.endswith("?"):
            number = re.sub("[^0-9]", "", text)
            text = text[:-1] + next(digit for digit in "0123456789" if luhn(number + digit))
        out += [(kind, label, values) for kind, _, _, _, label, values in spans_and_examples(text) if label is not None]
    return out


def train(found: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]]:
    """Boosted trees and a threshold per kind, from the examples of ``candidates`` and the built-in ones.

    The trees learn from a bounded sample of three quarters of the texts' spans;
    all examples of the last quarter calibrate the thresholds.
    """
    place = F.xxhash64("id", "start")
    examples = found.where("label is not null").select("kind", "label", "features", F.pmod(place, F.lit(4)).alias("part"),
                                                       F.pmod(F.xxhash64(place, "features"), F.lit(1 << 30)).alias("draw"))
    sizes = examples.where("part > 0").groupBy("kind", "label").count().collect()
    drawn = F.lit(False)
    for row in sizes:
        drawn |= ((F.col("kind") == row["kind"]) & (F.col("label") == row["label"])
                  & (F.col("draw") < int(min(1, SAMPLE_ROWS / row["count"]) * (1 << 30))))
    sample = [*map(tuple, examples.where("part > 0").where(drawn).select("kind", "label", "features").collect()), *built_in_examples(1)]
    # Right and wrong examples of every kind weigh the same, however common they are.
    common = Counter(row[:2] for row in sample)
    schema = "kind string, label double, features array<double>"
    weighted = found.sparkSession.createDataFrame(
        [(*row, len(sample) / len(common) / common[row[:2]]) for row in sample], f"{schema}, weight double")
    vector = array_to_vector("features")
    model = GBTClassifier(maxIter=12, maxDepth=5, seed=7, weightCol="weight").fit(
        weighted.withColumn("features", vector).coalesce(1))
    held_out = examples.where("part = 0").select("kind", "label", "features").unionByName(
        found.sparkSession.createDataFrame(built_in_examples(2), schema))
    scored = (model.transform(held_out.withColumn("features", vector))
              .groupBy("kind", score().alias("score"), "label").count().collect())
    return model, {kind: calibrate([(row["score"], row["label"]) for row in scored if row["kind"] == kind],
                                   [row["count"] for row in scored if row["kind"] == kind]) for kind in KINDS}


def calibrate(examples: list[tuple[float, float]], counts: list[int] | None = None) -> float:
    """The lowest score at and above which ``PRECISION`` of the examples are right; beyond all scores if none.

    Right and wrong examples count the same in total.  ``counts`` tells how often each example occurs.
    """
    counted = sorted(zip(examples, counts or [1] * len(examples)), reverse=True)
    total = {label: sum(count for (_, other), count in counted if other == label) for label in (0.0, 1.0)}
    threshold, seen = 2.0, {0.0: 0.0, 1.0: 0.0}
    for value, tied in groupby(counted, key=lambda example: example[0][0]):
        for (_, label), count in tied:
            seen[label] += count / total[label]
        if seen[1.0] >= PRECISION * sum(seen.values()):
            threshold = value
    return threshold


def score() -> Column:
    """Chance of being right, in steps, so that all scores can be counted."""
    return F.floor(vector_to_array("probability")[1] * SCORE_STEPS) / SCORE_STEPS


def best_apart(spans: list[dict]) -> list[dict]:
    """Those of ``spans``, sorted by end, that don't overlap and have the most characters, weighted by score."""
    ends, best, before = [span["end"] for span in spans], [0.0], []
    for number, span in enumerate(spans):
        before.append(bisect_right(ends, span["start"], 0, number))
        best.append(max(best[-1], best[before[-1]] + span["score"] * (span["end"] - span["start"])))
    chosen, number = [], len(spans)
    while number:
        if best[number] == best[number - 1]:
            number -= 1
        else:
            chosen.append(spans[number - 1])
            number = before[number - 1]
    return chosen[::-1]


def apart(spans: DataFrame) -> DataFrame:
    """The best loose spans of each text that don't overlap."""
    schema = "id long, kind string, start int, end int, base boolean"
    target = to_arrow(spans.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"id": row["id"], "base": False} | span for row in batch.to_pylist() for span in best_apart(row["spans"])]
            yield pa.RecordBatch.from_arrays([pa.array([row[field.name] for row in rows], field.type) for field in target],
                                             schema=target)

    return (spans.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("end", "start", "kind", "score"))).alias("spans"))
            .mapInArrow(run, schema))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data, one row each: ``id``, ``kind``, ``start``, ``end``, ``base``.

    Positions count code points, end exclusive.  Null and empty texts have no
    spans.
    """
    found = cut_lineage(candidates(docs, id_column, text_column))
    base = found.where("base").drop("label", "features")
    loose = found.where("not base and label is null")
    if loose.isEmpty():
        return base
    model, thresholds = train(found)
    threshold = F.element_at(F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair]), F.col("kind"))
    added = (model.transform(loose.withColumn("features", array_to_vector("features")))
             .withColumn("score", score()).where(F.col("score") >= threshold))
    return base.unionByName(apart(added))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by kind, then start, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def span_lists(docs: DataFrame, spans: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per text: counts of base spans per kind, ``base_spans`` and all ``spans`` as text."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    span = F.struct(order, "start", "end", "kind")
    per_text = spans.groupBy("id").agg(
        *[F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS],
        _listed(F.collect_list(F.when(F.col("base"), span))).alias("base_spans"),
        _listed(F.collect_list(span)).alias("spans"))
    return (docs.select(F.col(id_column).alias("doc_id")).join(per_text, F.col("doc_id") == F.col("id"), "left")
            .drop("id").fillna(0).fillna(""))


def redact(docs: DataFrame, spans: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, all columns kept.

    Where spans overlap, the part not yet replaced goes with the earlier one.
    """
    per_text = spans.groupBy(F.col("id").alias("redacted_id")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("redacted_spans"))
    text = F.col(text_column)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("reach"))
    rewritten = F.aggregate("redacted_spans", start, lambda sofar, span: F.when(
        span.end <= sofar.reach, sofar).otherwise(F.struct(
            F.concat(sofar.done, F.when(span.start >= sofar.reach, F.concat(
                F.substring(text, sofar.reach + 1, span.start - sofar.reach), F.lit("["), F.upper(span.kind), F.lit("]")))
                .otherwise("")).alias("done"), span.end.alias("reach"))),
        lambda sofar: F.concat(sofar.done, F.substring(text, sofar.reach + 1, F.length(text))))
    joined = docs.join(per_text, F.col(id_column) == F.col("redacted_id"), "left")
    return joined.withColumn(text_column, F.when(F.col("redacted_spans").isNull(), text).otherwise(rewritten)) \
        .select(*docs.columns)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents`` of ``folder``, with a digest of the base spans."""
    docs = read_table(spark, folder, "documents")
    found = span_lists(docs, personal_data(docs))
    return found.select("doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
