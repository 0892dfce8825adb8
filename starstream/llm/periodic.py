"""Find stretches of a text that repeat the same few words over and over.

For every length 1, 2, 4 ... each factor (that many words from a position on) of
a text gets a number by which equal factors can be told; those of twice the
length are numbered by the pairs of their halves.  Inside a stretch with period
q, a factor of at least q words recurs first after exactly q words, from every
position on.  So stretches show as successive positions whose factor recurs after
the same distance, both within twice the factor's length.  A factor that occurs
once in its text can't be part of a longer one that recurs and is left out of
later lengths, which leaves little work in ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starstream.llm.texts import map_texts

# A stretch counts if it has this many words and periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
# Short texts are joined until they have this many words, so that they are handled together.
PART_WORDS = 200_000


def periodic_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Start, length and period of all maximal runs in joined texts of these lengths, a row each, by start and period.

    ``words`` are whole numbers from 0, equal for equal words.
    """
    end_of = np.repeat(np.cumsum(lengths), lengths)
    places = np.arange(len(words))
    codes = np.repeat(np.arange(len(lengths)), lengths) * (words.max(initial=0) + 1) + words
    size, found = 1, [np.zeros((0, 3), np.int64)]
    while len(places):
        order = np.argsort(codes, kind="stable")
        places, codes = places[order], codes[order]
        equal = codes[1:] == codes[:-1]
        distance = np.diff(places)
        # Shorter distances were found with shorter factors.
        near = equal & (distance <= size) & (2 * distance > size)
        found.append(progressions(places[:-1][near], distance[near], size))
        recurs = np.append(equal, False) | np.append(False, equal)
        numbers = np.full(len(words), -1)
        numbers[places[recurs]] = np.cumsum(np.append(True, ~equal))[recurs]
        places = np.sort(places[recurs])
        places = places[places + 2 * size <= end_of[places]]
        places = places[numbers[places + size] >= 0]
        codes = numbers[places] * (len(words) + 1) + numbers[places + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def progressions(places: np.ndarray, periods: np.ndarray, size: int) -> np.ndarray:
    """Runs made of successive ``places`` whose factor of ``size`` words recurs after the same distance."""
    order = np.argsort(places)
    places, periods = places[order], periods[order]
    first = np.flatnonzero(np.append(True, (np.diff(places) != 1) | (np.diff(periods) != 0)))[:len(places)]
    start, period = places[first], periods[first]
    length = np.diff(first, append=len(places)) - 1 + period + size
    return np.stack((start, length, period), axis=1)[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, less those that repeat the first period of a run."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_repetitions(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, the periodic ``runs`` of each text, the ``strongest`` one, and the text ``collapsed``.

    A run is a stretch of at least six words and four periods that can't be made
    longer; it has ``start`` (a word's number from 0), ``length`` and ``period``,
    the smallest one.  Runs may overlap and come by start, then period.  The
    strongest has the most periods, ties going to the smallest start, then
    period; it is null without runs.  The collapsed text keeps the first period
    of each run; its words are joined by single spaces.  Words are parted by ASCII
    white space and compared exactly.  Null and empty texts have no runs and
    collapse to empty text; repeated rows stay, and an empty table gives an empty
    result.
    """
    run = "struct<start:long,length:long,period:long>"

    def compute(ids: list, texts: list[bytes]) -> Iterator[dict]:
        first, split, size = 0, [], 0
        for position, text in enumerate(texts, 1):
            split.append(text.split())
            size += len(split[-1])
            if size >= PART_WORDS or position == len(texts):
                yield {"doc_id": ids[first:position], **collapse(split)}
                first, split, size = position, [], 0

    return map_texts(docs, id_column, text_column,
                     f"doc_id long, runs array<{run}>, strongest {run}, collapsed string", compute)


def collapse(texts: list[list[bytes]]) -> dict[str, list]:
    numbers: dict[bytes, int] = {}
    following = count()
    words = np.array([numbers[w] if w in numbers else numbers.setdefault(w, next(following)) for text in texts for w in text],
                     np.int64)
    lengths = np.array([len(text) for text in texts])
    found = periodic_runs(words, lengths)
    offsets = np.cumsum(lengths) - lengths
    edges = np.searchsorted(found[:, 0], np.append(offsets, len(words))).tolist()
    result = {"runs": [], "strongest": [], "collapsed": []}
    for text, offset, a, b in zip(texts, offsets.tolist(), edges, edges[1:]):
        runs = [(start - offset, length, period) for start, length, period in found[a:b].tolist()]
        named = [dict(zip(("start", "length", "period"), run)) for run in runs]
        result["runs"].append(named)
        result["strongest"].append(max(named, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]),
                                       default=None))
        result["collapsed"].append(without_repetitions(text, runs))
    return result


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs, the strongest one, and digests of all runs and of the collapsed text."""
    best, line = F.col("strongest"), lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return collapse_repetitions(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
