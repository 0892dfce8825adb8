"""Remove long passages that an earlier document already holds, found by recompression.

Two documents that share a passage should describe it by the same symbols,
wherever it stands.  Recompression does that: a round either gives every run of
one symbol a name, or parts the symbols into two halves by a hash and names
every pair of a first-half symbol with a second-half one behind it.  A name is a
hash of what it stands for, so all tasks agree on it without exchanging a
dictionary.  Which symbols are joined depends on their direct neighbours alone,
so only a few symbols at each end of a passage depend on what surrounds it.

1. Each window of 50 words picks the smallest of its symbols from the highest
   round that left some which depend on the window alone.  It is filed under that
   symbol and the words on its longer side, up to half of the rest of a window.
   Equal windows are filed alike, and neighbouring windows mostly pick the same
   symbol and make up one row.
2. What is filed under a key that only one document has can't repeat.  Rows of the
   other keys that are equal throughout repeat the row of the smallest id.
3. Where rows of one key differ, their windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.llm.texts import map_texts, read_table, stored, to_arrow

WINDOW = 50
# Rounds that name runs and pairs; after them a symbol stands for three words on average.
ROUNDS = ("runs", "pairs", "pairs", "runs", "pairs", "pairs")
# Words handled at once: short texts are joined, long ones are cut into overlapping parts.
PART_WORDS = 100_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class WordNames(dict):
    """The 64-bit hash of each word, kept for words seen lately."""

    KEPT_WORDS = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.KEPT_WORDS:
            self.clear()
        name = self[word] = xxhash.xxh3_64_intdigest(word)
        return name

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def name_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name each run of a symbol; returns the new symbols and the new place of every old one."""
    begins = np.append(True, symbols[1:] != symbols[:-1])
    first = np.flatnonzero(begins)
    times = np.diff(first, append=len(symbols)).astype(np.uint64)
    return np.where(times > 1, mix(symbols[first] * MULTIPLIER + times), symbols[first]), np.cumsum(begins) - 1


def name_pairs(symbols: np.ndarray, leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name each pair of a symbol that ``leads`` and one behind it that doesn't; results as in ``name_runs``."""
    pair = np.append(leads[:-1] & ~leads[1:], False)
    kept = np.append(True, ~pair[:-1])
    following = np.append(symbols[1:], np.uint64(0))
    return np.where(pair, mix(mix(symbols * MULTIPLIER) + following), symbols)[kept], np.cumsum(kept) - 1


def least_in_ranges(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The place of the smallest value in each range, the first one of equals; no range is empty."""
    level = np.frexp((end - first).astype(np.float64))[1] - 1
    smaller = lambda a, b: np.where(values[b] < values[a], b, a)
    least, places, reach = np.zeros(len(first), np.int64), np.arange(len(values)), 1
    for step in range(int(level.max(initial=-1)) + 1):
        if step:
            places, reach = smaller(places[:len(places) - reach], places[reach:]), 2 * reach
        here = np.flatnonzero(level == step)
        least[here] = smaller(places[first[here]], places[end[here] - reach])
    return least


def window_symbols(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, as places in ``words``, of the symbol that each window of ``WINDOW`` words picks.

    For every window the range of symbols is followed that would be the same in
    any surroundings; each round may cost it a symbol at either end.
    """
    symbols, edges, alive = words, np.arange(len(words) + 1), np.arange(len(starts))
    first, end = starts, starts + WINDOW
    begin = least_in_ranges(symbols, first, end)
    finish = begin + 1
    for number, kind in enumerate(ROUNDS):
        if kind == "runs":
            symbols, place = name_runs(symbols)
            first, end = place[first] + 1, place[end - 1]
        else:
            leads = mix(symbols + np.uint64(number)) >> np.uint64(63) == 0
            symbols, place = name_pairs(symbols, leads)
            first, last = first + ~leads[first], end - 1 - leads[end - 1]
            known = first <= last
            first, end, alive = place[first[known]], place[last[known]] + 1, alive[known]
        edges = np.append(edges[:-1][np.diff(place, prepend=-1) > 0], edges[-1])
        known = first < end
        first, end, alive = first[known], end[known], alive[known]
        picked = least_in_ranges(symbols, first, end)
        begin[alive], finish[alive] = edges[picked], edges[picked + 1]
    return begin, finish


def filing_ranges(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the words that each window is filed under: its symbol and those on its longer side."""
    begin, finish = window_symbols(words, starts)
    beside = (WINDOW - (finish - begin)) // 2
    before = begin - starts >= beside
    return np.where(before, begin - beside, begin), np.where(before, finish, finish + beside)


def slice_hashes(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    data = words.tobytes()
    return np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip((8 * begin).tolist(), (8 * end).tolist())], np.uint64)


def parts(texts: list[bytes], part_words: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Words of several texts, with the text number, place in the text and place in the part of each window start."""
    words, numbers, offsets, starts, size = [], [], [], [], 0
    for number, text in enumerate(texts):
        content = text.split()
        for offset in range(0, len(content) - WINDOW + 1, part_words):
            piece = content[offset:offset + part_words + WINDOW - 1]
            count = len(piece) - WINDOW + 1
            words.extend(piece)
            numbers.append(np.full(count, number))
            offsets.append(np.arange(offset, offset + count))
            starts.append(np.arange(size, size + count))
            size += len(piece)
            if size >= part_words:
                yield words, *map(np.concatenate, (numbers, offsets, starts))
                words, numbers, offsets, starts, size = [], [], [], [], 0
    if size:
        yield words, *map(np.concatenate, (numbers, offsets, starts))


def filed_windows(texts: DataFrame) -> DataFrame:
    """Rows of neighbouring windows with one key: ``id``, ``start``, ``windows``, ``key``, and ``whole``,
    a hash of all their words."""
    def compute(ids: list, contents: list[bytes]) -> Iterator[dict]:
        names, ids = WordNames(), np.array(ids, np.int64)
        for words, number, offset, start in parts(contents, PART_WORDS):
            words = names.of(words)
            begin, end = filing_ranges(words, start)
            apart = np.diff(start, prepend=-2) != 1
            rows = np.flatnonzero(apart | (np.diff(begin, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0))
            key = slice_hashes(words, begin[rows], end[rows])
            # In a run of one word every window has a range of its own, with the same words.
            new = apart[rows] | np.append(True, key[1:] != key[:-1])
            rows, key = rows[new], key[new]
            windows = np.diff(rows, append=len(start))
            whole = slice_hashes(words, start[rows], start[rows] + windows + WINDOW - 1)
            yield {"id": ids[number[rows]], "start": offset[rows].astype(np.int32), "windows": windows.astype(np.int32),
                   "key": key.view(np.int64), "whole": whole.view(np.int64)}

    return map_texts(texts, "id", "text", "id long, start int, windows int, key long, whole long", compute)


def window_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the ``WINDOW`` words from every position on."""
    hashes, reach = mix(words * MULTIPLIER), 1
    while reach < WINDOW:
        offset = min(reach, WINDOW - reach)
        hashes = mix(hashes[:len(hashes) - offset] * (MULTIPLIER + np.uint64(2 * reach)) + hashes[offset:])
        reach += offset
    return hashes


def single_windows(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per window of ``rows``: ``id``, ``start``, ``key`` and ``hash``."""
    columns = "id long, start int, key long, hash long"
    schema = to_arrow(texts.sparkSession, columns)
    wanted = rows.groupBy("id").agg(F.collect_list(F.struct("start", "windows", "key")).alias("rows"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            found, size = [], 0
            for number, text in enumerate(batch.column("text")):
                start, windows, key = (batch.column("rows")[number].values.field(name).to_numpy()
                                          for name in ("start", "windows", "key"))
                place = np.arange(windows.sum()) + np.repeat(start - (np.cumsum(windows) - windows), windows)
                hashes = window_hashes(names.of(text.as_py().split()))
                found.append((np.full(len(place), batch.column("id")[number].as_py()), place.astype(np.int32),
                              np.repeat(key, windows), hashes[place].view(np.int64)))
                size += len(place)
                if size >= PART_WORDS or number == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=schema)
                    found, size = [], 0

    return (texts.join(wanted, "id").select("id", F.col("text").cast("binary").alias("text"), "rows")
            .mapInArrow(split, columns))


def repeated_words(texts: DataFrame) -> DataFrame:
    """``id``, ``start``, ``end`` of word spans made of windows that a smaller id has too; spans may overlap."""
    rows = stored(filed_windows(texts))
    shared = rows.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key")
    rows = stored(rows.join(shared, "key"))
    different = rows.groupBy("key", "whole").agg(F.min("id").alias("first_id"))
    wholes = different.groupBy("key").agg(F.count("*").alias("wholes"))
    rows = stored(rows.join(different.join(wholes, "key"), ["key", "whole"]))
    equal = rows.where("id > first_id").select(
        "id", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))
    windows = stored(single_windows(texts, rows.where("id = first_id and wholes > 1")))
    first = (windows.groupBy("key", "hash").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
             .where("first_id < last_id").drop("last_id"))
    return equal.unionByName(windows.join(first, ["key", "hash"]).where("id > first_id")
                             .select("id", "start", (F.col("start") + WINDOW).alias("end")))


def merged_edges(spans: pa.StructArray, length: int) -> list[int]:
    """Start and end of each stretch that ``spans`` cover, one after the other."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, spans.field("start").to_numpy(), 1)
    np.add.at(change, spans.field("end").to_numpy(), -1)
    return np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).tolist()


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the passages of 50 words or more that a text with a smaller id has too.

    Returns ``doc_id``, ``n_words``, the removed word ``spans`` (merged, in
    order, counted from 0, end exclusive) and ``kept``, the other words joined by
    single spaces; one row per row.  Words are parted by ASCII white space and
    compared exactly; all passages are judged on the texts as given.  Passages
    that only repeat within their own text stay.  Ids are unique whole numbers.
    Null text has no words, texts of fewer than 50 words stay whole, and an empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    spans = repeated_words(texts).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    columns = "doc_id long, n_words long, spans array<struct<start:int,end:int>>, kept string"
    schema = to_arrow(docs.sparkSession, columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, merged, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                words = text.as_py().split()
                edges = merged_edges(found.values, len(words)) if found.is_valid else []
                counts.append(len(words))
                merged.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                edges = [0, *edges, len(words)]
                kept.append(b" ".join([word for a, b in zip(edges[::2], edges[1::2]) for word in words[a:b]]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(
                pa.array(column, field.type) for column, field in zip((counts, merged, kept), list(schema)[1:]))], schema=schema)

    return (texts.join(spans, "id", "left").select("id", F.col("text").cast("binary").alias("text"), "spans")
            .mapInArrow(cut, columns))


def remove_repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all ``documents`` in ``folder``: words removed, and a digest of what stays."""
    done = remove_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return done.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
