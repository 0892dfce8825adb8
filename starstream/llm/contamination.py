"""Benchmark passages inside training texts, found with an FM-index per shard.

A benchmark item is cut into windows of 13 consecutive words.  Each task numbers
the words of its texts by the benchmark's vocabulary, indexes the runs long
enough to hold a window, searches all windows backwards, and locates and merges
their occurrences.  Texts never leave their task: there is no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.llm.fm_index import FmIndex
from starstream.llm.texts import map_texts, read_table

WINDOW_WORDS = 13
# A text is contaminated if at least one word in this many lies in a window.
WORDS_PER_HIT = 20
# Characters of benchmark text searched in one pass; a larger benchmark takes more passes.
BLOCK_CHARACTERS = 16_000_000
# Words after which a task closes a shard and indexes it.
SHARD_WORDS = 2_000_000
# Keeps digits, letters and all bytes of other scripts; lower-cases A-Z; the rest parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Phrases:
    """The windows of a block of benchmark items, by length, with the items that hold them."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                     for w in split_words((text or "").encode("utf-8"))]
            length = min(window_words, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                owners[tuple(words[start:start + length])].update([item] if item is not None else [])
        by_length = defaultdict(list)
        for window in owners:
            by_length[len(window)].append(window)
        self.groups = [(length, np.array(windows, np.int32), [sorted(owners[w]) for w in windows])
                       for length, windows in sorted(by_length.items())]

    def number(self, words: list[bytes]) -> np.ndarray:
        """Vocabulary numbers of words; 0 for words of no item."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))


def search_shard(phrases: Phrases, texts: list[np.ndarray]) -> Iterator[tuple[list[dict], list[str]]]:
    """Merged spans of hit words and the items found, for each numbered text."""
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    words = np.concatenate([part for text in texts for part in (text, [0])]).astype(np.int32)
    change, items = np.zeros(len(words) + 1, np.int32), defaultdict(set)
    ends = np.flatnonzero(words == 0)
    lengths = np.diff(ends, prepend=-1) - 1
    shortest = phrases.groups[0][0] if phrases.groups else len(words)
    long_enough = np.repeat(lengths >= shortest, lengths + 1)
    places = np.flatnonzero(long_enough)
    if len(places):
        index = FmIndex(words[places], len(phrases.vocabulary))
        for length, windows, owners in phrases.groups:
            which, found = index.search(windows)
            first = places[found]
            np.add.at(change, first, 1)
            np.add.at(change, first + length, -1)
            text_of = np.searchsorted(starts, first, side="right") - 1
            for text, window in np.unique(np.stack((text_of, which), axis=1), axis=0):
                items[text].update(owners[window])
    edges = np.flatnonzero(np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0))
    spans = defaultdict(list)
    for start, end in edges.reshape(-1, 2).tolist():
        text = int(np.searchsorted(starts, start, side="right")) - 1
        spans[text].append({"start": start - int(starts[text]), "end": end - int(starts[text])})
    for text in range(len(texts)):
        yield spans[text], sorted(items[text])


def blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple]]:
    """Benchmark items in blocks of bounded size, streamed through the driver."""
    block, characters = [], 0
    for item, text in benchmark.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        block.append((item, text))
        characters += len(text or "")
        if characters >= BLOCK_CHARACTERS:
            yield block
            block, characters = [], 0
    yield block


def occurrences(docs: DataFrame, items: list[tuple], id_column: str, text_column: str,
                window_words: int) -> DataFrame:
    """Per text: number of words, merged spans of hit words, and the items whose windows occur."""
    shared = docs.sparkSession.sparkContext.broadcast(Phrases(items, window_words))

    def compute(ids: list, texts: list[bytes]) -> Iterator[dict]:
        phrases, start, shard, total = shared.value, 0, [], 0
        for position, text in enumerate(texts, 1):
            shard.append(phrases.number(split_words(text)))
            total += len(shard[-1])
            if total >= SHARD_WORDS or position == len(texts):
                found = list(search_shard(phrases, shard))
                yield {"id": ids[start:position], "n_words": [len(t) for t in shard],
                       "spans": [s for s, _ in found], "items": [i for _, i in found]}
                start, shard, total = position, [], 0

    return map_texts(docs, id_column, text_column,
                     "id long, n_words long, spans array<struct<start:int,end:int>>, items array<string>", compute)


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text",
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """Judge each text by the benchmark windows it holds; one row per text, ids being unique.

    ``n_hit`` counts the words inside any occurrence, ``items`` names the items
    found, and ``contaminated`` says whether a twentieth of the words or more is
    hit.  ``spans`` are word positions, end exclusive, as found per block of the
    benchmark.  An item of fewer words than a window is one window; one without
    words has none.  Items sharing an id count as one; an item without id marks
    words but is not named.  Null text has no words.  An empty benchmark leaves
    every text clean, and an empty table gives an empty result.
    """
    passes = [occurrences(docs, block, id_column, text_column, window_words)
              for block in blocks(benchmark, item_column, item_text_column)]
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    if len(passes) > 1:
        found = found.groupBy("id").agg(
            F.first("n_words").alias("n_words"), F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    # Spans are in order; only what lies beyond the furthest end so far is new.
    n_hit = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("reach")),
        lambda sofar, span: F.struct(
            (sofar.hit + F.greatest(F.lit(0), span.end - F.greatest(sofar.reach, span.start))).alias("hit"),
            F.greatest(sofar.reach, span.end).alias("reach")), lambda sofar: sofar.hit)
    return (found.withColumn("n_hit", n_hit).withColumn("items", F.sort_array("items"))
            .select(F.col("id").alias("doc_id"), "n_words", "n_hit", "items", "spans",
                    ((F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))
                    .alias("contaminated")))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of all ``documents`` in ``folder``, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")
