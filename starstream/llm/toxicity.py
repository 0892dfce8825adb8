"""Score texts for toxicity by their worst sentences, learned from labels of whole texts.

A label says that a text is toxic, not where.  Each sentence gets a probability
from its words; a text is toxic if any sentence is, so the text's probability
is the noisy-or of its sentences'.  Training follows the texts' labels through
that formula, and the sentence scores then show where the offence is.  A sentence
that a text repeats counts once, and sentences that count as clean don't add up.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.llm.texts import map_texts, read_table

# Labelled texts that the model is fitted on: about this many, chosen by a hash of their id.
TRAINING_TEXTS = 10_000
# Words are numbered by a hash of this many bits.
WORD_BITS = 18
STEPS = 80
LEARNING_RATE = 0.15
SHRINKAGE = 2e-5
FOLDS = 5
# Log-odds below which a sentence counts as clean (a chance under 2 %), so that length alone never
# makes a text toxic.
CLEAN_ODDS = -4.0
SENTENCE = re.compile(rb"[^.!?\n]+")
# Lower-cases A-Z; other ASCII than letters, digits, apostrophes and sentence ends becomes a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 or b in b".!?\n'" else 32
    for b in range(256))


def word_number(word: bytes) -> int:
    return crc32(word) & ((1 << WORD_BITS) - 1)


def sentences(text: bytes) -> Iterator[tuple[int, int, frozenset[bytes]]]:
    """Start, end and distinct words of each sentence that has words; positions are bytes."""
    for match in SENTENCE.finditer(text.translate(WORD_BYTES)):
        words = frozenset(match[0].split())
        if words:
            yield match.start(), match.end(), words


def held_out(id_column: Column) -> Column:
    """Whether a row is kept for testing: one id in ``FOLDS``."""
    return F.crc32(id_column.cast("string").cast("binary")) % FOLDS == 0


class SentenceModel(dict):
    """Word weights and the weight of an average sentence; looks up and keeps weights by word."""

    KEPT_WORDS = 500_000

    def __init__(self, weights: np.ndarray, bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __reduce__(self):
        return SentenceModel, (self.weights, self.bias)

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.KEPT_WORDS:
            self.clear()
        value = self[word] = float(self.weights[word_number(word)])
        return value

    def scores(self, text: bytes) -> tuple[list[float], list[tuple[float, int, int]]]:
        """Log-odds of each different sentence; and log-odds, start and end of all of them."""
        odds, rows = {}, []
        for start, end, words in sentences(text):
            if words not in odds:
                odds[words] = self.bias + sum(map(self.__getitem__, words))
            rows.append((odds[words], start, end))
        return list(odds.values()), rows


def text_score(log_odds: list[float]) -> float:
    """Noisy-or: the chance that at least one sentence is toxic; 0 without sentences.

    Where all count as clean, only the worst one does.
    """
    counted = [x for x in log_odds if x >= CLEAN_ODDS] or [max(log_odds, default=-math.inf)]
    return 0.0 - math.expm1(-sum(max(x, 0) + math.log1p(math.exp(-abs(x))) for x in counted))


def counted_sentences(odds: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Which sentences count for their text, as in ``text_score``; those of a text stand together."""
    counted = odds >= CLEAN_ODDS
    clean = np.bincount(text_of, counted, text_of.max(initial=-1) + 1) == 0
    worst = np.lexsort((-odds, text_of))
    worst = worst[np.append(True, np.diff(text_of[worst]) != 0)[:len(worst)]]
    counted[worst[clean[text_of[worst]]]] = True
    return counted


def fit(texts: list[np.ndarray], labels: np.ndarray) -> SentenceModel:
    """Gradient ascent on the likelihood of the labels, all texts at once.

    A text is an array of word numbers in which each sentence ends with -1.  In
    the first half of the steps all sentences count, so that each gets its chance.
    """
    tokens = np.concatenate(texts) if texts else np.zeros(0, np.int32)
    ends = tokens < 0
    sentence_of = np.cumsum(ends) - ends
    words, sentence_of = tokens[~ends], sentence_of[~ends]
    per_text = np.array([np.count_nonzero(t < 0) for t in texts], np.int64)
    text_of = np.repeat(np.arange(len(texts)), per_text)
    used, words = np.unique(words, return_inverse=True)
    values = np.zeros(len(used) + 1)
    values[-1] = -5.0
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        odds = values[-1] + np.bincount(sentence_of, values[words], len(text_of))
        counted = counted_sentences(odds, text_of) if 2 * step > STEPS else 1.0
        chance = counted / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.exp(-np.bincount(text_of, counted * np.logaddexp(0, odds), len(texts)))
        pull = np.where(labels > 0, clean / np.maximum(1 - clean, 1e-9), -1.0)[text_of] * chance
        slope = np.append(np.bincount(words, pull[sentence_of], len(used)), pull.sum()) / max(1, len(texts))
        slope[:-1] -= SHRINKAGE * np.sign(values[:-1])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values += LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
    weights = np.zeros(1 << WORD_BITS, np.float32)
    weights[used] = values[:-1]
    return SentenceModel(weights, float(values[-1]))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic") -> SentenceModel | None:
    """Fit on about ``TRAINING_TEXTS`` labelled texts outside the held-out part; null if both labels don't occur."""
    marked = labels.select(F.col(id_column).alias("labelled"), F.col(label_column).alias("label")).where(
        F.col("label").isNotNull() & ~held_out(F.col("labelled")))
    buckets = 1 << 20
    share = min(1.0, TRAINING_TEXTS / max(1, marked.count()))
    marked = marked.where(F.pmod(F.xxhash64("labelled"), F.lit(buckets)) < int(share * buckets))
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        marked, F.col("id") == F.col("labelled"))

    def numbered(ids: list, texts: list[bytes]) -> Iterator[dict]:
        yield {"id": ids, "words": [np.array([n for words in dict.fromkeys(words for *_, words in sentences(text)) for n in [
            *sorted({word_number(w) for w in words}), -1]], "<i4").tobytes() for text in texts]}

    words = map_texts(sample, "id", "text", "id long, words binary", numbered)
    truth = {row.labelled: row.label for row in marked.toLocalIterator()}
    rows = sorted((row.id, row.words) for row in words.toLocalIterator())
    given = np.array([truth[i] for i, _ in rows])
    return fit([np.frombuffer(w, "<i4") for _, w in rows], given) if len(set(given.tolist())) > 1 else None


def toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             label_column: str = "toxic") -> DataFrame:
    """Score every text: ``doc_id``, ``held_out``, ``score``, ``predicted`` and ``offences``.

    ``predicted`` is 1 from a score of 0.5 on.  ``offences`` lists sentences that
    reach 0.5 themselves, as start and end in UTF-8 bytes with their scores.
    Labels are learned only from rows that are not held out and are no input of
    a score.  Null and empty texts score 0, as does everything where the labels
    don't hold both classes.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels, id_column, text_column, label_column))

    def compute(ids: list, texts: list[bytes]) -> Iterator[dict]:
        model = shared.value
        found = [model.scores(text) if model is not None else ([], []) for text in texts]
        yield {"doc_id": ids, "score": [text_score(different) for different, _ in found],
               "offences": [[{"start": start, "end": end, "score": 1 / (1 + math.exp(-odds))}
                             for odds, start, end in rows if odds >= 0] for _, rows in found]}

    scored = map_texts(docs, id_column, text_column,
                       "doc_id long, score double, offences array<struct<start:int,end:int,score:double>>", compute)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "offences")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents`` in ``folder``, learned from its ``labels``."""
    return toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
