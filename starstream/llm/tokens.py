"""Token counts of a corpus for every context limit, from one length histogram.

Texts are encoded once and counted by encoded length.  Sums from the long end
of that histogram then answer, for any limit, how many texts exceed it and how
many tokens remain once texts are cut to it, and sums from the short end give
quantiles, all without touching the texts again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starstream.llm.texts import map_texts, read_table
from starstream.session import cut_lineage

# How byte-level BPE rank files part a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space, as the pattern's \s means it, in runs so long that they would exhaust the pattern matcher's stack;
# they are encoded apart.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Lengths whose running sums are taken together, so that no task sees the whole histogram.
LENGTH_BLOCK = 512


@cache
def _encoding(vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_count(text: str, vocabulary: bytes) -> int:
    """Number of tokens of ``text``.

    The split pattern leaves the last white space before a word to what follows,
    so a long run without it is a piece of its own.
    """
    encode, count, start = _encoding(vocabulary).encode_ordinary, 0, 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        count += len(encode(text[start:run.start()]))
        count += len(_encoding(vocabulary, r"[\s\S]+").encode_ordinary(text[run.start():end]))
        start = end
    return count + len(encode(text[start:]))


def encoded_lengths(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``id`` and ``length`` in tokens of every text.

    ``vocabulary`` is the path of a rank file that the driver can read; its
    content, about a megabyte, is handed to the executors.
    """
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(ids: list, texts: list[bytes]) -> Iterator[dict]:
        yield {"id": ids, "length": [token_count(text.decode("utf-8", "replace"), shared.value) for text in texts]}

    return map_texts(docs, id_column, text_column, "id long, length long", compute)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Answers for every limit that is some text's ``length``, one row each.

    ``documents`` have exactly this length; ``longer_documents`` exceed it;
    ``kept_tokens`` remain when all texts are cut to it, out of ``all_tokens``;
    ``quantile`` is the share of texts no longer than it.
    """
    counts = (cut_lineage(lengths.groupBy("length").agg(F.count("*").alias("documents")))
              .withColumn("tokens", F.col("length") * F.col("documents"))
              .withColumn("block", F.floor(F.col("length") / LENGTH_BLOCK)))
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("block_documents"),
                                         F.sum("tokens").alias("block_tokens"))
    # One row per block of lengths: few even where texts are very long.
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block", F.coalesce(F.sum("block_documents").over(above), F.lit(0)).alias("documents_above"),
        F.sum("block_documents").over(everything).alias("all_documents"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("block_tokens").over(everything).alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    joined = (counts.join(blocks, "block")
              .withColumn("longer_documents",
                          F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("documents_above"))
              .withColumn("longer_tokens", F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_above")))
    return joined.select(
        "length", "documents", "longer_documents",
        (F.col("all_tokens") - F.col("longer_tokens") + F.col("longer_documents") * F.col("length")).alias("kept_tokens"),
        "all_tokens", (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"))


def kept_tokens(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every text is cut to ``limit`` tokens; 0 for an empty table."""
    # Between two lengths of the histogram each longer text gives one token per step of the limit.
    below = histogram.where(F.col("length") <= limit).orderBy(F.desc("length")).first()
    if below:
        return below.kept_tokens + below.longer_documents * (limit - below.length)
    shortest = histogram.orderBy("length").first()
    return (shortest.documents + shortest.longer_documents) * limit if shortest else 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the texts do not exceed; null for an empty table."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("length")).first()[0]


def token_counts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``length_histogram`` of a table's whole texts.

    Null and empty texts have length 0; repeated rows count each time; strings
    that look like special tokens are ordinary text.  An empty table gives no rows.
    """
    return length_histogram(encoded_lengths(docs, vocabulary, id_column, text_column))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token-length histogram of all ``documents``, by the vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return token_counts(read_table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
