"""Near-duplicate texts by SimHash, found through an index of fingerprint bytes.

A text's fingerprint has 64 bits, each the majority vote of its word shingles'
hashes.  Texts whose fingerprints differ in at most two bits are linked, and
linked texts form a group.

Two changed bits touch at most two of the eight bytes, so a linked pair shares
at least six positional bytes.  The index lists fingerprints under the bytes of
two of four byte pairs at once: six matching bytes always leave two whole pairs,
and 32-bit keys keep lists short where single bytes would list 1/256 of the
corpus.  Fingerprints alone in all their lists have no partner and drop out.
The rest are paired, their shared positional bytes are tallied, pairs below six
drop out, and the differing bits decide.

Pairing avoids all pairs of a list: two fingerprints are within two bits exactly
when one bit flip (or none) takes each to a common value.  At most 65 distinct
fingerprints reach one value, so each such bounded set is linked to its smallest
member.  The links connect the same groups as all pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.llm.components import connected_components
from starstream.llm.texts import map_texts, read_table
from starstream.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BYTES = 8
# Shingle hashes whose bits are counted at once.
BLOCK = 65_536


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit number.

    A-Z are lower-cased, words end at ASCII white space, and each shingle is
    hashed with XXH64.  A text with fewer words is one shingle; one without
    words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start:start + BLOCK].view(np.uint8).reshape(-1, BYTES)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``bits`` (the fingerprint) of every row; null text counts as empty."""
    def compute(ids: list, texts: list[bytes]) -> Iterator[dict]:
        yield {"id": ids, "bits": [fingerprint(text, shingle_words) for text in texts]}

    return map_texts(docs, id_column, text_column, "id long, bits long", compute)


def _byte(bits: Column, position: int) -> Column:
    return F.shiftrightunsigned(bits, 8 * position).bitwiseAND(F.lit(255))


def shared_bytes(a: Column, b: Column) -> Column:
    """Number of positions at which two fingerprints hold the same byte."""
    return sum((_byte(a, i) == _byte(b, i)).cast("int") for i in range(BYTES))


def with_partners(distinct: DataFrame) -> DataFrame:
    """Fingerprints that share an index list, and so four positional bytes, with another one."""
    pairs = [0xFFFF << (16 * i) for i in range(BYTES // 2)]
    masks = [a | b for a, b in combinations(pairs, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = distinct.select("bits", F.posexplode(F.array(
        *[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("list", "shared"))
    lists = postings.groupBy("list", "shared").agg(F.count("*").alias("entries")).where("entries > 1")
    keep = postings.join(lists, ["list", "shared"], "left_semi").select("bits").distinct()
    return distinct.join(keep, "bits", "left_semi")


def links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints of at most two differing bits, with their tallies."""
    flips = F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)))
                                     for i in range(64)])
    near = (with_partners(distinct).select("first_id", "bits", F.explode(flips).alias("value"))
            .groupBy("value").agg(F.sort_array(F.collect_list(F.struct("first_id", "bits"))).alias("near"))
            .where(F.size("near") > 1))
    pairs = near.select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, 64)).alias("b")).distinct()
    return (pairs.withColumn("shared_bytes", shared_bytes(F.col("a.bits"), F.col("b.bits")))
            .where(F.col("shared_bytes") >= BYTES - MAX_BITS)
            .withColumn("differing_bits", F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))))
            .where(F.col("differing_bits") <= MAX_BITS)
            .select(F.col("a.first_id").alias("a"), F.col("b.first_id").alias("b"),
                    "shared_bytes", "differing_bits"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group near-duplicate texts: ``doc_id``, ``fingerprint``, ``component_id`` per row.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest id of the
    group, so a group's one row to keep is that with ``doc_id = component_id``.
    Ids are whole numbers, one row each.  Equal fingerprints are collapsed before
    any pairing, so a text repeated very often costs no more than one.  Texts
    without words share the fingerprint zero and form a group.  An empty table
    gives an empty result.  The index serves a distance of exactly two bits.
    """
    if max_bits != MAX_BITS:
        raise ValueError(f"the byte index finds pairs of at most {MAX_BITS} differing bits")
    marked = cut_lineage(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = marked.groupBy("bits").agg(F.min("id").alias("first_id"))
    groups = connected_components(links(distinct), "a", "b")
    named = (distinct.join(groups, distinct.first_id == groups.node, "left")
             .select("bits", F.coalesce("component", "first_id").alias("component_id")))
    return marked.join(named, "bits").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` in ``folder``."""
    return near_duplicates(read_table(spark, folder, "documents"))
