"""Remove long passages that already occurred earlier in the corpus, byte for byte.

Every string of 100 bytes that also starts earlier is removed.  Sorting all
suffixes of a large corpus is out of reach, so positions are put into buckets,
and only buckets with several members are refined:

1. A bucket identifier is a hash of the bytes from a position on.  Identifiers
   start with eight bytes and are refined by the identifiers at later offsets,
   each round reusing the last: 8, 16, 32, 64, then 100 bytes.  Equal strings get
   equal identifiers in every task, so this needs no exchange of data.
2. Of the 32-byte buckets inside a 100-byte string, the smallest identifier is
   its anchor.  Equal strings have equal anchors, so strings can only repeat where
   an anchor's bucket has several members.  Neighbouring strings mostly share
   their anchor and stay together as one row.
3. Rows of a repeated bucket whose text is equal throughout repeat the earliest
   of them.  What is left are the different texts of a bucket: their 100-byte
   identifiers are sorted, and all but the earliest of equal ones are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.llm.texts import map_texts, read_table, stored, to_arrow

LENGTH = 100
ANCHOR = 32
FIRST = 8
# Texts are joined until they have this many bytes, so that short ones are handled together.
CHUNK_BYTES = 262_144
# Strings refined in one task, and different texts in one bucket before it is spread over tasks.
TASK_STRINGS = 500_000
BUCKET_ROWS = 5_000
# Largest number of spans sent to every task; more are joined by a shuffle of the texts.
BROADCAST_SPANS = 100_000
MULTIPLIER = 0x9E3779B97F4A7C15
# Anchors with equal bytes are told apart by position, modulo a number above the strings' reach.
TIE_BITS = np.uint64(127)


def _mix(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    return values


def bucket_ids(data: bytes, length: int) -> np.ndarray:
    """Identifier of the ``length`` bytes from every position on; ``data`` has at least as many."""
    ids = _mix(np.ndarray((len(data) - FIRST + 1,), "<u8", data, strides=(1,)) * np.uint64(MULTIPLIER))
    reach = FIRST
    while reach < length:
        offset = min(reach, length - reach)
        later = ids[offset:]
        ids = ids[:len(later)] * np.uint64(MULTIPLIER + 2 * reach)
        ids += later
        ids, reach = _mix(ids), reach + offset
    return ids


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach < width:
        offset = min(reach, width - reach)
        values, reach = np.minimum(values[:len(values) - offset], values[offset:]), reach + offset
    return values


def string_starts(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all full strings in joined texts of these lengths, and how many each text has."""
    counts = np.maximum(lengths - LENGTH + 1, 0)
    shift = np.cumsum(lengths) - lengths - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + np.repeat(shift, counts), counts


def anchored(texts: list[bytes], to_count: bool = False) -> dict[str, np.ndarray]:
    """Rows of neighbouring strings that share an anchor.

    Returns each row's ``text`` number, ``start`` in that text, number of
    ``strings``, anchor ``bucket`` and ``whole``, a hash of all its bytes.  To count
    the rows of buckets, these are only ``bucket`` and ``tied``: whether some string
    has two equal anchors, in which case the row may repeat itself.
    """
    data, lengths = b"".join(texts), np.array([len(t) for t in texts], np.int64)
    starts, counts = string_starts(lengths)
    if not len(starts):
        return {name: np.zeros(0, np.int64) for name in ("text", "start", "strings", "bucket", "whole", "tied")}
    ids, width = bucket_ids(data, ANCHOR), LENGTH - ANCHOR + 1
    bucket, place = ids & ~TIE_BITS, np.arange(len(ids), dtype=np.uint64) & TIE_BITS
    least = sliding_least(bucket | place, width)[starts]
    change = np.concatenate(([True], least[1:] != least[:-1]))
    change[(np.cumsum(counts) - counts)[counts > 0]] = True
    rows = np.flatnonzero(change)
    found = {"bucket": (least[rows] >> np.uint64(7)).view(np.int64)}
    if to_count:
        tied = (least ^ sliding_least(bucket | (place ^ TIE_BITS), width)[starts]) != TIE_BITS
        return found | {"tied": np.logical_or.reduceat(tied, rows)}
    sizes = np.diff(rows, append=len(starts))
    text_of = np.repeat(np.arange(len(texts)), counts)[rows]
    begin = starts[rows]
    whole = np.array([xxhash.xxh3_64_intdigest(data[a:b])
                      for a, b in zip(begin.tolist(), (begin + sizes + LENGTH - 1).tolist())], np.uint64)
    return found | {"text": text_of, "start": begin - (np.cumsum(lengths) - lengths)[text_of], "strings": sizes,
                    "whole": whole.view(np.int64)}


def anchor_rows(texts: DataFrame, to_count: bool = False) -> DataFrame:
    """``anchored`` rows of all texts, with the text's ``id`` unless they are only counted."""
    def compute(ids: list, contents: list[bytes]) -> Iterator[dict]:
        ids, first, size = np.array(ids, np.int64), 0, 0
        for position, content in enumerate(contents, 1):
            size += len(content)
            if size >= CHUNK_BYTES or position == len(contents):
                rows = anchored(contents[first:position], to_count)
                if to_count:
                    yield {"bucket": rows["bucket"], "tied": rows["tied"].astype(bool)}
                else:
                    yield rows | {"id": ids[first:position][rows["text"]], "start": rows["start"].astype(np.int32),
                                  "strings": rows["strings"].astype(np.int32)}
                first, size = position, 0

    columns = "bucket long, tied boolean" if to_count else "id long, start int, strings int, bucket long, whole long"
    return map_texts(texts, "id", "text", columns, compute)


def with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join the ``spans`` of each text, sent to every task if they are few."""
    spans = stored(spans)
    entries = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    return texts.join(F.broadcast(spans) if entries <= BROADCAST_SPANS else spans, "id", how)


def string_ids(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Bucket, 100-byte identifier, text id and start of every string in rows of ``slice``."""
    slices = table.column("slice").to_pylist()
    starts, counts = string_starts(np.array([len(s) for s in slices], np.int64))
    spread = lambda name: np.repeat(table.column(name).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch)
                                    else table.column(name).to_numpy(), counts)
    within = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    return spread("bucket"), bucket_ids(b"".join(slices), LENGTH)[starts].view(np.int64), spread("id"), spread("start") + within


def repeats_in_buckets(table: pa.Table) -> pa.Table:
    """Spans of strings that equal an earlier one of their bucket, by sorting identifiers."""
    bucket, string, text, start = string_ids(table)
    order = np.lexsort((start, text, string, bucket))
    later = np.flatnonzero((np.diff(bucket[order]) == 0) & (np.diff(string[order]) == 0)) + 1
    text, start = text[order[later]], start[order[later]]
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    first = np.ones(len(text), bool)
    first[1:] = (np.diff(text) != 0) | (np.diff(start) > 1)
    last = np.append(first[1:], True)[:len(text)]
    return pa.table({"id": text[first], "start": start[first].astype(np.int32), "end": (start[last] + LENGTH).astype(np.int32)})


def repeats_of_large_buckets(slices: DataFrame) -> DataFrame:
    """The same for buckets with very many texts: one row per string, aggregated before it is moved."""
    columns = "bucket long, string long, id long, start int"
    schema = to_arrow(slices.sparkSession, columns)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(string_ids(batch), schema)], schema=schema)

    rows = slices.select("id", "start", "bucket", "slice").mapInArrow(strings, columns)
    first = (rows.groupBy("bucket", "string").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("times"))
             .where("times > 1"))
    return (rows.join(first, ["bucket", "string"]).where(F.struct("id", "start") > F.col("first"))
            .select("id", "start", (F.col("start") + LENGTH).alias("end")))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``id``, ``start``, ``end`` of byte spans made of repeated strings; spans may overlap."""
    shared = (anchor_rows(texts, to_count=True).groupBy("bucket").agg(F.count("*").alias("rows"), F.bool_or("tied").alias("any_tied"))
              .where("rows > 1 or any_tied").select("bucket", "any_tied"))
    rows = stored(anchor_rows(texts).join(shared, "bucket"))
    place = F.struct("id", "start")
    different = stored(rows.groupBy("bucket", "whole").agg(
        F.min(F.struct("id", "start", "strings")).alias("first"), F.count("*").alias("times"), F.bool_or("any_tied").alias("any_tied")))
    equal = (rows.join(different.where("times > 1").select("bucket", "whole", "first"), ["bucket", "whole"])
             .where(place > F.struct("first.id", "first.start"))
             .select("id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end")))
    open_buckets = different.groupBy("bucket").agg(F.count("*").alias("texts"), F.bool_or("any_tied").alias("any_tied")).where(
        "texts > 1 or any_tied").select("bucket", (F.col("texts") > BUCKET_ROWS).alias("large"))
    to_refine = different.join(open_buckets, "bucket").groupBy(F.col("first.id").alias("id")).agg(
        F.collect_list(F.struct("first.start", "first.strings", "bucket", "large")).alias("spans"))
    slices = stored(with_spans(texts, to_refine, "inner").select("id", F.col("text").cast("binary").alias("text"),
                                                                      F.explode("spans").alias("span"))
                         .select("id", "span.start", "span.bucket", "span.large", F.substring(
                             "text", F.col("span.start") + 1, F.col("span.strings") + LENGTH - 1).alias("slice")))
    strings = slices.where("not large").agg(F.sum(F.octet_length("slice") - (LENGTH - 1))).first()[0] or 0
    tasks = strings // TASK_STRINGS + 1
    small = (slices.where("not large").groupBy(F.pmod(F.xxhash64("bucket"), F.lit(tasks)))
             .applyInArrow(repeats_in_buckets, "id long, start int, end int"))
    return equal.unionByName(small).unionByName(repeats_of_large_buckets(slices.where("large")))


def merged_spans(spans: DataFrame) -> DataFrame:
    """One row per text with its ``spans``, merged where they touch or overlap, in order."""
    columns = "id long, spans array<struct<start:int,end:int>>"
    schema = to_arrow(spans.sparkSession, columns)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, end = (edge.to_numpy().astype(np.int64) for edge in batch.column(1).flatten().flatten())
            # Texts are laid out one after the other, so far apart that their spans can't meet.
            shift = np.repeat(np.arange(len(batch)) << 32, batch.column(1).value_lengths().to_numpy())
            reach = np.maximum.accumulate(end + shift)
            first = np.flatnonzero(np.append(True, (start + shift)[1:] > reach[:-1])[:len(start)])
            last = np.append(first[1:], len(start))[:len(first)] - 1
            merged = pa.StructArray.from_arrays([start[first].astype(np.int32), (reach - shift)[last].astype(np.int32)], ["start", "end"])
            offsets = np.searchsorted(shift[first], np.arange(len(batch) + 1) << 32).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, merged).cast(schema.field(1).type)],
                                             schema=schema)

    return (spans.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
            .mapInArrow(merge, columns))


def cut_text(text: bytes, spans: list[dict]) -> bytes:
    """The text without its merged spans."""
    edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the strings of 100 bytes that start earlier in the corpus too.

    Returns ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the ``kept``
    bytes, one row per row.  Earlier means a smaller id, or the same text and an
    earlier start; overlapping occurrences count, and all are judged on the
    texts as given.  Kept bytes may start or end inside a character.  Ids are
    unique whole numbers.  Null text counts as empty, texts under 100 bytes stay
    whole, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    spans = merged_spans(repeated_spans(texts))
    columns = "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"
    schema = to_arrow(docs.sparkSession, columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents, spans = (column.to_pylist() for column in batch.columns)
            spans = [found or [] for found in spans]
            columns = ids, [len(text) for text in contents], spans, list(map(cut_text, contents, spans))
            yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, schema)], schema=schema)

    return (with_spans(texts, spans, "left").select("id", F.col("text").cast("binary").alias("text"), "spans")
            .mapInArrow(cut, columns))


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all ``documents`` in ``folder``: how much goes, and a digest of what stays."""
    done = remove_repeats(read_table(spark, folder, "documents"))
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
