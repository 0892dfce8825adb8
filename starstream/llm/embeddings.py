"""Near-duplicate vectors through balanced binary codes.

Iterative quantisation learns a rotation under which the signs of a vector's
coordinates keep its direction as well as possible.  Each of several hash tables
reads some bits of that code; vectors that share a table's bits are compared by
their exact cosine, in double precision.

Tables get one more bit each time the corpus doubles, which holds bucket sizes
steady, and as many tables are used as a pair at the threshold needs to meet
with a given chance.  A bucket with many vectors is cut into blocks, and every
two blocks are compared in a task of their own.  A pair that meets in several
tables counts only in the first one, so no list of pairs is ever stored: a task
returns each vector's number of links and a spanning forest of the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.llm.components import connected_components
from starstream.llm.texts import read_table, to_arrow
from starstream.session import cut_lineage

THRESHOLD = 0.9
# Vectors that the rotation is learned from, at most.
SAMPLE_ROWS = 8192
ROTATION_STEPS = 40
# Vectors that should share a bucket on average, and the largest block compared at once.
BUCKET_ROWS = 128
BLOCK_ROWS = 2048
# Chance with which a pair at the threshold should meet in some table.
RECALL = 0.97
MOST_BITS = 64


class Quantiser:
    """Centre, projection and rotation that turn vectors into binary codes."""

    def __init__(self, sample: np.ndarray, seed: int = 11):
        self.centre = sample.mean(axis=0)
        centred = sample - self.centre
        bits = min(MOST_BITS, sample.shape[1])
        axes = np.linalg.svd(centred, full_matrices=False)[2][:bits].T
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1], axes.shape[1])))[0]
        projected = centred @ axes
        for _ in range(ROTATION_STEPS):
            left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
            rotation = (left @ right).T
        self.axes = axes @ rotation

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bits per vector."""
        return (vectors - self.centre) @ self.axes >= 0


def table_bits(rows: int, code_bits: int, threshold: float, seed: int = 5) -> list[np.ndarray]:
    """Code positions that each table reads, for a corpus of ``rows`` vectors."""
    bits = int(min(code_bits, max(1, round(math.log2(max(2, rows / BUCKET_ROWS))))))
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    tables = max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - meet)))
    pick, order, out = np.random.default_rng(seed), np.zeros(0, int), []
    for _ in range(tables):  # deal all positions out before any is used again
        if len(order) < bits:
            order = np.concatenate((order, pick.permutation(np.setdiff1d(np.arange(code_bits), order))))
        out.append(order[:bits])
        order = order[bits:]
        if len(order) < bits:
            order = pick.permutation(code_bits)
    return out


def unit_vectors(rows: list, width: int) -> np.ndarray:
    """Unit vectors of equal direction, padded with zeros to ``width``."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def compare(left: dict, right: dict | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions with a cosine at the threshold or above that share no earlier table."""
    other = left if right is None else right
    a, b = np.nonzero(left["unit"] @ other["unit"].T >= threshold)
    if right is None:
        a, b = a[a < b], b[a < b]
    first = left["table"]
    earlier = (left["keys"][a, :first] == other["keys"][b, :first]).any(axis=1)
    return a[~earlier], b[~earlier]


def forest(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """Smallest position reachable from each one over the links ``a``-``b``."""
    label = np.arange(nodes)
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``first_id``, ``vector`` and ``copies`` of every different vector that has a direction."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")))


def meeting_links(distinct: DataFrame, threshold: float) -> DataFrame:
    """Rows ``id``, ``links``, ``root``: partial link counts and a spanning forest, from every block compared."""
    spark = distinct.sparkSession
    rows, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = distinct.orderBy(F.xxhash64("first_id")).limit(SAMPLE_ROWS).select("vector").collect()
    quantiser = Quantiser(unit_vectors([row.vector for row in sample], width))
    tables = table_bits(rows, quantiser.axes.shape[1], threshold)
    shared = spark.sparkContext.broadcast((quantiser, tables))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser, tables = shared.value
        for batch in batches:
            codes = quantiser.codes(unit_vectors(batch.column("vector").to_pylist(), width)).astype(np.int64)
            keys = np.stack([codes[:, bits] @ (1 << np.arange(len(bits))) for bits in tables], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("first_id", "copies", "vector")), pa.array(keys.tolist(), pa.list_(pa.int64()))],
                schema=key_schema)

    keyed_columns = "id long, copies long, vector array<double>, keys array<long>"
    key_schema = to_arrow(spark, keyed_columns)
    # A component of float vectors is exact in four bytes, which halves what is shuffled.
    exact = F.forall("vector", lambda x: x.cast("float").cast("double") == x)
    coded = cut_lineage(distinct.select("first_id", "copies", "vector").mapInArrow(keyed, keyed_columns)
                        .withColumn("short", F.when(exact, F.col("vector").cast("array<float>")))
                        .withColumn("vector", F.when(~exact, F.col("vector"))))
    entries = coded.select("id", "copies", F.coalesce(F.size("short"), F.size("vector")).alias("length"),
                           F.posexplode("keys").alias("bucket_table", "bucket"))
    bucket = ["bucket_table", "bucket", "length"]
    large = (entries.groupBy(bucket).agg(F.count("*").alias("entries")).where("entries > 1")
             .select(*bucket, F.ceil(F.col("entries") / BLOCK_ROWS).cast("int").alias("blocks")))
    part = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (coded.select("*", F.coalesce(F.size("short"), F.size("vector")).alias("length"),
                           F.posexplode("keys").alias("bucket_table", "bucket"))
              .join(large, bucket).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    schema = to_arrow(spark, "id long, links long, root long")

    def linked(table: pa.Table) -> pa.Table:
        short, long_rows = table.column("short").to_pylist(), table.column("vector").to_pylist()
        unit = unit_vectors([a if a is not None else b for a, b in zip(short, long_rows)], width)
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        parts, low, high = table.column("part").to_numpy(), table.column("low")[0].as_py(), table.column("high")[0].as_py()
        keys = np.array(table.column("keys").to_pylist())
        side = lambda own: {"unit": unit[own], "keys": keys[own], "table": table.column("bucket_table")[0].as_py()}
        first, second = np.flatnonzero(parts == low), np.flatnonzero(parts == high)
        a, b = compare(side(first), None if low == high else side(second), threshold)
        a, b = first[a], second[b]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        roots, found = ids[forest(a, b, len(ids))], links > 0
        return pa.Table.from_arrays([pa.array(ids[found]), pa.array(links[found].astype(np.int64)), pa.array(roots[found])],
                                    schema=schema)

    return placed.groupBy(*bucket, "low", "high").applyInArrow(linked, "id long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           threshold: float = THRESHOLD) -> DataFrame:
    """Group vectors by cosine: ``vec_id``, ``n_links``, ``component_id``, ``kept`` per row, ids being unique.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id that links reach, and ``kept`` marks that row.  Equal vectors are
    collapsed first and count as linked.  Only vectors of equal length are
    compared.  Null, empty and zero vectors and those with a null, infinite or
    undefined component have no links.  An empty table gives an empty result.
    """
    distinct = cut_lineage(usable(vectors, id_column, vector_column))
    ids = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    if distinct.isEmpty():
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    found = cut_lineage(meeting_links(distinct, threshold))
    counts = found.groupBy(F.col("id").alias("counted")).agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "root")
    named = (distinct.join(counts, F.col("first_id") == F.col("counted"), "left")
             .join(groups, F.col("first_id") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return (ids.join(named, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` in ``folder``."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
