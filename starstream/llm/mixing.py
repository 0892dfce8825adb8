"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash.  Words are summed by source and hash bucket;
the running sum over a source's buckets shows the bucket in which its target is
met.  Only that boundary bucket is summed again by finer hash bits.  Documents
below the boundary are taken, those beyond it are not, and the few in the last
boundary bucket give an equal share of their words.  A larger target only
raises the threshold, so mixes of different sizes are nested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starstream.llm.texts import read_table
from starstream.session import cut_lineage

# Weights of the sources in code-point order, repeated as needed.
WEIGHTS = (3, 1, 2)
# Words to take in all, as a share of all words.
BUDGET_SHARE = 1.5
# How often a document may be repeated, and so a source's target over its size.
MAX_REPEATS = 2
BUCKETS = 4096
# Rows of a table of sources that may be sent to every task.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of each source.

    The budget is shared by weight; a target stops at ``max_repeats`` times its
    source's size, and the rest is shared again by weight among the others.  In
    order of how soon sources fill up, the share per weight left after the first
    k are full shows which source is the first that does not fill up.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * max_repeats
    filled = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    # These windows see one row per source.
    ranked = (per_source
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")))
              .withColumn("fills_at", cap / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * budget_share)
              .withColumn("full", F.coalesce(F.sum(cap).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("open", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.col("budget") - F.col("full")) / F.col("open")))
    # Counting a source as full though it isn't lowers the level, so the first one is the highest.
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    return ranked.withColumn("level", level).select(
        "source", "source_size",
        F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap.cast("double"))).alias("target"))


def _per_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Join ``table``, which has one row per source, to ``rows``.

    It is computed once.  Up to ``BROADCAST_SOURCES`` rows it is sent to every
    task, so that a source with very many rows stays spread out.
    """
    table = cut_lineage(table.withColumnRenamed("source", "named"))
    if table.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    return rows.join(table, F.col("source").eqNullSafe(F.col("named"))).drop("named")


def _boundary(rows: DataFrame, bucket: str, needed: str) -> DataFrame:
    """Per source, the bucket in which the running sum of ``size`` passes ``needed``.

    Returns ``source``, the bucket as ``edge``, its words as ``edge_size``, and
    what is ``missing`` after all buckets before it.
    """
    sums = rows.groupBy("source", bucket).agg(F.sum("size").alias("edge_size"), F.first(needed).alias("needed"))
    # At most BUCKETS rows per source.
    before = F.coalesce(F.sum("edge_size").over(
        Window.partitionBy("source").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (sums.withColumn("missing", F.col("needed") - before)
            .where("missing >= 0 and missing < edge_size")
            .select("source", F.col(bucket).alias("edge"), "edge_size", "missing"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[int, ...] = WEIGHTS,
                budget_share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each document so that every source meets its target.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, one
    row per row.  ``taken`` counts repeats: whole copies, and part of a copy for
    documents at the boundary.  Rows without source form a source of their own;
    null and empty texts have size 0 and give nothing.  Choices depend on ids
    and sizes alone, so reruns agree.  An empty table gives an empty result.
    """
    hashed = F.xxhash64("doc_id")
    sizes = cut_lineage(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                                    word_count(F.col(text_column)).alias("size")))
    ratio = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0))
    targets = (source_targets(sizes, weights, budget_share, max_repeats).withColumn("copies", F.floor(ratio))
               .withColumn("needed", F.col("target") - F.col("copies") * F.col("source_size")))
    rows = _per_source(sizes.withColumn("coarse", F.pmod(hashed, F.lit(BUCKETS)))
                       .withColumn("fine", F.pmod(F.shiftrightunsigned(hashed, 32), F.lit(BUCKETS))), targets)
    # A source without words has no boundary and gives nothing.
    sources = targets.select("source")
    coarse = _boundary(rows, "coarse", "needed").select(
        "source", F.col("edge").alias("coarse_edge"), F.col("missing").alias("still_needed"))
    rows = _per_source(rows, _all_sources(sources, coarse))
    fine = _boundary(rows.where("coarse = coarse_edge"), "fine", "still_needed").select(
        "source", F.col("edge").alias("fine_edge"), (F.col("missing") / F.col("edge_size")).alias("share"))
    rows = _per_source(rows, _all_sources(sources, fine))
    extra = (F.when(F.struct("coarse", "fine") < F.struct("coarse_edge", "fine_edge"), F.col("size"))
             .when(F.struct("coarse", "fine") == F.struct("coarse_edge", "fine_edge"),
                   F.round(F.col("size") * F.col("share")))
             .otherwise(0))
    return rows.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size") + extra).cast("long").alias("taken"))


def _all_sources(sources: DataFrame, table: DataFrame) -> DataFrame:
    """``table`` with a row of nulls for each source that it lacks."""
    named = sources.withColumnRenamed("source", "every")
    return (named.join(table, F.col("every").eqNullSafe(F.col("source")), "left").drop("source")
            .withColumnRenamed("every", "source"))


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents`` in ``folder`` to the standard weights."""
    return mix_sources(read_table(spark, folder, "documents"))
