"""Audit how the words of a language's sources differ, pair by pair and term by term.

Each source of a language, and the language as a whole, gives every kept term a
share in billionths, smoothed so that terms which a source lacks have one too.
Two shares differ by their squared difference over their sum, rounded down.

Comparing all pairs of sources over all terms would be dense work on a sparse
matrix, as most sources lack most terms.  The matrix of sources and terms is
therefore cut into blocks that fit a task, and each block is held as a quadtree:
halving sources and terms, a quadrant without counts ends its branch.  All pairs
of sources walk down the tree together.  Where both are empty, every term costs
the same, so the quadrant is priced by its number of terms; only places where one
of the two has a count are compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starstream.llm.texts import read_table, stored, to_arrow

LEAST_DOCS = 10
TOP_TERMS = 10
SHARES = 1_000_000_000
# Sources compared in one task, and bound on pairs of sources times terms in it.
TASK_SOURCES = 256
TASK_COMPARISONS = 1_000_000
# Counts that a task holds before it hands them on.
HELD_COUNTS = 300_000
# Lower-cases A-Z; all other ASCII but a-z parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame, text_column: str, language_column: str, source_column: str) -> DataFrame:
    """``lang``, ``source``, ``term``, ``times`` and ``docs`` with the term; a null term for every group that occurs."""
    columns = "lang string, source string, term string, times long, docs long"
    schema = to_arrow(docs.sparkSession, columns)

    def batch_of(times: dict, frequency: dict) -> pa.RecordBatch:
        rows = [(*group, term, n, frequency[group][term]) for group, terms in times.items() for term, n in terms.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, frequency, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for text, *group in zip(*(column.to_pylist() for column in batch.columns)):
                terms = Counter(text.translate(TERM_BYTES).split())
                group = tuple(group)
                held -= len(times[group])
                times[group].update(terms)
                times[group][None] = 0
                frequency[group].update(terms.keys())
                held += len(times[group])
                if held > HELD_COUNTS:
                    yield batch_of(times, frequency)
                    times, frequency, held = defaultdict(Counter), defaultdict(Counter), 0
        if times:
            yield batch_of(times, frequency)

    text, lang, source = (F.coalesce(F.col(c), F.lit("")) for c in (text_column, language_column, source_column))
    return (docs.select(text.cast("binary").alias("text"), lang.alias("lang"), source.alias("source")).mapInArrow(count, columns)
            .groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")))


def share(times: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, exact for counts of any size."""
    wide = lambda column: column.cast("decimal(28,0)")
    return F.lit(1) + F.call_function("div", wide(times + 2) * F.lit(SHARES).cast("decimal(10,0)"), wide(total + 2 * terms))


def halved(filled: np.ndarray) -> np.ndarray:
    """Whether each quadrant of two by two is filled anywhere; a side of one stays."""
    for axis in (0, 1):
        if filled.shape[axis] > 1:
            filled = np.logical_or.reduceat(filled, np.arange(0, filled.shape[axis], 2), axis=axis)
    return filled


def differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def pair_sums(shares: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """Sum of differences over all terms for every pair of sources; filled where the first has the smaller number.

    ``shares`` has a row per source and a column per term, 0 where a source lacks
    the term; its share is then that of ``absent``.
    """
    levels = [shares > 0]
    while levels[-1].size > 1:
        levels.append(halved(levels[-1]))
    a = b = term = np.zeros(1, np.int64)
    empty = np.zeros((1, 1), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        filled = levels[depth]
        if depth < len(levels) - 1:
            above = levels[depth + 1]
            by_source, by_term = ([0, 1] if above.shape[axis] < filled.shape[axis] else [0] for axis in (0, 1))
            grow = lambda place, sides: place * len(sides)
            children = [(grow(a, by_source) + x, grow(b, by_source) + y, grow(term, by_term) + z)
                        for x in by_source for y in by_source for z in by_term]
            a, b, term = (np.concatenate(column) for column in zip(*children))
            if len(by_source) > 1:
                empty = empty.repeat(2, 0).repeat(2, 1)[:len(filled), :len(filled)]
        inside = (a <= b) & (b < filled.shape[0]) & (term < filled.shape[1])
        a, b, term = a[inside], b[inside], term[inside]
        some = filled[a, term] | filled[b, term]
        width = np.minimum((term[~some] + 1) << depth, shares.shape[1]) - (term[~some] << depth)
        empty = empty.copy()
        np.add.at(empty, (a[~some], b[~some]), width)
        a, b, term = a[some], b[some], term[some]
    p, q = (np.where(shares[source, term] > 0, shares[source, term], absent[source]) for source in (a, b))
    sums = empty * differences(absent[:, None], absent[None, :])
    np.add.at(sums, (a, b), differences(p, q))
    return sums


def compare_block(block: pa.Table) -> pa.Table:
    """Differences of all pairs of sources over the terms of one block; rows without a term hold absent shares."""
    source, price = block.column("number").to_numpy(), block.column("share").to_numpy()
    terms = block.column("term").combine_chunks().dictionary_encode()
    term = terms.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    sources = np.unique(source[term < 0])
    row = np.searchsorted(sources, source)
    absent = np.zeros(len(sources), np.int64)
    absent[row[term < 0]] = price[term < 0]
    shares = np.zeros((len(sources), max(1, len(terms.dictionary))), np.int64)
    shares[row[term >= 0], term[term >= 0]] = price[term >= 0]
    sums = pair_sums(shares, absent) if len(terms.dictionary) else np.zeros((len(sources),) * 2, np.int64)
    a, b = np.triu_indices(len(sources), 1)
    # Pairs within one group of sources are compared in that group's own block.
    own = np.zeros(len(sources), np.int64)
    own[row] = block.column("own").to_numpy()
    wanted = (own[a] == block.column("first")[0].as_py()) & (own[b] == block.column("second")[0].as_py())
    a, b = a[wanted], b[wanted]
    return pa.table({"lang": pa.repeat(block.column("lang")[0], len(a)), "a": sources[a], "b": sources[b], "value": sums[a, b]})


def pair_values(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, numbers ``a`` < ``b`` of two sources, and the sum of their terms' differences."""
    layout = groups.groupBy("lang").agg(F.max("terms").alias("terms"), F.count("*").alias("sources")).where("terms > 0").select(
        "lang", F.ceil(F.col("sources") / TASK_SOURCES).cast("int").alias("source_blocks"),
        F.ceil(F.col("terms") * F.pow(F.least("sources", F.lit(2 * TASK_SOURCES)), F.lit(2)) / TASK_COMPARISONS)
        .cast("int").alias("term_blocks"))
    counted = cells.join(layout, "lang").select(
        "lang", "number", "term", "share", "source_blocks", F.pmod(F.xxhash64("term"), "term_blocks").cast("int").alias("block"))
    absent = groups.join(layout, "lang").select(
        "lang", "number", F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"), "source_blocks",
        F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("block"))
    return (counted.unionByName(absent)
            .withColumn("own", F.floor(F.col("number") / TASK_SOURCES).cast("int"))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
            .select("lang", "block", F.least("own", "partner").alias("first"), F.greatest("own", "partner").alias("second"),
                    "own", "number", "term", "share")
            .groupBy("lang", "block", "first", "second").applyInArrow(compare_block, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                      source_column: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` compares the source with each other source of its language.
    Part ``term`` lists the ten terms that the source uses more than its language
    does, by difference.  Ranks start from 1, largest value first, ties by item.
    Terms are stretches of letters, A-Z in lower case; a language keeps those in
    at least ten of its texts.  Null texts, languages and sources count as empty
    text.  Sources without kept terms are compared too; where a language has
    none, all values are 0.  An empty table gives an empty result.  The result
    grows with the square of a language's number of sources.
    """
    counts = stored(term_counts(docs, text_column, language_column, source_column))
    kept = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("times").alias("all_times")).where(F.col("docs") >= LEAST_DOCS).drop("docs")
    cells = stored(counts.drop("docs").join(kept, ["lang", "term"]))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_times").alias("all_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = stored(counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
                    .join(languages, "lang", "left").na.fill(0, ["terms", "total", "all_total"])
                    .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
                    .withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))))
    cells = cells.join(groups, ["lang", "source"]).withColumn("share", share(F.col("times"), F.col("total"), F.col("terms")))

    usual = share(F.col("all_times"), F.col("all_total"), F.col("terms"))
    terms = (cells.withColumn("usual", usual).where("share > usual")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value")))

    values = pair_values(cells, groups)
    one = groups.select("lang", "source", F.col("number").alias("own"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = (one.join(other, "lang").where("own != other")
             .withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")})
             .join(values, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all ``documents`` in ``folder`` differ."""
    return source_divergence(read_table(spark, folder, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS times FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
languages AS (SELECT lang, count(*)::HUGEINT AS v, sum(times)::HUGEINT AS n FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT g.lang, g.source, k.term, k.times AS all_times, count(w.term) AS times
  FROM groups g JOIN kept k USING (lang) LEFT JOIN words w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term
  GROUP BY ALL),
shares AS (
  SELECT lang, source, term, times, 1 + 1000000000 * (times + 2)::HUGEINT // (sum(times) OVER (PARTITION BY lang, source) + 2 * v) AS p,
         1 + 1000000000 * (all_times + 2)::HUGEINT // (n + 2 * v) AS q
  FROM counts JOIN languages USING (lang)),
results AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM shares x JOIN shares y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE times > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM results QUALIFY part = 'pair' OR rank <= 10
"""
