"""Relational building blocks shared by the pipelines.

Everything here is a ``DataFrame -> DataFrame`` transform built from native
expressions.  Per-key choices ("first row", "one name per id") are aggregates
with a total order, not windows: an aggregate combines map-side, so a key that
holds a third of all rows is reduced inside every task before the shuffle,
whereas a window would pull all of that key's rows into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starstream.session import cut_lineage


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


# ---------------------------------------------------------------- projections

def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename in one projection; names with spaces are fine."""
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def add_null_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Add typed null placeholder columns."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in types.items()})


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Promote a struct column's fields to top-level columns, keeping the others."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, f"{col}.*")


# ------------------------------------------------------------------ filters

def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Conjunctive equality filter (pushed down to the scan by the optimizer)."""
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in values.items()])
    return df.filter(cond)


def drop_sentinel(df: DataFrame, cols: list[str], value: str = "00000") -> DataFrame:
    """Drop rows whose id columns hold the sentinel; null ids go too."""
    return df.filter(reduce(lambda a, b: a & b,
                            [F.col(c).isNotNull() & (F.col(c) != F.lit(value)) for c in cols]))


def require_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where every named column is present."""
    return df.dropna(how="any", subset=cols)


def drop_incomplete(df: DataFrame, empty_is_missing: bool = False) -> DataFrame:
    """Drop rows with a null (and optionally an empty text value) in any column."""
    if not empty_is_missing:
        return df.dropna(how="any")
    strings = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    bad = [F.col(c).isNull() | (F.col(c) == "") if c in strings else F.col(c).isNull()
           for c in df.columns]
    return df.filter(~reduce(lambda a, b: a | b, bad))


def fill_nulls(df: DataFrame, value, cols: list[str] | None = None) -> DataFrame:
    """Replace nulls; only columns of the value's type change."""
    return df.fillna(value, subset=cols)


def filter_members(df: DataFrame, col: str, allowed: list) -> DataFrame:
    """Keep rows whose column is one of ``allowed`` (exact match)."""
    return df.filter(F.col(col).isin(allowed))


# ------------------------------------------------------------- aggregations

def row_count(df: DataFrame) -> DataFrame:
    """``COUNT(*)`` as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows that differ in at least one selected column (nulls compare equal)."""
    return (df.select(*cols) if cols else df).distinct()


def first_by_key(df: DataFrame, key: list[str], order: list, keep: list[str] | None = None) -> DataFrame:
    """One row per key: the row smallest in ``order``; remaining ties go to the
    smallest kept values, so the result never depends on task scheduling."""
    keep = keep or [c for c in df.columns if c not in key]
    ordered = F.min(F.struct(*[o.alias(f"_o{i}") if isinstance(o, Column) else F.col(o).alias(f"_o{i}")
                               for i, o in enumerate(order)],
                             *[F.col(c).alias(c) for c in keep])).alias("_best")
    return df.groupBy(*key).agg(ordered).select(*key, *[F.col(f"_best.{c}").alias(c) for c in keep])


def last_by_key(df: DataFrame, key: list[str], order: list, keep: list[str] | None = None) -> DataFrame:
    """One row per key: the row largest in ``order``; remaining ties go to the
    largest kept values."""
    keep = keep or [c for c in df.columns if c not in key]
    ordered = F.max(F.struct(*[o.alias(f"_o{i}") if isinstance(o, Column) else F.col(o).alias(f"_o{i}")
                               for i, o in enumerate(order)],
                             *[F.col(c).alias(c) for c in keep])).alias("_best")
    return df.groupBy(*key).agg(ordered).select(*key, *[F.col(f"_best.{c}").alias(c) for c in keep])


# The first row per key within a batch, as the row-at-a-time loaders kept it.
keep_first = first_by_key
# One row per station id or date, the survivor chosen by a total order.
dedup_by_key = first_by_key


def count_distinct_with_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact distinct values per column, null counted as one value when present.

    All columns are handled in one scan: each row is unpivoted into
    ``(column_name, value)`` pairs, which are de-duplicated (map-side first)
    and then counted per column.  A column of an empty table has 0.
    """
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])))
    counts = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return names.join(counts, "column_name", "left").fillna(0)


def group_count(df: DataFrame, keys: list[str], col: str, alias: str = "count") -> DataFrame:
    """Non-null count of ``col`` per group."""
    return df.groupBy(*keys).agg(F.count(col).alias(alias))


def group_facts(df: DataFrame, by: list[str], fact: str, result_type: str | None = None) -> DataFrame:
    """``max_<fact>``, ``min_<fact>`` and ``average_<fact>`` per group."""
    mx, mn = F.max(fact), F.min(fact)
    if result_type:
        mx, mn = mx.cast(result_type), mn.cast(result_type)
    return df.groupBy(*by).agg(mx.alias(f"max_{fact}"), mn.alias(f"min_{fact}"),
                               F.avg(F.col(fact).cast("double")).alias(f"average_{fact}"))


def column_range(df: DataFrame, col: str) -> DataFrame:
    """Global minimum and maximum of a column, as one row."""
    return df.agg(F.min(col).alias("min"), F.max(col).alias("max"))


# ------------------------------------------------------------ sorts, limits

def sort_rows(df: DataFrame, cols: list) -> DataFrame:
    """Global ascending sort (range-partitioned by Spark)."""
    return df.orderBy(*cols)


def preview(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows in a repeatable order, numbered 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    ``n`` rows per partition, so no full sort or shuffle of the input happens.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def read_partition(df: DataFrame, key: dict, clustering: list[str]) -> DataFrame:
    """One partition key's rows in clustering order."""
    return filter_equals(df, **key).orderBy(*clustering)


# -------------------------------------------------------------- set ops

def union_layouts(frames: list[DataFrame], mappings: list[dict[str, str] | None]) -> DataFrame:
    """``UNION ALL`` of differently named layouts: rename each, pad the missing
    columns with typed nulls, align by name."""
    renamed = [project_rename(f, m) if m else f for f, m in zip(frames, mappings)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), renamed)


def union_roles(frames: list[DataFrame], roles: list[list[dict[str, str]]]) -> DataFrame:
    """Distinct union of several role column groups of several tables.

    ``roles[i]`` lists, for ``frames[i]``, one mapping per role from output name
    to input column.  Each table is scanned once: its roles become an array of
    structs that ``inline`` turns into rows.
    """
    parts = []
    for df, role_maps in zip(frames, roles):
        structs = [F.struct(*[F.col(f"`{src}`").alias(dst) for dst, src in m.items()])
                   for m in role_maps]
        parts.append(df.select(F.inline(F.array(*structs))))
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


# ---------------------------------------------------------------- row ids

def unique_id(col: str = "id"):
    """Unique 64-bit row id with gaps (cheap, no shuffle); depends on partitioning."""
    return F.monotonically_increasing_id().alias(col)


def sequence_id(df: DataFrame, col: str = "id", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` without a single-partition window.

    Each row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the upper bits, position in
    the lower 33).  Partition sizes are counted, turned into offsets over a table
    with one row per partition, and added back.  The input is checkpointed first
    so both passes see identical partitions.
    """
    tagged = cut_lineage(df.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumns({
        "_pid": F.shiftright(F.col("_mid"), 33),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    # One row per input partition: a proven bound, so broadcasting it is safe.
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(col, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + F.lit(start))
            .drop("_mid", "_pid", "_pos", "_off"))


def route_neighbours(stops: DataFrame, line: str, station: str, order: str) -> DataFrame:
    """Order each line's stations; the previous one is direction ``a``, the next ``b``.

    Input must already hold one row per (line, station).  The window is per line;
    a transit network's station list is a small fixed reference table.
    """
    w = Window.partitionBy(line).orderBy(order, station)
    return stops.select(
        line, station,
        F.row_number().over(w).cast("int").alias("position"),
        F.lag(station).over(w).alias("prev_station_id"),
        F.lead(station).over(w).alias("next_station_id"),
    )
