"""Data-quality checks.

Checks return rows of ``(table, check, observed, expected, passed)`` computed in
a single aggregation pass per table; ``enforce`` raises when any row failed, so
a pipeline can gate a load the way a scheduler task would fail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["table", "check", "observed", "expected", "passed"]


class CheckFailed(RuntimeError):
    """Raised by ``enforce`` with the failing check rows."""


def _check_row(table: str, check: str, observed, expected, passed):
    return F.struct(F.lit(table).alias("table"), F.lit(check).alias("check"),
                    observed.cast("string").alias("observed"),
                    (expected if not isinstance(expected, str) else F.lit(expected))
                    .cast("string").alias("expected"),
                    passed.alias("passed"))


def _explode_checks(df: DataFrame, checks: list) -> DataFrame:
    return df.select(F.inline(F.array(*checks)))


def check_has_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``has_rows`` row per table: observed row count, expected ``>0``."""
    parts = [df.agg(F.count(F.lit(1)).alias("n"))
             .select(F.inline(F.array(_check_row(name, "has_rows", F.col("n"), ">0", F.col("n") > 0))))
             for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_date_range(df: DataFrame, table: str, col: str, first, last) -> DataFrame:
    """The column's minimum and maximum must *equal* the expected dates."""
    agg = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    lo, hi = F.date_format("lo", "yyyy-MM-dd"), F.date_format("hi", "yyyy-MM-dd")
    return _explode_checks(agg, [
        _check_row(table, f"min_{col}", lo, str(first), lo.eqNullSafe(F.lit(str(first)))),
        _check_row(table, f"max_{col}", hi, str(last), hi.eqNullSafe(F.lit(str(last)))),
    ])


def check_unique(df: DataFrame, table: str, key: list[str], name: str | None = None,
                 distinct_observed: bool = True) -> DataFrame:
    """Distinct non-null key count (observed) must equal the row count (expected)."""
    k = F.struct(*key) if len(key) > 1 else F.col(key[0])
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    agg = df.agg(F.count_distinct(F.when(not_null, k)).alias("d"), F.count(F.lit(1)).alias("n"))
    return _explode_checks(agg, [
        _check_row(table, name or f"unique_{'_'.join(key)}", F.col("d"), F.col("n"), F.col("d") == F.col("n"))])


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding one value everywhere (all-null counts), found in one pass.

    Returns ``column_name, value, rows``; ``value`` is the text of the single
    value, or null when the column is entirely null.
    """
    aggs = []
    for c in df.columns:
        aggs += [F.min(c).cast("string").alias(f"{c}__min"),
                 F.max(c).cast("string").alias(f"{c}__max"),
                 F.count(c).alias(f"{c}__n")]
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    stats = df.agg(*aggs)
    rows = stats.select(F.col("__rows"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("lo"),
                 F.col(f"{c}__max").alias("hi"), F.col(f"{c}__n").alias("n"))
        for c in df.columns])))
    constant = (F.col("n") == 0) | ((F.col("n") == F.col("__rows")) & (F.col("lo") == F.col("hi")))
    return rows.filter(constant).select(
        "column_name", F.when(F.col("n") > 0, F.col("lo")).alias("value"),
        F.col("__rows").alias("rows"))


def audit_counts(df: DataFrame, stages: dict[str, object]) -> DataFrame:
    """Rows per stage in one pass: ``stages`` maps a stage name to a boolean
    column (rows kept by that stage) or ``None`` for all rows."""
    aggs = [(F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(name)
            for name, cond in stages.items()]
    counts = df.agg(*aggs)
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(name).alias("rows")) for name in stages])))


def check_constraints(df: DataFrame, not_null: list[str],
                      max_length: dict[str, int]) -> DataFrame:
    """Declared NOT NULL and length rules, all counted in one pass.

    Returns ``column_name, rule, violations, passed``.  Lengths count Unicode
    characters, not bytes.
    """
    rules = [(c, "not_null", F.col(c).isNull()) for c in not_null]
    rules += [(c, "max_length", F.length(F.col(c)) > F.lit(n)) for c, n in max_length.items()]
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"r{i}").alias("violations"), (F.col(f"r{i}") == 0).alias("passed"))
        for i, (c, rule, _) in enumerate(rules)])))


def check_references(fact: DataFrame, dim: DataFrame, on: dict[str, str]) -> DataFrame:
    """Declared foreign keys as orphans: non-null fact keys missing from ``dim``,
    with their row counts.  The fact side is aggregated before the anti join."""
    fk = list(on)
    keys = (fact.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk]))
            .groupBy(*fk).agg(F.count(F.lit(1)).alias("rows")))
    d = dim.select(*[F.col(v).alias(k) for k, v in on.items()])
    return keys.join(d, on=fk, how="left_anti")


def enforce(checks: DataFrame) -> DataFrame:
    """Raise ``CheckFailed`` if any check row did not pass; return the checks.

    The check rows are small (a few per table), so collecting them is bounded.
    """
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise CheckFailed("data quality check failed: " +
                          "; ".join(str(r.asDict()) for r in failed))
    return checks.sparkSession.createDataFrame(rows, checks.schema)
