"""Order-dependent steps per key that survive a key holding most of the rows.

``lag``/``lead`` over ``Window.partitionBy(key)`` put every row of a key into one
task.  Here the key is split into ordered buckets (for example the hour of the
event time): the window runs per (key, bucket), and only the first or last row
of each bucket needs a value from a neighbouring bucket.  That value comes from
a per-bucket summary (one row per key and bucket), whose own window is small.
``bucket`` must never decrease along ``order``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _neighbour(df: DataFrame, key: list[str], bucket: Column, order: list[str], value: str,
               out: str, forward: bool) -> DataFrame:
    b = "_bucket"
    data = df.withColumn(b, bucket)
    w = Window.partitionBy(*key, b).orderBy(*order)
    edge = F.row_number().over(
        w if not forward else Window.partitionBy(*key, b).orderBy(*[F.col(o).desc() for o in order]))
    local = data.withColumns({
        out: (F.lead(value).over(w) if forward else F.lag(value).over(w)),
        "_edge": edge == 1,
    })
    pick = F.min if forward else F.max
    summary = (data.groupBy(*key, b)
               .agg(pick(F.struct(*[F.col(o) for o in order], F.col(value).alias("_v"))).alias("_s")))
    wb = Window.partitionBy(*key).orderBy(b)
    carry = summary.select(
        *key, b,
        (F.lead("_s._v").over(wb) if forward else F.lag("_s._v").over(wb)).alias("_carry"))
    return (local.join(carry, on=[*key, b], how="left")
            .withColumn(out, F.when(F.col("_edge"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_edge", "_carry", b))


def previous_value(df: DataFrame, key: list[str], bucket: Column, order: list[str],
                   value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``."""
    return _neighbour(df, key, bucket, order, value, out, forward=False)


def next_value(df: DataFrame, key: list[str], bucket: Column, order: list[str],
               value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in ``order``."""
    return _neighbour(df, key, bucket, order, value, out, forward=True)
