"""Shared helpers to run vectorised Python over whole texts inside Spark tasks.

Operators that read texts take any DataFrame and the names of its id and text
columns, and keep nothing else, so further columns of any name do no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.session import checkpoint_root, cut_lineage

# Ids that may be sent to every task.
BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_texts(rows: DataFrame, id_column: str, text_column: str, schema: str,
              compute: Callable[[list, list[bytes]], Iterable[dict[str, list]]]) -> DataFrame:
    """Run ``compute(ids, texts)`` over batches of whole texts.

    Texts arrive as UTF-8 bytes, null as empty.  ``compute`` yields column
    dictionaries that match ``schema``; each becomes one batch of the result.
    """
    source = rows.select(F.col(id_column).alias("id"),
                         F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    target = to_arrow(rows.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in compute(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[field.name], field.type) for field in target], schema=target)

    return source.mapInArrow(run, schema)


def to_arrow(spark: SparkSession, schema: str) -> pa.Schema:
    """The Arrow schema of a Spark schema written as DDL text."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as a compressed table in the shared work folder and read again.

    For large intermediate results that several later steps read; the folder's
    owner clears it like other checkpoints.
    """
    path = f"{checkpoint_root(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def computed_side(ids: DataFrame) -> DataFrame:
    """``ids``, a narrow table, computed once to be joined to texts.

    Up to ``BROADCAST_IDS`` rows are sent to every task, so that the texts need
    not be moved; more are joined by a shuffle.
    """
    ids = cut_lineage(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without(docs: DataFrame, rejected: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ids ``rejected`` lists."""
    return docs.join(computed_side(rejected.select(id_column)), id_column, "left_anti")
