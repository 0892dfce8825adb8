"""From raw documents to a training mix, in stages that are written and read again.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last
keep the columns of ``documents``.  A stage works on everything that the one
before it kept, so each stage's output can be inspected, and a run that fails
can be repeated from any of them.

Stages need the columns ``doc_id`` (unique, not null), ``text`` and ``source``; all
others pass through, whatever their names.  Null and empty texts are neither toxic
nor contaminated, are near duplicates of each other, and hold no words to mix, so
that the last stage leaves them out.  Empty tables give empty results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.llm.contamination import contamination
from starstream.llm.mixing import mix_sources
from starstream.llm.personal_data import personal_data, redact
from starstream.llm.simhash import near_duplicates
from starstream.llm.texts import read_table, without
from starstream.llm.toxicity import toxicity
from starstream.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, does not reject."""
    return without(docs, toxicity(docs, read_table(spark, folder, "labels")).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each SimHash group."""
    return without(docs, near_duplicates(docs, shingle_words=3, max_bits=2).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in passages of ``benchmark``."""
    return without(docs, contamination(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = redact(docs, personal_data(docs))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with ``taken``: their words in it, repeats counted.

    ``taken`` replaces a column of that name.
    """
    return docs.drop("taken").join(mix_sources(docs).where("taken > 0").select("doc_id", "taken"), "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over ``documents`` of ``folder``; each is written under the shared work folder."""
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{target}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
