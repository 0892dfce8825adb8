"""Session helpers: recommended settings and the shared work folder.

Jobs that write tables, streaming checkpoints or lineage cuts need a folder every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session, never invented here.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Settings a job over this library benefits from.  ``configure`` only fills in
# what the session has not already chosen.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` where the session has no setting, and ``overrides`` always."""
    unset = {key: value for key, value in RECOMMENDED_CONF.items() if spark.conf.get(key, None) is None}
    for key, value in {**unset, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def input_tag(folder: str) -> str:
    """A short stable tag for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def work_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Output folder of ``job`` run over the tables in ``folder``.

    The same job over the same input always lands in the same place, so a rerun
    replaces its earlier output and a streaming job resumes from its checkpoint.
    """
    return f"{checkpoint_root(spark)}/starstream/{job}/{input_tag(folder)}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage.

    Used where a later step must see exactly the same rows as an earlier one
    (ids assigned from partition positions, iterative folds).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
