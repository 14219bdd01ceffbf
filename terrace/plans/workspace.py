"""Where jobs put the tables they write: a fresh folder under the cluster's shared checkpoint dir.

Jobs never pick a machine-local temporary folder: on a cluster every executor
must see the same files. The shared folder is the one the session names in
``spark.checkpoint.dir``; each run takes its own sub-folder, so reruns never
collide and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; an error when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/terrace/{job}/{uuid.uuid4().hex}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the shared root and read back.

    What several steps read is computed once. A join with the written table
    shuffles it anew, which lets adaptive execution split a very common key;
    it cannot do so right after an aggregation.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
