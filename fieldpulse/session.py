"""Session settings the jobs depend on: the shared checkpoint folder and output folders.

Lineage is cut with reliable checkpoints in the folder the cluster names as
its checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``); the library never picks a machine-local
folder itself. Job outputs written by the catalog go under the same shared
folder unless ``spark.fieldpulse.output.dir`` names another.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class CheckpointDirUnset(RuntimeError):
    """No shared checkpoint folder is configured on the session."""


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise CheckpointDirUnset(
            "set a shared checkpoint folder (spark.checkpoint.dir or SparkContext.setCheckpointDir)")
    return found


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eager reliable checkpoint into the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.fieldpulse.output.dir", None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "fieldpulse-output")
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job``; nothing is ever overwritten or removed."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)
