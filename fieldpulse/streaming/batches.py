"""Exactly-once output of ``foreachBatch`` micro-batches without overwriting anything.

A micro-batch ``N`` writes into ``<root>/batch_id=N/attempt=<id>/``. If a
restart replays batch ``N`` and a committed attempt (one with a
``_SUCCESS`` marker) already exists, the replay writes nothing; otherwise it
writes a fresh attempt. Readers use one committed attempt per batch, so a
batch is counted once however often it runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def as_stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob matching only it."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    head, name = os.path.split(path)
    return os.path.join(head, f"[{name[0]}]{name[1:]}")


def committed_attempts(spark: SparkSession, root: str) -> list[str]:
    """One committed attempt folder per batch id under ``root`` (the smallest attempt name)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    chosen = []
    for b in sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()):
        if not b.startswith("batch_id="):
            continue
        done = []
        for a in fs.listStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, b))):
            name = a.getPath().getName()
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, b, name, "_SUCCESS"))
            if name.startswith("attempt=") and fs.exists(marker):
                done.append(name)
        if done:
            chosen.append(os.path.join(root, b, sorted(done)[0]))
    return chosen


def batch_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    prefix = os.path.join(root, f"batch_id={batch_id}")
    return any(c.startswith(prefix + os.sep) for c in committed_attempts(spark, root))


def write_batch_once(spark: SparkSession, df: DataFrame, root: str, batch_id: int,
                     partition_by=None) -> bool:
    """Writes ``df`` as batch ``batch_id`` unless that batch is already committed; True if written."""
    if batch_committed(spark, root, batch_id):
        return False
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(root, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}"))
    return True


def read_batches(spark: SparkSession, root: str, schema, first: int = 0, last: int | None = None) -> DataFrame:
    """Union of the committed attempts of batches ``first`` to ``last`` under ``root`` (empty with ``schema`` when none).

    Columns that are partition folders keep the type that ``schema`` declares, so a session id such as 0012 stays as it is.
    """
    paths = [p for p in committed_attempts(spark, root) if first <= _batch_id(p) and (last is None or _batch_id(p) <= last)]
    if not paths:
        return spark.createDataFrame([], schema)
    names = schema.fieldNames() if isinstance(schema, StructType) else StructType.fromDDL(schema).fieldNames()
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*names)


def _batch_id(attempt: str) -> int:
    return int(os.path.basename(os.path.dirname(attempt)).split("=", 1)[1])
