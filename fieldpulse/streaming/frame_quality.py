"""Clean and bad frame counts per practice while frames stream in.

Every micro-batch (via ``foreachBatch``):

1. adds its distinct raw rows, with how often each came, to a frame store
   partitioned by ``session_id``;
2. counts rows, bad times and missing positions per session, and the clean
   rows that no earlier batch has stored. Only the stored rows of the
   practices in the batch are read for this, so re-sends are recognised
   across batches and the cost of a batch does not grow with the season.

The rows are compared in all columns and none is forgotten, so the counts are exact.

Each write happens once per batch id (see :mod:`fieldpulse.streaming.batches`)
and the stream keeps its progress in a checkpoint folder, so a restart
neither loses nor double-counts rows. The final table sums the batches:
``ok`` is the distinct clean rows and ``duplicate`` the remaining clean rows.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fieldpulse.operators.frames import STATUS_BAD_TIME, STATUS_NO_POSITION, STATUS_OK, count_copies
from fieldpulse.sources.schemas import FRAME_COLUMNS, TRACKING_FRAMES
from fieldpulse.streaming.batches import as_stream_source, read_batches, write_batch_once

COUNTS_SCHEMA = "session_id string, rows long, ok long, bad_time long, no_position long, clean long"
STORE_SCHEMA = StructType([*TRACKING_FRAMES.fields, StructField("copies", LongType()), StructField("status", StringType())])


def _new_clean_rows(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Clean rows of a batch that are not among the ``earlier`` ones; NULLs are equal."""
    same = reduce(lambda a, b: a & b, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in FRAME_COLUMNS))
    return rows.where(F.col("status") == STATUS_OK).alias("new").join(earlier.alias("old"), same, "left_anti")


def start(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
          available_now: bool = True):
    """Starts the streaming query and returns it. ``source`` is a folder (or glob) of Parquet frame files."""
    store_root, counts_root = os.path.join(out_dir, "frames"), os.path.join(out_dir, "counts")

    def process(batch: DataFrame, batch_id: int) -> None:
        # One practice meets in one task, which so writes one file per practice.
        rows = count_copies(batch.repartition("session_id")).drop("ts_parsed")
        write_batch_once(spark, rows, store_root, batch_id, partition_by=["session_id"])
        rows = read_batches(spark, store_root, STORE_SCHEMA, batch_id, batch_id)
        first = rows.where(F.col("status") == STATUS_OK)
        if batch_id:
            sessions = [r.session_id for r in rows.select("session_id").distinct().collect()]
            earlier = read_batches(spark, store_root, STORE_SCHEMA, 0, batch_id - 1)
            first = _new_clean_rows(rows, earlier.where(F.col("session_id").isin(sessions)))
        copies = {name: F.sum(F.when(F.col("status") == status, F.col("copies")).otherwise(0)).alias(name)
                  for name, status in (("bad_time", STATUS_BAD_TIME), ("no_position", STATUS_NO_POSITION), ("clean", STATUS_OK))}
        counts = rows.groupBy("session_id").agg(F.sum("copies").alias("rows"), *copies.values())
        ok = first.groupBy("session_id").agg(F.count(F.lit(1)).alias("ok"))
        write_batch_once(spark, counts.join(ok, "session_id", "left"), counts_root, batch_id)

    reader = spark.readStream.schema(TRACKING_FRAMES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    w = (reader.parquet(as_stream_source(spark, source)).writeStream.foreachBatch(process)
         .option("checkpointLocation", os.path.join(out_dir, "_progress")))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per session: rows and the rows of each status, from the committed batches."""
    counts = read_batches(spark, os.path.join(out_dir, "counts"), COUNTS_SCHEMA).groupBy("session_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "ok", "bad_time", "no_position", "clean")])
    return counts.select("session_id", "rows", "ok", "bad_time", "no_position", (F.col("clean") - F.col("ok")).alias("duplicate"))


def run_to_completion(spark: SparkSession, source: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes everything available in ``source`` and returns the final counts."""
    start(spark, source, out_dir, max_files_per_trigger).awaitTermination()
    return result(spark, out_dir)
