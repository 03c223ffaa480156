"""Route metrics kept current while frames stream in.

Every micro-batch (via ``foreachBatch``):

1. appends its raw frames to a frame store partitioned by ``session_id``,
   one file per practice and batch;
2. recomputes route metrics, with the batch route chain, for exactly the
   ``(session_id, gsis_id)`` players the batch touched, from its frames and
   those that earlier batches stored for them: a re-sent frame is removed by the chain's de-duplication
   and a late frame falls into its place, possibly splitting or changing
   routes already reported;
3. writes the recomputed rows and the list of players it recomputed.

The result table is updatable: a player's current rows are those of the
latest batch that recomputed the player. Each write happens once per batch
id (:mod:`fieldpulse.streaming.batches`) and the stream keeps its progress in
a checkpoint folder, so a restart neither loses nor double-counts frames.
Route ids are numbered per player and session, so recomputing whole players
gives the same rows as the batch job on the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.config import DEFAULT_THRESHOLDS, RouteThresholds
from fieldpulse.operators import routes as RT
from fieldpulse.sources.schemas import FRAME_COLUMNS, ROUTE_METRICS_COLUMNS, TRACKING_FRAMES
from fieldpulse.streaming.batches import as_stream_source, read_batches, write_batch_once

KEYS_SCHEMA = "session_id string, gsis_id string, batch_id long"
ROWS_SCHEMA = ("session_id string, gsis_id string, drill_type string, route_id long, frames long, "
               "duration double, avg_speed double, p75_speed double, max_speed double, p95_accel double, "
               "max_accel double, total_disp double, net_disp double, extraneous_dist double, "
               "waste_ratio double, batch_id long")


def start(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
          available_now: bool = True, t: RouteThresholds = DEFAULT_THRESHOLDS):
    store_root = os.path.join(out_dir, "frames")
    rows_root, keys_root = os.path.join(out_dir, "rows"), os.path.join(out_dir, "keys")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(spark, batch.select(*FRAME_COLUMNS).repartition("session_id"), store_root, batch_id,
                         partition_by=["session_id"])
        stored = read_batches(spark, store_root, TRACKING_FRAMES, batch_id, batch_id)
        touched = stored.select("session_id", "gsis_id").distinct()
        if batch_id:
            # session_id is a partition folder, so only the touched practices are read
            sessions = [r.session_id for r in touched.select("session_id").distinct().collect()]
            earlier = read_batches(spark, store_root, TRACKING_FRAMES, 0, batch_id - 1)
            earlier = earlier.where(F.col("session_id").isin(sessions))
            stored = stored.unionByName(earlier.join(touched, ["session_id", "gsis_id"], "left_semi"))
        routes = RT.route_metrics(stored, t).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_batch_once(spark, routes, rows_root, batch_id)
        write_batch_once(spark, touched.select("session_id", "gsis_id",
                                               F.lit(batch_id).cast("long").alias("batch_id")),
                         keys_root, batch_id)

    reader = spark.readStream.schema(TRACKING_FRAMES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    w = (reader.parquet(as_stream_source(spark, source)).writeStream.foreachBatch(process)
         .option("checkpointLocation", os.path.join(out_dir, "_progress")))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current route table: each player's rows from the latest batch that recomputed it."""
    keys = read_batches(spark, os.path.join(out_dir, "keys"), KEYS_SCHEMA)
    latest = keys.groupBy("session_id", "gsis_id").agg(F.max("batch_id").alias("batch_id"))
    rows = read_batches(spark, os.path.join(out_dir, "rows"), ROWS_SCHEMA)
    return rows.join(latest, ["session_id", "gsis_id", "batch_id"], "left_semi").select(*ROUTE_METRICS_COLUMNS)


def run_to_completion(spark: SparkSession, source: str, out_dir: str,
                      max_files_per_trigger: int | None = None,
                      t: RouteThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    start(spark, source, out_dir, max_files_per_trigger, t=t).awaitTermination()
    return result(spark, out_dir)
