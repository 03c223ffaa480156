"""Jobs that write: intake split, sheet store, session appends, streams, and approximate reports."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from fieldpulse.operators import frames as FR
from fieldpulse.operators import reports as RE
from fieldpulse.operators import roster as RO
from fieldpulse.operators import routes as RT
from fieldpulse.plans import appends, catalog, jobs
from fieldpulse.plans.query_sql import statements
from fieldpulse.sources import MissingColumnsError, readers
from fieldpulse.sources.schemas import TRACKING_FRAMES
from fieldpulse.streaming import frame_quality, route_metrics as stream_routes


def test_intake_split_writes_every_row_once(spark, data_dir, scratch):
    path = f"{data_dir}/odd/tracking_frames.parquet"
    got = jobs.split_intake(spark, path, scratch)
    total = readers.scan_tracking(spark, path).count()
    assert got.count() == total
    clean = spark.read.parquet(f"{scratch}/frames/table=clean")
    quarantine = spark.read.parquet(f"{scratch}/frames/table=quarantine")
    assert clean.where("status <> 'ok'").count() == 0
    assert quarantine.where("status = 'ok'").count() == 0
    counts = {r.status: r.rows for r in spark.read.parquet(f"{scratch}/status_counts").collect()}
    assert sum(counts.values()) == total and set(counts) == set(FR.STATUSES)
    # exactly one copy of each identical clean row is ok
    dupes = clean.groupBy(*[c for c in clean.columns if c != "status"]).count().where("count > 1").count()
    assert dupes == 0


def test_missing_required_column_fails(spark, scratch):
    spark.createDataFrame([(1, "x")], "college_gsis_id long, player_name string").write.parquet(f"{scratch}/p")
    with pytest.raises(MissingColumnsError):
        readers.read_roster(spark, f"{scratch}/p")


def test_position_sheets_store_is_partitioned_by_group(spark, data_dir, scratch):
    got = jobs.store_position_sheets(spark, f"{data_dir}/odd/position_sheets.parquet", f"{scratch}/sheets")
    folders = {d for d in os.listdir(f"{scratch}/sheets") if d.startswith("position_group=")}
    assert folders == {f"position_group={g}" for g in [r.position_group for r in got.select("position_group").distinct().collect()]}
    pruned = readers.read_position_sheets(spark, f"{scratch}/sheets", groups=["WR"])
    assert "PartitionFilters: [isnotnull(position_group" in pruned._jdf.queryExecution().executedPlan().toString() or \
        pruned.where("position_group <> 'WR'").count() == 0


def test_roster_export_writes_every_group_once(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    got = jobs.export_roster_routes(spark, f"{d}/tracking_frames.parquet", f"{d}/position_sheets.parquet",
                                    f"{scratch}/export")
    groups = {r.position_group for r in got.select("position_group").distinct().collect()}
    folders = {d.split("=", 1)[1] for d in os.listdir(f"{scratch}/export") if d.startswith("position_group=")}
    assert folders == groups
    from fieldpulse.sources.sinks import read_routes_by_position

    back = read_routes_by_position(spark, f"{scratch}/export")
    direct = RO.roster_route_metrics(RT.route_metrics(readers.scan_tracking(spark, f"{d}/tracking_frames.parquet")),
                                     readers.read_position_sheets(spark, f"{d}/position_sheets.parquet"))
    assert back.count() == direct.count() > 0
    assert back.exceptAll(direct.select(*back.columns)).count() == 0


def _ids(df):
    return {r.session_id for r in df.select("session_id").distinct().collect()}


def test_session_append_resumes_and_replaces(spark, data_dir, scratch):
    d = f"{data_dir}/odd"
    frames, sheets = f"{d}/tracking_frames.parquet", f"{d}/position_sheets.parquet"
    sessions = readers.scan_tracking(spark, frames).select("session_id").distinct()
    first = sessions.orderBy("session_id").limit(1)
    table = f"{scratch}/table"
    # an older table written with fewer columns
    old = appends.session_routes(readers.scan_tracking(spark, frames), readers.read_position_sheets(spark, sheets),
                                 first).drop("waste_ratio")
    appends.append_sessions(old, first, table)
    assert _ids(appends.current_loads(spark, table)) == _ids(first)
    partial = appends.read_route_table(spark, table)
    assert partial.where("waste_ratio is not null").count() == 0
    # a rerun resumes: only the missing sessions are loaded
    appends.load_sessions(spark, frames, sheets, table)
    assert _ids(appends.current_loads(spark, table)) == _ids(sessions)
    # reloading every session replaces rows rather than adding to them
    result = appends.load_sessions(spark, frames, sheets, table, reload=True)
    expected = duckdb_result(d, statements()["roster_route_metrics"])
    assert_same_rows(result, expected)


def _renamed_sessions(spark, d, path):
    """The frames with made-up session ids that look like a number and a path, and a practice without routes."""
    frames = readers.scan_tracking(spark, f"{d}/tracking_frames.parquet")
    a, b = [r[0] for r in frames.select("session_id").distinct().orderBy("session_id").limit(2).collect()]
    renamed = frames.replace({a: "0012", b: "2024:P1"}, subset=["session_id"])
    still = renamed.limit(5).withColumn("session_id", F.lit("still"))
    renamed.unionByName(still).write.parquet(path)
    return path


def test_session_append_keeps_odd_session_ids_and_empty_practices(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    frames, sheets = _renamed_sessions(spark, d, f"{scratch}/frames"), f"{d}/position_sheets.parquet"
    table = f"{scratch}/table"
    result = appends.load_sessions(spark, frames, sheets, table)
    expected = RO.roster_route_metrics(RT.route_metrics(readers.scan_tracking(spark, frames)),
                                       readers.read_position_sheets(spark, sheets)).select(*result.columns)
    assert {"0012", "2024:P1"} <= _ids(result)
    assert result.count() == expected.count() and result.exceptAll(expected).count() == 0
    assert "still" in _ids(appends.current_loads(spark, table)) - _ids(result)
    # a session that has lost all its routes loses its rows when it is loaded again
    lost = spark.createDataFrame([("0012",)], "session_id string")
    gone = f"{scratch}/fewer"
    readers.scan_tracking(spark, frames).where("session_id <> '0012'").write.parquet(gone)
    again = appends.load_sessions(spark, gone, sheets, table, sessions=lost, reload=True)
    assert _ids(again) == _ids(result.where("session_id <> '0012'")) and "0012" not in _ids(again)


def test_streaming_route_metrics_keep_odd_session_ids(spark, data_dir, scratch):
    frames = _renamed_sessions(spark, f"{data_dir}/sf0.001", f"{scratch}/frames")
    got = stream_routes.run_to_completion(spark, frames, f"{scratch}/stream", max_files_per_trigger=1)
    expected = RT.route_metrics(readers.scan_tracking(spark, frames)).select(*got.columns)
    assert {"0012", "2024:P1"} <= _ids(got)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_copies_are_counted_by_status(spark):
    """Made-up frames: a triple copy, a repeated row with a NULL, one without a time, one without a place."""
    good = ("S", "1", "Drive 1", "2024-01-01T10:00:00.000", 1.0, 2.0, None, 0.0, 0.0)
    rows = [good] * 3 + [good[:3] + ("NA",) + good[4:]] * 2 + [good[:4] + (None,) + good[5:]] * 2
    frames = spark.createDataFrame(rows, TRACKING_FRAMES)
    counts = {r.status: r["count"] for r in FR.classify_frames(frames).groupBy("status").count().collect()}
    assert counts == {"ok": 1, "duplicate": 2, "bad_time": 2, "no_position": 2}
    many = frames.limit(1).crossJoin(spark.range(1_000_000)).drop("id")
    assert FR.classify_frames(many).where("status = 'duplicate'").count() == 999_999


def test_tasks_that_count_copies_grow_with_the_frames(spark, data_dir, monkeypatch):
    frames = readers.scan_tracking(spark, f"{data_dir}/sf0.001/tracking_frames.parquet")
    assert frames.count() > 4000
    monkeypatch.setattr(FR, "CLASSIFIED_PER_TASK", 400)
    per_task = FR.classify_frames(frames).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(per_task) > 10 and max(r["count"] for r in per_task) < 800


def test_a_player_on_two_sheets_counts_in_both(spark):
    """Made-up sheets; one of them is not among the usual ten."""
    sheets = spark.createDataFrame([(1, "A", "WR"), (1, "A", "QB"), (1, "A", "QB"), (None, "B", "WR")],
                                   "college_gsis_id long, player_name string, position_group string")
    assert sorted(r.position_group for r in RO.sheet_players(sheets).collect()) == ["QB", "WR"]


def _split_into_files(spark, src, folder, parts, seed=5, first=0, last=None):
    """Writes files ``first..last`` of the table cut into ``parts`` shuffled pieces.

    Shuffling puts late and re-sent rows into later files than their neighbours.
    """
    table = pq.read_table(src).to_pandas().sample(frac=1.0, random_state=seed)
    os.makedirs(folder, exist_ok=True)
    chunk = (len(table) + parts - 1) // parts
    for i in range(first, parts if last is None else last):
        table.iloc[i * chunk:(i + 1) * chunk].to_parquet(f"{folder}/part-{i:03d}.parquet", index=False)


def test_streaming_route_metrics_equal_batch_after_restart(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    src, out = f"{scratch}/incoming", f"{scratch}/stream"
    # the first run sees two files; the rerun on the same checkpoint sees the other two arrive
    _split_into_files(spark, f"{d}/tracking_frames.parquet", src, 4, last=2)
    stream_routes.run_to_completion(spark, src, out, max_files_per_trigger=1)
    _split_into_files(spark, f"{d}/tracking_frames.parquet", src, 4, first=2)
    got = stream_routes.run_to_completion(spark, src, out, max_files_per_trigger=1)
    assert_same_rows(got, duckdb_result(d, statements()["route_metrics"]))


def test_streaming_frame_quality_counts(spark, data_dir, scratch):
    d = f"{data_dir}/odd"
    src = f"{scratch}/incoming"
    _split_into_files(spark, f"{d}/tracking_frames.parquet", src, 3)
    got = frame_quality.run_to_completion(spark, src, f"{scratch}/q", max_files_per_trigger=1)
    assert_same_rows(got, duckdb_result(d, statements()["streaming_frame_quality"]))


def test_streaming_frame_quality_knows_rows_of_earlier_runs(spark, scratch):
    """Made-up frames; a row with a NULL is sent again in a later run, which needs no state but the stored frames."""
    row = ("0012", "1", "Drive 1", "2024-01-01T10:00:00.000", 1.0, 2.0, None, 0.0, 0.0)
    other = row[:4] + (3.0,) + row[5:]
    for sent in ([row, row], [row, other, row[:3] + ("NA",) + row[4:]]):
        spark.createDataFrame(sent, TRACKING_FRAMES).write.mode("append").parquet(f"{scratch}/incoming")
        got = frame_quality.run_to_completion(spark, f"{scratch}/incoming", f"{scratch}/q")
    assert [tuple(r) for r in got.collect()] == [("0012", 5, 2, 1, 0, 2)]
    assert not any("state" in folders for _, folders, _ in os.walk(f"{scratch}/q"))


def test_streaming_route_metrics_store_one_file_per_practice_and_batch(spark, data_dir, scratch):
    frames = f"{data_dir}/sf0.01/tracking_frames.parquet"
    stream_routes.run_to_completion(spark, frames, f"{scratch}/stream")
    stored = [name for _, _, names in os.walk(f"{scratch}/stream/frames") for name in names if name.endswith(".parquet")]
    assert len(stored) == readers.scan_tracking(spark, frames).select("session_id").distinct().count()


def test_approximate_player_count_bounds(spark, data_dir):
    d = f"{data_dir}/sf0.1"
    frames = readers.scan_tracking(spark, f"{d}/tracking_frames.parquet")
    exact = {r.session_id: r.n for r in frames.groupBy("session_id").agg(F.countDistinct("gsis_id").alias("n")).collect()}
    for r in RE.approx_tracked_player_count(frames).collect():
        n = exact[r.session_id]
        assert r.players_est == n if n < 100 else abs(r.players_est - n) <= 0.05 * n


def test_approximate_speed_quantiles_rank_error(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    annotated = catalog._annotated(spark, d)
    sheets = readers.read_position_sheets(spark, f"{d}/position_sheets.parquet")
    got = {r.position_group: r for r in RE.approx_route_speed_quantiles(RT.route_frames(annotated), sheets).collect()}
    from fieldpulse.operators.roster import sheet_players

    speeds = (RT.route_frames(annotated).where("speed is not null")
              .join(sheet_players(sheets).select("gsis_id", "position_group"), "gsis_id")
              .groupBy("position_group").agg(F.sort_array(F.collect_list("speed")).alias("v")).collect())
    for r in speeds:
        v, n = r.v, len(r.v)
        assert got[r.position_group].frames == n
        for name, q in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            est = getattr(got[r.position_group], name)
            lo = sum(1 for x in v if x < est)
            hi = sum(1 for x in v if x <= est)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r.position_group, name)
