"""Source readers and small operators of the frame intake."""

from pyspark.sql import functions as F

from fieldpulse.operators import kinematics, routes
from fieldpulse.sources import readers, schemas
from fieldpulse.sources.schemas import TRACKING_FRAMES
from trajectories import track


def test_roster_csv_with_byte_order_mark_and_blanks(spark, scratch):
    # made-up roster lines in the delimited layout of a statistics export
    names = [f.name for f in schemas.PROSPECTS.fields]
    rows = []
    for i, (name, pos, rnd) in enumerate([("Jo O'Hara", "WR", "3"), ("Al Bee", "OT", ""), ("Cy Dee", "QB", "NA")]):
        values = {n: "" for n in names}
        values.update(college_gsis_id=str(196601 + i), rookie_season="2024", player_name=name, position=pos,
                      draft_season="2024", draft_round=rnd, total_snaps=str(100 * i), rushing_yards="-3")
        rows.append(",".join(values[n] for n in names))
    path = f"{scratch}/roster.csv"
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write(",".join(names) + "\n" + "\n".join(rows) + "\n")
    got = sorted(readers.read_roster_csv(spark, path).collect())
    assert [(r.college_gsis_id, r.gsis_id, r.position, r.player_name) for r in got] == [
        (196601, "196601", "WR", "Jo O'Hara"), (196602, "196602", "OT", "Al Bee"), (196603, "196603", "QB", "Cy Dee")]


def test_order_frames_numbers_drills_as_text(spark):
    df = spark.createDataFrame(track(3, drill="Drive 2") + track(2, drill="Drive 10"), TRACKING_FRAMES)
    drive = df.withColumn("ts", F.to_timestamp("ts"))
    got = [(r.drill_type, r.frame_no) for r in kinematics.order_frames(drive).orderBy("frame_no").collect()]
    assert got == [("Drive 10", 1), ("Drive 10", 2), ("Drive 2", 3), ("Drive 2", 4), ("Drive 2", 5)]


def test_player_route_metrics_keeps_one_player(spark):
    df = spark.createDataFrame(track(20) + track(20, player="200"), TRACKING_FRAMES)
    got = routes.player_route_metrics(df, "200").collect()
    assert [r.gsis_id for r in got] == ["200"]
