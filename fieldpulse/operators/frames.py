"""Frame intake: parsing, classification, drive-drill selection and inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.config import DEFAULT_THRESHOLDS, DRIVE_DRILLS, RouteThresholds
from fieldpulse.functions.columns import match_drill_family, parse_frame_time
from fieldpulse.sources.schemas import FRAME_COLUMNS

PLAYER_KEY = ("session_id", "gsis_id")
#: Frames that one task of the route chain takes on average; sorted and with all derived columns they need some 100 MB.
FRAMES_PER_TASK = 100_000
#: Frames that one task classifies on average. It only counts copies, so it takes more of them.
CLASSIFIED_PER_TASK = 250_000

STATUS_OK = "ok"
STATUS_BAD_TIME = "bad_time"
STATUS_NO_POSITION = "no_position"
STATUS_DUPLICATE = "duplicate"
STATUSES = (STATUS_OK, STATUS_BAD_TIME, STATUS_NO_POSITION, STATUS_DUPLICATE)


def with_parsed_time(frames: DataFrame, out: str = "ts_parsed") -> DataFrame:
    """Adds the parsed UTC frame time; unreadable text gives NULL."""
    return frames.withColumn(out, parse_frame_time("ts"))


def count_copies(frames: DataFrame) -> DataFrame:
    """Each distinct raw row once, with its parsed time, ``copies``, and the ``status`` of its first copy.

    Rows are identical if all nine columns are equal, NULLs included. The
    count combines map-side, so a row repeated any number of times costs one
    row per map task.
    """
    grouped = with_parsed_time(frames.groupBy(*FRAME_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    status = (F.when(F.col("ts_parsed").isNull(), F.lit(STATUS_BAD_TIME))
              .when(F.col("x").isNull() | F.col("y").isNull(), F.lit(STATUS_NO_POSITION))
              .otherwise(F.lit(STATUS_OK)))
    return grouped.withColumn("status", status)


def classify_frames(frames: DataFrame) -> DataFrame:
    """Every raw row with its status: ``bad_time``, ``no_position``, ``duplicate`` or ``ok`` (first match).

    Of identical rows with a good time and position one is ``ok`` and the rest
    are ``duplicate``. Nearly all rows are distinct, so to count copies is to
    hold the rows. They are dealt out first, by columns that copies share, over
    tasks whose number grows with the frames: none holds more as the table grows.
    """
    dealt = frames.repartition(task_count(frames, CLASSIFIED_PER_TASK), *FRAME_COLUMNS[:4])
    copies = count_copies(dealt).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    resent = (F.col("status") == STATUS_OK) & (F.col("_copy") > 1)
    return copies.select(*FRAME_COLUMNS[:4], "ts_parsed", *FRAME_COLUMNS[4:],
                         F.when(resent, F.lit(STATUS_DUPLICATE)).otherwise(F.col("status")).alias("status"))


def status_counts(classified: DataFrame) -> DataFrame:
    """Row count per status, every status present (zero when unused)."""
    counts = classified.groupBy("status").count()
    spark = classified.sparkSession
    all_statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    return (all_statuses.join(counts, "status", "left")
            .select("status", F.coalesce("count", F.lit(0)).cast("long").alias("rows")))


def select_drive_frames(frames: DataFrame, thresholds: RouteThresholds = DEFAULT_THRESHOLDS,
                        players=None) -> DataFrame:
    """Frames of the numbered drive drills with a readable time, exact re-sends counted once.

    The drill IN-list (and the optional ``players`` list) is pushed down to
    the Parquet scan; the de-duplication is a grouped aggregate over the nine
    raw columns, which drops copies map-side before any shuffle. ``ts``
    becomes the parsed UTC timestamp.
    """
    return _drop_copies_and_parse(_chosen_drive_rows(frames, thresholds, players))


def player_drive_frames(frames: DataFrame, thresholds: RouteThresholds = DEFAULT_THRESHOLDS,
                        players=None) -> DataFrame:
    """The frames of :func:`select_drive_frames`, hash-partitioned by ``(session_id, gsis_id)``.

    Every copy of a frame carries the same player key, so the one exchange
    the route chain needs is taken before de-duplication and each partition
    drops its own copies: the frames cross the network once, not twice. One
    player's practice, a few hours at ten frames a second, meets in one task.
    The number of tasks grows with the frames, so that the memory of one does
    not; for a Parquet table the count comes from the file footers. There are
    at least two, as a single partition would keep all later steps in one task.
    """
    chosen = _chosen_drive_rows(frames, thresholds, players).repartition(task_count(frames), *PLAYER_KEY)
    return _drop_copies_and_parse(chosen)


def task_count(frames: DataFrame, per_task: int | None = None) -> int:
    """How many tasks share work that grows with the raw ``frames``."""
    return 2 + frames.count() // (per_task or FRAMES_PER_TASK)


def _chosen_drive_rows(frames: DataFrame, thresholds: RouteThresholds | None, players) -> DataFrame:
    drills = thresholds.drills if thresholds is not None else DRIVE_DRILLS
    chosen = frames.select(*FRAME_COLUMNS).where(match_drill_family("drill_type", drills))
    if players is not None:
        chosen = chosen.where(F.col("gsis_id").isin(list(players)))
    return chosen


def _drop_copies_and_parse(chosen: DataFrame) -> DataFrame:
    return (chosen
            .dropDuplicates(list(FRAME_COLUMNS))
            .withColumn("ts", parse_frame_time("ts"))
            .where(F.col("ts").isNotNull()))


def distinct_players(frames: DataFrame) -> DataFrame:
    """Players present in the tracking data, compared exactly."""
    return frames.select("gsis_id").distinct()


def distinct_drills(frames: DataFrame) -> DataFrame:
    """Drill labels present, with frame count (repeats included) and distinct players.

    Distinct players are counted as distinct ``(drill, player)`` pairs
    grouped again, so both steps combine map-side and a hot drill or player
    never gathers its rows in one task.
    """
    per_pair = frames.groupBy("drill_type", "gsis_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("drill_type").agg(
        F.sum("n").cast("long").alias("frames"),
        F.count("gsis_id").cast("long").alias("players"),
    )
