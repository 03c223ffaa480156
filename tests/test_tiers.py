"""Percentile, tier and quadrant rules on small score tables, and the tier table's text round trip."""

import math

import pytest
from pyspark.sql import functions as F

from fieldpulse.config import QUADRANT_1, QUADRANT_2, QUADRANT_3, QUADRANT_4, TIER_1, TIER_2A, TIER_2B, TIER_3, TIER_4
from fieldpulse.functions.columns import projection_pct, quadrant
from fieldpulse.operators import ranking, tiers
from fieldpulse.sources import sinks

TIER = {"1": TIER_1, "2a": TIER_2A, "2b": TIER_2B, "3": TIER_3, "4": TIER_4}


def score_table(spark, scores, position="WR"):
    rows = [(i, f"P{i}", position, s, 0.0 if s is not None else None) for i, s in enumerate(scores)]
    return spark.createDataFrame(rows, "gsis_id long, player_name string, position string, speed double, production double")


@pytest.mark.parametrize("scores, pct, tier", [
    ([1, 2, 3, 4, 5, 6], [0, 20, 40, 60, 80, 100], ["4", "3", "2b", "2a", "1", "1"]),
    ([1, 1, 2, None], [0, 0, 100, None], ["4", "4", "1", "4"]),
    ([1], [None], ["4"]),
    (list(range(1, 10)), [0, 12, 25, 38, 50, 62, 75, 88, 100], ["4", "4", "3", "3", "2b", "2a", "2a", "1", "1"]),
], ids=["cutoffs", "tie and null", "alone", "halves"])
def test_tier_cases(spark, scores, pct, tier):
    got = {r.gsis_id: r for r in tiers.tier_table(score_table(spark, [None if s is None else float(s) for s in scores])).collect()}
    for i in range(len(scores)):
        assert got[i].projection_pct == (None if pct[i] is None else float(pct[i]))
        assert got[i].forecast_tier == TIER[tier[i]]


def test_projection_pct_rounding(spark):
    df = spark.createDataFrame([(0.125,), (0.025,), (0.075,), (0.5,), (None,)], "p double")
    got = [r.v for r in df.select(projection_pct("p").alias("v")).collect()]
    assert got == [12.0, 3.0, 7.0, 50.0, None]


def test_quadrants(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, -1.0), (-1.0, -1.0), (-1.0, 0.0), (None, 1.0)], "s double, p double")
    got = [r.q for r in df.select(quadrant("s", "p").alias("q")).collect()]
    assert got == [QUADRANT_1, QUADRANT_2, QUADRANT_3, QUADRANT_4, None]


def test_tier_never_falls_as_score_rises(spark, data_dir):
    from fieldpulse.sources import readers

    t = tiers.tier_table(readers.read_score_table(spark, f"{data_dir}/sf0.1/score_sheet.parquet"))
    scored = t.withColumn("score", 0.75 * F.col("speed") + 0.25 * F.col("production")).where("score is not null")
    rows = sorted(scored.collect(), key=lambda r: (r.position, r.score))
    for a, b in zip(rows, rows[1:]):
        if a.position == b.position and a.projection_pct is not None and b.projection_pct is not None:
            assert a.projection_pct <= b.projection_pct


def test_distributed_percent_rank_matches_a_window(spark):
    # many slices and a few large groups, ties included
    rows = [(g, float((i * 7919) % 97)) for g in ("A", "B", "C") for i in range(500)] + [("D", None), ("D", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = ranking.percent_rank_within(df, ["g"], "v").groupBy("g", "v").agg(F.max("pct_rank").alias("p")).collect()
    counts = {}
    for g, v in rows:
        if v is not None:
            counts.setdefault(g, []).append(v)
    for r in got:
        vals = counts.get(r.g, [])
        if r.v is None or len(vals) < 2:
            assert r.p is None
        else:
            assert math.isclose(r.p, sum(1 for x in vals if x < r.v) / (len(vals) - 1), abs_tol=1e-12)


def test_exact_quantiles_match_interpolation(spark):
    import numpy as np

    rows = [(g, float(v)) for g in ("A", "B") for v in np.random.default_rng(3).normal(size=301)] + [("C", 5.0)]
    df = spark.createDataFrame(rows + [("A", None)], "g string, v double")
    got = {r.g: r for r in ranking.exact_quantiles(df, ["g"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()}
    for g in ("A", "B", "C"):
        vals = np.array([v for gg, v in rows if gg == g])
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert math.isclose(getattr(got[g], name), float(np.quantile(vals, q)), rel_tol=1e-12, abs_tol=1e-12)


def test_tier_text_round_trip(spark, scratch):
    # made-up names covering quoting, apostrophes, accents, commas, spaces and length
    names = ["D'Andre O'Neil", 'Ja"Quan "JQ" Smith', "Zoë Brønstad-Núñez", "Smith, Jr.", " Lead Space",
             "Trail Space ", "X" * 300, "Line\nBreak"]
    rows = [(i, n, "WR", (i - 3) / 7 if i % 3 else None, 0.1 * i, None if i == 2 else float(i * 10), TIER_4)
            for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "gsis_id long, player_name string, position string, speed double, "
                                     "production double, projection_pct double, forecast_tier string")
    path = f"{scratch}/tiers"
    sinks.write_tiers_csv(df, path)
    back = sinks.read_tiers_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.columns == df.columns


def test_weight_pairs_reorder_tiers(spark):
    rows = [(1, "A", "WR", 1.0, -1.0), (2, "B", "WR", 0.0, 2.0), (3, "C", "WR", -1.0, 0.0), (4, "D", "WR", 0.5, None)]
    df = spark.createDataFrame(rows, "gsis_id long, player_name string, position string, speed double, production double")
    got = {(r.gsis_id, r.speed_weight): r for r in tiers.tier_weight_stability(df).collect()}
    assert len(got) == 4 * len(tiers.WEIGHT_PAIRS)
    # at 0.75 / 0.25, A and B tie at 0.5 and share the middle rank
    assert [got[(i, 0.75)].forecast_tier for i in (1, 2, 3, 4)] == [TIER_2B, TIER_2B, TIER_4, TIER_4]
    assert got[(2, 0.5)].forecast_tier == TIER_1 and got[(2, 0.5)].tier_changed
    assert got[(1, 0.9)].forecast_tier == TIER_1 and got[(1, 0.9)].tier_changed
    assert got[(1, 1.0)].projection_pct == 100.0 and got[(2, 1.0)].projection_pct == 50.0
    # a missing production leaves the score missing under every pair, even at weight 0
    assert all(got[(4, w)].projection_pct is None and not got[(4, w)].tier_changed for w, _ in tiers.WEIGHT_PAIRS)
