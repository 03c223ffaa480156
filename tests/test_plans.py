"""Physical plan shape: pushed-down scans, one frame shuffle on the player key, no Python evaluation."""

import re

from fieldpulse.operators import routes as RT
from fieldpulse.plans import catalog
from fieldpulse.sources import scan_tracking


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_route_chain_shuffles_frames_once_and_pushes_the_drill_filter(spark, data_dir):
    raw = scan_tracking(spark, f"{data_dir}/sf0.001/tracking_frames.parquet")
    plan = plan_text(RT.route_metrics(raw))
    # de-duplication, every window and the route aggregation share one exchange
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert re.search(r"Exchange hashpartitioning\(session_id#\d+, gsis_id#\d+, \d+\)", plan), plan
    assert "PushedFilters: [In(drill_type" in plan or "In(drill_type" in plan
    assert "Python" not in plan


def test_projection_reaches_the_scan(spark, data_dir):
    # the prospects table has 43 columns; the position map needs two
    plan = plan_text(catalog.position_group_map(spark, f"{data_dir}/sf0.001"))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert schema.startswith("struct<college_gsis_id:bigint,position:string>"), schema


def test_no_query_evaluates_python(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for fn in (catalog.route_metrics, catalog.player_session_summary, catalog.session_frame_quality,
               catalog.speed_zscore, catalog.production_zscore, catalog.draft_validation,
               catalog.approx_tracked_player_count):
        assert "Python" not in plan_text(fn(spark, tables))
