"""Physical plans: top-1 windows limit before the shuffle, filters reach the scan, no Python."""

import re

import pytest

from courtline import queries
from courtline.plans import silver


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_view_shares_the_history_partitioning(spark, data_dir):
    plan = plan_text(queries.current_box_scores(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning(source_key") == 1
    assert plan.count("WindowGroupLimit") >= 2


def test_top1_window_limits_before_shuffle(spark, data_dir):
    plan = plan_text(queries.latest_player_dimension(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_season_filter_is_pushed_to_stored_history(spark, data_dir):
    history = queries.refine_box_scores(spark, f"{data_dir}/sf0.001")
    plan = plan_text(history.filter("game_season = 2023").select("pts"))
    assert "PushedFilters" in plan and "game_season" in plan


def test_pipeline_runs_no_python(spark, data_dir):
    for df in [
        queries.player_season_stats(spark, f"{data_dir}/sf0.001"),
        queries.team_benchmarks(spark, f"{data_dir}/sf0.001"),
        queries.metric_correlations(spark, f"{data_dir}/sf0.001"),
    ]:
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_history_join_reads_only_needed_columns(spark, data_dir):
    from courtline.sources import tables

    flat = silver.flatten_stat_lines(tables.stat_lines(spark, f"{data_dir}/sf0.001")).select("id", "player_id")
    plan = plan_text(flat)
    assert "ReadSchema: struct<id:bigint,player:struct<id:bigint>>" in plan


def test_stat_lines_are_shuffled_once(spark, data_dir):
    plan = plan_text(queries.current_box_scores(spark, f"{data_dir}/sf0.001"))
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert keys.count("source_key") == 1 and not {"ast", "player_id"} & set(keys)
