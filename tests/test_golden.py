"""Hand-computed player, team and league figures on a seven-line fixture."""

import pytest
from pyspark.sql import functions as F

from boxscores import golden
from courtline.plans import gold, reports, silver


@pytest.fixture(scope="module")
def tables(spark):
    lines, players = golden(spark)
    history = silver.refine_history(silver.hashed_batches(lines, players))
    current = silver.current_box_scores(history)
    return history, current


def by(rows, key):
    return {r[key]: r for r in rows}


def test_unknown_player_is_dropped(tables):
    history, _ = tables
    assert sorted(r.player_id for r in history.select("player_id").distinct().collect()) == ["10", "11", "20", "21"]
    assert history.count() == 6


def test_player_metrics(tables):
    _, current = tables
    rows = by(gold.player_season_stats(current).collect(), "player_id")
    p10, p11, p20, p21 = rows["10"], rows["11"], rows["20"], rows["21"]
    assert (p10.gp, p10.mpg, p10.ppg) == (2, 25.0, 16.0)
    assert p10.fg_pct == pytest.approx(0.48) and p10.fg3_pct == pytest.approx(0.375)
    assert p10.per == pytest.approx(23.30518, abs=1e-5)
    assert p10.ts == pytest.approx(0.602864, abs=1e-6)
    assert p10.ato == 2.0 and p10.efg == pytest.approx(0.54)
    assert p11.team_full_name_current == "Beta Town Bears"
    assert p11.fg3_pct is None and p11.ato is None
    assert p11.per == pytest.approx(51.5907, abs=1e-4) and p11.ts == pytest.approx(0.900901, abs=1e-6)
    assert p20.fg_pct == pytest.approx(0.40625) and p20.per == pytest.approx(15.492117, abs=1e-6)
    assert p20.ts == pytest.approx(0.480192, abs=1e-6) and p20.ato == 1.5
    assert p21.gp == 1 and p21.mpg == 0.0 and p21.per is None and p21.fg_pct is None and p21.ts is None


def test_standard_true_shooting(tables):
    _, current = tables
    rows = by(gold.player_season_stats(current, standard_ts=True).collect(), "player_id")
    assert rows["10"].ts == pytest.approx(0.569801, abs=1e-6)
    assert rows["20"].ts == pytest.approx(0.461894, abs=1e-6)


def test_team_league_and_top_five(tables):
    history, current = tables
    rows = by(gold.team_benchmarks(current, history).collect(), "team_full_name")
    a, b = rows["Alpha City Arrows"], rows["Beta Town Bears"]
    league, top = rows["League Overall"], rows["League Top 5"]
    assert (a.ppg, a.apg, a.rpg) == (20.0, 4.5, 7.0)
    assert a.fg_pct == pytest.approx(0.517241, abs=1e-6) and a.ft_pct == pytest.approx(0.777778, abs=1e-6)
    assert (b.ppg, b.apg, b.rpg, b.fg_pct, b.fg3_pct, b.ft_pct) == (16.0, 4.5, 6.5, 0.40625, 0.25, 0.5)
    assert (league.ppg, league.rpg) == (18.0, 6.75)
    assert league.fg_pct == pytest.approx(0.459016, abs=1e-6) and league.fg3_pct == pytest.approx(0.3)
    assert top.ppg == 20.0 and top.fg_pct == pytest.approx(a.fg_pct)
    assert league.source_key == "League Overall|2023" and a.source_key == "Alpha City Arrows|2023"


def test_tie_goes_to_visitor(tables):
    history, _ = tables
    wins = {(r.team_id_winner, r.wins) for r in gold.team_wins(history).collect()}
    assert wins == {("1", 2)}


def test_below_median_with_one_game_minimum(tables):
    _, current = tables
    active = reports.active_players(gold.player_season_stats(current))
    below = reports.below_median_players(active, 2023, min_gp=1)
    rows = below.collect()
    assert [r.player_id for r in rows] == ["20"]
    assert rows[0].median_per == pytest.approx(23.30518, abs=1e-5)


def test_null_stat_lowers_rate_not_games(spark):
    lines, players = golden(spark)
    lines = lines.withColumn("ast", F.when((F.col("id") == 2), F.lit(None)).otherwise(F.col("ast")))
    current = silver.current_box_scores(silver.refine_history(silver.hashed_batches(lines, players)))
    p10 = by(gold.player_season_stats(current).collect(), "player_id")["10"]
    assert p10.gp == 2 and p10.apg == 3.0
