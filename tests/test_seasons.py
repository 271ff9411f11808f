"""Season rows, reports and stored sums on hand-made lines (all made up) with known results."""

import os

import pytest
from pyspark.sql import functions as F

from boxscores import TEAMS, player_record, snapshots_df, stat_line, stat_lines_df, ts
from courtline.operators.intervals import validity_periods
from courtline.plans import gold, quality, reports, silver
from courtline.plans.history import HistoryTable
from courtline.plans.players import PlayerDimension
from courtline.plans.season_sums import PlayerSeasonSums

ALPHA, BETA = TEAMS[1][4], TEAMS[2][4]


def game(number, day, season=2023, **more):
    return dict(game=number, home=1, visitor=2, home_score=30, visitor_score=22, season=season,
                source_file=f"stats-season{season}-{day}.json", landed_at=ts(day), **more)


def current_of(spark, lines, players):
    return silver.current_box_scores(silver.refine_history(silver.hashed_batches(stat_lines_df(spark, lines), snapshots_df(spark, players))))


def traded(spark):
    """Player 10 is with team 1 on day 1 and with team 2 from day 5; six games, the fourth unplayed."""
    minutes = ["10", "20", "30", "", "40", "25"]
    lines = [stat_line(k, 10, team=1 if k < 3 else 2, minutes=m, fgm=k + 1, fga=k + 1, pts=2 * k, last="Older" if k < 3 else "Newer",
                       **game(100 + k, 2 if k < 3 else 6)) for k, m in enumerate(minutes)]
    return lines, [player_record(10, 1, "p1.json", ts(1)), player_record(10, 2, "p2.json", ts(5))]


def test_rolling_efficiency_comes_from_sums_of_five_games(spark):
    log = sorted(gold.player_game_log(current_of(spark, *traded(spark))).collect(), key=lambda r: r.game_no)
    assert [r.game_id for r in log] == ["100", "101", "102", "103", "104", "105"]
    assert [r.per for r in log[:4]] == [pytest.approx(85.91 * n / m) if m else None for n, m in [(1, 10), (2, 20), (3, 30), (4, 0)]]
    assert log[3].per_last5 == pytest.approx(85.91 * 10 / 60)
    assert log[5].per_last5 == pytest.approx(85.91 * (2 + 3 + 4 + 5 + 6) / (20 + 30 + 40 + 25))


def test_the_trend_bridges_seasons_without_regular_play_and_keeps_namesakes_apart(spark):
    columns = {"game_season": "int", "player_id": "string", "player": "string", "team_full_name_current": "string", "gp": "bigint", "mpg": "double", "per": "double"}
    rows = [(2019, "1", "Ann", "A", 9, 20.0, 10.0), (2020, "1", "Ann", "A", 4, 20.0, 99.0), (2022, "1", "Ann B", "C", 9, 20.0, 12.5),
            (2023, "1", "Ann B", None, 9, 20.0, 11.0), (2022, "2", "Ann", "A", 9, 20.0, 7.0), (2023, "2", "Ann", "A", 9, 20.0, None)]
    seasons = spark.createDataFrame(rows, ", ".join(f"{k} {v}" for k, v in columns.items()))
    got = sorted((r.player_id, r.game_season, r.previous_season, r.per_change) for r in reports.player_efficiency_trend(seasons).collect())
    assert got == [("1", 2022, 2019, 2.5), ("1", 2023, 2022, -1.5)]


def test_leaders_share_ranks_and_a_tie_extends_the_list(spark):
    values = {m: 1.0 for m in reports.CORRELATED_METRICS if m not in ("per", "mpg")}
    rows = [dict(game_season=2023, player_id=str(k), player="P", team_full_name_current="A", gp=9, mpg=20.0, per=per, **values)
            for k, per in enumerate([5.0, 4.0, 4.0, 3.0, None])]
    leaders = reports.season_leaders(spark.createDataFrame(rows), places=2).where("category = 'per'").collect()
    assert sorted((r["rank"], r.player_id) for r in leaders) == [(1, "0"), (2, "1"), (2, "2")]


def test_reconciliation_shows_lost_rejected_and_outdated_lines(spark):
    lines = [
        stat_line(1, 10, team=1, pts=20, **game(100, 2)),  # team 1 scored 30: ten points were never delivered
        stat_line(2, 20, team=2, pts=22, **game(100, 2)),
        stat_line(3, 10, team=1, pts=30, **game(101, 3)),
        stat_line(4, 20, team=2, pts=22, **game(101, 3)),
        stat_line(3, 10, team=1, pts=28, **game(101, 4)),  # restated in a file that repeats an id and is rejected
        stat_line(3, 10, team=1, pts=27, **game(101, 4)),
        stat_line(5, 99, team=2, pts=22, **game(102, 3)),  # an unknown player is dropped on load
    ]
    players = [player_record(10, 1, "p.json", ts(1)), player_record(20, 2, "p.json", ts(1))]
    rows = quality.game_reconciliation(stat_lines_df(spark, lines), current_of(spark, lines, players)).collect()
    got = {(r.game_id, r.side): (r.delivered_lines, r.stored_lines, r.score_gap, r.load_gap) for r in rows}
    assert got == {(100, "home"): (1, 1, 10, 0), (100, "visitor"): (1, 1, 0, 0), (101, "home"): (1, 1, 2, -2),
                   (101, "visitor"): (1, 1, 0, 0), (102, "home"): (0, 0, 30, 0), (102, "visitor"): (1, 0, 0, 22)}


def test_team_report_lists_teams_of_either_table_and_null_seasons(spark):
    player = lambda season, team, name, per: dict(game_season=season, team_full_name_current=team, player=name, gp=9, mpg=20.0, per=per)
    players = spark.createDataFrame([
        player(2023, "A", "Zoe", 1.0), player(2023, "A", "Ann", 2.0), player(2023, "B", "Bo", 9.0), player(2023, None, "Free", 8.0),
        player(None, "B", "Cy", 5.0)], "game_season int, team_full_name_current string, player string, gp bigint, mpg double, per double")
    team = lambda season, name, value: (season, name, *[value] * len(reports.TEAM_MEASURES))
    teams = spark.createDataFrame(
        [team(2023, "A", 5.0), team(2023, "C", None), team(2023, gold.LEAGUE_OVERALL, 4.0), team(None, "B", 3.0)],
        "game_season int, team_full_name string, " + ", ".join(f"{m} double" for m in reports.TEAM_MEASURES))
    got = {(r.game_season, r.team): r for r in reports.team_efficiency_report(players, teams).collect()}
    assert got.keys() == {(2023, "A"), (2023, "B"), (2023, "C"), (None, "B")}
    a, b, c = got[2023, "A"], got[2023, "B"], got[2023, "C"]
    assert (a.regulars, a.median_per, a.below_median, a.below_median_players) == (2, 5.0, 2, ["Ann", "Zoe"])
    assert (a.ppg_vs_league, a.ppg_vs_top5, b.ppg_vs_league, b.below_median_players) == (1.0, None, None, [])
    assert (c.regulars, c.median_per, c.ppg_vs_league) == (0, 5.0, None) and got[None, "B"].median_per == 5.0


def test_opponents_are_paired_within_a_game(spark):
    totals = lambda season, team, number, pts: (season, str(team), f"T{team}", str(number), *[pts] * len(gold.TEAM_GAME_STATS))
    games = spark.createDataFrame([totals(2023, 1, 5, 30), totals(2023, 2, 5, 20), totals(2023, 1, 6, 10), totals(2023, 3, 7, 9)],
                                  "game_season int, team_id string, team_full_name string, game_id string, " + ", ".join(f"{s} bigint" for s in gold.TEAM_GAME_STATS))
    got = {r.team_full_name: (r.games, r.opp_ppg, r.net_ppg) for r in gold.team_opponent_stats(games).collect()}
    assert got == {"T1": (1, 20.0, 10.0), "T2": (1, 30.0, -10.0)}


# ---- stored sums kept by differences -------------------------------------------

def loads(spark):
    """Three loads: two games; one of them restated into another season; the other restated twice in one load."""
    line = lambda number, day, season=2023, **stats: stat_line(number, 10, team=1, **game(100 + number, day, season), **stats)
    players = snapshots_df(spark, [player_record(10, 1, "p.json", ts(1))])
    files = [[line(1, 2, pts=10, ast=None), line(2, 2, pts=20, ast=None)], [line(1, 3, 2022, pts=11)], [line(2, 4, pts=21), line(2, 5, pts=22)]]
    return [stat_lines_df(spark, f) for f in files], players


def same(one, other):
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_sums_follow_a_game_into_another_season(spark, tmp_path):
    files, players = loads(spark)
    table, sums = HistoryTable(spark, str(tmp_path / "history")), PlayerSeasonSums(spark, str(tmp_path / "sums"))
    rewritten = []
    for lines in files:
        table.load_files(lines, players, lambda t, _seasons: rewritten.append(sorted(sums.refresh(t))))
        assert same(sums.read(), gold.player_season_stats(silver.current_box_scores(table.read())))
    assert rewritten == [[2023], [2022, 2023], [2023]]
    assert sums.refresh(table) == []
    assert {r.game_season: (r.gp, r.ppg) for r in sums.read().collect()} == {2022: (1, 11.0), 2023: (1, 22.0)}


@pytest.mark.parametrize("stopped_at", ["before", "after"])
def test_a_refresh_that_stopped_is_made_up_for(spark, tmp_path, monkeypatch, stopped_at):
    files, players = loads(spark)
    table, sums = HistoryTable(spark, str(tmp_path / "history")), PlayerSeasonSums(spark, str(tmp_path / "sums"))
    table.load_files(files[0], players, lambda t, _seasons: sums.refresh(t))
    note = PlayerSeasonSums._note

    def stop(self, load_no, seasons, done):
        if done == (stopped_at == "after"):
            raise RuntimeError("stopped")
        note(self, load_no, seasons, done)

    monkeypatch.setattr(PlayerSeasonSums, "_note", stop)
    with pytest.raises(RuntimeError):
        table.load_files(files[1], players, lambda t, _seasons: sums.refresh(t))
    monkeypatch.setattr(PlayerSeasonSums, "_note", note)
    table.load_files(files[1], players, lambda t, _seasons: sums.refresh(t))
    assert same(sums.read(), gold.player_season_stats(silver.current_box_scores(table.read())))


# ---- stored dimension and repair ---------------------------------------------------

def test_the_dimension_closes_replaced_states_load_by_load(spark, tmp_path):
    days = [[player_record(10, 1, "a", ts(1)), player_record(20, 1, "a", ts(1))], [player_record(10, 1, "b", ts(2)), player_record(10, 2, "b", ts(2))],
            [player_record(10, 2, "c", ts(3)), player_record(20, None, "c", ts(3))], [player_record(10, 1, "d", ts(4))]]
    want = [(10, 1, 3, ALPHA), (10, 3, 4, BETA), (10, 4, None, ALPHA), (20, 1, 3, ALPHA), (20, 3, None, None)]
    rows = lambda table: sorted(((r.id, r.valid_from.day, r.valid_to and r.valid_to.day, r.team_full_name) for r in table.read().collect()), key=str)
    whole, steps = PlayerDimension(spark, str(tmp_path / "whole")), PlayerDimension(spark, str(tmp_path / "steps"))
    whole.load(snapshots_df(spark, sum(days, [])))
    for k in range(len(days)):
        steps.load(snapshots_df(spark, sum(days[: k + 1], [])))
    steps.load(snapshots_df(spark, days[1]))
    assert rows(whole) == rows(steps) == sorted(want, key=str)


# ---- periods and hot keys ---------------------------------------------------------

def test_periods_grow_with_moves_not_with_days(spark):
    days = [(1, 1, "A"), (1, 2, "A"), (1, 3, "B"), (1, 4, None), (1, 5, None), (1, 6, "A"), (2, 1, None)]
    got = validity_periods(spark.createDataFrame(days, "id int, day int, team string"), "id", "day", ["team"]).collect()
    assert sorted(tuple(r) for r in got if r.id == 1) == [(1, 1, 3, "A"), (1, 3, 4, "B"), (1, 4, 6, None), (1, 6, None, "A")]
    assert [tuple(r) for r in got if r.id == 2] == [(2, 1, None, None)]


def test_the_lines_of_a_hot_player_are_spread_over_tasks(spark):
    lines = [stat_line(k, 10, team=1, **game(100, 2)) for k in range(640)]
    players = snapshots_df(spark, [player_record(10, 1, "p.json", ts(1))])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        attached = silver.attach_current_team(silver.flatten_stat_lines(stat_lines_df(spark, lines)), players)
        per_task = [r["count"] for r in attached.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(per_task) == 640 and max(per_task) < 320
