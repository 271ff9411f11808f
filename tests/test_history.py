"""Load sequences: the incremental loader and the set-based history agree."""

import pytest
from pyspark.sql import functions as F

from boxscores import player_record, snapshots_df, stat_line, stat_lines_df, ts
from courtline import queries
from courtline.plans import gold, silver
from courtline.plans.history import HistoryTable, replay_accounting

G = dict(game=100, home=1, visitor=2, home_score=30, visitor_score=22)


def line(line_id, f, day, **stats):
    return stat_line(line_id, 10, team=1, source_file=f, landed_at=ts(day), **G, **stats)


def sequence(spark):
    """Replay, restatement, revert (A, B, A) and a file with a repeated id."""
    rows = [
        line(1, "f1.json", 2, pts=10),
        line(1, "f1.json", 2, pts=10),
        line(1, "f2.json", 3, pts=10),
        line(1, "f3.json", 4, pts=12),
        line(1, "f4.json", 5, pts=10),
        line(1, "f5.json", 6, pts=14),
        line(1, "f5.json", 6, pts=15),
    ]
    players = [player_record(10, 1, "p.json", ts(1)), player_record(10, 2, "p2.json", ts(5, 1))]
    return stat_lines_df(spark, rows), snapshots_df(spark, players)


def history_rows(df):
    return sorted((r.pts, r.team_full_name_current, r.ingestion_date) for r in df.collect())


def test_sequence_rules(spark):
    lines, players = sequence(spark)
    history = silver.refine_history(silver.hashed_batches(lines, players))
    got = history_rows(history)
    # f1 inserts A; f2 re-delivers it; f3 restates to B; f4 reverts to A but the
    # player's current team changed, so it is a new version; f5 repeats id 1.
    assert [(p, t) for p, t, _ in got] == [(10, "Alpha City Arrows"), (10, "Beta Town Bears"), (12, "Alpha City Arrows")]
    current = silver.current_box_scores(history).collect()
    assert len(current) == 1 and current[0].pts == 10 and current[0].team_full_name_current == "Beta Town Bears"


def test_incremental_loader_matches_set_based(spark, tmp_path):
    lines, players = sequence(spark)
    table = HistoryTable(spark, str(tmp_path / "history"))
    results = []
    for f in ["f1.json", "f2.json", "f3.json", "f4.json", "f5.json"]:
        results += table.load_files(lines.filter(F.col("source_file") == f), players).collect()
    assert [(r.accepted, r.inserted) for r in results] == [(True, 1), (True, 0), (True, 1), (True, 1), (False, 0)]
    assert table.load_files(lines, players).count() == 0
    expected = silver.refine_history(silver.hashed_batches(lines, players))
    assert history_rows(table.read()) == history_rows(expected)
    assert table.read().exceptAll(expected).count() == 0


def test_a_stop_before_the_ledger_repeats_the_load_without_loss(spark, tmp_path):
    lines, players = sequence(spark)
    table = HistoryTable(spark, str(tmp_path / "history"))
    refreshed = []

    def stop(_table, _seasons):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        table.load_files(lines, players, stop)
    assert table.ledger().count() == 0 and table.read().count() == 3
    table.load_files(lines, players, lambda _table, seasons: refreshed.append(seasons))
    assert refreshed == [[2023]] and table.read().count() == 3
    assert {r.source_file: r.accepted for r in table.ledger().collect()} == {
        "f1.json": True, "f2.json": True, "f3.json": True, "f4.json": True, "f5.json": False}


def test_replay_accounting(spark):
    lines, players = sequence(spark)
    report = {r.source_file: r for r in replay_accounting(lines, silver.hashed_batches(lines, players)).collect()}
    assert [report[f].batch_no for f in ["f1.json", "f2.json", "f3.json", "f4.json", "f5.json"]] == [1, 2, 3, 4, 5]
    assert [report[f].inserted for f in ["f1.json", "f2.json", "f3.json", "f4.json", "f5.json"]] == [1, 0, 1, 1, 0]
    assert report["f5.json"].accepted is False and report["f5.json"].history_rows == 3
    assert report["f1.json"].rows_in == 1


def test_as_of_team_uses_snapshot_current_at_landing(spark):
    lines, players = sequence(spark)
    attached = silver.attach_current_team(silver.flatten_stat_lines(lines), players)
    by_file = {r.source_file: r.team_full_name_current for r in attached.collect()}
    assert by_file["f3.json"] == "Alpha City Arrows" and by_file["f4.json"] == "Beta Town Bears"
    assert attached.count() == lines.count()


def test_lines_before_first_snapshot_are_dropped(spark):
    rows = [line(1, "f0.json", 1, pts=3)]
    players = [player_record(10, 1, "p.json", ts(2))]
    attached = silver.attach_current_team(
        silver.flatten_stat_lines(stat_lines_df(spark, rows)), snapshots_df(spark, players)
    )
    assert attached.count() == 0


def test_standings_take_the_newest_result_of_a_partly_restated_game(spark):
    first = dict(game=100, home=1, visitor=2, home_score=30, visitor_score=22)
    restated = first | dict(home_score=20)
    rows = [
        stat_line(1, 10, team=1, source_file="f1.json", landed_at=ts(2), **first),
        stat_line(2, 20, team=2, source_file="f1.json", landed_at=ts(2), **first),
        stat_line(1, 10, team=1, source_file="f2.json", landed_at=ts(3), **restated),
    ]
    players = snapshots_df(spark, [player_record(10, 1, "p.json", ts(1)), player_record(20, 2, "p.json", ts(1))])
    current = silver.current_box_scores(silver.refine_history(silver.hashed_batches(stat_lines_df(spark, rows), players)))
    standings = {r.team_id: (r.games, r.wins, r.losses) for r in gold.team_standings(current).collect()}
    assert standings == {"1": (1, 0, 1), "2": (1, 1, 0)}


def test_the_history_job_loads_only_new_files(spark, data_dir, tmp_path):
    path = str(tmp_path / "history")
    first = queries.refine_box_scores(spark, f"{data_dir}/sf0.001", path).count()
    files = HistoryTable(spark, path).ledger().count()
    assert queries.refine_box_scores(spark, f"{data_dir}/sf0.001", path).count() == first > 0
    assert HistoryTable(spark, path).ledger().count() == files > 0


def test_many_team_periods_give_the_same_history(spark, monkeypatch):
    lines, players = sequence(spark)
    rows = lambda: sorted(map(str, silver.refine_history(silver.hashed_batches(lines, players)).collect()))
    sent = rows()
    monkeypatch.setattr(silver, "SENT_PERIODS", 0)
    assert rows() == sent and sent


def test_file_check_counts_repeats_once(spark):
    lines, players = sequence(spark)
    checks = silver.validate_unique_ids(silver.hashed_batches(lines, players)).collect()
    assert {r.source_file: (r.rows, r.distinct_ids, r.passed) for r in checks} == {
        **{f"f{n}.json": (1, 1, True) for n in range(1, 5)}, "f5.json": (2, 1, False)}
