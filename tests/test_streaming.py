"""The streaming history load consumes files once and survives a restart."""

from pyspark.sql import functions as F

from boxscores import player_record, snapshots_df, stat_line, stat_lines_df, ts
from courtline.functions.schemas import STAT_LINE_SCHEMA
from courtline.plans import gold, silver
from courtline.plans.history import HistoryTable
from courtline.plans.season_sums import PlayerSeasonSums
from courtline.streaming.history_stream import refresh_player_seasons, start_history_stream

G = dict(game=100, home=1, visitor=2, home_score=30, visitor_score=22)


def rows():
    out = []
    for day, pts in [(2, 10), (3, 10), (4, 12), (5, 12), (6, 9)]:
        f = f"stats-season2023-202401{day:02d}-f0.json"
        out.append(stat_line(day * 10, 10, team=1, source_file=f, landed_at=ts(day), pts=pts, **G))
        out.append(stat_line(day * 10 + 1, 20, team=2, source_file=f, landed_at=ts(day), pts=pts + 1, **G))
    # A file with a repeated id is rejected; the stream goes on.
    bad = "stats-season2023-20240107-f0.json"
    out.append(stat_line(70, 10, team=1, source_file=bad, landed_at=ts(7), pts=1, **G))
    out.append(stat_line(70, 10, team=1, source_file=bad, landed_at=ts(7), pts=2, **G))
    return out


def land(lines, landing, files):
    for f in files:
        lines.filter(F.col("source_file") == f).select(*STAT_LINE_SCHEMA.names).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{landing}/{f}")


def test_stream_restart_matches_batch_history(spark, tmp_path):
    lines = stat_lines_df(spark, rows())
    players = snapshots_df(spark, [player_record(10, 1, "p.json", ts(1)), player_record(20, 2, "p.json", ts(1))])
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    landing, ck, hist = str(tmp_path / "landing"), str(tmp_path / "ck"), str(tmp_path / "history")
    seasons_path = str(tmp_path / "player_seasons")
    hook = refresh_player_seasons(seasons_path)

    def run():
        start_history_stream(spark, f"{landing}/*/*.parquet", players, hist, ck, on_loaded=hook).awaitTermination()

    land(lines, landing, files[:3])
    run()
    land(lines, landing, files[3:] + files[:1])
    run()
    table = HistoryTable(spark, hist)
    expected = silver.refine_history(silver.hashed_batches(lines, players))
    assert table.read().exceptAll(expected).count() == 0 and expected.exceptAll(table.read()).count() == 0
    ledger = {r.source_file: r for r in table.ledger().collect()}
    assert len(ledger) == len(files) and ledger[files[-1]].accepted is False
    stored = PlayerSeasonSums(spark, seasons_path).read()
    want = gold.player_season_stats(silver.current_box_scores(expected))
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
