"""Builders for small raw stat lines and player records used by the tests.

All names, teams and numbers are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from courtline.functions.schemas import PLAYER_RECORD_SCHEMA, STAT_LINE_SCHEMA
from pyspark.sql import types as T

STATS = ["ast", "blk", "dreb", "fg3a", "fg3m", "fga", "fgm", "fta", "ftm", "oreb", "pf", "pts", "reb", "stl", "turnover"]

TEAMS = {
    1: ("AAA", "Alpha City", "East", "North", "Alpha City Arrows", 1, "Arrows"),
    2: ("BBB", "Beta Town", "West", "South", "Beta Town Bears", 2, "Bears"),
}


def ts(day: int, hour: int = 9) -> datetime:
    return datetime(2024, 1, day, hour, 0, tzinfo=timezone.utc)


def stat_line(line_id, player, game, team, home, visitor, home_score, visitor_score, source_file, landed_at,
              minutes="20", season=2023, status="Final", first=None, last=None, **stats):
    values = {s: stats.get(s, 0) for s in STATS}
    if "reb" not in stats:
        values["reb"] = (values["oreb"] or 0) + (values["dreb"] or 0)
    pct = lambda m, a: (m / a) if a else 0.0
    game_struct = ("2023-11-01T00:00:00.000Z", home, home_score, game, 4, False, season, status, " ",
                   visitor, visitor_score)
    player_struct = (first or f"First{player}", None, None, player, last or f"Last{player}", "G", team, None)
    return (
        line_id, values["ast"], values["blk"], values["dreb"], pct(values["fg3m"], values["fg3a"]),
        values["fg3a"], values["fg3m"], pct(values["fgm"], values["fga"]), values["fga"], values["fgm"],
        pct(values["ftm"], values["fta"]), values["fta"], values["ftm"], minutes, values["oreb"],
        values["pf"], values["pts"], values["reb"], values["stl"], values["turnover"],
        game_struct, player_struct, TEAMS[team], source_file, landed_at,
    )


def player_record(pid, team, source_file, landed_at, first=None, last=None):
    return (pid, first or f"First{pid}", last or f"Last{pid}", "G", None, None, None,
            TEAMS[team] if team else None, source_file, landed_at)


PLAYER_SNAPSHOT_SCHEMA = T.StructType(
    PLAYER_RECORD_SCHEMA.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)


def stat_lines_df(spark, rows):
    return spark.createDataFrame(rows, STAT_LINE_SCHEMA)


def snapshots_df(spark, rows):
    return spark.createDataFrame(rows, PLAYER_SNAPSHOT_SCHEMA)


def golden(spark):
    """Two games of season 2023 between teams 1 and 2, seven stat lines.

    Game 100: team 1 (home) 30, team 2 22. Game 101: team 2 (home) 18, team 1 18.
    Player 99 is missing from the player snapshot; player 11's current team is 2.
    """
    f, at = "stats-season2023-20240108-f0.json", ts(8)
    g100 = dict(game=100, home=1, visitor=2, home_score=30, visitor_score=22, source_file=f, landed_at=at)
    g101 = dict(game=101, home=2, visitor=1, home_score=18, visitor_score=18, source_file=f, landed_at=at)
    rows = [
        stat_line(1, 10, team=1, minutes="30", fgm=8, fga=15, fg3m=2, fg3a=5, ftm=4, fta=5, oreb=1, dreb=5,
                  ast=6, stl=2, blk=1, turnover=3, pf=2, pts=22, **g100),
        stat_line(2, 10, team=1, minutes="20", fgm=4, fga=10, fg3m=1, fg3a=3, ftm=1, fta=2, oreb=0, dreb=4,
                  ast=2, stl=0, blk=0, turnover=1, pf=3, pts=10, **g101),
        stat_line(3, 11, team=1, minutes="10", fgm=3, fga=4, fg3m=0, fg3a=0, ftm=2, fta=2, oreb=2, dreb=2,
                  ast=1, stl=0, blk=2, turnover=0, pf=1, pts=8, **g100),
        stat_line(4, 20, team=2, minutes="36", fgm=9, fga=20, fg3m=3, fg3a=8, ftm=1, fta=4, oreb=3, dreb=6,
                  ast=4, stl=1, blk=0, turnover=2, pf=4, pts=22, **g100),
        stat_line(5, 20, team=2, minutes="24", fgm=4, fga=12, fg3m=0, fg3a=4, ftm=2, fta=2, oreb=1, dreb=3,
                  ast=5, stl=1, blk=1, turnover=4, pf=2, pts=10, **g101),
        stat_line(6, 21, team=2, minutes="0", **g101),
        stat_line(7, 99, team=1, minutes="12", fgm=4, fga=6, dreb=1, pts=8, **g101),
    ]
    snap = "players-20240101-f0.json"
    players = [
        player_record(10, 1, snap, ts(1, 5)),
        player_record(11, 2, snap, ts(1, 5)),
        player_record(20, 2, snap, ts(1, 5)),
        player_record(21, 2, snap, ts(1, 5)),
    ]
    return stat_lines_df(spark, rows), snapshots_df(spark, players)
