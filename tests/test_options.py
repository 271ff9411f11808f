"""Opt-in corrections: clock-style minutes, NULL-safe fingerprints, decided games only."""

from pyspark.sql import functions as F

from courtline.functions.columns import minutes_played
from courtline.plans.gold import game_winner
from courtline.plans.silver import fingerprint


def test_clock_minutes(spark):
    df = spark.createDataFrame([("34:12",), ("0:00",), ("34.5",), ("",), ("3:75",)], "m string")
    got = [r[0] for r in df.select(minutes_played("m", clock=True)).collect()]
    assert got == [34, 0, 34, None, None]


def test_null_safe_fingerprint_separates_shifted_nulls(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    plain = {r[0] for r in df.select(fingerprint(["x", "y", "z"])).collect()}
    safe = {r[0] for r in df.select(fingerprint(["x", "y", "z"], null_safe=True)).collect()}
    assert len(plain) == 1 and len(safe) == 2


def test_decided_only_winner(spark):
    df = spark.createDataFrame(
        [("1", 90, "2", 80, "Final"), ("1", 80, "2", 80, "Final"), ("1", 50, "2", 60, "3rd Qtr"), ("1", None, "2", 60, "Final")],
        "game_home_team_id string, game_home_team_score int, game_visitor_team_id string, game_visitor_team_score int, game_status string",
    )
    assert [r[0] for r in df.select(game_winner()).collect()] == ["1", "2", "2", "2"]
    assert [r[0] for r in df.select(game_winner(decided_only=True)).collect()] == ["1", None, None, None]
