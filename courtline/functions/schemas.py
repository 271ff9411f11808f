"""Declared record schemas and the column layout of the stored tables.

The raw API delivers box-score records as nested JSON. These schemas fix the
types a record is read with, so that loads never depend on schema inference,
and they fix the column order of the history table, which the row fingerprint
depends on.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEAM_SCHEMA = T.StructType(
    [
        T.StructField("abbreviation", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("conference", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

GAME_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("home_team_id", T.LongType()),
        T.StructField("home_team_score", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("period", T.LongType()),
        T.StructField("postseason", T.BooleanType()),
        T.StructField("season", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("visitor_team_id", T.LongType()),
        T.StructField("visitor_team_score", T.LongType()),
    ]
)

PLAYER_REF_SCHEMA = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("height_feet", T.LongType()),
        T.StructField("height_inches", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("weight_pounds", T.LongType()),
    ]
)

# Counting stats of one player in one game, in the order the API delivers them.
COUNTING_STATS = [
    "ast", "blk", "dreb", "fg3a", "fg3m", "fga", "fgm", "fta", "ftm",
    "oreb", "pf", "pts", "reb", "stl", "turnover",
]

STAT_RECORD_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [
        T.StructField(name, T.DoubleType() if name.endswith("_pct") else T.LongType())
        for name in [
            "ast", "blk", "dreb", "fg3_pct", "fg3a", "fg3m", "fg_pct", "fga", "fgm",
            "ft_pct", "fta", "ftm",
        ]
    ]
    + [T.StructField("min", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in ["oreb", "pf", "pts", "reb", "stl", "turnover"]]
    + [
        T.StructField("game", GAME_SCHEMA),
        T.StructField("player", PLAYER_REF_SCHEMA),
        T.StructField("team", TEAM_SCHEMA),
    ]
)

PLAYER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("height_feet", T.LongType()),
        T.StructField("height_inches", T.LongType()),
        T.StructField("weight_pounds", T.LongType()),
        T.StructField("team", TEAM_SCHEMA),
    ]
)

# A landed stats record: the API record plus the file it arrived in and when.
STAT_LINE_SCHEMA = T.StructType(
    STAT_RECORD_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

INT = T.IntegerType()
STR = T.StringType()
PCT = T.DecimalType(5, 2)

# Columns of the history table, in stored order, with their types. The first
# 43 are fingerprinted in exactly this order; ingestion_date and the
# fingerprint itself follow.
HISTORY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ast", INT), ("blk", INT), ("dreb", INT), ("fg3_pct", PCT), ("fg3a", INT),
    ("fg3m", INT), ("fg_pct", PCT), ("fga", INT), ("fgm", INT), ("ft_pct", PCT),
    ("fta", INT), ("ftm", INT), ("id", STR), ("min", INT), ("oreb", INT),
    ("pf", INT), ("pts", INT), ("reb", INT), ("stl", INT), ("turnover", INT),
    ("team_abbreviation", STR), ("team_city", STR), ("team_conference", STR),
    ("team_division", STR), ("team_full_name", STR), ("team_id", STR),
    ("team_name", STR), ("player_first_name", STR), ("player_id", STR),
    ("player_last_name", STR), ("game_date", STR), ("game_home_team_id", STR),
    ("game_home_team_score", INT), ("game_id", STR), ("game_period", INT),
    ("game_postseason", T.BooleanType()), ("game_season", INT), ("game_status", STR),
    ("game_time", STR), ("game_visitor_team_id", STR), ("game_visitor_team_score", INT),
    ("team_full_name_current", STR), ("source_key", STR),
    ("ingestion_date", T.TimestampType()), ("hashed", STR),
]

HISTORY_NAMES = [name for name, _ in HISTORY_COLUMNS]
HASHED_NAMES = HISTORY_NAMES[:43]
CONFORMED_NAMES = HISTORY_NAMES[:44]

# Player attributes that the history does not keep.
DROPPED_PLAYER_ATTRIBUTES = [
    "player_height_feet", "player_height_inches", "player_position",
    "player_team_id", "player_weight_pounds",
]

HISTORY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in HISTORY_COLUMNS])
