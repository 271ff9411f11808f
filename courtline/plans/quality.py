"""Quality reports on landed stat lines and on the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import is_number_text, trim_blanks
from courtline.operators.quality import duplicate_rows, null_rows

VERSION_KEYS = ["id", "game_id", "player_id", "game_season", "hashed"]


def duplicate_rows_report(stat_lines: DataFrame) -> DataFrame:
    """Raw stat lines delivered more than once as whole rows, with their copy counts."""
    return duplicate_rows(stat_lines).select("id", "source_file", "landed_at", "copies")


def snapshot_quality_report(stat_lines: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct rows, distinct ids, ids with conflicting rows, seasons.

    Whole rows are first reduced to (row, copies); ids are then profiled per
    file, and files last. Every level is an aggregation with partial results,
    so a file holding a large share of all rows never lands in one task whole.
    """
    variants = stat_lines.groupBy(*stat_lines.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy("source_file", "id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"), F.max("landed_at").alias("landed_at")
    )
    per_file = per_id.groupBy("source_file").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("variants").cast("bigint").alias("distinct_rows"),
        F.count("id").alias("distinct_ids"),
        F.count(F.when(F.col("variants") >= 2, F.col("id"))).alias("conflicting_ids"),
        F.max("landed_at").alias("landed_at"),
    )
    seasons = (
        stat_lines.groupBy("source_file", F.col("game.season").alias("season"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("source_file")
        .agg(F.count("season").alias("seasons"))
    )
    return per_file.join(seasons, "source_file").select(
        "source_file", "rows", "distinct_rows", "distinct_ids", "conflicting_ids", "seasons", "landed_at"
    )


def unparsed_minutes(stat_lines: DataFrame) -> DataFrame:
    """Stat lines whose minutes text is present but not a number (e.g. clock style)."""
    text = F.col("min")
    bad = text.isNotNull() & (trim_blanks(text) != F.lit("")) & ~is_number_text(text)
    return stat_lines.filter(bad).select("id", "source_file", F.col("min").alias("min_text"))


def null_key_rows(hashed: DataFrame) -> DataFrame:
    """Fingerprinted rows lacking a value that identifies, versions or joins them."""
    return null_rows(hashed, VERSION_KEYS)


def history_hash_repeats(hashed: DataFrame) -> DataFrame:
    """Versions delivered more than once: copies and first and last delivery times."""
    return (
        hashed.groupBy("hashed")
        .agg(
            F.min("source_key").alias("source_key"),
            F.count(F.lit(1)).alias("copies"),
            F.min("ingestion_date").alias("first_ingestion"),
            F.max("ingestion_date").alias("last_ingestion"),
        )
        .filter(F.col("copies") > 1)
    )


def game_reconciliation(stat_lines: DataFrame, current: DataFrame) -> DataFrame:
    """Per game and side: the reported score against the points delivered and the points in the history.

    ``score_gap`` shows lines that were never delivered (or a wrong score), ``load_gap``
    lines that were delivered but are missing or outdated in the history. The
    newest delivery counts, both for the score and for each line; where
    deliveries of one time disagree, the greatest value counts. Re-deliveries are
    combined before anything is joined, so all three sides have one row per game and team.
    """
    lines = stat_lines.where("game.id is not null").select(
        F.col("game.id").alias("game_id"), F.col("team.id").alias("team_id"), "id", "pts", "landed_at",
        F.struct("game.season", "game.home_team_id", "game.home_team_score", "game.visitor_team_id", "game.visitor_team_score").alias("game"))
    fields = ["season", "home_team_id", "home_team_score", "visitor_team_id", "visitor_team_score"]
    reports = lines.groupBy("game_id", "landed_at").agg(*[F.max(f"game.{f}").alias(f) for f in fields])
    games = reports.groupBy("game_id").agg(F.max_by(F.struct(*fields), "landed_at").alias("g"))
    side = lambda name: F.struct(
        F.lit(name).alias("side"), F.col(f"g.{name}_team_id").alias("team_id"), F.col(f"g.{name}_team_score").alias("reported"))
    sides = games.select("game_id", F.col("g.season").alias("game_season"), F.inline(F.array(side("home"), side("visitor"))))

    newest = lines.groupBy("game_id", "team_id", "id").agg(F.max(F.struct("landed_at", "pts"))["pts"].alias("pts"))
    counted = lambda rows, name: rows.groupBy("game_id", "team_id").agg(
        F.count(F.lit(1)).alias(f"{name}_lines"), F.sum(F.coalesce("pts", F.lit(0))).cast("bigint").alias(f"{name}_pts"))
    delivered = counted(newest, "delivered")
    stored = counted(current.select(F.col("game_id").cast("bigint"), F.col("team_id").cast("bigint"), "pts"), "stored")
    both = sides.join(delivered, ["game_id", "team_id"], "left").join(stored, ["game_id", "team_id"], "left").fillna(
        0, ["delivered_lines", "delivered_pts", "stored_lines", "stored_pts"])
    return both.select(
        "game_id", "side", "game_season", "team_id", "reported", "delivered_lines", "delivered_pts", "stored_lines", "stored_pts",
        (F.col("reported") - F.col("delivered_pts")).alias("score_gap"),
        (F.col("delivered_pts") - F.col("stored_pts")).alias("load_gap"))
