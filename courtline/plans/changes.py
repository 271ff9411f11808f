"""Change tracking: restatements in the history and team moves in player snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.schemas import HASHED_NAMES


def version_changes(history: DataFrame) -> DataFrame:
    """Per player-game with several versions: count, first and last load, changed fields.

    Versions are counted first, by a window on the partitioning that the history has
    already; most player-games have one and go no further. One aggregation per
    ``source_key`` then keeps the first and last version (by ingestion time, then
    fingerprint); the list of changed columns compares them NULL-safely, in ascending name order.
    """
    several = F.count(F.lit(1)).over(Window.partitionBy("source_key"))
    order = F.struct("ingestion_date", "hashed")
    values = F.struct(*HASHED_NAMES)
    grouped = (
        history.withColumn("_versions", several).where("_versions >= 2").groupBy("source_key")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by(values, order).alias("first"),
            F.max_by(values, order).alias("last"),
            F.min_by(F.col("ingestion_date"), order).alias("first_ingestion"),
            F.max_by(F.col("ingestion_date"), order).alias("last_ingestion"),
        )
    )
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col("first").getField(c).eqNullSafe(F.col("last").getField(c)), F.lit(c))
                for c in sorted(HASHED_NAMES)
            ]
        ),
        lambda name: name.isNotNull(),
    )
    return grouped.select(
        "source_key",
        "versions",
        "first_ingestion",
        "last_ingestion",
        F.col("first.pts").alias("pts_first"),
        F.col("last.pts").alias("pts_last"),
        changed.alias("changed"),
    )


def latest_player_dimension(snapshots: DataFrame) -> DataFrame:
    """The newest record of every player: latest snapshot, then smallest names and team."""
    newest = Window.partitionBy("id").orderBy(
        F.desc("landed_at"),
        F.asc_nulls_last("first_name"),
        F.asc_nulls_last("last_name"),
        F.asc_nulls_last(F.col("team.full_name")),
    )
    return (
        snapshots.withColumn("_rank", F.row_number().over(newest))
        .filter("_rank = 1")
        .select(
            "id", "first_name", "last_name",
            F.col("team.id").alias("team_id"), F.col("team.full_name").alias("team_full_name"),
            "landed_at",
        )
    )


def player_team_changes(snapshots: DataFrame) -> DataFrame:
    """Moves between consecutive snapshot days on which a player appears.

    A player's team on a day is the smallest team id of that day's records
    (NULL only when all are NULL), named by the smallest full name among those
    records. Days without the player are skipped, so a player missing from one
    snapshot is not reported as released.
    """
    per_team = snapshots.groupBy(
        F.col("id").alias("player_id"), "landed_at", F.col("team.id").alias("team_id")
    ).agg(F.min("team.full_name").alias("team"))
    pick = Window.partitionBy("player_id", "landed_at").orderBy(F.asc_nulls_last("team_id"))
    daily = per_team.withColumn("_rank", F.row_number().over(pick)).filter("_rank = 1").drop("_rank")
    by_day = Window.partitionBy("player_id").orderBy("landed_at")
    moves = (
        daily.withColumn("from_landed_at", F.lag("landed_at").over(by_day))
        .withColumn("from_team_id", F.lag("team_id").over(by_day))
        .withColumn("from_team", F.lag("team").over(by_day))
    )
    return moves.filter(
        F.col("from_landed_at").isNotNull() & ~F.col("from_team_id").eqNullSafe(F.col("team_id"))
    ).select(
        "player_id",
        "from_landed_at",
        F.col("landed_at").alias("to_landed_at"),
        "from_team_id",
        F.col("team_id").alias("to_team_id"),
        "from_team",
        F.col("team").alias("to_team"),
    )
