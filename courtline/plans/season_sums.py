"""The player-season table kept current by differences.

The table holds, per group of the player-season summary, the number of games, the
summed stats and how many values each sum has. When versions are added to the
history, the version that was current before is subtracted and the one that is
current now is added, in whatever season each of them lies. So a load costs the
player-games it touches, not their seasons, and only seasons that change are rewritten.

Restarts: every refresh first notes which seasons it is about to rewrite and, at the
end, that it is done. Seasons of a refresh that never finished are summed anew from the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.plans import gold, silver
from courtline.plans.history import HistoryTable
from courtline.sources import storage

STATS = gold.SUMMED_PLAYER_STATS
GROUP = gold.PLAYER_SEASON_GROUP
COUNTERS = ["gp", *[f"s_{c}" for c in STATS], *[f"n_{c}" for c in STATS]]
STATE_SCHEMA = T.StructType([
    T.StructField("team_full_name_current", T.StringType()), T.StructField("player_id", T.StringType()), T.StructField("player", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in COUNTERS], T.StructField("game_season", T.IntegerType())])
PROGRESS_SCHEMA = "load_no bigint, seasons array<int>, done boolean"


def _counted(rows: DataFrame, sign: Column) -> DataFrame:
    """Each row's share of its group's counters, with a sign."""
    return rows.select(
        *GROUP, sign.cast("bigint").alias("gp"),
        *[(F.coalesce(F.col(c), F.lit(0)) * sign).cast("bigint").alias(f"s_{c}") for c in STATS],
        *[F.when(F.col(c).isNotNull(), sign).otherwise(0).cast("bigint").alias(f"n_{c}") for c in STATS])


def _totals(shares: DataFrame) -> DataFrame:
    return shares.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in COUNTERS])


def differences(versions: DataFrame, through: int) -> DataFrame:
    """What the loads after number ``through`` change in each group's counters."""
    rows = versions.withColumn("player", gold.player_name())
    touched = rows.where(F.col("load_no") > through).select("source_key").distinct()
    values, order = F.struct(*GROUP, *STATS), silver.newest_first()
    keys = rows.join(touched, "source_key", "left_semi").groupBy("source_key").agg(
        F.min_by(values, F.when(F.col("load_no") <= through, order)).alias("before"), F.min_by(values, order).alias("after"))
    moved = keys.where(~F.col("before").eqNullSafe(F.col("after"))).select(F.inline(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")))))
    return _totals(_counted(moved.where("row is not null").select("sign", "row.*"), F.col("sign")))


class PlayerSeasonSums:
    """The stored counters of all player-seasons, partitioned by season."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.progress_path = self.path + "_progress"

    def _stored(self) -> DataFrame:
        if not storage.table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.path)

    def read(self) -> DataFrame:
        """The player-season summary, as ``gold.player_season_stats`` gives it for the history so far."""
        sums = [F.when(F.col(f"n_{c}") > 0, F.col(f"s_{c}")).alias(f"s_{c}") for c in STATS]
        return gold.season_measures(self._stored().where("gp > 0").select(*GROUP, "gp", *sums))

    def _note(self, load_no: int, seasons: list, done: bool) -> None:
        self.spark.createDataFrame([(load_no, seasons, done)], PROGRESS_SCHEMA).write.mode("append").parquet(self.progress_path)

    def _progress(self) -> tuple[int, list]:
        """The last load taken in, and the seasons that an unfinished refresh may have rewritten since."""
        notes = storage.read_table(self.spark, self.progress_path, PROGRESS_SCHEMA)
        through = notes.where("done").agg(F.max("load_no")).first()[0] or 0
        begun = notes.where((F.col("load_no") > through) & ~F.col("done")).select(F.explode("seasons").alias("season"))
        return through, storage.partition_values(begun, "season")

    def refresh(self, history: HistoryTable) -> list:
        """Take in all loads since the last refresh; returns the seasons that were rewritten.

        A group without games left stays as a row of zeros, so that a season
        which loses its last game is rewritten, too.
        """
        through, unsure = self._progress()
        newest = history.last_load()
        if newest <= through:
            return []
        again, stored = storage.in_partitions("game_season", unsure), self._stored()
        with storage.Scratch(self.spark, "season-sums") as scratch:
            change = differences(history.versions(), through).where(~F.coalesce(again, F.lit(False)))
            if unsure:
                whole = silver.current_box_scores(history.read()).where(again).withColumn("player", gold.player_name())
                change = change.unionByName(_totals(_counted(whole, F.lit(1))))
            change = scratch.stage(change, "change")
            seasons = storage.partition_values(change)
            kept = stored.where(storage.in_partitions("game_season", seasons)).where(~F.coalesce(again, F.lit(False)))
            # An unsure season may hold groups that are gone by now: they stay as zeros.
            gone = stored.where(again).select(*GROUP, *[F.lit(0).cast("bigint").alias(c) for c in COUNTERS])
            merged = scratch.stage(_totals(kept.unionByName(change).unionByName(gone)), "merged")
            seasons = storage.partition_values(merged)
            self._note(newest, seasons, done=False)
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("game_season").parquet(self.path)
        self._note(newest, seasons, done=True)
        return seasons
