"""The player dimension: every earlier state of a player with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.intervals import validity_periods
from courtline.sources import storage

#: What makes up a player's state, in the order that decides between differing records of one snapshot.
STATE = {
    "team_full_name": "team.full_name", "team_id": "team.id", "first_name": "first_name", "last_name": "last_name",
    "position": "position", "height_feet": "height_feet", "height_inches": "height_inches", "weight_pounds": "weight_pounds",
}
COLUMNS = ["id", "valid_from", "valid_to", *STATE]
NUMBERS = {"team_id", "height_feet", "height_inches", "weight_pounds"}
STORED = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    *[T.StructField(c, T.LongType() if c in NUMBERS else T.StringType()) for c in STATE], T.StructField("current", T.BooleanType())])


def snapshot_states(snapshots: DataFrame) -> DataFrame:
    """One state per player and snapshot: of differing records the smallest, NULL last."""
    parts = [part for name, source in STATE.items() for part in (F.col(source).isNull().alias(f"{name}_missing"), F.col(source).alias(name))]
    return snapshots.groupBy("id", "landed_at").agg(F.min(F.struct(*parts)).alias("state")).select(
        "id", "landed_at", *[F.col(f"state.{name}") for name in STATE])


class PlayerDimension:
    """The stored dimension, with the current rows in a partition of their own.

    A load closes the rows that a newer state replaces and adds the new ones. It
    rewrites current rows only; closed ones are added once and never change.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.loaded_path = self.path + "_loaded"

    def _stored(self) -> DataFrame:
        if not storage.table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).parquet(self.path)

    def read(self) -> DataFrame:
        """All states of all players."""
        return self._stored().select(*COLUMNS)

    def load(self, snapshots: DataFrame) -> None:
        """Take in all snapshots that landed after the last one loaded, as one set.

        The result is that of loading them one by one, oldest first. The note of what is
        loaded is written last: a load that stopped before it is repeated, and finds its closed rows there.
        """
        notes = storage.read_table(self.spark, self.loaded_path, "landed_at timestamp")
        last = notes.agg(F.max("landed_at")).first()[0]
        fresh = snapshots if last is None else snapshots.where(F.col("landed_at") > F.lit(last))
        stored = self._stored()
        current = stored.where("current")
        with storage.Scratch(self.spark, "dimension") as scratch:
            since = current.select(F.col("id").alias("_id"), F.col("valid_from").alias("_from"))
            later = snapshot_states(fresh).join(since, F.col("id") == F.col("_id"), "left").where("_from is null or landed_at > _from")
            states = current.select("id", F.col("valid_from").alias("landed_at"), *STATE).unionByName(later.drop("_id", "_from"))
            periods = scratch.stage(validity_periods(states, "id", "landed_at", list(STATE)), "periods")
            closed = periods.where("valid_to is not null").join(stored.where("not current").select("id", "valid_from"), ["id", "valid_from"], "left_anti")
            closed.select(*COLUMNS, F.lit(False).alias("current")).write.mode("append").partitionBy("current").parquet(self.path)
            renewed = periods.where("valid_to is null").select(*COLUMNS, F.lit(True).alias("current"))
            renewed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("current").parquet(self.path)
        fresh.select("landed_at").distinct().write.mode("append").parquet(self.loaded_path)
