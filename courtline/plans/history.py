"""The stored history table and the jobs that maintain it.

``HistoryTable.load_files`` is the incremental silver load: validate all landed
files that are new, then append the versions whose fingerprint is new. A ledger
table next to the history records every consumed file, rejected ones included,
so a file is never loaded twice, even when a stream replays a micro-batch or a
file lands again under a name already consumed.

``replay_accounting`` reports what loading the files one by one adds, computed
set-based from the same rules, without running the loads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.schemas import HISTORY_NAMES
from courtline.operators import places
from courtline.plans import silver
from courtline.sources import storage

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("batch_at", T.TimestampType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("inserted", T.LongType()),
    ]
)


#: Stored beside each version: the file that brought it and the number of the load.
LINEAGE = [T.StructField("source_file", T.StringType()), T.StructField("load_no", T.LongType())]


class HistoryTable:
    """An append-only, season-partitioned history of stat-line versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger_path = self.path + "_ledger"

    def read(self) -> DataFrame:
        """The stored versions, in the history column order."""
        return self.versions().select(*HISTORY_NAMES)

    def versions(self) -> DataFrame:
        """The stored versions with their lineage; ``load_no`` is 0 where a version has none."""
        schema = T.StructType([*silver_history_schema().fields, *LINEAGE])
        if not storage.table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).parquet(self.path).select(*schema.names)
        return stored.withColumn("load_no", F.coalesce("load_no", F.lit(0)))

    def last_load(self) -> int:
        """The highest load number stored; loads count from 1."""
        return self.versions().agg(F.max("load_no")).first()[0] or 0

    def ledger(self) -> DataFrame:
        """One row per consumed landed file."""
        return storage.read_table(self.spark, self.ledger_path, LEDGER_SCHEMA)

    def write_initial(self, rows: DataFrame) -> None:
        """Create the history from a backfill (rows already one per fingerprint)."""
        storage.write_partitioned(rows.select(*HISTORY_NAMES, F.lit(1).cast("bigint").alias("load_no")), self.path)

    def replace(self, rows: DataFrame, seasons: list) -> None:
        """Replace the stored versions of ``seasons`` by those of ``rows``, a full history stored elsewhere.

        Other seasons are not touched, unless one of these has no rows any more: then the whole table is written anew.
        """
        lineage = F.lit(self.last_load() + 1).cast("bigint").alias("load_no")
        new = rows.select(*HISTORY_NAMES, F.lit(None).cast("string").alias("source_file"), lineage)
        inside = new.where(storage.in_partitions(storage.PARTITION, seasons))
        emptied = len(storage.partition_values(inside)) < len(seasons)
        writer = (new if emptied else inside).write.mode("overwrite").partitionBy(storage.PARTITION)
        writer.option("partitionOverwriteMode", "static" if emptied else "dynamic").parquet(self.path)

    def merge_insert_new(self, source: DataFrame) -> tuple[int, DataFrame]:
        """Append source versions whose fingerprint is new; returns (count, appended rows).

        Among source rows sharing a fingerprint, the one from the earliest batch
        is kept. Stored rows are never updated or deleted, so merging the same
        source again appends nothing. The keys of the stored versions take part without
        a batch, which puts them first: one shuffle finds what is new.
        """
        if "batch_at" not in source.columns:
            source = source.withColumn("batch_at", F.col("ingestion_date"))
        if "source_file" not in source.columns:
            source = source.withColumn("source_file", F.lit(None).cast("string"))
        number = F.lit(self.last_load() + 1).cast("bigint").alias("load_no")
        known = source.withColumn("_new", F.lit(True)).unionByName(
            self.read().select("source_key", "hashed"), allowMissingColumns=True)
        unique = silver.first_delivery(known).where("_new").select(*HISTORY_NAMES, "source_file", number)
        appended = storage.stage(unique, "merge-new")
        storage.write_partitioned(appended, self.path, mode="append")
        return appended.count(), appended

    def load_files(
        self,
        lines: DataFrame,
        snapshots: DataFrame,
        on_loaded: Callable[[HistoryTable, list], None] | None = None,
        periods_of: Callable[[DataFrame], DataFrame] = silver.player_team_intervals,
    ) -> DataFrame:
        """Load every landed file in ``lines`` that the ledger does not hold, all as one set.

        The history ends up as if the files had been loaded one by one, oldest
        first. A file whose ids repeat is rejected whole: nothing of it is written.
        A file that landed again later than the ledger says counts as new.
        ``periods_of`` derives from the player snapshots which team a player
        belonged to when a line landed. Returns the ledger rows of this load.

        The ledger is written last. A load that stops before it is repeated as a
        whole: versions stored already are not added again (nor counted as
        ``inserted``), and ``on_loaded``, which gets the table and the seasons
        of the load, runs again.
        """
        seen = self.ledger().groupBy(F.col("source_file").alias("_file")).agg(F.max("batch_at").alias("_at"))
        known = (F.col("source_file") == F.col("_file")) & (F.col("landed_at") <= F.col("_at"))
        # One row per file: sent to every executor, so that the lines are not shuffled for it.
        fresh = lines.where("source_file is not null").join(F.broadcast(seen), known, "left_anti")
        number = self.last_load() + 1
        with storage.Scratch(self.spark, "load") as scratch:
            landed = scratch.stage(silver.landed_lines(fresh, periods_of(snapshots)), "landed-files")
            seasons = storage.partition_values(landed)
            checks = scratch.stage(silver.validate_unique_ids(landed), "checks")
            # Stored versions take part without a batch, which puts them first: one shuffle of keys finds what is new.
            stored = self.read().filter(storage.in_partitions(storage.PARTITION, seasons)).select("source_key", "hashed")
            keys = silver.row_hash(places.with_place(landed)).select("source_file", "source_key", "hashed", "id", *places.PLACE)
            known = silver.accepted_rows(keys, checks).unionByName(stored, allowMissingColumns=True)
            first = silver.first_delivery(known).where("source_file is not null")
            added = silver.row_hash(places.at_places(landed, first))
            added = added.select(*HISTORY_NAMES, "source_file", F.lit(number).cast("bigint").alias("load_no"))
            added.write.mode("append").partitionBy(storage.PARTITION).parquet(self.path)
            if on_loaded is not None and seasons:
                on_loaded(self, seasons)
            files = fresh.groupBy("source_file").agg(F.max("landed_at").alias("batch_at"))
            checks = checks.select("source_file", "rows", "passed")
            counts = self.versions().where(F.col("load_no") == number).groupBy("source_file").agg(F.count(F.lit(1)).alias("inserted"))
            loaded = files.join(checks, "source_file", "left").join(counts, "source_file", "left").select(
                "source_file",
                "batch_at",
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_in"),
                F.coalesce("passed", F.lit(True)).alias("accepted"),
                F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            )
            loaded = storage.stage(loaded, "loaded-files")
        loaded.write.mode("append").parquet(self.ledger_path)
        return loaded


def silver_history_schema() -> T.StructType:
    from courtline.functions.schemas import HISTORY_SCHEMA

    return HISTORY_SCHEMA


def batch_order(files: DataFrame, order: list[str], value: str, total_name: str) -> DataFrame:
    """Number ``files`` in ``order`` and add the running total of ``value``.

    A two-level prefix sum: rows are numbered and summed within each landing
    day, and only the one-row-per-day totals are ordered globally, so no task
    ever holds all files.
    """
    day = F.to_date(F.col(order[0]))
    within = Window.partitionBy("_day").orderBy(*order)
    ranked = (
        files.withColumn("_day", day)
        .withColumn("_pos", F.row_number().over(within))
        .withColumn("_run", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    )
    days = files.withColumn("_day", day).groupBy("_day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_v")
    )
    prior = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        "_day",
        F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_v").over(prior), F.lit(0)).alias("_v_before"),
    )
    return (
        ranked.join(F.broadcast(offsets), "_day")
        .withColumn("batch_no", (F.col("_pos") + F.col("_n_before")).cast("int"))
        .withColumn(total_name, (F.col("_run") + F.col("_v_before")).cast("bigint"))
        .drop("_day", "_pos", "_run", "_n_before", "_v_before")
    )


def replay_accounting(stat_lines: DataFrame, hashed: DataFrame) -> DataFrame:
    """Per landed file, in load order: rows in, accepted, versions inserted, history size after.

    The version a file inserts is each fingerprint whose earliest accepted
    delivery is that file, which is exactly what the one-by-one load appends.
    """
    files = stat_lines.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    checks = silver.validate_unique_ids(hashed).select("source_file", "rows", "passed")
    firsts = silver.first_delivery(silver.accepted_rows(hashed)).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("inserted")
    )
    per_file = (
        files.join(checks, "source_file", "left")
        .join(firsts, "source_file", "left")
        .select(
            "source_file",
            "landed_at",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows_in"),
            F.coalesce(F.col("passed"), F.lit(True)).alias("accepted"),
            F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
        )
    )
    ordered = batch_order(per_file, ["landed_at", "source_file"], "inserted", "history_rows")
    return ordered.select("source_file", "batch_no", "landed_at", "rows_in", "accepted", "inserted", "history_rows")
