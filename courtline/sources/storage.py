"""Season-partitioned Parquet tables: create, append new versions, upsert by key.

Parquet has no transactional MERGE, so both merges are joins plus writes:

* ``append_new`` inserts source rows whose fingerprint the table lacks. It
  only ever appends, so replays add nothing and stored rows never change.
* ``upsert`` replaces rows whose key the source holds and keeps the others. It
  rewrites only the partitions (seasons) the source touches, with dynamic
  partition overwrite, after staging the merged rows as a table in the work
  folder so the files being replaced are no longer read.

Keys used here always contain the season, so a key never moves between
partitions, and filtering the stored side to the source's seasons (partition
pruning) loses no match. The season list is collected to the driver; it is
bounded by the number of seasons, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.quality import assert_unique
from courtline.session import new_work_path

PARTITION = "game_season"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds data files; a table written without rows has none and counts as absent."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a stored table; an absent table reads as empty when a schema is given."""
    if schema is not None and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str = PARTITION, mode: str = "errorifexists") -> None:
    """Create a table partitioned by ``by``."""
    df.write.mode(mode).partitionBy(by).parquet(path)


def partition_values(df: DataFrame, by: str = PARTITION) -> list:
    """Distinct partition values of ``df`` (a short list: one entry per season)."""
    return [r[0] for r in df.select(by).distinct().collect()]


def in_partitions(by: str, values: list) -> Column:
    """Predicate selecting the given partition values, NULL included when listed."""
    present = [v for v in values if v is not None]
    cond = F.col(by).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(by).isNull()
    return cond


def stage(df: DataFrame, label: str = "staged") -> DataFrame:
    """Compute ``df`` once into a fresh table under the work folder and read it back.

    The staged copy cuts the lineage: later actions read it instead of
    re-running the plan, and a lost executor costs a re-read, not a
    recomputation from the landed files. It is also what makes it safe to
    overwrite the very table the plan was reading.
    """
    spark = df.sparkSession
    path = new_work_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


class Scratch:
    """Staged tables of one job in a folder of its own, deleted when the job is done.

    Use as a context manager: ``stage`` stores a DataFrame like the function
    ``stage``, ``drop`` deletes one table as soon as its successor is stored, and
    leaving the block deletes the rest. Whatever a job returns must be stored elsewhere.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = new_work_path(spark, label)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc) -> None:
        self._delete(self.path)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as the table ``name`` of this job, which must be new, and read it back."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables of this job that no later step reads."""
        for name in names:
            self._delete(f"{self.path}/{name}")

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


@dataclass
class AppendResult:
    inserted: int


def append_new(
    spark: SparkSession, path: str, source: DataFrame, key: str = "hashed", by: str = PARTITION,
    staged: bool = False, seasons: list | None = None,
) -> tuple[AppendResult, DataFrame]:
    """Append the source rows whose ``key`` the table does not hold yet.

    Returns the count and the appended rows (read back from the staged copy
    that was written). Source rows must already be unique on ``key``; a source
    that is already a staged table (``staged``) is not copied again, and a
    caller that knows the source's partition values passes them as ``seasons``.
    """
    if not staged:
        source = stage(source, "merge-source")
    if not table_exists(spark, path):
        new_rows = source
        write_partitioned(new_rows, path, by, "append")
    else:
        if seasons is None:
            seasons = partition_values(source, by)
        stored_keys = spark.read.parquet(path).filter(in_partitions(by, seasons)).select(key)
        new_rows = stage(source.join(stored_keys, key, "left_anti"), "merge-new")
        new_rows.write.mode("append").partitionBy(by).parquet(path)
    return AppendResult(new_rows.count()), new_rows


def upsert(spark: SparkSession, path: str, source: DataFrame, key: str = "source_key", by: str = PARTITION) -> int:
    """Replace stored rows whose ``key`` the source holds, insert new keys, keep the rest.

    A source that repeats a key is rejected with ``DuplicateKeyError`` before
    anything is written. Only the seasons present in the source are rewritten.
    Returns the number of source rows written.
    """
    source = stage(source, "upsert-source")
    assert_unique(source, key)
    if not table_exists(spark, path):
        write_partitioned(source, path, by, "append")
        return source.count()
    seasons = partition_values(source, by)
    stored = spark.read.parquet(path).filter(in_partitions(by, seasons))
    kept = stored.join(source.select(key), key, "left_anti")
    merged = stage(source.unionByName(kept.select(*source.columns)), "upsert-merged")
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )
    return source.count()
