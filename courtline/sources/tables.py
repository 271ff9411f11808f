"""Readers for the landed tables.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame. Zone-less timestamps are read as UTC instants.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.columns import ntz_as_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``, turning zone-less timestamps into UTC instants."""
    return _with_utc_times(spark, spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


def _with_utc_times(spark: SparkSession, df: DataFrame) -> DataFrame:
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    zone = spark.conf.get("spark.sql.session.timeZone")
    return df.withColumns({c: ntz_as_utc(c, zone) for c in ntz})


def stat_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed stats records: one player in one game, as delivered, with file and landing time."""
    return read_table(spark, root, "stat_lines")


def _at_scan(stored: DataFrame, column: str, at: datetime):
    """A UTC time as a literal of the stored column's own type, which the Parquet scan can compare."""
    wall = at.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(stored.schema[column].dataType, T.TimestampNTZType):
        return F.lit(wall).cast("timestamp_ntz")
    return F.lit(wall + "+00:00").cast("timestamp")


def lines_between(spark: SparkSession, root: str, start: datetime | None = None, end: datetime | None = None, until: datetime | None = None) -> DataFrame:
    """Stats records landed at or after ``start``, before ``end`` and not after ``until``; others are skipped by the scan."""
    stored = spark.read.parquet(f"{root.rstrip('/')}/stat_lines.parquet")
    landed = F.col("landed_at")
    if start is not None:
        stored = stored.where(landed >= _at_scan(stored, "landed_at", start))
    if end is not None:
        stored = stored.where(landed < _at_scan(stored, "landed_at", end))
    if until is not None:
        stored = stored.where(landed <= _at_scan(stored, "landed_at", until))
    return _with_utc_times(spark, stored)


def player_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Landed player records with the team each player belonged to on the snapshot day."""
    return read_table(spark, root, "player_snapshots")


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw HTTP responses of the paging runs against the statistics API."""
    return read_table(spark, root, "api_pages")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the landing folder."""
    return read_table(spark, root, "landing_files")
