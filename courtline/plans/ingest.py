"""Bronze and silver as one job: from API responses over landed JSON files to the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.plans import bronze, changes
from courtline.plans.history import HistoryTable


def latest_team_periods(snapshots: DataFrame) -> DataFrame:
    """One open period per player with the team of the newest player record, for loads that start after everything landed."""
    latest = changes.latest_player_dimension(snapshots)
    return latest.select(
        F.col("id").alias("ref_player_id"),
        F.lit("0001-01-01 00:00:00").cast("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.col("team_full_name").alias("team_full_name_current"),
    )


def ingest_api_history(pages: DataFrame, snapshots: DataFrame, landing: str, history_path: str) -> HistoryTable:
    """Land the stats pages as JSON snapshots under ``landing`` and load those files into the history.

    A snapshot is one file of the history's ledger, so running the job again
    loads nothing, and a run that stopped is made up for by the next. A snapshot that
    a later run of the same day replaced is loaded again: only new versions are added.
    """
    stats = pages.where(F.col("endpoint") == F.lit("stats"))
    bronze.land_api_snapshots(stats, landing)
    table = HistoryTable(pages.sparkSession, history_path)
    table.load_files(bronze.read_snapshots(pages.sparkSession, landing), snapshots, periods_of=latest_team_periods)
    return table
