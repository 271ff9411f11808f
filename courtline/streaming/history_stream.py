"""Streaming silver job: consume landed stats files as they arrive, exactly once.

A file stream over the landing folder feeds ``foreachBatch``. All files of a
micro-batch are loaded as one set: their rows are conformed against the player
snapshots as of each file's landing time, validated file by file, and merged
into the history by fingerprint. Progress lives in two places that together
make the job exactly-once:

* the stream checkpoint records which files each micro-batch consumed, so a
  restart resumes after the last committed batch;
* the history's ledger records every loaded file name, so a micro-batch that
  is replayed after a failure, or a file name that lands again, loads nothing.

Consumed input files can be archived with Spark's ``cleanSource``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtline.functions.schemas import STAT_LINE_SCHEMA
from courtline.plans.history import HistoryTable
from courtline.plans.season_sums import PlayerSeasonSums

log = logging.getLogger(__name__)

#: Gets the table and the seasons of a load.
LoadHook = Callable[[HistoryTable, list], None]
REJECTED_SHOWN = 20


def load_micro_batch(table: HistoryTable, snapshots: DataFrame, batch: DataFrame, on_loaded: LoadHook | None = None) -> None:
    """Load the files of one micro-batch; the ledger lists rejected files, the log names the first of them."""
    loaded = table.load_files(batch, snapshots, on_loaded)
    for row in loaded.where("not accepted").orderBy("source_file").take(REJECTED_SHOWN):
        log.warning("rejected landed file %s: repeated stat-line ids", row.source_file)


def start_history_stream(
    spark: SparkSession,
    landing: str,
    snapshots: DataFrame,
    history_path: str,
    checkpoint: str,
    *,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    archive_dir: str | None = None,
    on_loaded: LoadHook | None = None,
) -> StreamingQuery:
    """Start the stream from the files matching ``landing`` into the history at ``history_path``.

    ``landing`` is a path or glob of landed stats files carrying the landed
    stat-line columns (``source_file`` and ``landed_at`` included).
    ``available_now`` processes what has landed and stops; without it the
    stream keeps running and picks up new files as they land. A landed file that
    Spark wrote as several must not be split by ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(STAT_LINE_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    stream = reader.load(landing)
    table = HistoryTable(spark, history_path)

    def each_batch(batch: DataFrame, _epoch: int) -> None:
        load_micro_batch(table, snapshots, batch, on_loaded)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def refresh_player_seasons(player_path: str) -> LoadHook:
    """A hook that keeps the player-season sums at ``player_path`` exact after every load.

    Replaced versions are subtracted and new ones added, so a load costs what it
    touches and a game that changes season leaves its old one. Read the table
    with ``PlayerSeasonSums(spark, player_path).read()``.
    """

    def hook(table: HistoryTable, _seasons: list) -> None:
        PlayerSeasonSums(table.spark, player_path).refresh(table)

    return hook
