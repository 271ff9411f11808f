"""Silver stage: landed stat lines to an append-only history of versions.

The history keeps one row per distinct *version* of a player-game. A version is
identified by a SHA-256 fingerprint of its 43 value columns, so a snapshot that
re-delivers an unchanged stat line adds nothing, while a restatement adds a row.

The steps, each a plain DataFrame transformation:

1. ``flatten_stat_lines``: nested game/player/team structs to flat columns.
2. ``attach_current_team``: an as-of join to the player snapshots, giving the
   team each player belonged to when the line was landed.
3. ``conform``: fixed types, composite key, load time; exact repeats within a
   file removed.
4. ``validate_unique_ids``: per landed file, every id must occur once.
5. ``row_hash``: the version fingerprint.
6. ``refine_history``: the history that loading the files one at a time, oldest
   first, produces; computed in one set-based pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import composite_key, id_text, minutes_played
from courtline.functions.schemas import (
    CONFORMED_NAMES,
    DROPPED_PLAYER_ATTRIBUTES,
    HASHED_NAMES,
    HISTORY_COLUMNS,
    HISTORY_NAMES,
)
from courtline.operators.flatten import flatten
from courtline.operators.intervals import validity_periods
from courtline.operators.salting import SALT, dealt, repeated

ID_COLUMNS = {"id", "game_id", "player_id", "team_id", "game_home_team_id", "game_visitor_team_id"}
BATCH_COLUMNS = ["source_file", "batch_at"]

#: Up to so many team periods, of about 100 bytes each, are sent to every executor.
SENT_PERIODS = 2_000_000


def flatten_stat_lines(stat_lines: DataFrame) -> DataFrame:
    """Raw stat lines with game_, player_ and team_ leaves as top-level columns."""
    return flatten(stat_lines)


def flatten_player_snapshots(snapshots: DataFrame) -> DataFrame:
    """Raw player records with the team struct expanded into team_ columns."""
    return flatten(snapshots)


def player_team_intervals(snapshots: DataFrame) -> DataFrame:
    """For each player, the periods in which one team was the current one.

    A player's record on a snapshot day holds from that day until the next day
    that holds the player. When a day has several records for one player, the
    smallest team full name wins (NULL only if no record has a team).
    Successive days with one team form one period, so the result grows with the
    players and their moves, not with the snapshots.
    """
    daily = snapshots.groupBy(
        F.col("id").alias("ref_player_id"), F.col("landed_at").alias("day")
    ).agg(F.min("team.full_name").alias("team_full_name_current"))
    return validity_periods(daily, "ref_player_id", "day", ["team_full_name_current"])


def attach_team(flat_stats: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``team_full_name_current`` from the period that holds a line's landing time.

    An equi-join on player id with a range condition on the period: each stat
    line matches at most one, so rows are never multiplied, and lines of players
    unknown at that time are dropped. The periods grow with the players and their moves
    and are counted first: up to ``SENT_PERIODS`` go to every executor, so that the
    wide lines stay where they were read. Beyond that the lines of a hot player
    are dealt over several tasks.
    """
    sent = periods.count() <= SENT_PERIODS
    lines, periods = (flat_stats, F.broadcast(periods)) if sent else (dealt(flat_stats), repeated(periods))
    matched = (
        (lines["player_id"] == periods["ref_player_id"])
        & (periods["valid_from"] <= lines["landed_at"])
        & (periods["valid_to"].isNull() | (lines["landed_at"] < periods["valid_to"]))
    )
    if not sent:
        matched &= lines[SALT] == periods[SALT]
    return lines.join(periods, matched, "inner").select(
        *[lines[c] for c in flat_stats.columns], periods["team_full_name_current"]
    )


def attach_current_team(flat_stats: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``team_full_name_current`` from the player snapshot current at landing time."""
    return attach_team(flat_stats, player_team_intervals(snapshots))


def _conformed_value(name: str, dtype, clock: bool) -> F.Column:
    if name == "min":
        return minutes_played("min", clock)
    if name == "source_key":
        return composite_key(id_text("player_id"), id_text("game_id"))
    if name == "ingestion_date":
        return F.col("landed_at")
    if name in ID_COLUMNS:
        return id_text(name)
    return F.col(name).try_cast(dtype)


def conformed_lines(attached: DataFrame, clock: bool = False) -> DataFrame:
    """Stat lines in the history schema with their ``source_file``, exact repeats included.

    Every conversion is a ``try_cast``: a value that does not convert becomes
    NULL and never aborts the load.
    """
    values = [_conformed_value(n, t, clock).alias(n) for n, t in HISTORY_COLUMNS[:44]]
    return attached.select(*values, F.col("source_file"))


def conform(attached: DataFrame, keep_batch: bool = True, clock: bool = False) -> DataFrame:
    """Give stat lines the history schema and drop exact repeats within a file.

    With ``keep_batch`` the source file stays as the trailing column ``source_file``.

    The repeat removal is an aggregation on all columns, so map-side partial
    aggregation collapses copies before anything is shuffled.
    """
    out = conformed_lines(attached, clock).dropDuplicates()
    if not keep_batch:
        return out.drop("source_file")
    return out


def validate_unique_ids(conformed: DataFrame) -> DataFrame:
    """Per landed file: distinct rows, distinct ids (NULL counting as one value), pass flag.

    Exact repeats count once, whether or not they were removed before. Rows of one id are
    told apart by a 64-bit hash of all their values, so only file, id, hash and time are
    shuffled, once; the totals per file are combined map-side.
    """
    values = [c for name in CONFORMED_NAMES for c in (F.col(name), F.col(name).isNull())]
    marks = conformed.select("source_file", "id", "ingestion_date", F.xxhash64(*values).alias("_mark"))
    per_row = marks.repartition("source_file", "id").groupBy("source_file", "id", "_mark").agg(
        F.max("ingestion_date").alias("batch_at"))
    per_id = per_row.groupBy("source_file", "id").agg(F.count(F.lit(1)).alias("n"), F.max("batch_at").alias("batch_at"))
    return per_id.groupBy("source_file").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.max("batch_at").alias("batch_at"),
    ).withColumn("passed", F.col("rows") == F.col("distinct_ids"))


def fingerprint(columns: list[str] = HASHED_NAMES, sep: str = "|", null_safe: bool = False) -> F.Column:
    """Lowercase hex SHA-256 of the columns' text joined by ``sep``, NULLs skipped.

    Skipping NULLs makes (a, NULL, b) and (a, b, NULL) collide; ``null_safe``
    hashes a JSON object that keeps every field, NULLs included, instead.
    """
    if null_safe:
        doc = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
        return F.sha2(doc, 256)
    return F.sha2(F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]), 256)


def row_hash(conformed: DataFrame, null_safe: bool = False) -> DataFrame:
    """Conformed rows plus ``hashed``, the version fingerprint (ingestion_date excluded)."""
    return conformed.withColumn("hashed", fingerprint(null_safe=null_safe))


def landed_lines(stat_lines: DataFrame, periods: DataFrame, clock: bool = False) -> DataFrame:
    """Conformed rows of landed lines, each with the team that ``periods`` gives its player.

    Exact repeats are kept: the file check counts them once and ``first_delivery``
    drops them with all other repeats of a version, so no shuffle is spent on them.
    With ``clock`` the minutes of clock-style text such as '34:12' are read, too.
    """
    return conformed_lines(attach_team(flatten_stat_lines(stat_lines), periods), clock)


def hashed_lines(stat_lines: DataFrame, periods: DataFrame, clock: bool = False) -> DataFrame:
    """The rows of ``landed_lines`` with their fingerprints."""
    return row_hash(landed_lines(stat_lines, periods, clock))


def hashed_batches(stat_lines: DataFrame, snapshots: DataFrame, clock: bool = False) -> DataFrame:
    """Every landed file's conformed, fingerprinted rows, with ``source_file`` kept."""
    return hashed_lines(stat_lines, player_team_intervals(snapshots), clock)


def accepted_rows(hashed: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Rows of the files that pass the unique-id check, with each file's ``batch_at``.

    ``checks`` is the result of ``validate_unique_ids``, where it is stored already. It has
    one row per landed file and is sent to every executor, so that the rows are not
    shuffled for it.
    """
    checks = validate_unique_ids(hashed) if checks is None else checks
    return hashed.join(F.broadcast(checks.filter("passed").select(*BATCH_COLUMNS)), "source_file")


def first_delivery(rows: DataFrame) -> DataFrame:
    """One row per fingerprint: the one from the earliest batch (landing time, then file).

    A fingerprint covers ``source_key``, so all rows of one fingerprint share a
    player-game. Rows are therefore hash-partitioned by ``source_key`` once,
    and the top-1 window runs per (source_key, fingerprint) on that
    partitioning; the newest-version window of the current view, which is per
    ``source_key``, then needs no second shuffle. Only the columns that a job
    reads later are shuffled, and fingerprints as bytes, half as long as their text.
    """
    earliest = Window.partitionBy("source_key", "hashed").orderBy("batch_at", "source_file", "id")
    return (
        rows.withColumn("hashed", F.unhex("hashed"))
        .repartition("source_key")
        .withColumn("_rank", F.row_number().over(earliest))
        .filter("_rank = 1")
        .drop("_rank")
        .withColumn("hashed", F.lower(F.hex("hashed")))
    )


def refine_history(hashed: DataFrame) -> DataFrame:
    """The history after loading every landed file in order, as one set-based plan.

    Loading batches one by one with "insert when the fingerprint is new" keeps,
    for every fingerprint delivered by an accepted batch, the row of the
    earliest such batch; rejected batches contribute nothing. Both facts depend
    on each batch alone, so the whole replay is one join and one top-1 window,
    with no loop over files. ``courtline.plans.history.HistoryTable`` performs
    the same load incrementally, batch by batch.
    """
    return first_delivery(accepted_rows(hashed)).select(*HISTORY_NAMES)


def latest_per_key(df: DataFrame, key: str, order: list[F.Column]) -> DataFrame:
    """Keep the first row of each ``key`` under ``order`` (a top-1 window)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def newest_first() -> F.Column:
    """An order in which the current version of a player-game is the smallest: latest ingestion, then smallest hash."""
    age = F.coalesce(-F.unix_micros("ingestion_date"), F.lit(2**63 - 1))
    return F.struct(age.alias("age"), F.col("hashed").alias("hashed"))


def current_box_scores(history: DataFrame) -> DataFrame:
    """The newest version of each player-game: latest ingestion, ties by smallest hash."""
    return latest_per_key(history, "source_key", [F.desc("ingestion_date"), F.asc("hashed")])


def mark_current(history: DataFrame) -> DataFrame:
    """The history with ``is_current``, true for the rows that ``current_box_scores`` gives.

    Stored with its marks, a history yields the current view without another shuffle.
    """
    newest = Window.partitionBy("source_key").orderBy(F.desc("ingestion_date"), F.asc("hashed"))
    return history.withColumn("is_current", F.row_number().over(newest) == 1)


def box_scores_as_of(history: DataFrame, as_of) -> DataFrame:
    """The current view as it stood at ``as_of``: versions loaded later are ignored."""
    return current_box_scores(history.filter(F.col("ingestion_date") <= F.lit(as_of)))


def conformed_output(conformed: DataFrame) -> DataFrame:
    """Conformed rows with the 44 history columns only."""
    return conformed.select(*CONFORMED_NAMES)


def hashed_output(hashed: DataFrame) -> DataFrame:
    """Fingerprinted rows with the 45 history columns only."""
    return hashed.select(*HISTORY_NAMES)


__all__ = [
    "DROPPED_PLAYER_ATTRIBUTES",
    "HISTORY_NAMES",
    "accepted_rows",
    "attach_current_team",
    "attach_team",
    "box_scores_as_of",
    "conform",
    "conformed_lines",
    "conformed_output",
    "current_box_scores",
    "first_delivery",
    "fingerprint",
    "flatten_player_snapshots",
    "flatten_stat_lines",
    "hashed_batches",
    "hashed_lines",
    "hashed_output",
    "landed_lines",
    "latest_per_key",
    "mark_current",
    "newest_first",
    "player_team_intervals",
    "refine_history",
    "row_hash",
    "validate_unique_ids",
]
