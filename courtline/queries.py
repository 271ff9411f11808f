"""Named jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed tables
(``stat_lines``, ``player_snapshots``, ``api_pages``, ``landing_files``) and
returns a lazy DataFrame; jobs that maintain stored tables write them under
the session's ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from courtline.plans import bronze, changes, gold, history, ingest, players, quality, reports, silver
from courtline.session import new_work_path
from courtline.sources import storage, tables

# Report parameters used when a caller gives none.
REPORT_TEAM = "Emberton Embers"
REPORT_SEASON = 2023
AS_OF = datetime(2024, 2, 20, tzinfo=timezone.utc)
INCREMENT_CUT = datetime(2024, 3, 1, tzinfo=timezone.utc)


# ---- silver -----------------------------------------------------------------

def _hashed(spark: SparkSession, root: str) -> DataFrame:
    """Conformed, fingerprinted rows of every landed file, exact repeats included."""
    return silver.hashed_batches(tables.stat_lines(spark, root), tables.player_snapshots(spark, root))


def flatten_stat_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw stat lines with nested structs expanded to flat columns."""
    return silver.flatten_stat_lines(tables.stat_lines(spark, root))


def flatten_player_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Raw player records with the team struct expanded to flat columns."""
    return silver.flatten_player_snapshots(tables.player_snapshots(spark, root))


def attach_current_team(spark: SparkSession, root: str) -> DataFrame:
    """Flat stat lines with the player's team at landing time; unknown players dropped."""
    return silver.attach_current_team(
        silver.flatten_stat_lines(tables.stat_lines(spark, root)), tables.player_snapshots(spark, root)
    )


def conform_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stat lines in the history schema, exact repeats within a file removed."""
    attached = attach_current_team(spark, root)
    return silver.conformed_output(silver.conform(attached))


def row_hash(spark: SparkSession, root: str) -> DataFrame:
    """Conformed stat lines with their version fingerprint."""
    return silver.hashed_output(silver.row_hash(silver.conform(attach_current_team(spark, root))))


def validate_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: conformed rows, distinct ids, and whether the file may load."""
    attached = attach_current_team(spark, root)
    return silver.validate_unique_ids(silver.conformed_lines(attached)).select(
        "source_file", "rows", "distinct_ids", "passed"
    )


def _refined(spark: SparkSession, root: str, **landed) -> DataFrame:
    """The history of distinct versions after loading landed stats files in order, as a plan.

    ``landed`` may limit the files by their landing time (see ``tables.lines_between``).
    """
    if not landed:
        return silver.refine_history(_hashed(spark, root))
    lines = tables.lines_between(spark, root, **landed)
    return silver.refine_history(silver.hashed_batches(lines, tables.player_snapshots(spark, root)))


def _from_history(spark: SparkSession, history_rows: DataFrame, columns: list[str], build) -> DataFrame:
    """``build(history)`` for jobs that read the history in several branches.

    Team summaries read it twice (current rows for totals, every version for
    wins). The columns they need are stored once, so the silver plan runs once;
    the copy is deleted as soon as the result, which is small, is stored.
    """
    with storage.Scratch(spark, "history") as scratch:
        return storage.stage(build(scratch.stage(history_rows.select(*columns), "history")), "summary")


def refine_box_scores(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Load the landed stats files that are new into the stored history and return it.

    The history lies at ``history_path`` (default: a new folder under the work
    folder), partitioned by season; the ledger beside it marks loaded files and names
    rejected ones, so a rerun loads only what has landed since. Files that the
    landing folder's listing routes to the players load alone are left out.
    """
    table = history.HistoryTable(spark, history_path or new_work_path(spark, "history"))
    routes = bronze.route_landing_files(tables.landing_files(spark, root)).groupBy(F.col("file_name").alias("source_file"))
    others = routes.agg(F.max(F.col("dataset") == "stats").alias("stats")).where("not stats")
    lines = tables.stat_lines(spark, root).join(others, "source_file", "left_anti")
    table.load_files(lines, tables.player_snapshots(spark, root))
    return table.read()


def current_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every player-game."""
    return silver.current_box_scores(_refined(spark, root))


def box_scores_as_of(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """The current view as it stood at a past load time."""
    return silver.box_scores_as_of(_refined(spark, root, until=as_of), as_of)


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A handful of current rows, in no particular order."""
    return reports.preview(current_box_scores(spark, root), n)


# ---- gold -------------------------------------------------------------------

def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per player and season: games, per-game rates, shooting and efficiency."""
    return gold.player_season_stats(current_box_scores(spark, root))


def team_game_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per team played for and game: the summed box score."""
    return gold.team_game_totals(current_box_scores(spark, root))


def team_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: mean team-game output and shooting fractions."""
    return gold.team_season_stats(team_game_totals(spark, root))


def league_average(spark: SparkSession, root: str) -> DataFrame:
    """Per season: the league benchmark row."""
    return gold.league_average(team_game_totals(spark, root))


def game_results(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct reported result of every game, with the winner."""
    return gold.game_results(_refined(spark, root))


def team_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct team id and name pairs with the seasons they span."""
    return gold.team_names(_refined(spark, root))


def team_wins(spark: SparkSession, root: str) -> DataFrame:
    """Wins per season and team, from all reported results."""
    return _from_history(spark, _refined(spark, root), gold.WIN_COLUMNS, gold.team_wins)


def team_standings(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team: games, wins, losses and undecided games from the current view."""
    return gold.team_standings(current_box_scores(spark, root))


def top_teams_by_wins(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the five teams with most wins."""
    return gold.top_teams_by_wins(team_wins(spark, root))


def _games_and_top(history: DataFrame):
    return gold.team_game_totals(history.where("is_current")), gold.top_teams_by_wins(gold.team_wins(history))


def _team_summary(spark: SparkSession, root: str, build) -> DataFrame:
    return _from_history(spark, silver.mark_current(_refined(spark, root)), gold.MARKED_TEAM_COLUMNS, build)


def top_team_games(spark: SparkSession, root: str) -> DataFrame:
    """Team-game totals of each season's five best teams."""
    return _team_summary(spark, root, lambda history: gold.top_team_games(*_games_and_top(history)))


def top_teams_average(spark: SparkSession, root: str) -> DataFrame:
    """Per season: the top-five benchmark row."""
    return _team_summary(spark, root, lambda history: gold.top_teams_average(*_games_and_top(history)))


def team_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """The team-season table with league and top-five benchmark rows."""
    return _team_summary(spark, root, lambda history: gold.team_benchmarks(history.where("is_current"), history))


def team_opponent_stats(spark: SparkSession, root: str) -> DataFrame:
    """The defensive half of the team-season table: opponents' output and the net difference in every measure."""
    return gold.team_opponent_stats(team_game_totals(spark, root))


def player_game_log(spark: SparkSession, root: str) -> DataFrame:
    """Every current player-game in date order with its rolling five-game efficiency."""
    return gold.player_game_log(current_box_scores(spark, root))


def _player_season_rows(spark: SparkSession, root: str) -> DataFrame:
    return gold.player_season_rows(current_box_scores(spark, root))


# ---- reports ----------------------------------------------------------------

def _stored_active_players(spark: SparkSession, root: str) -> DataFrame:
    """The active players for reports that read them in several branches: stored once, they are small."""
    return storage.stage(active_players(spark, root), "active-players")


def active_players(spark: SparkSession, root: str) -> DataFrame:
    """Player-seasons with more than two minutes per game."""
    return reports.active_players(player_season_stats(spark, root))


def qualified_players(spark: SparkSession, root: str, season: int = REPORT_SEASON) -> DataFrame:
    """Regular players of a season: five games and 8.5 minutes per game at least."""
    return reports.qualified_players(active_players(spark, root), season)


def median_per_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Exact median efficiency of each season's regular players."""
    return reports.median_per_by_season(active_players(spark, root))


def approx_median_per(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median efficiency of each season's regular players."""
    return reports.approx_median_per(active_players(spark, root))


def below_median_players(spark: SparkSession, root: str, season: int = REPORT_SEASON) -> DataFrame:
    """Regular players of a season below the league median efficiency."""
    return reports.below_median_players(_stored_active_players(spark, root), season)


def team_low_efficiency(spark: SparkSession, root: str, team: str = REPORT_TEAM) -> DataFrame:
    """One team's regular players below the league median efficiency."""
    return reports.team_low_efficiency(below_median_players(spark, root), team)


def teams_with_low_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Teams with at least one regular player below the median."""
    return reports.teams_with_low_efficiency(below_median_players(spark, root))


def low_efficiency_player_names(spark: SparkSession, root: str, team: str = REPORT_TEAM) -> DataFrame:
    """Names of one team's below-median players."""
    return reports.low_efficiency_player_names(team_low_efficiency(spark, root, team))


def player_history(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """All active seasons of every player with a display name (default: the most common)."""
    return reports.player_history(_stored_active_players(spark, root), name)


def team_roster_efficiency(spark: SparkSession, root: str, team: str = REPORT_TEAM) -> DataFrame:
    """Efficiency and minutes of a team's active players in the report season."""
    return reports.team_roster_efficiency(active_players(spark, root), team, REPORT_SEASON)


def team_vs_league(spark: SparkSession, root: str, team: str = REPORT_TEAM) -> DataFrame:
    """A team's season against the league and top-five benchmarks."""
    return reports.team_vs_league(team_benchmarks(spark, root), team, REPORT_SEASON)


def season_describe(spark: SparkSession, root: str) -> DataFrame:
    """Profile of minutes per game and games played in the report season."""
    return reports.season_describe(active_players(spark, root), REPORT_SEASON)


def metric_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of efficiency and per-game rates over active player-seasons."""
    return reports.metric_correlations(active_players(spark, root))


def season_efficiency_report(spark: SparkSession, root: str, team: str = REPORT_TEAM) -> DataFrame:
    """The analysis as one long table: profile, correlations, medians, team and player drill-downs."""
    def build(history: DataFrame) -> DataFrame:
        player_seasons = storage.stage(gold.player_season_stats(silver.current_box_scores(history)), "player-seasons")
        benchmarks = gold.team_benchmarks(silver.current_box_scores(history), history)
        return reports.season_report(reports.active_players(player_seasons), benchmarks, team, REPORT_SEASON)

    return _from_history(spark, _refined(spark, root), gold.SEASON_COLUMNS, build)


def player_efficiency_trend(spark: SparkSession, root: str) -> DataFrame:
    """Regular players' change in efficiency since their previous regular season."""
    return reports.player_efficiency_trend(_player_season_rows(spark, root))


def season_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The ten best regular players of every season in efficiency and each per-game rate."""
    return reports.season_leaders(_player_season_rows(spark, root))


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    """The ten most similar players of the same season for every regular player."""
    return reports.similar_players(storage.stage(_player_season_rows(spark, root), "player-seasons"))


def duplicate_player_season_keys(spark: SparkSession, root: str) -> DataFrame:
    """Player-season keys that occur more than once."""
    return reports.duplicate_player_season_keys(player_season_stats(spark, root))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players per season and team played for."""
    return reports.approx_distinct_players(current_box_scores(spark, root))


# ---- quality ----------------------------------------------------------------

def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw stat lines delivered more than once as whole rows."""
    return quality.duplicate_rows_report(tables.stat_lines(spark, root))


def snapshot_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed stats file: repeated rows and repeated or conflicting ids."""
    return quality.snapshot_quality_report(tables.stat_lines(spark, root))


def unparsed_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Stat lines whose minutes text is not a number."""
    return quality.unparsed_minutes(tables.stat_lines(spark, root))


def null_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprinted stat lines lacking an identifying value."""
    return quality.null_key_rows(row_hash(spark, root))


def history_hash_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How often each version was delivered again, over every landed file."""
    return quality.history_hash_repeats(row_hash(spark, root))


def game_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per game and side: the reported score, the points delivered and the points in the history."""
    return quality.game_reconciliation(tables.stat_lines(spark, root), current_box_scores(spark, root))


# ---- change tracking ----------------------------------------------------------

def version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Restated player-games: versions, first and last load, changed fields."""
    return changes.version_changes(_refined(spark, root))


def latest_player_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The newest record of every player."""
    return changes.latest_player_dimension(tables.player_snapshots(spark, root))


def load_player_dimension(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Load the landed player snapshots that are new into the stored dimension and return it.

    The table lies at ``path`` (default: a new folder under the work folder) and keeps every
    earlier state of a player with its period of validity.
    """
    table = players.PlayerDimension(spark, path or new_work_path(spark, "players"))
    table.load(tables.player_snapshots(spark, root))
    return table.read()


def player_team_changes(spark: SparkSession, root: str) -> DataFrame:
    """Players whose team changed between consecutive snapshots."""
    return changes.player_team_changes(tables.player_snapshots(spark, root))


# ---- bronze -----------------------------------------------------------------

def failed_pages(spark: SparkSession, root: str) -> DataFrame:
    """API requests whose responses cannot be landed, with the reason."""
    return bronze.failed_pages(tables.api_pages(spark, root))


def page_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per paging run: announced, requested, landed, failed and missing pages."""
    return bronze.page_fetch_report(tables.api_pages(spark, root))


def land_api_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land every paging run's records as dated raw snapshots; returns the landed records.

    Snapshots are written under ``target`` (default: a fresh folder under the
    session's work folder). Failed pages are left out; see ``failed_pages``.
    """
    target = target or new_work_path(spark, "bronze")
    records, _failures = bronze.land_api_snapshots(tables.api_pages(spark, root), target)
    return records


def ingest_api_history(spark: SparkSession, root: str, landing: str | None = None, history_path: str | None = None) -> DataFrame:
    """Land the API's stats pages as JSON snapshots and load those files into the history, which is returned.

    ``landing`` and ``history_path`` default to new folders under the work folder;
    given the same ones again, the job adds nothing.
    """
    pages, snapshots = tables.api_pages(spark, root), tables.player_snapshots(spark, root)
    landing = landing or new_work_path(spark, "landing")
    return ingest.ingest_api_history(pages, snapshots, landing, history_path or new_work_path(spark, "history")).read()


def parse_stat_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed stats records read against the declared stats schema."""
    return bronze.parse_stat_records(tables.api_pages(spark, root))


def parse_player_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed player records read against the declared player schema."""
    return bronze.parse_player_records(tables.api_pages(spark, root))


def union_inferred_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed stats records with fields added by the source kept as columns."""
    return bronze.union_inferred_records(tables.api_pages(spark, root), new_work_path(spark, "inferred"))


def route_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of the landing folder routed to the stats and players loads."""
    return bronze.route_landing_files(tables.landing_files(spark, root))


def fetch_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Re-run the recorded paging runs: plan pages from each probe and replay the responses.

    Live runs use ``api_fetch.fetch_pages`` with an ``HttpFetcher``; here the
    recorded responses stand in for the API, so the job reproduces what a
    fetch would have returned, one row per planned page.
    """
    from courtline.sources import api_fetch

    pages = tables.api_pages(spark, root)
    probes = pages.filter(F.col("page").isNull())
    requests = api_fetch.plan_requests(probes, first_page=1)
    return api_fetch.replay_pages(requests, pages)


# ---- stored tables and incremental loads -------------------------------------

def _history_before(spark: SparkSession, root: str, cut: datetime):
    """The stored history of the files landed before ``cut``, and the fingerprinted rows of the later ones."""
    table = history.HistoryTable(spark, new_work_path(spark, "history"))
    table.write_initial(_refined(spark, root, end=cut))
    later = tables.lines_between(spark, root, start=cut)
    return table, silver.hashed_batches(later, tables.player_snapshots(spark, root))


def merge_insert_new(spark: SparkSession, root: str, cut: datetime = INCREMENT_CUT) -> DataFrame:
    """History of the files landed before ``cut``, then merged with the later accepted files.

    The merge appends only versions whose fingerprint is new. Returns the stored history.
    """
    table, after = _history_before(spark, root, cut)
    table.merge_insert_new(silver.accepted_rows(after))
    return table.read()


def replay_snapshot_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file in load order: rows in, accepted, versions added, history size."""
    return history.replay_accounting(tables.stat_lines(spark, root), _hashed(spark, root))
