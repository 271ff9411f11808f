"""Analysis reports over the player-season and team-season tables.

The questions they answer: which regular players of a season are less
efficient than the league median, how does a chosen team's roster look, and
how does the team compare with the league and its five best teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.nearest import nearest_in_group, standardised
from courtline.operators.stats import (
    correlation_matrix,
    describe,
    group_approx_distinct,
    group_approx_median,
    group_median,
)
from courtline.plans.gold import LEAGUE_OVERALL, LEAGUE_TOP_5, TEAM_SEASON_COLUMNS
from courtline.sources.storage import in_partitions

DEFAULT_SEASON = 2023
MIN_GAMES = 5
MIN_MINUTES = 8.5
ACTIVE_MIN_MINUTES = 2.0
CORRELATED_METRICS = ["per", "apg", "bpg", "mpg", "ppg", "rpg", "spg", "tpg"]
QUALIFIED_COLUMNS = ["game_season", "player_id", "team_full_name_current", "player", "gp", "mpg", "per"]
DRILL_COLUMNS = ["player_id", "per", "mpg", "team_full_name_current", "player"]


def active_players(player_seasons: DataFrame, min_mpg: float = ACTIVE_MIN_MINUTES) -> DataFrame:
    """Player-seasons with more than ``min_mpg`` minutes per game (NULL excluded)."""
    return player_seasons.filter(F.col("mpg") > F.lit(min_mpg))


def regular_players(active: DataFrame, min_gp: int = MIN_GAMES, min_mpg: float = MIN_MINUTES) -> DataFrame:
    """Active player-seasons with at least ``min_gp`` games and ``min_mpg`` minutes per game."""
    return active.filter((F.col("gp") >= F.lit(min_gp)) & (F.col("mpg") >= F.lit(min_mpg)))


def qualified_players(
    active: DataFrame, season: int = DEFAULT_SEASON, min_gp: int = MIN_GAMES, min_mpg: float = MIN_MINUTES
) -> DataFrame:
    """Regular players of one season with their efficiency."""
    return (
        regular_players(active, min_gp, min_mpg)
        .filter(F.col("game_season") == F.lit(season))
        .select(*QUALIFIED_COLUMNS)
    )


def median_per_by_season(active: DataFrame, min_gp: int = MIN_GAMES, min_mpg: float = MIN_MINUTES) -> DataFrame:
    """Exact median efficiency of each season's regular players."""
    return group_median(regular_players(active, min_gp, min_mpg), ["game_season"], "per", "players")


def approx_median_per(active: DataFrame, min_gp: int = MIN_GAMES, min_mpg: float = MIN_MINUTES) -> DataFrame:
    """Approximate median efficiency per season, in bounded memory per season."""
    return group_approx_median(regular_players(active, min_gp, min_mpg), ["game_season"], "per", "players")


def below_median_players(
    active: DataFrame, season: int = DEFAULT_SEASON, min_gp: int = MIN_GAMES, min_mpg: float = MIN_MINUTES
) -> DataFrame:
    """Regular players of ``season`` whose efficiency is strictly below the season median.

    The median is joined as a one-row-per-season table, so the threshold never
    travels through the driver; that table is bounded by the number of seasons,
    which makes the broadcast safe.
    """
    medians = median_per_by_season(active, min_gp, min_mpg).select("game_season", "median_per")
    qualified = qualified_players(active, season, min_gp, min_mpg)
    return (
        qualified.join(F.broadcast(medians), "game_season")
        .filter(F.col("per") < F.col("median_per"))
        .select(*QUALIFIED_COLUMNS, "median_per")
    )


def team_low_efficiency(below: DataFrame, team: str) -> DataFrame:
    """One team's below-median regular players; the median stays league-wide."""
    return below.filter(F.col("team_full_name_current") == F.lit(team)).select(*DRILL_COLUMNS)


def teams_with_low_efficiency(below: DataFrame) -> DataFrame:
    """Choice list: teams with at least one below-median regular player."""
    return below.select("team_full_name_current").where(F.col("team_full_name_current").isNotNull()).distinct()


def low_efficiency_player_names(team_below: DataFrame) -> DataFrame:
    """Choice list: distinct names of one team's below-median players."""
    return team_below.select("player").distinct()


def most_common_name(active: DataFrame) -> DataFrame:
    """One-row table holding the display name found in most active rows (ties: smallest).

    Two global aggregations with map-side partial results; no step gathers the
    name counts into a single task.
    """
    counts = active.groupBy("player").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.agg(F.max("rows").alias("top_rows"))
    return counts.join(F.broadcast(top), counts["rows"] == top["top_rows"]).agg(F.min("player").alias("player"))


def player_history(active: DataFrame, name: str | None = None) -> DataFrame:
    """Every active season of every player displayed as ``name``; namesakes all match.

    Without a name, the most common display name is used, chosen by a Spark
    aggregation and applied with a semi join rather than through the driver.
    """
    if name is not None:
        return active.filter(F.col("player") == F.lit(name))
    chosen = most_common_name(active)
    return active.join(F.broadcast(chosen), active["player"] == chosen["player"], "left_semi")


def team_roster_efficiency(active: DataFrame, team: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Efficiency and minutes of all of a team's active players in one season."""
    return active.filter(
        (F.col("game_season") == F.lit(season)) & (F.col("team_full_name_current") == F.lit(team))
    ).select(*DRILL_COLUMNS)


def team_vs_league(benchmarks: DataFrame, team: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """A team's season row beside the league and top-five benchmark rows."""
    return benchmarks.filter(
        (F.col("game_season") == F.lit(season))
        & F.col("team_full_name").isin(team, LEAGUE_OVERALL, LEAGUE_TOP_5)
    )


def season_describe(active: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """Profile of minutes per game and games played among a season's active players."""
    return describe(active.filter(F.col("game_season") == F.lit(season)), ["mpg", "gp"])


def metric_correlations(active: DataFrame, metrics: list[str] = CORRELATED_METRICS) -> DataFrame:
    """Pearson matrix of efficiency and per-game rates over all active player-seasons."""
    return correlation_matrix(active, metrics)


def duplicate_player_season_keys(player_seasons: DataFrame) -> DataFrame:
    """Player-season keys occurring more than once, with the current teams behind them."""
    return (
        player_seasons.groupBy("source_key")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("team_full_name_current")).alias("teams"),
        )
        .filter(F.col("copies") >= 2)
    )


def approx_distinct_players(current: DataFrame) -> DataFrame:
    """Approximate count of distinct players per season and team played for."""
    return group_approx_distinct(current, ["game_season", "team_id", "team_full_name"], "player_id", "players")


TEAM_MEASURES = [c for c in TEAM_SEASON_COLUMNS if c not in ("game_season", "team_full_name", "source_key")]


def team_efficiency_report(player_seasons: DataFrame, team_seasons: DataFrame, seasons: list | None = None) -> DataFrame:
    """Every team's season: its regular players below the league median, and its distance from both benchmarks.

    Reads only the two stored season tables; with ``seasons`` only those
    partitions. A team that has regulars but no team row, or the reverse, is
    listed too. NULL seasons form a season of their own. Medians and benchmarks have one row per season,
    which makes their broadcasts safe.
    """
    if seasons is not None:
        player_seasons, team_seasons = (t.where(in_partitions("game_season", seasons)) for t in (player_seasons, team_seasons))
    regulars = regular_players(player_seasons).select("game_season", F.col("team_full_name_current").alias("team"), "player", "per")
    medians = regulars.groupBy(F.col("game_season").alias("m_season")).agg(F.median("per").alias("median_per"))
    below = F.col("per") < F.col("median_per")
    rosters = regulars.join(F.broadcast(medians), F.col("game_season").eqNullSafe(F.col("m_season"))).where("team is not null")
    rosters = rosters.groupBy(F.col("game_season").alias("r_season"), F.col("team").alias("r_team")).agg(
        F.count(F.lit(1)).alias("regulars"), F.count(F.when(below, 1)).alias("below_median"),
        F.array_sort(F.collect_list(F.when(below, F.col("player")))).alias("below_median_players"))

    named = lambda label: F.max(F.when(F.col("team_full_name") == F.lit(label), F.struct(*TEAM_MEASURES)))
    benchmarks = team_seasons.groupBy(F.col("game_season").alias("b_season")).agg(
        named(LEAGUE_OVERALL).alias("league"), named(LEAGUE_TOP_5).alias("top5"))
    teams = team_seasons.where(~F.col("team_full_name").isin(LEAGUE_OVERALL, LEAGUE_TOP_5)).select(
        "game_season", "team_full_name", F.struct(*TEAM_MEASURES).alias("own"))
    same = F.col("game_season").eqNullSafe(F.col("r_season")) & (F.col("team_full_name") == F.col("r_team"))
    both = teams.join(rosters, same, "full_outer").select(
        # A season may be NULL itself, so the side that has the team gives it.
        F.when(F.col("team_full_name").isNotNull(), F.col("game_season")).otherwise(F.col("r_season")).alias("game_season"),
        F.coalesce("team_full_name", "r_team").alias("team"), "own", "regulars", "below_median", "below_median_players")
    report = both.join(F.broadcast(medians), F.col("game_season").eqNullSafe(F.col("m_season")), "left").join(
        F.broadcast(benchmarks), F.col("game_season").eqNullSafe(F.col("b_season")), "left")
    none = F.lit(0).cast("bigint")
    return report.select(
        "game_season", "team", F.coalesce("regulars", none).alias("regulars"), "median_per",
        F.coalesce("below_median", none).alias("below_median"),
        F.coalesce("below_median_players", F.array().cast("array<string>")).alias("below_median_players"),
        *[(F.col(f"own.{m}") - F.col(f"{b}.{m}")).alias(f"{m}_vs_{b}") for b in ("league", "top5") for m in TEAM_MEASURES])


def player_efficiency_trend(player_seasons: DataFrame) -> DataFrame:
    """For each regular season of a player, the change in efficiency since their previous regular one.

    Seasons in which a player was no regular are bridged. Players are told apart by
    id alone, so namesakes stay apart and a new team changes nothing.
    """
    by_season = Window.partitionBy("player_id").orderBy("game_season")
    series = regular_players(player_seasons).where("per is not null and game_season is not null and player_id is not null")
    series = series.withColumn("previous_season", F.lag("game_season").over(by_season)).withColumn(
        "previous_per", F.lag("per").over(by_season))
    return series.where("previous_season is not null").select(
        "player_id", "game_season", "player", "team_full_name_current", "gp", "mpg", "per", "previous_season",
        "previous_per", (F.col("per") - F.col("previous_per")).alias("per_change"))


def season_leaders(player_seasons: DataFrame, places: int = 10) -> DataFrame:
    """The regular players with the highest values of every season, in efficiency and each per-game rate.

    Equal values share a rank, and a tie at the last place extends the list. The
    rank is limited before the shuffle, so a season sends few rows per task.
    """
    long = regular_players(player_seasons).select("game_season", "player_id", "player", "team_full_name_current", *CORRELATED_METRICS).unpivot(
        ["game_season", "player_id", "player", "team_full_name_current"], CORRELATED_METRICS, "category", "value").where("value is not null")
    best = Window.partitionBy("game_season", "category").orderBy(F.desc("value"))
    return long.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= places).select(
        "game_season", "category", "player_id", "rank", "player", "team_full_name_current", "value")


def similar_players(player_seasons: DataFrame, places: int = 10) -> DataFrame:
    """For every regular player, those of the same season with the most similar efficiency and per-game rates.

    The measures are standardised within the season, so that each counts alike.
    Rows that lack one of them or the player's id take no part.
    """
    regulars = regular_players(player_seasons).select("game_season", "player_id", *CORRELATED_METRICS).dropna()
    return nearest_in_group(standardised(regulars, "game_season", CORRELATED_METRICS), "game_season", "player_id", CORRELATED_METRICS, places)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for a quick look; no order is implied."""
    return df.limit(n)


def season_report(
    active: DataFrame, benchmarks: DataFrame, team: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """The whole analysis as one long table: section, subject, metric, value.

    Sections: the season profile, the correlation matrix, each season's median
    efficiency, the team's below-median regulars and roster, the team against
    the league benchmarks, and every season of the team's first below-median
    player by name. Each section is a distributed query; they are unioned, so
    nothing is collected to choose the drill-down player.
    """
    def long(df: DataFrame, section: str, subject, metrics: list[str]) -> DataFrame:
        ids = df.select(
            F.lit(section).alias("section"),
            subject.cast("string").alias("subject"),
            *[F.col(m).cast("double").alias(m) for m in metrics],
        )
        return ids.unpivot(["section", "subject"], metrics, "metric", "value")

    below = below_median_players(active, season)
    team_below = team_low_efficiency(below, team)
    first_name = team_below.agg(F.min("player").alias("player"))
    drill = active.join(F.broadcast(first_name), "player", "left_semi")
    parts = [
        long(season_describe(active, season), "describe", F.col("metric"), ["n", "mean", "stddev", "min", "max"]),
        metric_correlations(active).select(
            F.lit("correlation").alias("section"), F.col("x").alias("subject"), F.col("y").alias("metric"),
            F.col("r").alias("value"),
        ),
        long(median_per_by_season(active), "median_per", F.col("game_season"), ["players", "median_per"]),
        long(team_below, "team_low_efficiency", F.concat_ws(" #", "player", "player_id"), ["per", "mpg"]),
        long(team_roster_efficiency(active, team, season), "team_roster", F.concat_ws(" #", "player", "player_id"),
             ["per", "mpg"]),
        long(team_vs_league(benchmarks, team, season), "team_vs_league", F.col("team_full_name"),
             ["ppg", "apg", "rpg", "spg", "bpg", "tpg", "fg_pct", "fg3_pct", "ft_pct"]),
        long(drill, "player_history", F.concat_ws(" | ", "player", "game_season", "team_full_name_current"),
             ["gp", "mpg", "ppg", "per", "ts", "efg"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
