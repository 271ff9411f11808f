"""Gold stage: season summaries from the current view of the history.

Player summaries group by the team a player belonged to when a line was
loaded (``team_full_name_current``); team summaries use the team played for
(``team_*`` columns). All ratios use ``try_divide``: a zero or NULL denominator
gives NULL, never an error and never 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import composite_key, safe_div
from courtline.plans.silver import newest_first

LEAGUE_OVERALL = "League Overall"
LEAGUE_TOP_5 = "League Top 5"

# Player efficiency rating weights: per unit of each summed stat, before
# dividing by total minutes. Misses and fouls count negatively.
PER_WEIGHTS = {
    "fgm": 85.910,
    "stl": 53.897,
    "fg3m": 51.757,
    "ftm": 46.845,
    "blk": 39.190,
    "oreb": 39.190,
    "ast": 34.677,
    "dreb": 14.707,
    "pf": -17.174,
    "ft_missed": -20.091,
    "fg_missed": -39.190,
    "turnover": -53.897,
}

# Per-game rates of a player-season: output name -> summed stat.
PLAYER_RATES = [
    ("apg", "ast"), ("bpg", "blk"), ("mpg", "min"), ("ppg", "pts"), ("rpg", "reb"),
    ("spg", "stl"), ("tpg", "turnover"), ("pfpg", "pf"), ("fgmpg", "fgm"),
    ("fgapg", "fga"), ("fg3mpg", "fg3m"), ("fg3apg", "fg3a"), ("ftmpg", "ftm"), ("ftapg", "fta"),
]

# Stats summed per player-season; every player metric is built from these sums.
SUMMED_PLAYER_STATS = [
    "ast", "blk", "min", "pts", "reb", "stl", "turnover", "pf", "fgm", "fga",
    "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb",
]

# One group of the player-season summary.
PLAYER_SEASON_GROUP = ["game_season", "team_full_name_current", "player_id", "player"]

PLAYER_SEASON_COLUMNS = [
    "game_season", "team_full_name_current", "player_id", "player", "source_key", "gp",
    "apg", "bpg", "mpg", "ppg", "rpg", "spg", "tpg", "pfpg", "fgmpg", "fgapg", "fg_pct",
    "fg3mpg", "fg3apg", "fg3_pct", "ftmpg", "ftapg", "ft_pct", "per", "ts", "ato", "efg",
]

# Stats summed per team and game, in output order.
TEAM_GAME_STATS = [
    "ast", "blk", "pts", "reb", "stl", "turnover", "pf", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
]

# Team per-game means: output name -> team-game total.
TEAM_RATES = [
    ("apg", "ast"), ("bpg", "blk"), ("ppg", "pts"), ("rpg", "reb"), ("spg", "stl"),
    ("tpg", "turnover"), ("pfpg", "pf"), ("fgmpg", "fgm"), ("fgapg", "fga"),
    ("fg3mpg", "fg3m"), ("fg3apg", "fg3a"), ("ftmpg", "ftm"), ("ftapg", "fta"),
]

TEAM_SEASON_COLUMNS = (
    ["game_season", "team_full_name"] + [n for n, _ in TEAM_RATES]
    + ["ft_pct", "fg3_pct", "fg_pct", "source_key"]
)

TEAM_GAME_COLUMNS = ["game_season", "team_id", "team_full_name", "game_id"] + TEAM_GAME_STATS

GAME_RESULT_COLUMNS = [
    "game_season", "game_id", "game_home_team_id", "game_home_team_score",
    "game_visitor_team_id", "game_visitor_team_score",
]

# What the win table reads of the history.
WIN_COLUMNS = GAME_RESULT_COLUMNS + ["team_id", "team_full_name"]

# What the team summaries read of a history whose current rows are marked.
MARKED_TEAM_COLUMNS = TEAM_GAME_COLUMNS + GAME_RESULT_COLUMNS[2:] + ["is_current"]

# What the team summaries read of the history.
TEAM_HISTORY_COLUMNS = MARKED_TEAM_COLUMNS[:-1] + ["source_key", "ingestion_date", "hashed"]

# What both season tables read of the current view.
SEASON_COLUMNS = list(dict.fromkeys(
    PLAYER_SEASON_GROUP[:-1] + ["player_first_name", "player_last_name"] + SUMMED_PLAYER_STATS + TEAM_HISTORY_COLUMNS))


def player_name() -> Column:
    """Display name: first and last name joined by a space, a NULL part skipped."""
    return F.concat_ws(" ", F.col("player_first_name"), F.col("player_last_name"))


def efficiency_rating(s: dict[str, Column]) -> Column:
    """Linear efficiency rating over summed stats, per minute played."""
    parts = {
        **s,
        "ft_missed": s["fta"] - s["ftm"],
        "fg_missed": s["fga"] - s["fgm"],
    }
    total = None
    for name, weight in PER_WEIGHTS.items():
        term = parts[name].cast("double") * F.lit(weight)
        total = term if total is None else total + term
    return F.try_divide(total, s["min"].cast("double"))


def true_shooting(s: dict[str, Column]) -> Column:
    """Points per weighted shot attempt: pts / (2 fga + 0.44 fta)."""
    return F.try_divide(
        s["pts"].cast("double"), F.lit(2.0) * s["fga"].cast("double") + F.lit(0.44) * s["fta"].cast("double")
    )


def true_shooting_standard(s: dict[str, Column]) -> Column:
    """The usual true-shooting form: pts / (2 (fga + 0.44 fta))."""
    return F.try_divide(
        s["pts"].cast("double"), F.lit(2.0) * (s["fga"].cast("double") + F.lit(0.44) * s["fta"].cast("double"))
    )


def effective_fg_pct(s: dict[str, Column]) -> Column:
    """Field-goal rate counting a made three as one and a half: (fgm + 0.5 fg3m) / fga."""
    return F.try_divide(s["fgm"].cast("double") + F.lit(0.5) * s["fg3m"].cast("double"), s["fga"].cast("double"))


def player_sums() -> list[Column]:
    """Games played and the summed stats of a group of current rows; zero-minute games count."""
    return [F.count(F.lit(1)).alias("gp"), *[F.sum(c).alias(f"s_{c}") for c in SUMMED_PLAYER_STATS]]


def player_season_stats(current: DataFrame, standard_ts: bool = False) -> DataFrame:
    """Games played, per-game rates, shooting fractions and efficiency per player-season.

    One aggregation: every metric is a function of per-group sums, so Spark
    computes each sum once with map-side partial aggregation. A season of a
    player whose rows carry several current teams or name spellings has several rows.
    """
    grouped = current.withColumn("player", player_name()).groupBy(*PLAYER_SEASON_GROUP).agg(*player_sums())
    return season_measures(grouped, standard_ts)


def player_season_rows(current: DataFrame) -> DataFrame:
    """One row per player and season, whatever teams and name spellings the rows carry.

    The measures are those of ``player_season_stats`` over all rows of the
    player-season; team and name are those of the newest row, which the one
    aggregation carries along.
    """
    newest = F.min_by(F.struct("team_full_name_current", player_name().alias("player")), newest_first())
    grouped = current.groupBy("player_id", "game_season").agg(newest.alias("_newest"), *player_sums())
    return season_measures(grouped.select("*", "_newest.*"))


def season_measures(sums: DataFrame, standard_ts: bool = False) -> DataFrame:
    """The player-season columns from the sums of ``player_sums``."""
    s = {c: F.col(f"s_{c}") for c in SUMMED_PLAYER_STATS}
    gp = F.col("gp")
    ts = true_shooting_standard(s) if standard_ts else true_shooting(s)
    out = {
        "source_key": composite_key("player_id", "game_season"),
        **{name: safe_div(s[stat], gp) for name, stat in PLAYER_RATES},
        "fg_pct": safe_div(s["fgm"], s["fga"]),
        "fg3_pct": safe_div(s["fg3m"], s["fg3a"]),
        "ft_pct": safe_div(s["ftm"], s["fta"]),
        "per": efficiency_rating(s),
        "ts": ts,
        "ato": safe_div(s["ast"], s["turnover"]),
        "efg": effective_fg_pct(s),
    }
    return sums.withColumns(out).select(*PLAYER_SEASON_COLUMNS)


#: Games that the rolling efficiency covers, the latest included.
FORM_GAMES = 5


def player_game_log(current: DataFrame) -> DataFrame:
    """Every current player-game in date order, with the efficiency of the game and of the last five.

    The rolling value is the efficiency of the summed stats of this game and the four
    before it, not a mean of single values. A moving frame over one window holds
    five rows at a time, so a long career costs sorting but no memory.
    """
    career = Window.partitionBy("player_id").orderBy(F.asc_nulls_last("game_date"), F.asc_nulls_last("game_id"))
    recent = career.rowsBetween(1 - FORM_GAMES, 0)
    return current.select(
        "player_id",
        F.row_number().over(career).alias("game_no"),
        player_name().alias("player"),
        "game_season", "game_date", "game_id", "team_full_name", "min", "pts", "reb", "ast",
        efficiency_rating({c: F.col(c) for c in SUMMED_PLAYER_STATS}).alias("per"),
        efficiency_rating({c: F.sum(c).over(recent) for c in SUMMED_PLAYER_STATS}).alias("per_last5"),
    )


def team_game_totals(current: DataFrame) -> DataFrame:
    """Each team's summed box score per game, by the team played for."""
    return current.groupBy("game_season", "team_id", "team_full_name", "game_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in TEAM_GAME_STATS]
    )


def _team_measures(side: str = "", prefix: str = "") -> list[Column]:
    """Mean team-game output and shooting fractions of a group, from the totals found under ``side``."""
    made = {"ft_pct": ("ftm", "fta"), "fg3_pct": ("fg3m", "fg3a"), "fg_pct": ("fgm", "fga")}
    return [F.avg(side + total).alias(prefix + name) for name, total in TEAM_RATES] + [
        F.try_divide(F.sum(side + hit).cast("double"), F.sum(side + tried).cast("double")).alias(prefix + name)
        for name, (hit, tried) in made.items()
    ]


def team_season_stats(team_games: DataFrame) -> DataFrame:
    """Per season and team name: mean team-game output and shooting fractions."""
    return (
        team_games.groupBy("game_season", "team_full_name")
        .agg(*_team_measures())
        .withColumn("source_key", composite_key("team_full_name", "game_season"))
        .select(*TEAM_SEASON_COLUMNS)
    )


def cohort_average(team_games: DataFrame, label: str) -> DataFrame:
    """All team-games of a season as one group named ``label`` (a mean over games, not of teams)."""
    return (
        team_games.groupBy("game_season")
        .agg(*_team_measures())
        .withColumn("team_full_name", F.lit(label))
        .withColumn("source_key", composite_key(F.lit(label), "game_season"))
        .select(*TEAM_SEASON_COLUMNS)
    )


def league_average(team_games: DataFrame) -> DataFrame:
    """The league benchmark row of each season."""
    return cohort_average(team_games, LEAGUE_OVERALL)


def game_winner(decided_only: bool = False) -> Column:
    """Home team when its score is strictly greater, otherwise the visitor (ties, NULLs included).

    With ``decided_only`` a tie, a missing score or a game not yet final has no winner.
    """
    home, visitor = F.col("game_home_team_score"), F.col("game_visitor_team_score")
    if decided_only:
        final = F.col("game_status") == F.lit("Final")
        return F.when(final & (home > visitor), F.col("game_home_team_id")).when(
            final & (visitor > home), F.col("game_visitor_team_id")
        )
    return F.when(home > visitor, F.col("game_home_team_id")).otherwise(F.col("game_visitor_team_id"))


def game_results(history: DataFrame) -> DataFrame:
    """Each distinct reported result of every game, over all versions, with the winner."""
    return history.select(*GAME_RESULT_COLUMNS).distinct().withColumn("team_id_winner", game_winner())


def team_names(history: DataFrame) -> DataFrame:
    """Distinct (team id, team name) pairs with the first and last season each occurs in."""
    return history.groupBy("team_id", "team_full_name").agg(
        F.min("game_season").alias("first_season"), F.max("game_season").alias("last_season")
    )


def team_wins(history: DataFrame) -> DataFrame:
    """Wins per season, winning team id and every name that team id ever had.

    Results come from all reported versions, so a restated score counts again,
    and names are matched by team id across seasons. The name table has one
    row per team id and name; its size is not bounded by construction (dirty
    names add rows), so adaptive execution picks the join from its measured
    size.
    """
    results = game_results(history)
    names = history.select("team_id", "team_full_name").distinct()
    joined = results.join(names, results["team_id_winner"] == names["team_id"])
    return joined.groupBy("game_season", "team_id_winner", "team_full_name").agg(
        F.count(F.lit(1)).alias("wins")
    )


def top_teams_by_wins(wins: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` teams with most wins per season; ties broken by team id text, then name."""
    order = Window.partitionBy("game_season").orderBy(
        F.desc("wins"), F.asc("team_id_winner"), F.asc_nulls_last("team_full_name")
    )
    return (
        wins.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= n)
        .drop("_rank")
    )


def top_team_games(team_games: DataFrame, top: DataFrame) -> DataFrame:
    """Team-game totals of each season's top teams, won or lost; each row once.

    The key table holds at most five rows per season, so broadcasting it is safe.
    """
    keys = top.select("game_season", "team_full_name").distinct()
    match = (team_games["game_season"] == keys["game_season"]) & (
        team_games["team_full_name"] == keys["team_full_name"]
    )
    return team_games.join(F.broadcast(keys), match, "left_semi")


def top_teams_average(team_games: DataFrame, top: DataFrame) -> DataFrame:
    """The top-five benchmark row of each season: all games of its top teams."""
    return cohort_average(top_team_games(team_games, top), LEAGUE_TOP_5)


def team_benchmarks(current: DataFrame, history: DataFrame) -> DataFrame:
    """The team-season table: team rows plus the league and top-five benchmark rows.

    Grouping sets give all three kinds of rows from one pass over the team-games:
    by team, by season, and by season and membership of the top teams. The
    joined key table holds at most five rows per season.
    """
    games = team_game_totals(current)
    top = top_teams_by_wins(team_wins(history))
    keys = top.select("game_season", "team_full_name", F.lit(True).alias("_top")).distinct()
    marked = games.join(F.broadcast(keys), ["game_season", "team_full_name"], "left").withColumn(
        "_top", F.coalesce("_top", F.lit(False)))
    sets = [["game_season", "team_full_name"], ["game_season"], ["game_season", "_top"]]
    grouped = marked.groupingSets(sets, "game_season", "team_full_name", "_top").agg(
        F.grouping("team_full_name").alias("_cohort"), F.grouping("_top").alias("_any"), *_team_measures())
    label = F.when(F.col("_cohort") == 0, F.col("team_full_name")).when(F.col("_any") == 1, F.lit(LEAGUE_OVERALL))
    named = grouped.where("_any = 1 or _top").withColumn("team_full_name", label.otherwise(F.lit(LEAGUE_TOP_5)))
    return named.withColumn("source_key", composite_key("team_full_name", "game_season")).select(*TEAM_SEASON_COLUMNS)


def team_opponent_stats(team_games: DataFrame) -> DataFrame:
    """What opponents produce against each team, and the team's difference from it in every measure.

    Team-games are paired within their game; one without an opponent is left
    out. A game has two teams, so the pairs are as many as the team-games.
    """
    totals = F.struct(*TEAM_GAME_STATS)
    own = team_games.select("game_season", "game_id", "team_id", "team_full_name", totals.alias("own"))
    other = team_games.select("game_season", "game_id", F.col("team_id").alias("other_id"), totals.alias("opp"))
    pairs = own.join(other, ["game_season", "game_id"]).where("team_id != other_id")
    measured = pairs.groupBy("game_season", "team_full_name").agg(
        F.count(F.lit(1)).alias("games"), *_team_measures("own.", "own_"), *_team_measures("opp.", "opp_"))
    names = [n for n in TEAM_SEASON_COLUMNS if n not in ("game_season", "team_full_name", "source_key")]
    return measured.select(
        "game_season", "team_full_name", "games", *[f"opp_{n}" for n in names],
        *[(F.col(f"own_{n}") - F.col(f"opp_{n}")).alias(f"net_{n}") for n in names])


def team_standings(current: DataFrame) -> DataFrame:
    """Per season and team played for: games, wins, losses and undecided games.

    Each game's newest result counts, also if its restatement holds only some
    of the players, and only
    final games with a strictly higher score count as wins; ties and
    unfinished games are neither won nor lost. Each game gives a row for its home and
    its visitor side and one for every team name in it, so one pass over the current
    view yields both the counts and the names.
    """
    result = F.struct(
        "game_home_team_id", "game_visitor_team_id", "game_home_team_score", "game_visitor_team_score", "game_status")
    games = current.groupBy("game_season", "game_id").agg(
        F.max_by(result, F.struct("ingestion_date", "hashed")).alias("result"),
        F.collect_set(F.struct("team_id", F.struct("team_full_name").alias("name"))).alias("names"))
    games = games.select("game_season", "names", "result.*").withColumn("winner", game_winner(decided_only=True))
    side = lambda team: F.struct(F.col(team).alias("team_id"), F.lit(None).cast("struct<team_full_name:string>").alias("name"))
    rows = games.select("game_season", "winner", F.inline(F.concat(
        F.array(side("game_home_team_id"), side("game_visitor_team_id")), F.col("names"))))
    plays, won = F.col("name").isNull(), F.col("winner") == F.col("team_id")
    known = F.col("game_season").isNotNull() & F.col("team_id").isNotNull()
    per_team = rows.groupBy("game_season", "team_id").agg(
        F.count(F.when(plays, F.lit(1))).alias("games"),
        F.count(F.when(plays & won, F.lit(1))).alias("wins"),
        F.count(F.when(plays & ~won, F.lit(1))).alias("losses"),
        F.collect_set(F.when(known, F.col("name"))).alias("names"),
    ).where("games > 0").withColumn("undecided", F.col("games") - F.col("wins") - F.col("losses"))
    return per_team.select("*", F.inline_outer("names")).select(
        "game_season", "team_id", "team_full_name", "games", "wins", "losses", "undecided"
    )
