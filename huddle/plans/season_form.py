"""How teams have done so far: a sheet before each game, and ratings adjusted for the opponents met."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions import columns as C
from huddle.plans.tables import distinct_games, distinct_plays


def _both_teams(games: DataFrame) -> DataFrame:
    """Two rows per game: each team with its opponent."""
    home, away = F.col("homeTeamAbbr"), F.col("visitorTeamAbbr")
    sides = F.array(
        F.struct(home.alias("team"), away.alias("opponent"), F.lit(True).alias("is_home")),
        F.struct(away.alias("team"), home.alias("opponent"), F.lit(False).alias("is_home")),
    )
    return distinct_games(games).select("gameId", C.parse_game_date("gameDate").alias("day"), F.inline(sides))


def game_preview(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Each team's passing in its games before this one, its days of rest and its last meeting with the opponent.

    Plays are summed per game and team first, so the running totals see two rows per game. Games
    of the same day don't count for one another. A game without a readable date has no earlier
    games and is none.
    """
    result = F.col("passResult")
    offense = distinct_plays(plays).groupBy("gameId", F.col("possessionTeam").alias("team")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(result.isin("C", "I", "IN")).alias("attempts"),
        F.count_if(result == "C").alias("completions"),
        F.sum("offensePlayResult").alias("yards"),
        F.count_if(result == "S").alias("sacks_allowed"),
    )
    against = offense.select("gameId", F.col("team").alias("opponent"), F.col("sacks_allowed").alias("sacks_made"))
    sides = _both_teams(games).join(offense, ["gameId", "team"], "left").join(against, ["gameId", "opponent"], "left")

    # Undated games form groups of their own, whose totals are then blanked.
    dated = F.col("day").isNotNull()
    sides = sides.withColumn("date_number", F.unix_date("day"))
    earlier = Window.partitionBy("team", dated).orderBy("date_number").rangeBetween(Window.unboundedPreceding, -1)
    meetings = Window.partitionBy("team", "opponent", dated).orderBy("date_number").rangeBetween(Window.unboundedPreceding, -1)
    sums = ["plays", "attempts", "completions", "yards", "sacks_allowed", "sacks_made"]

    def if_dated(value, otherwise):
        return F.coalesce(F.when(dated, value), F.lit(otherwise))

    return sides.select(
        F.col("gameId").alias("game_id"), "team", "opponent", "is_home",
        if_dated(F.count(F.lit(1)).over(earlier), 0).cast("bigint").alias("games_before"),
        F.when(dated, F.col("date_number") - F.max("date_number").over(earlier)).alias("rest_days"),
        *[if_dated(F.sum(c).over(earlier), 0).cast("bigint").alias(c) for c in sums],
        F.when(dated, F.max(F.struct("date_number", "gameId")).over(meetings).gameId).alias("last_meeting"),
    )


def adjusted_team_ratings(games: DataFrame, plays: DataFrame, weight: float = 50.0) -> DataFrame:
    """Each team's attack and defense in expected points per play, given whom it played.

    A play is expected to bring the mean of all plays, plus the offense's attack, minus the other
    team's defense. The ratings minimize the squared errors plus ``weight`` (above 0) times the
    squared ratings, so that teams with few plays stay near 0. Spark reduces the plays to one row
    per pair of teams; the league's own size bounds those, and the equations are solved from them.
    """
    if weight <= 0:
        raise ValueError("weight must be above 0")
    offense = _both_teams(games).select("gameId", F.col("team").alias("possessionTeam"), F.col("opponent").alias("defense"))
    counted = distinct_plays(plays).where(F.col("epa").isNotNull()).join(offense, ["gameId", "possessionTeam"])
    met = counted.groupBy("possessionTeam", "defense").agg(F.count(F.lit(1)).alias("plays"), F.sum("epa").alias("epa")).collect()
    teams = sorted({r.possessionTeam for r in met} | {r.defense for r in met})
    number = {team: i for i, team in enumerate(teams)}
    count, total = np.zeros((len(teams), len(teams))), np.zeros((len(teams), len(teams)))
    for r in met:
        count[number[r.possessionTeam], number[r.defense]] = r.plays
        total[number[r.possessionTeam], number[r.defense]] = r.epa
    surplus = total - count * (total.sum() / max(count.sum(), 1))
    attacks, defenses = np.diag(count.sum(axis=1) + weight), np.diag(count.sum(axis=0) + weight)
    ratings = np.linalg.solve(np.block([[attacks, -count], [-count.T, defenses]]), np.concatenate([surplus.sum(axis=1), -surplus.sum(axis=0)]))
    attack, defense = ratings[: len(teams)], ratings[len(teams) :]
    rows = [
        (team, int(count[i].sum()), int(count[:, i].sum()), float(attack[i]), float(defense[i]), float(attack[i] + defense[i]))
        for i, team in enumerate(teams)
    ]
    schema = "team string, offense_plays long, defense_plays long, attack double, defense double, rating double"
    return games.sparkSession.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw feeds)
# ---------------------------------------------------------------------------

GAME_PREVIEW_SQL = """WITH g AS (
  SELECT DISTINCT gameId, homeTeamAbbr AS home, visitorTeamAbbr AS away,
         CASE WHEN regexp_full_match(gameDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(gameDate, '%m/%d/%Y')::DATE END AS day
  FROM (SELECT * FROM games UNION ALL SELECT * FROM postseason_games)),
sides AS (SELECT gameId, day, home AS team, away AS opponent, TRUE AS is_home FROM g
          UNION ALL SELECT gameId, day, away, home, FALSE FROM g),
p AS (SELECT DISTINCT * FROM (SELECT * FROM plays UNION ALL SELECT * FROM postseason_plays)),
before AS (SELECT s.gameId, s.team, b.gameId AS earlier, b.day, b.opponent FROM sides s JOIN sides b ON s.team = b.team AND b.day < s.day),
schedule AS (
  SELECT s.gameId, s.team, count(b.earlier) AS games_before, CAST(s.day - max(b.day) AS INTEGER) AS rest_days,
         arg_max(b.earlier, (b.day, b.earlier)) FILTER (WHERE b.opponent = s.opponent) AS last_meeting
  FROM sides s LEFT JOIN before b ON s.gameId = b.gameId AND s.team = b.team GROUP BY s.gameId, s.team, s.day),
passing AS (
  SELECT b.gameId, b.team, count(*) FILTER (WHERE possessionTeam = b.team) AS plays,
         count(*) FILTER (WHERE possessionTeam = b.team AND passResult IN ('C', 'I', 'IN')) AS attempts,
         count(*) FILTER (WHERE possessionTeam = b.team AND passResult = 'C') AS completions,
         sum(offensePlayResult) FILTER (WHERE possessionTeam = b.team) AS yards,
         count(*) FILTER (WHERE possessionTeam = b.team AND passResult = 'S') AS sacks_allowed,
         count(*) FILTER (WHERE possessionTeam = b.opponent AND passResult = 'S') AS sacks_made
  FROM before b JOIN p ON p.gameId = b.earlier GROUP BY b.gameId, b.team)
SELECT s.gameId AS game_id, s.team, s.opponent, s.is_home, games_before, rest_days, coalesce(plays, 0) AS plays,
       coalesce(attempts, 0) AS attempts, coalesce(completions, 0) AS completions, CAST(coalesce(yards, 0) AS BIGINT) AS yards,
       coalesce(sacks_allowed, 0) AS sacks_allowed, coalesce(sacks_made, 0) AS sacks_made, last_meeting
FROM sides s JOIN schedule USING (gameId, team) LEFT JOIN passing USING (gameId, team)"""
