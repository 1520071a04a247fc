"""Reports over several feeds: game sheets, player profiles and masters, and what the feeds lack of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions import columns as C
from huddle.operators.relational import union_tables
from huddle.plans.links import distinct_pbp
from huddle.plans.tables import PLAYER_PLAYS_CTE, distinct_games, distinct_plays
from huddle.plans.tracking_stats import frame_samples
from huddle.session import checkpoint_root


def player_season_speed_profile(tracking: DataFrame, games: DataFrame) -> DataFrame:
    """Each player's plays, top speeds and yards per play, week by week, from one sample per frame."""
    samples = frame_samples(tracking, ["s", "dis"], ["gameId", "playId", "nflId"])
    per_play = samples.groupBy("gameId", "playId", "nflId").agg(F.max("s").alias("top"), F.coalesce(F.sum("dis"), F.lit(0.0)).alias("distance"))
    weeks = distinct_games(games).select("gameId", "week")
    return per_play.join(weeks, "gameId").groupBy(F.col("nflId").alias("nfl_id"), "week").agg(
        F.count(F.lit(1)).alias("plays"), F.max("top").alias("top_speed"), F.avg("top").alias("mean_play_top_speed"),
        (F.sum("distance") / F.count(F.lit(1))).alias("distance_per_play"),
    )


def receiver_target_share(pp: DataFrame, plays: DataFrame) -> DataFrame:
    """The share of the team's pass plays on which a player ran a route, and of those that were completed.

    Everyone who runs a route shares the completion. A traded player has a row per team.
    """
    own = distinct_plays(plays).select(
        F.col("gameId").alias("game_id"), F.col("playId").alias("play_id"), F.col("possessionTeam").alias("team"), "passResult"
    )
    joined = pp.where(F.col("nfl_id").isNotNull()).join(own, ["game_id", "play_id", "team"])
    teams = joined.select("team", "game_id", "play_id").distinct().groupBy("team").agg(F.count(F.lit(1)).alias("team_plays"))
    runs = joined.where(F.col("route").isNotNull()).groupBy("nfl_id", "team").agg(
        F.count(F.lit(1)).alias("route_plays"), F.count_if(F.col("passResult") == "C").alias("completions")
    )
    return runs.join(teams, "team").select(
        "nfl_id", "team", "route_plays", "team_plays", (F.col("route_plays") / F.col("team_plays")).alias("route_share"),
        "completions", (F.col("completions") / F.col("route_plays")).alias("completion_rate"),
    )


def game_sheet(games: DataFrame, plays: DataFrame, tracking: DataFrame) -> DataFrame:
    """Two rows per game: each side's passing figures, longest completion and fastest player."""
    sides = distinct_games(games).select(
        F.col("gameId").alias("game_id"), "week",
        F.explode(F.array(
            F.struct(F.col("homeTeamAbbr").alias("team"), F.lit(True).alias("is_home")),
            F.struct(F.col("visitorTeamAbbr").alias("team"), F.lit(False).alias("is_home")),
        )).alias("side"),
    ).select("game_id", "side.team", "side.is_home", "week")
    completed, gain = F.col("passResult") == "C", F.col("offensePlayResult")
    passing = distinct_plays(plays).groupBy(F.col("gameId").alias("game_id"), F.col("possessionTeam").alias("team")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(completed).alias("completions"),
        F.sum(F.when(completed, gain)).cast("bigint").alias("completion_yards"),
        F.count_if(F.col("passResult") == "S").alias("sacks"), F.count_if(F.col("passResult") == "IN").alias("interceptions"),
        F.max(F.when(completed, F.struct(gain.alias("gain"), (-F.col("playId")).alias("minus_id"), "playDescription"))).alias("best"),
    )
    fastest = (
        tracking.where(F.col("nflId").isNotNull() & F.col("s").isNotNull() & F.col("team").isin("home", "away"))
        .groupBy(F.col("gameId").alias("game_id"), (F.col("team") == "home").alias("is_home"))
        .agg(F.max(F.struct("s", (-F.col("nflId")).alias("minus_id"))).alias("fastest"))
    )
    counts = ["plays", "completions", "completion_yards", "sacks", "interceptions"]
    return sides.join(passing, ["game_id", "team"], "left").join(fastest, ["game_id", "is_home"], "left").select(
        "game_id", "team", "is_home", "week", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts],
        F.col("best.gain").alias("longest"), F.col("best.playDescription").alias("longest_description"),
        F.col("fastest.s").alias("top_speed"), (-F.col("fastest.minus_id")).alias("fastest_nfl_id"),
    )


def source_gap_audit(tracking: DataFrame, games: DataFrame, plays: DataFrame, players: DataFrame, player_bio: DataFrame) -> DataFrame:
    """The games, plays and players of one feed that another lacks, with the number of plays each is on.

    ``gap`` names what is missing; of the three ids, those that it is about are set.
    """
    checkpoint_root(tracking.sparkSession)
    tracked = tracking.groupBy("gameId", "playId", "nflId").agg(F.max(F.col("team") == "home").alias("home")).checkpoint()
    play = ["gameId", "playId"]
    tracked_plays, listed_plays = tracked.select(*play).distinct(), plays.select(*play).distinct()
    on_plays = tracked.where(F.col("nflId").isNotNull()).groupBy("nflId").agg(F.count(F.lit(1)).alias("plays"))
    known_games = games.select("gameId").distinct()
    home = tracked.where("home").join(known_games, "gameId", "left_semi").select("nflId")
    per_game = tracked_plays.union(listed_plays).distinct().groupBy("gameId").agg(F.count(F.lit(1)).alias("plays"))
    one = F.lit(1).cast("bigint").alias("plays")
    gaps = {
        "game_missing": per_game.join(known_games, "gameId", "left_anti"),
        "play_missing": tracked_plays.join(listed_plays, play, "left_anti").select(*play, one),
        "tracking_missing": listed_plays.join(tracked_plays, play, "left_anti").select(*play, one),
        "player_missing": on_plays.join(players, "nflId", "left_anti"),
        "bio_missing": on_plays.join(player_bio.select(C.extract_id("Player_Id").alias("nflId")), "nflId", "left_anti"),
        "never_home": on_plays.join(home, "nflId", "left_anti"),
    }
    names = {"gameId": "game_id", "playId": "play_id", "nflId": "nfl_id"}
    return union_tables([
        df.select(F.lit(gap).alias("gap"), *[(F.col(c) if c in df.columns else F.lit(None)).cast("bigint").alias(n) for c, n in names.items()], "plays")
        for gap, df in gaps.items()
    ])


def player_master(players: DataFrame, player_bio: DataFrame, season_roster: DataFrame, tracking: DataFrame, play_by_play: DataFrame) -> DataFrame:
    """One row per player record with the ids of all feeds and the plays found under them.

    The season roster shares no id, so it is matched on name key and position; ``link`` tells
    whether that names exactly one player on both sides (``linked``), several (``ambiguous``) or none.
    """
    bio = player_bio.groupBy(C.extract_id("Player_Id").alias("nfl_id")).agg(F.min("Player_Id").alias("player_id"))
    keyed = players.select(F.col("nflId").alias("nfl_id"), F.col("displayName").alias("display_name"), "position", C.name_key("displayName").alias("name_key"))
    pair = ["name_key", "position"]
    namesakes = keyed.groupBy(*pair).agg(F.count(F.lit(1)).alias("records"))
    listed = season_roster.groupBy(C.name_key("full_player_name").alias("name_key"), "position").agg(
        F.count_distinct("gsis_id").alias("ids"), F.min("gsis_id").alias("gsis_id")
    )
    one = (F.col("records") == 1) & (F.col("ids") == 1)
    linked = keyed.join(listed.join(namesakes, pair), pair, "left").select(
        "nfl_id", "display_name", "position", F.when(one, F.col("gsis_id")).alias("gsis_id"),
        F.when(F.col("ids").isNull(), "none").when(one, "linked").otherwise("ambiguous").alias("link"),
    )
    tracked = tracking.where(F.col("nflId").isNotNull()).select(F.col("nflId").alias("nfl_id"), "gameId", "playId").distinct()
    tracked = tracked.groupBy("nfl_id").agg(F.count(F.lit(1)).alias("tracked_plays"))
    people = F.array_distinct(F.array("passer_player_id", "receiver_player_id", "rusher_player_id"))
    pbp = distinct_pbp(play_by_play).select(F.explode(people).alias("gsis_id")).where(F.col("gsis_id").isNotNull())
    pbp = pbp.groupBy("gsis_id").agg(F.count(F.lit(1)).alias("pbp_plays"))
    zero = F.lit(0).cast("bigint")
    return linked.join(bio, "nfl_id", "left").join(tracked, "nfl_id", "left").join(pbp, "gsis_id", "left").select(
        "nfl_id", "display_name", "position", "player_id", "gsis_id", "link",
        F.coalesce("tracked_plays", zero).alias("tracked_plays"), F.coalesce("pbp_plays", zero).alias("pbp_plays"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw feeds)
# ---------------------------------------------------------------------------

PLAYER_SEASON_SPEED_PROFILE_SQL = """WITH s AS (SELECT gameId, playId, nflId, s, dis FROM tracking WHERE nflId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gameId, playId, nflId, frameId ORDER BY time) = 1),
p AS (SELECT gameId, playId, nflId, max(s) AS top, coalesce(sum(dis), 0) AS distance FROM s GROUP BY ALL)
SELECT nflId AS nfl_id, week, count(*) AS plays, max(top) AS top_speed, avg(top) AS mean_play_top_speed,
       sum(distance) / count(*) AS distance_per_play
FROM p JOIN (SELECT DISTINCT gameId, week FROM games) USING (gameId) GROUP BY ALL"""

RECEIVER_TARGET_SHARE_SQL = f"""WITH {PLAYER_PLAYS_CTE},
j AS (SELECT pp.*, p.passResult FROM player_plays pp JOIN (SELECT DISTINCT gameId, playId, possessionTeam, passResult FROM plays) p
      ON pp.game_id = p.gameId AND pp.play_id = p.playId AND pp.team = p.possessionTeam WHERE nfl_id IS NOT NULL),
t AS (SELECT team, count(DISTINCT (game_id, play_id)) AS team_plays FROM j GROUP BY team)
SELECT nfl_id, team, count(*) AS route_plays, team_plays, count(*) / team_plays AS route_share,
       count(*) FILTER (WHERE passResult = 'C') AS completions, count(*) FILTER (WHERE passResult = 'C') / count(*) AS completion_rate
FROM j JOIN t USING (team) WHERE route IS NOT NULL GROUP BY nfl_id, team, team_plays"""

GAME_SHEET_SQL = """WITH g AS (SELECT DISTINCT gameId, week, homeTeamAbbr, visitorTeamAbbr FROM games),
side AS (SELECT gameId, homeTeamAbbr AS team, true AS is_home, week FROM g
         UNION ALL SELECT gameId, visitorTeamAbbr, false, week FROM g),
p AS (SELECT DISTINCT * FROM plays),
c AS (SELECT * FROM p WHERE passResult = 'C'
      QUALIFY row_number() OVER (PARTITION BY gameId, possessionTeam ORDER BY offensePlayResult DESC, playId) = 1),
f AS (SELECT gameId, team = 'home' AS is_home, s, nflId FROM tracking
      WHERE nflId IS NOT NULL AND s IS NOT NULL AND team IN ('home', 'away')
      QUALIFY row_number() OVER (PARTITION BY gameId, team ORDER BY s DESC, nflId) = 1)
SELECT side.gameId AS game_id, side.team, side.is_home, side.week, count(p.playId) AS plays,
       count(*) FILTER (WHERE p.passResult = 'C') AS completions,
       coalesce(sum(p.offensePlayResult) FILTER (WHERE p.passResult = 'C'), 0)::BIGINT AS completion_yards,
       count(*) FILTER (WHERE p.passResult = 'S') AS sacks, count(*) FILTER (WHERE p.passResult = 'IN') AS interceptions,
       any_value(c.offensePlayResult) AS longest, any_value(c.playDescription) AS longest_description,
       any_value(f.s) AS top_speed, any_value(f.nflId) AS fastest_nfl_id
FROM side LEFT JOIN p ON p.gameId = side.gameId AND p.possessionTeam = side.team
LEFT JOIN c ON c.gameId = side.gameId AND c.possessionTeam = side.team
LEFT JOIN f ON f.gameId = side.gameId AND f.is_home = side.is_home GROUP BY ALL"""

SOURCE_GAP_AUDIT_SQL = """WITH t AS (SELECT DISTINCT gameId, playId, nflId FROM tracking),
tp AS (SELECT DISTINCT gameId, playId FROM t), pp AS (SELECT DISTINCT gameId, playId FROM plays),
n AS (SELECT nflId, count(*) AS plays FROM t WHERE nflId IS NOT NULL GROUP BY 1)
SELECT 'game_missing' AS gap, gameId AS game_id, NULL::BIGINT AS play_id, NULL::BIGINT AS nfl_id, count(*) AS plays
FROM (FROM tp UNION FROM pp) WHERE gameId NOT IN (SELECT gameId FROM games) GROUP BY gameId
UNION ALL SELECT 'play_missing', gameId, playId, NULL, 1 FROM (FROM tp EXCEPT FROM pp)
UNION ALL SELECT 'tracking_missing', gameId, playId, NULL, 1 FROM (FROM pp EXCEPT FROM tp)
UNION ALL SELECT 'player_missing', NULL, NULL, nflId, plays FROM n WHERE nflId NOT IN (SELECT nflId FROM players)
UNION ALL SELECT 'bio_missing', NULL, NULL, nflId, plays FROM n
  WHERE NOT EXISTS (SELECT 1 FROM player_bio WHERE TRY_CAST(string_split(Player_Id, '/')[2] AS BIGINT) = nflId)
UNION ALL SELECT 'never_home', NULL, NULL, nflId, plays FROM n
  WHERE NOT EXISTS (SELECT 1 FROM tracking k JOIN games USING (gameId) WHERE k.team = 'home' AND k.nflId = n.nflId)"""

PLAYER_MASTER_SQL = """WITH k AS (SELECT *, lower(replace(displayName, ' ', '')) AS name_key FROM players),
r AS (SELECT lower(replace(full_player_name, ' ', '')) AS name_key, position, count(DISTINCT gsis_id) AS ids, min(gsis_id) AS gsis FROM season_roster GROUP BY ALL),
l AS (SELECT k.*, CASE WHEN ids IS NULL THEN 'none' WHEN ids = 1 AND count(*) OVER (PARTITION BY k.name_key, k.position) = 1
                       THEN 'linked' ELSE 'ambiguous' END AS link, gsis
      FROM k LEFT JOIN r ON k.name_key = r.name_key AND k.position = r.position),
b AS (SELECT TRY_CAST(string_split(Player_Id, '/')[2] AS BIGINT) AS nflId, min(Player_Id) AS player_id FROM player_bio GROUP BY 1),
t AS (SELECT nflId, count(DISTINCT (gameId, playId)) AS n FROM tracking GROUP BY 1),
g AS (SELECT gsis, count(DISTINCT (game_id, play_id)) AS n FROM (
        SELECT game_id, play_id, unnest([passer_player_id, receiver_player_id, rusher_player_id]) AS gsis FROM play_by_play) GROUP BY 1)
SELECT l.nflId AS nfl_id, displayName AS display_name, position, player_id, CASE WHEN link = 'linked' THEN l.gsis END AS gsis_id, link,
       coalesce(t.n, 0) AS tracked_plays, CASE WHEN link = 'linked' THEN coalesce(g.n, 0) ELSE 0 END AS pbp_plays
FROM l LEFT JOIN b ON l.nflId = b.nflId LEFT JOIN t ON l.nflId = t.nflId LEFT JOIN g ON l.gsis = g.gsis"""
