"""One job per query: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the feeds as ``<name>.parquet`` (tracking, games, plays, players,
player_bio, season_roster, play_by_play). Jobs that publish or stream write under a
folder of the session's checkpoint root (shared storage on a cluster) that is the same on
every run, replace what an earlier run left there, and return what they wrote, read back. Queries with parameters use the defaults of their library
function; where a parameter must name something in the data (a week, a game, a
player), the job picks it from the data with a one-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.graph import connected_components
from huddle.plans import analyses as A
from huddle.plans import film_room as FR
from huddle.plans import lake as LK
from huddle.plans import links as L
from huddle.plans import matchups as MU
from huddle.plans import models as M
from huddle.plans import play_summaries as P
from huddle.plans import releases as RL
from huddle.plans import reports as R
from huddle.plans import season_form as SF
from huddle.plans import tables as T
from huddle.plans import tracking_stats as K
from huddle.plans.checks import check_birth_date_format as _check_birth
from huddle.plans.checks import check_height_format as _check_height
from huddle.plans.checks import check_non_empty as _check_non_empty
from huddle.plans.checks import enforce
from huddle.plans.checks import quality_report as _quality_report
from huddle.plans.lake_questions import lake_questions as _lake_questions
from huddle.session import job_folder, run_folder
from huddle.sources import loaders as LD
from huddle.sources import schemas
from huddle.sources.readers import lake_scan, read_feed, read_sources
from huddle.sources.writers import partitioned_write, write_feed_files
from huddle.streaming import tracking as ST


def _src(spark: SparkSession, source_dir: str):
    return read_sources(spark, source_dir)


def _pp(s) -> DataFrame:
    return T.player_plays(s.tracking, s.games)


def _roster(s) -> DataFrame:
    return T.roster(s.tracking, s.games, s.player_bio, s.players)


def _published(spark, source_dir, name, build) -> DataFrame:
    """Write a position table in team and game directories, and return it read back."""
    s = _src(spark, source_dir)
    root = job_folder(spark, "position_tables", source_dir)
    LK.publish({name: build(_pp(s), s.plays)}, root)
    return lake_scan(spark, LK.table_path(root, name), schemas.LAKE_TABLES[name])


def _enforced(report: DataFrame) -> DataFrame:
    """The report once all its checks have passed; a failed check raises."""
    return report.sparkSession.createDataFrame(enforce(report), report.schema)


# ---------------------------------------------------------------------------
# Core tables
# ---------------------------------------------------------------------------


def player_plays(spark, source_dir):
    return _pp(_src(spark, source_dir))


def home_players(spark, source_dir):
    s = _src(spark, source_dir)
    return T.home_players(s.tracking, s.games)


def roster(spark, source_dir):
    return _roster(_src(spark, source_dir))


def defense_plays(spark, source_dir):
    s = _src(spark, source_dir)
    return T.defense_plays(_pp(s), s.plays)


def lb_stats(spark, source_dir):
    return _published(spark, source_dir, "lb_stats", T.lb_stats)


def safeties_stats(spark, source_dir):
    return _published(spark, source_dir, "safeties_stats", T.safeties_stats)


def cb_stats(spark, source_dir):
    return _published(spark, source_dir, "cb_stats", T.cb_stats)


def defense_union(spark, source_dir):
    s = _src(spark, source_dir)
    return T.defense_union(_pp(s), s.plays)


def qb_stats(spark, source_dir):
    return _published(spark, source_dir, "qb_stats", T.qb_stats)


def receiver_plays(spark, source_dir):
    s = _src(spark, source_dir)
    return T.receiver_plays(_pp(s), s.plays)


def te_stats(spark, source_dir):
    return _published(spark, source_dir, "te_stats", T.te_stats)


def wr_stats(spark, source_dir):
    return _published(spark, source_dir, "wr_stats", T.wr_stats)


# ---------------------------------------------------------------------------
# Analyses
# ---------------------------------------------------------------------------


def qb_first_down_yards(spark, source_dir):
    s = _src(spark, source_dir)
    return A.qb_first_down_yards(T.qb_stats(_pp(s), s.plays))


def qb_first_down_accuracy(spark, source_dir):
    s = _src(spark, source_dir)
    return A.qb_first_down_accuracy(T.qb_stats(_pp(s), s.plays))


def qb_epa_leaders(spark, source_dir):
    s = _src(spark, source_dir)
    return A.qb_epa_leaders(T.qb_stats(_pp(s), s.plays), s.plays)


def te_blocking_plays(spark, source_dir):
    s = _src(spark, source_dir)
    return A.te_blocking_plays(T.te_stats(_pp(s), s.plays))


def te_route_plays(spark, source_dir):
    s = _src(spark, source_dir)
    return A.te_route_plays(T.te_stats(_pp(s), s.plays))


def receiver_yards_on_field(spark, source_dir):
    s = _src(spark, source_dir)
    pp = _pp(s)
    return A.receiver_yards_on_field(T.wr_stats(pp, s.plays), T.te_stats(pp, s.plays))


def college_receivers(spark, source_dir):
    s = _src(spark, source_dir)
    pp = _pp(s)
    return A.college_receivers(T.wr_stats(pp, s.plays), T.te_stats(pp, s.plays), _roster(s))


def sack_leaders(spark, source_dir):
    s = _src(spark, source_dir)
    return A.sack_leaders(T.defense_union(_pp(s), s.plays))


def interception_plays_on_field(spark, source_dir):
    s = _src(spark, source_dir)
    return A.interception_plays_on_field(T.defense_union(_pp(s), s.plays))


def team_pass_defense(spark, source_dir):
    s = _src(spark, source_dir)
    return A.team_pass_defense(T.defense_union(_pp(s), s.plays))


def team_pass_rush(spark, source_dir):
    s = _src(spark, source_dir)
    return A.team_pass_rush(_pp(s), s.plays)


def route_usage_by_receiver(spark, source_dir):
    return A.route_usage_by_receiver(_pp(_src(spark, source_dir)))


def player_snap_counts(spark, source_dir):
    return A.player_snap_counts(_pp(_src(spark, source_dir)))


def traded_players(spark, source_dir):
    return A.traded_players(_pp(_src(spark, source_dir)))


def age_by_position(spark, source_dir):
    s = _src(spark, source_dir)
    return A.age_by_position(_roster(s), s.games)


def size_by_position(spark, source_dir):
    return A.size_by_position(_roster(_src(spark, source_dir)))


def college_roster_counts(spark, source_dir):
    return A.college_roster_counts(_roster(_src(spark, source_dir)))


def player_team_components(spark, source_dir):
    """Players linked by sharing the field for one team on one play, grouped into components."""
    pp = _pp(_src(spark, source_dir))
    return connected_components(pp, "nfl_id", ["game_id", "play_id", "team"])


# ---------------------------------------------------------------------------
# Plays feed
# ---------------------------------------------------------------------------


def pass_result_counts(spark, source_dir):
    return P.pass_result_counts(_src(spark, source_dir).plays)


def epa_by_formation(spark, source_dir):
    return P.epa_by_formation(_src(spark, source_dir).plays)


def penalty_code_counts(spark, source_dir):
    return P.penalty_code_counts(_src(spark, source_dir).plays)


def down_distance_yards(spark, source_dir):
    return P.down_distance_yards(_src(spark, source_dir).plays)


def team_weekly_offense(spark, source_dir):
    s = _src(spark, source_dir)
    return P.team_weekly_offense(s.plays, s.games)


def results_by_pass_rushers(spark, source_dir):
    return P.results_by_pass_rushers(_src(spark, source_dir).plays)


def results_by_box_count(spark, source_dir):
    return P.results_by_box_count(_src(spark, source_dir).plays)


def formation_usage(spark, source_dir):
    return P.formation_usage(_src(spark, source_dir).plays)


def personnel_usage(spark, source_dir):
    return P.personnel_usage(_src(spark, source_dir).plays)


def dropback_type_results(spark, source_dir):
    return P.dropback_type_results(_src(spark, source_dir).plays)


# ---------------------------------------------------------------------------
# People and play-by-play feeds
# ---------------------------------------------------------------------------


def bio_id_parts(spark, source_dir):
    return L.bio_id_parts(_src(spark, source_dir).player_bio)


def name_keys(spark, source_dir):
    return L.name_keys(_src(spark, source_dir).players)


def height_normalize(spark, source_dir):
    return L.height_normalize(_src(spark, source_dir).players)


def birth_date_parse(spark, source_dir):
    return L.birth_date_parse(_src(spark, source_dir).players)


def bio_player_link(spark, source_dir):
    s = _src(spark, source_dir)
    return L.bio_player_link(s.players, s.player_bio)


def name_link_roster_bio(spark, source_dir):
    s = _src(spark, source_dir)
    return L.name_link_roster_bio(s.season_roster, s.player_bio)


def pbp_passer_yards(spark, source_dir):
    return L.pbp_passer_yards(_src(spark, source_dir).play_by_play)


def pbp_passer_roster_link(spark, source_dir):
    s = _src(spark, source_dir)
    return L.pbp_passer_roster_link(s.play_by_play, s.season_roster)


def pbp_team_play_mix(spark, source_dir):
    return L.pbp_team_play_mix(_src(spark, source_dir).play_by_play)


# ---------------------------------------------------------------------------
# Tracking feed
# ---------------------------------------------------------------------------


def tracking_without_ball(spark, source_dir):
    return K.tracking_without_ball(_src(spark, source_dir).tracking)


def distinct_positions(spark, source_dir):
    return K.distinct_positions(_src(spark, source_dir).tracking)


def distinct_nfl_ids(spark, source_dir):
    return K.distinct_nfl_ids(_src(spark, source_dir).tracking)


def dedup_profile(spark, source_dir):
    return K.dedup_profile(_src(spark, source_dir).tracking)


def tracking_duplicate_samples(spark, source_dir):
    return K.tracking_duplicate_samples(_src(spark, source_dir).tracking)


def player_max_speed(spark, source_dir):
    return K.player_max_speed(_src(spark, source_dir).tracking)


def play_distance_run(spark, source_dir):
    return K.play_distance_run(_src(spark, source_dir).tracking)


def time_to_throw(spark, source_dir):
    return K.time_to_throw(_src(spark, source_dir).tracking)


def receiver_separation(spark, source_dir):
    return K.receiver_separation(_src(spark, source_dir).tracking)


def game_side_teams(spark, source_dir):
    s = _src(spark, source_dir)
    return K.game_side_teams(s.tracking, s.games)


def home_away_same_week(spark, source_dir):
    s = _src(spark, source_dir)
    return K.home_away_same_week(s.tracking, s.games)


def first_and_last_week(games: DataFrame) -> tuple[int, int]:
    """The earliest and latest week in games (one-row aggregate)."""
    row = games.agg(F.min("week").alias("lo"), F.max("week").alias("hi")).first()
    return int(row["lo"]), int(row["hi"])


def home_in_both_weeks(spark, source_dir):
    """Players at home in both the first and the last week of the schedule."""
    s = _src(spark, source_dir)
    lo, hi = first_and_last_week(s.games)
    return K.home_in_both_weeks(s.tracking, s.games, lo, hi)


def first_player_play(tracking: DataFrame) -> tuple[int, int, int]:
    """The smallest (gameId, playId, nflId) among player rows (one-row aggregate)."""
    row = tracking.where(F.col("nflId").isNotNull()).agg(F.min(F.struct("gameId", "playId", "nflId")).alias("k")).first()
    return row["k"]["gameId"], row["k"]["playId"], row["k"]["nflId"]


def player_play_lookup(spark, source_dir):
    """All samples of the first tracked player-play, looked up by its three ids."""
    s = _src(spark, source_dir)
    g, p, n = first_player_play(s.tracking)
    return K.player_play_lookup(s.tracking, g, p, n)


def approx_players_by_week(spark, source_dir):
    s = _src(spark, source_dir)
    return K.approx_players_by_week(s.tracking, s.games)


def approx_speed_percentiles(spark, source_dir):
    return K.approx_speed_percentiles(_src(spark, source_dir).tracking)


# ---------------------------------------------------------------------------
# Matchups and reports
# ---------------------------------------------------------------------------


def _whole_season(spark, source_dir, name) -> DataFrame:
    """A feed with its knock-out games, which come as a feed of their own."""
    regular = read_feed(spark, f"{source_dir}/{name}.parquet", name)
    return regular.unionByName(read_feed(spark, f"{source_dir}/postseason_{name}.parquet", name))


def qb_pressure_time(spark, source_dir):
    return MU.qb_pressure_time(_whole_season(spark, source_dir, "tracking"))


def coverage_assignments(spark, source_dir):
    return MU.coverage_assignments(_whole_season(spark, source_dir, "tracking"), _whole_season(spark, source_dir, "plays"))


def normalized_tracking(spark, source_dir):
    return FR.normalized_tracking(_whole_season(spark, source_dir, "tracking"))


def play_credits(spark, source_dir):
    return FR.play_credits(_whole_season(spark, source_dir, "tracking"), _whole_season(spark, source_dir, "plays"))


def game_preview(spark, source_dir):
    return SF.game_preview(_whole_season(spark, source_dir, "games"), _whole_season(spark, source_dir, "plays"))


def adjusted_team_ratings(spark, source_dir):
    return SF.adjusted_team_ratings(_whole_season(spark, source_dir, "games"), _whole_season(spark, source_dir, "plays"))


def player_season_speed_profile(spark, source_dir):
    s = _src(spark, source_dir)
    return R.player_season_speed_profile(s.tracking, s.games)


def receiver_target_share(spark, source_dir):
    s = _src(spark, source_dir)
    return R.receiver_target_share(_pp(s), s.plays)


def game_sheet(spark, source_dir):
    s = _src(spark, source_dir)
    return R.game_sheet(s.games, s.plays, s.tracking)


def source_gap_audit(spark, source_dir):
    s = _src(spark, source_dir)
    return R.source_gap_audit(s.tracking, s.games, s.plays, s.players, s.player_bio)


def player_master(spark, source_dir):
    s = _src(spark, source_dir)
    return R.player_master(s.players, s.player_bio, s.season_roster, s.tracking, s.play_by_play)


# ---------------------------------------------------------------------------
# Checks
# ---------------------------------------------------------------------------


def check_height_format(spark, source_dir):
    return _enforced(_check_height(_roster(_src(spark, source_dir))))


def check_birth_date_format(spark, source_dir):
    return _enforced(_check_birth(_roster(_src(spark, source_dir))))


def check_non_empty(spark, source_dir):
    s = _src(spark, source_dir)
    return _enforced(_check_non_empty(T.position_tables(_pp(s), s.plays)))


def quality_report(spark, source_dir):
    s = _src(spark, source_dir)
    tables = LK.lake_tables(s)
    return _enforced(_quality_report(tables["roster"], {n: tables[n] for n in schemas.POSITION_TABLES}))


# ---------------------------------------------------------------------------
# Loaders
# ---------------------------------------------------------------------------


def load_tracking(spark, source_dir):
    """Validate tracking, write the typed table by game (and the quarantine), return the table."""
    out = job_folder(spark, "load_tracking", source_dir)
    valid, bad = LD.load_tracking(spark, f"{source_dir}/tracking.parquet", cluster_by_game=True)
    partitioned_write(valid, f"{out}/tracking", ["gameId"], cluster=False)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return lake_scan(spark, f"{out}/tracking", schemas.TRACKING)


def _load_with_quarantine(spark, source_dir, name, loader):
    out = job_folder(spark, f"load_{name}", source_dir)
    valid, bad = loader(spark, f"{source_dir}/{name}.parquet")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return valid


def load_plays(spark, source_dir):
    return _load_with_quarantine(spark, source_dir, "plays", LD.load_plays)


def load_games(spark, source_dir):
    return _load_with_quarantine(spark, source_dir, "games", LD.load_games)


def load_players(spark, source_dir):
    return _load_with_quarantine(spark, source_dir, "players", LD.load_players)


def load_player_bio(spark, source_dir):
    return _load_with_quarantine(spark, source_dir, "player_bio", LD.load_player_bio)


# ---------------------------------------------------------------------------
# Lake jobs
# ---------------------------------------------------------------------------


def build_lake(spark, source_dir):
    return RL.build_release(_src(spark, source_dir), job_folder(spark, "lake", source_dir))


def build_lake_from_files(spark, source_dir):
    """Write the feeds as CSV and JSON files, release the lake built from these alone, and size up its partitions."""
    files = write_feed_files(_src(spark, source_dir), run_folder(spark, "feed_files"))
    root = job_folder(spark, "lake_from_files", source_dir)
    RL.build_release(files, root)
    return RL.partition_sizes(RL.released_tables(spark, root))


def daily_lake_runs(spark, source_dir):
    """Release the lake once per game day, starting from none."""
    return RL.daily_releases(_src(spark, source_dir), run_folder(spark, "daily_lake"))


def lake_sql(spark, source_dir):
    """Release the lake, then ask it how quarterbacks fare against pass rushers."""
    root = job_folder(spark, "lake", source_dir)
    RL.build_release(_src(spark, source_dir), root)
    return RL.lake_sql(spark, root)


def lake_questions(spark, source_dir):
    """Publish the lake, then answer the standing questions from it."""
    root = job_folder(spark, "questioned_lake", source_dir)
    LK.build_lake(_src(spark, source_dir), root)
    return _lake_questions(spark, root)


def trial_run_write(spark, source_dir):
    return LK.trial_run_write(_src(spark, source_dir), job_folder(spark, "trial_lake", source_dir))


def partitioned_capped_write(spark, source_dir):
    s = _src(spark, source_dir)
    return LK.partitioned_capped_write(T.lb_stats(_pp(s), s.plays), f"{job_folder(spark, 'capped', source_dir)}/lb_stats")


def roster_write(spark, source_dir):
    return LK.roster_write(_roster(_src(spark, source_dir)), f"{job_folder(spark, 'roster', source_dir)}/roster")


def lake_partition_read(spark, source_dir):
    """Publish lb_stats as the lake lays it out, then read back its first (team, game) partition."""
    s = _src(spark, source_dir)
    root = job_folder(spark, "partition_lake", source_dir)
    LK.publish({"lb_stats": T.lb_stats(_pp(s), s.plays)}, root)
    first = lake_scan(spark, LK.table_path(root, "lb_stats"), schemas.DEFENSE_STATS).agg(
        F.min(F.struct("team", "game_id")).alias("k")
    ).first()["k"]
    return LK.lake_partition_read(spark, root, first["team"], first["game_id"])


def incremental_week_load(spark, source_dir):
    """Load every week one at a time into an empty lake; return the last week's partitions."""
    s = _src(spark, source_dir)
    root = job_folder(spark, "incremental_lake", source_dir)
    weeks = [r["week"] for r in T.distinct_games(s.games).select("week").distinct().orderBy("week").collect()]
    result = None
    for week in weeks:
        result = LK.incremental_week_load(s, root, week)
    return result


def roster_upsert(spark, source_dir):
    """Merge every week, one at a time, into an empty roster store; return the merged roster."""
    s = _src(spark, source_dir)
    store = job_folder(spark, "roster_store", source_dir)
    weeks = [r["week"] for r in T.distinct_games(s.games).select("week").distinct().orderBy("week").collect()]
    result = None
    for week in weeks:
        result = LK.roster_upsert(s, store, week)
    return result


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------


def stream_tracking_ingest(spark, source_dir):
    out = ST.feed_run(spark, job_folder(spark, "tracking_ingest", source_dir), f"{source_dir}/tracking.parquet")
    stream = ST.feed_stream(spark, f"{source_dir}/tracking.parquet")
    ST.ingest_tracking(stream, f"{out}/tracking", f"{out}/quarantine", f"{out}/_checkpoint")
    return ST.read_ingested(spark, f"{out}/tracking")


def stream_player_plays(spark, source_dir):
    s = _src(spark, source_dir)
    out = ST.feed_run(spark, job_folder(spark, "stream_player_plays", source_dir), f"{source_dir}/tracking.parquet")
    stream = ST.feed_stream(spark, f"{source_dir}/tracking.parquet")
    ST.stream_player_plays(stream, s.games, f"{out}/versions", f"{out}/_checkpoint")
    return ST.read_player_plays(spark, f"{out}/versions")


def stream_play_summary(spark, source_dir):
    out = ST.feed_run(spark, job_folder(spark, "stream_play_summary", source_dir), f"{source_dir}/tracking.parquet")
    stream = ST.feed_stream(spark, f"{source_dir}/tracking.parquet")
    ST.stream_play_summary(stream, f"{out}/versions", f"{out}/_checkpoint")
    return ST.read_play_summary(spark, f"{out}/versions")


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------


def completion_model(spark, source_dir):
    s = _src(spark, source_dir)
    return M.completion_model(s.plays, s.tracking, s.games)


def route_classifier(spark, source_dir):
    return M.route_classifier(_src(spark, source_dir).tracking)
