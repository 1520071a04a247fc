"""Every query with reference SQL returns exactly what its SQL states, on the odd tables.

The odd tables hold nulls, repeated rows, repeated keys, traded players, malformed ids
and unparseable heights and dates, so they exercise each query's edge rules.
"""

from __future__ import annotations

import pytest
from helpers import assert_matches_sql

from huddle.plans import analyses as A
from huddle.plans import checks as CK
from huddle.plans import links as L
from huddle.plans import play_summaries as P
from huddle.plans import tables as T
from huddle.plans import tracking_stats as K
from huddle.sources import loaders as LD
from huddle.sources.readers import read_sources
from huddle.streaming import tracking as ST


def _pp(s):
    return T.player_plays(s.tracking, s.games)


def _roster(s):
    return T.roster(s.tracking, s.games, s.player_bio, s.players)


CASES = {
    "player_plays": (lambda s: _pp(s), T.PLAYER_PLAYS_SQL),
    "home_players": (lambda s: T.home_players(s.tracking, s.games), T.HOME_PLAYERS_SQL),
    "roster": (_roster, T.ROSTER_SQL),
    "defense_plays": (lambda s: T.defense_plays(_pp(s), s.plays), T.DEFENSE_PLAYS_SQL),
    "lb_stats": (lambda s: T.lb_stats(_pp(s), s.plays), T.LB_STATS_SQL),
    "safeties_stats": (lambda s: T.safeties_stats(_pp(s), s.plays), T.SAFETIES_STATS_SQL),
    "cb_stats": (lambda s: T.cb_stats(_pp(s), s.plays), T.CB_STATS_SQL),
    "defense_union": (lambda s: T.defense_union(_pp(s), s.plays), T.DEFENSE_UNION_SQL),
    "qb_stats": (lambda s: T.qb_stats(_pp(s), s.plays), T.QB_STATS_SQL),
    "receiver_plays": (lambda s: T.receiver_plays(_pp(s), s.plays), T.RECEIVER_PLAYS_SQL),
    "te_stats": (lambda s: T.te_stats(_pp(s), s.plays), T.TE_STATS_SQL),
    "wr_stats": (lambda s: T.wr_stats(_pp(s), s.plays), T.WR_STATS_SQL),
    "qb_first_down_yards": (lambda s: A.qb_first_down_yards(T.qb_stats(_pp(s), s.plays)), A.QB_FIRST_DOWN_YARDS_SQL),
    "qb_first_down_accuracy": (
        lambda s: A.qb_first_down_accuracy(T.qb_stats(_pp(s), s.plays)), A.QB_FIRST_DOWN_ACCURACY_SQL),
    "qb_epa_leaders": (lambda s: A.qb_epa_leaders(T.qb_stats(_pp(s), s.plays), s.plays), A.QB_EPA_LEADERS_SQL),
    "te_blocking_plays": (lambda s: A.te_blocking_plays(T.te_stats(_pp(s), s.plays)), A.TE_BLOCKING_PLAYS_SQL),
    "te_route_plays": (lambda s: A.te_route_plays(T.te_stats(_pp(s), s.plays)), A.TE_ROUTE_PLAYS_SQL),
    "receiver_yards_on_field": (
        lambda s: A.receiver_yards_on_field(T.wr_stats(_pp(s), s.plays), T.te_stats(_pp(s), s.plays)),
        A.RECEIVER_YARDS_ON_FIELD_SQL),
    "college_receivers": (
        lambda s: A.college_receivers(T.wr_stats(_pp(s), s.plays), T.te_stats(_pp(s), s.plays), _roster(s)),
        A.COLLEGE_RECEIVERS_SQL),
    "sack_leaders": (lambda s: A.sack_leaders(T.defense_union(_pp(s), s.plays)), A.SACK_LEADERS_SQL),
    "interception_plays_on_field": (
        lambda s: A.interception_plays_on_field(T.defense_union(_pp(s), s.plays)), A.INTERCEPTION_PLAYS_ON_FIELD_SQL),
    "team_pass_defense": (lambda s: A.team_pass_defense(T.defense_union(_pp(s), s.plays)), A.TEAM_PASS_DEFENSE_SQL),
    "team_pass_rush": (lambda s: A.team_pass_rush(_pp(s), s.plays), A.TEAM_PASS_RUSH_SQL),
    "route_usage_by_receiver": (lambda s: A.route_usage_by_receiver(_pp(s)), A.ROUTE_USAGE_BY_RECEIVER_SQL),
    "player_snap_counts": (lambda s: A.player_snap_counts(_pp(s)), A.PLAYER_SNAP_COUNTS_SQL),
    "traded_players": (lambda s: A.traded_players(_pp(s)), A.TRADED_PLAYERS_SQL),
    "age_by_position": (lambda s: A.age_by_position(_roster(s), s.games), A.AGE_BY_POSITION_SQL),
    "size_by_position": (lambda s: A.size_by_position(_roster(s)), A.SIZE_BY_POSITION_SQL),
    "college_roster_counts": (lambda s: A.college_roster_counts(_roster(s)), A.COLLEGE_ROSTER_COUNTS_SQL),
    "pass_result_counts": (lambda s: P.pass_result_counts(s.plays), P.PASS_RESULT_COUNTS_SQL),
    "epa_by_formation": (lambda s: P.epa_by_formation(s.plays), P.EPA_BY_FORMATION_SQL),
    "penalty_code_counts": (lambda s: P.penalty_code_counts(s.plays), P.PENALTY_CODE_COUNTS_SQL),
    "down_distance_yards": (lambda s: P.down_distance_yards(s.plays), P.DOWN_DISTANCE_YARDS_SQL),
    "team_weekly_offense": (lambda s: P.team_weekly_offense(s.plays, s.games), P.TEAM_WEEKLY_OFFENSE_SQL),
    "results_by_pass_rushers": (lambda s: P.results_by_pass_rushers(s.plays), P.RESULTS_BY_PASS_RUSHERS_SQL),
    "results_by_box_count": (lambda s: P.results_by_box_count(s.plays), P.RESULTS_BY_BOX_COUNT_SQL),
    "formation_usage": (lambda s: P.formation_usage(s.plays), P.FORMATION_USAGE_SQL),
    "personnel_usage": (lambda s: P.personnel_usage(s.plays), P.PERSONNEL_USAGE_SQL),
    "dropback_type_results": (lambda s: P.dropback_type_results(s.plays), P.DROPBACK_TYPE_RESULTS_SQL),
    "bio_id_parts": (lambda s: L.bio_id_parts(s.player_bio), L.BIO_ID_PARTS_SQL),
    "name_keys": (lambda s: L.name_keys(s.players), L.NAME_KEYS_SQL),
    "height_normalize": (lambda s: L.height_normalize(s.players), L.HEIGHT_NORMALIZE_SQL),
    "birth_date_parse": (lambda s: L.birth_date_parse(s.players), L.BIRTH_DATE_PARSE_SQL),
    "bio_player_link": (lambda s: L.bio_player_link(s.players, s.player_bio), L.BIO_PLAYER_LINK_SQL),
    "name_link_roster_bio": (lambda s: L.name_link_roster_bio(s.season_roster, s.player_bio), L.NAME_LINK_ROSTER_BIO_SQL),
    "pbp_passer_yards": (lambda s: L.pbp_passer_yards(s.play_by_play), L.PBP_PASSER_YARDS_SQL),
    "pbp_passer_roster_link": (
        lambda s: L.pbp_passer_roster_link(s.play_by_play, s.season_roster), L.PBP_PASSER_ROSTER_LINK_SQL),
    "pbp_team_play_mix": (lambda s: L.pbp_team_play_mix(s.play_by_play), L.PBP_TEAM_PLAY_MIX_SQL),
    "tracking_without_ball": (lambda s: K.tracking_without_ball(s.tracking), K.TRACKING_WITHOUT_BALL_SQL),
    "distinct_positions": (lambda s: K.distinct_positions(s.tracking), K.DISTINCT_POSITIONS_SQL),
    "distinct_nfl_ids": (lambda s: K.distinct_nfl_ids(s.tracking), K.DISTINCT_NFL_IDS_SQL),
    "dedup_profile": (lambda s: K.dedup_profile(s.tracking), K.DEDUP_PROFILE_SQL),
    "tracking_duplicate_samples": (lambda s: K.tracking_duplicate_samples(s.tracking), K.TRACKING_DUPLICATE_SAMPLES_SQL),
    "player_max_speed": (lambda s: K.player_max_speed(s.tracking), K.PLAYER_MAX_SPEED_SQL),
    "play_distance_run": (lambda s: K.play_distance_run(s.tracking), K.PLAY_DISTANCE_RUN_SQL),
    "time_to_throw": (lambda s: K.time_to_throw(s.tracking), K.TIME_TO_THROW_SQL),
    "receiver_separation": (lambda s: K.receiver_separation(s.tracking), K.RECEIVER_SEPARATION_SQL),
    "game_side_teams": (lambda s: K.game_side_teams(s.tracking, s.games), K.GAME_SIDE_TEAMS_SQL),
    "home_away_same_week": (lambda s: K.home_away_same_week(s.tracking, s.games), K.HOME_AWAY_SAME_WEEK_SQL),
    "play_summary": (lambda s: ST.play_summary(s.tracking), ST.STREAM_PLAY_SUMMARY_SQL),
    "check_height_format": (lambda s: CK.check_height_format(_roster(s)), CK.CHECK_HEIGHT_FORMAT_SQL),
    "check_birth_date_format": (lambda s: CK.check_birth_date_format(_roster(s)), CK.CHECK_BIRTH_DATE_FORMAT_SQL),
    "check_non_empty": (lambda s: CK.check_non_empty(T.position_tables(_pp(s), s.plays)), CK.CHECK_NON_EMPTY_SQL),
    "quality_report": (
        lambda s: CK.quality_report(_roster(s), T.position_tables(_pp(s), s.plays)), CK.QUALITY_REPORT_SQL),
    "load_plays": (lambda s: LD.validate_plays(s.plays)[0], LD.LOAD_PLAYS_SQL),
    "load_games": (lambda s: LD.validate_games(s.games)[0], LD.LOAD_GAMES_SQL),
    "load_players": (lambda s: LD.validate_players(s.players)[0], LD.LOAD_PLAYERS_SQL),
    "load_player_bio": (lambda s: LD.validate_player_bio(s.player_bio)[0], LD.LOAD_PLAYER_BIO_SQL),
    "load_tracking": (lambda s: LD.validate_tracking(s.tracking)[0], LD.LOAD_TRACKING_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(name, spark, odd_dir, duck_odd):
    build, sql = CASES[name]
    assert_matches_sql(build(read_sources(spark, odd_dir)), sql, duck_odd)


@pytest.mark.parametrize("name", ["player_plays", "roster", "qb_first_down_yards", "lb_stats", "te_stats"])
def test_core_queries_on_small_folder(name, spark, small_dir, duck_small):
    build, sql = CASES[name]
    assert_matches_sql(build(read_sources(spark, small_dir)), sql, duck_small)


def test_home_in_both_weeks_matches_sql(spark, odd_dir, duck_odd):
    s = read_sources(spark, odd_dir)
    weeks = sorted(r["week"] for r in s.games.select("week").distinct().collect())
    df = K.home_in_both_weeks(s.tracking, s.games, weeks[0], weeks[-1])
    assert_matches_sql(df, K.home_in_both_weeks_sql(weeks[0], weeks[-1]), duck_odd)
    same = K.home_in_both_weeks(s.tracking, s.games, weeks[0], weeks[0])
    assert_matches_sql(same, K.home_in_both_weeks_sql(weeks[0], weeks[0]), duck_odd)
