"""Matchups and cross-feed reports against their reference SQL, and the lake's answers against those from the feeds."""

from __future__ import annotations

import pytest
from helpers import assert_matches_sql, rows_of

from huddle import jobs
from huddle.plans import matchups as MU
from huddle.plans import reports as R

CASES = {
    "qb_pressure_time": (jobs.qb_pressure_time, MU.QB_PRESSURE_TIME_SQL),
    "coverage_assignments": (jobs.coverage_assignments, MU.COVERAGE_ASSIGNMENTS_SQL),
    "player_season_speed_profile": (jobs.player_season_speed_profile, R.PLAYER_SEASON_SPEED_PROFILE_SQL),
    "receiver_target_share": (jobs.receiver_target_share, R.RECEIVER_TARGET_SHARE_SQL),
    "game_sheet": (jobs.game_sheet, R.GAME_SHEET_SQL),
    "source_gap_audit": (jobs.source_gap_audit, R.SOURCE_GAP_AUDIT_SQL),
    "player_master": (jobs.player_master, R.PLAYER_MASTER_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(name, spark, odd_dir, duck_odd):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd_dir), sql, duck_odd)


def test_lake_answers_equal_those_from_the_feeds(spark, small_dir):
    answers = jobs.lake_questions(spark, small_dir)
    assert answers.columns == ["question", "rank", "subject", "name", "value"]
    first = rows_of(answers)
    for question, subject, value in [
        ("qb_first_down_yards", "nfl_id", "yards"), ("te_blocking_plays", "nfl_id", "blocking_plays"), ("te_route_plays", "nfl_id", "route_plays"),
        ("sack_leaders", "nfl_id", "sack_plays_on_field"), ("college_receivers", "college_name", "yards_per_play"), ("qb_first_down_accuracy", "nfl_id", "accuracy"),
    ]:
        expected = [(r["rank"], str(r[subject]), round(float(r[value]), 9)) for r in getattr(jobs, question)(spark, small_dir).collect()]
        assert sorted((r[1], r[2], r[4]) for r in first if r[0] == question) == sorted(expected)
    assert rows_of(jobs.lake_questions(spark, small_dir)) == first


def test_pressure_on_a_made_up_play(spark):
    """A rusher reaches the quarterback 0.2 s after the snap, and the ball leaves a frame later."""
    rows = []
    for frame, event, rusher in [(1, "None", 1.0), (2, "ball_snap", 5.0), (3, "None", 2.01), (4, "None", 2.0), (5, "pass_forward", 1.0)]:
        for nfl_id, team, position, x in [(1, "home", "QB", 0.0), (2, "away", "LB", rusher), (3, "home", "T", 0.5)]:
            rows.append((1, 1, nfl_id, frame, frame, event, team, position, x, 0.0))
    df = spark.createDataFrame(rows, "gameId long, playId long, nflId long, frameId int, time int, event string, team string, position string, x double, y double")
    assert [tuple(r) for r in MU.qb_pressure_time(df).collect()] == [(1, 1, 1, 2, 4, 0.2, True)]
