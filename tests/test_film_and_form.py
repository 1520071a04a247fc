"""Comparable tracks, credited plays, game previews and adjusted ratings."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import assert_matches_sql, duck_views

from huddle import jobs
from huddle.plans import film_room as FR
from huddle.plans import season_form as SF
from huddle.sources import schemas

QUERIES = {
    "normalized_tracking": FR.NORMALIZED_TRACKING_SQL,
    "play_credits": FR.PLAY_CREDITS_SQL,
    "game_preview": SF.GAME_PREVIEW_SQL,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, folder, spark, data_root):
    source = f"{data_root}/{folder}"
    assert_matches_sql(getattr(jobs, name)(spark, source), QUERIES[name], duck_views(source))


def _rows(spark, feed, rows):
    """Feed rows made up for the test from the named columns; all others are null."""
    schema = schemas.SOURCES[feed]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_gaps_are_filled_between_known_samples_only(spark):
    import datetime

    start = datetime.datetime(2018, 9, 9)
    xs = [None, 10.0, None, None, 16.0, None]
    rows = [
        {"gameId": 1, "playId": 1, "nflId": 7, "frameId": i + 1, "time": start + datetime.timedelta(milliseconds=100 * i), "team": "home",
         "playDirection": "left", "event": "ball_snap" if i == 1 else "None", "x": x, "y": 3.3, "s": 1.0, "dir": 270.0}
        for i, x in enumerate(xs)
    ]
    got = FR.normalized_tracking(_rows(spark, "tracking", rows + rows[:2])).orderBy("frame_id").collect()
    assert [r.x for r in got] == [None, 110.0, 108.0, 106.0, 104.0, None]
    assert [r.filled for r in got] == [False, False, True, True, False, False]
    assert [r.seconds for r in got] == [-0.1, 0.0, 0.1, 0.2, 0.3, 0.4]
    assert {(r.y, r.dir) for r in got} == {(50.0, 90.0)}


@pytest.mark.parametrize("weight", [50.0, 0.5])
def test_ratings_minimize_the_penalized_errors_over_single_plays(spark, data_root, weight):
    source = f"{data_root}/odd"
    games, plays = (jobs._whole_season(spark, source, n) for n in ("games", "plays"))
    got = {r.team: r for r in SF.adjusted_team_ratings(games, plays, weight).collect()}
    # The same problem with one equation per play and one per rating, solved by least squares.
    counted = duck_views(source).sql(
        """SELECT p.possessionTeam, CASE WHEN p.possessionTeam = home THEN away ELSE home END, p.epa
        FROM (SELECT DISTINCT * FROM (SELECT * FROM plays UNION ALL SELECT * FROM postseason_plays)) p
        JOIN (SELECT DISTINCT gameId, homeTeamAbbr AS home, visitorTeamAbbr AS away
              FROM (SELECT * FROM games UNION ALL SELECT * FROM postseason_games)) g USING (gameId)
        WHERE p.epa IS NOT NULL AND p.possessionTeam IN (home, away)"""
    ).fetchall()
    teams = sorted({t for row in counted for t in row[:2]})
    assert sorted(got) == teams and len(teams) > 2
    design = np.zeros((len(counted), 2 * len(teams)))
    for i, (offense, defense, _) in enumerate(counted):
        design[i, teams.index(offense)] = 1
        design[i, len(teams) + teams.index(defense)] = -1
    epa = np.array([row[2] for row in counted])
    penalty = np.sqrt(weight) * np.eye(2 * len(teams))
    best = np.linalg.lstsq(np.vstack([design, penalty]), np.concatenate([epa - epa.mean(), np.zeros(2 * len(teams))]), rcond=None)[0]
    for i, team in enumerate(teams):
        row = got[team]
        assert np.allclose([row.attack, row.defense, row.rating], [best[i], best[len(teams) + i], best[i] + best[len(teams) + i]], atol=1e-9)
        assert (row.offense_plays, row.defense_plays) == (sum(c[0] == team for c in counted), sum(c[1] == team for c in counted))


def test_no_plays_give_no_ratings(spark):
    assert SF.adjusted_team_ratings(_rows(spark, "games", []), _rows(spark, "plays", [])).count() == 0
