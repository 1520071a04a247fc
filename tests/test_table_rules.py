"""Table builders on small hand-built feeds that each exercise one rule.

The players, games and plays below are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from huddle.plans import tables as T
from huddle.sources import schemas

T0 = datetime.datetime(2018, 9, 6, 20, 0, 0, tzinfo=datetime.timezone.utc)


def track(game, play, nfl, team, position=None, name="Sam Lee", jersey=10, route=None, frame=1, ms=0, **kw):
    row = dict.fromkeys(schemas.TRACKING.fieldNames())
    row.update(
        time=T0 + datetime.timedelta(milliseconds=ms + 100 * frame), event="None", nflId=nfl,
        displayName=name if nfl is not None else "Football", jerseyNumber=jersey if nfl is not None else None,
        position=position, frameId=frame, team=team, gameId=game, playId=play, playDirection="left", route=route,
        x=10.0, y=20.0, s=1.0, a=0.5, dis=0.1, o=None, dir=None,
    )
    row.update(kw)
    return row


def game(gid, date, home, visitor, week=1):
    return dict(gameId=gid, gameDate=date, gameTimeEastern="13:00:00", homeTeamAbbr=home, visitorTeamAbbr=visitor,
                week=week)


def play(gid, pid, result, play_type="play_type_pass", down=1, yards=5):
    row = dict.fromkeys(schemas.PLAYS.fieldNames())
    row.update(gameId=gid, playId=pid, passResult=result, playType=play_type, down=down, yardsToGo=10,
               offensePlayResult=yards, playDescription='pass "deep", left')
    return row


def frames(spark, rows, schema):
    return spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema)


G1, G2 = 201809060000, 201809130000


def _games(spark):
    return frames(spark, [game(G1, "09/06/2018", "AAA", "BBB"), game(G2, "09/13/2018", "CCC", "AAA", 2),
                          game(G1, "09/06/2018", "AAA", "BBB")], schemas.GAMES)


def test_player_play_collapses_samples_keeps_ball_and_resolves_team(spark):
    rows = [
        track(G1, 75, 1, "home", "QB", frame=f) for f in (1, 2, 3)
    ] + [track(G1, 75, None, "football", frame=1), track(G1, 75, None, "football", frame=2)]
    rows += [track(G2, 75, 1, "away", "QB"), track(999, 75, 1, "home", "QB")]  # same playId elsewhere; unknown game
    pp = T.player_plays(frames(spark, rows, schemas.TRACKING), _games(spark))
    got = {(r.game_id, r.play_id, r.nfl_id, r.team) for r in pp.collect()}
    assert got == {(G1, 75, 1, "AAA"), (G1, 75, None, "BBB"), (G2, 75, 1, "AAA")}
    assert pp.count() == 3


def test_disagreeing_rows_take_first_in_order_nulls_last(spark):
    rows = [
        track(G1, 1, 5, "home", None, name="Zed"),
        track(G1, 1, 5, "home", "WR", name="Amy", route="GO"),
        track(G1, 1, 5, "home", "WR", name="Bob", route="GO"),
    ]
    pp = T.player_plays(frames(spark, rows, schemas.TRACKING), _games(spark)).collect()
    assert [(r.position, r.route, r.display_name) for r in pp] == [("WR", "GO", "Amy")]


def test_home_players_latest_home_game_and_away_only_absent(spark):
    rows = [
        track(G1, 10, 7, "home", "TE", name="Early Name"),
        track(G2, 3, 7, "home", "TE", name="Late Name"),
        track(G2, 9, 7, "home", "TE", name="Latest Play"),
        track(G1, 10, 8, "away", "CB"),
    ]
    home = T.home_players(frames(spark, rows, schemas.TRACKING), _games(spark)).collect()
    assert [(r.nfl_id, r.team, r.game_id, r.play_id, r.display_name) for r in home] == [
        (7, "CCC", G2, 9, "Latest Play")
    ]


def test_roster_needs_bio_and_player_record(spark):
    tracking = frames(spark, [track(G1, 1, 7, "home", "TE"), track(G1, 1, 8, "home", "WR")], schemas.TRACKING)
    bio_rows = [dict.fromkeys(schemas.PLAYER_BIO.fieldNames()) for _ in range(3)]
    bio_rows[0].update(Player_Id="samlee/7", Name="Sam Lee", High_School="North HS", Current_Status="Active")
    bio_rows[1].update(Player_Id="aaa/7", Name="Sam Lee", High_School="Second HS", Current_Status="Active")
    bio_rows[2].update(Player_Id="broken", Name="No Id", Current_Status="Retired")
    players = [dict.fromkeys(schemas.PLAYERS.fieldNames()) for _ in range(2)]
    players[0].update(nflId=7, height="6-2", weight=250, birthDate="02/08/1989", displayName="Sam Lee", position="TE")
    players[1].update(nflId=9, height="74", weight=200, birthDate="1990-01-01", displayName="Other", position="WR")
    roster = T.roster(tracking, _games(spark), frames(spark, bio_rows, schemas.PLAYER_BIO),
                      frames(spark, players, schemas.PLAYERS)).collect()
    assert len(roster) == 1
    r = roster[0]
    assert (r.nfl_id, r.team, r.high_school, r.height, r.height_inches, r.birth_date) == (
        7, "AAA", "Second HS", 6.2, 74, datetime.date(1989, 2, 8))


def test_position_tables_route_rows_by_result_and_position(spark):
    rows = [
        track(G1, 1, 10, "home", "QB"), track(G1, 1, 11, "away", "OLB"), track(G1, 1, 12, "away", "DB"),
        track(G1, 1, 13, "home", "TE", route=None), track(G1, 1, 14, "home", "WR", route="GO"),
        track(G1, 1, 15, "home", "RB", route="FLAT"), track(G1, 1, None, "football"),
        track(G1, 2, 10, "home", "QB"), track(G1, 2, 11, "away", "OLB"), track(G1, 2, 14, "home", "WR"),
        track(G1, 3, 10, "home", "QB"), track(G1, 3, 14, "home", "WR"),
        track(G1, 4, 10, "home", "QB"), track(G1, 4, 11, "away", "OLB"),
    ]
    plays = [play(G1, 1, "C"), play(G1, 2, "S", "play_type_sack"), play(G1, 3, "C", "play_type_unknown"),
             play(G1, 4, None), play(G1, 2, "S", "play_type_sack")]
    pp = T.player_plays(frames(spark, rows, schemas.TRACKING), _games(spark))
    tables = T.position_tables(pp, frames(spark, plays, schemas.PLAYS))
    keys = {n: sorted((r.play_id, r.nfl_id) for r in df.collect()) for n, df in tables.items()}
    assert keys["qb_stats"] == [(1, 10), (2, 10), (3, 10), (4, 10)]
    assert keys["lb_stats"] == [(2, 11)]
    assert keys["safeties_stats"] == [] and keys["cb_stats"] == []
    assert keys["te_stats"] == [(1, 13)]
    assert keys["wr_stats"] == [(1, 14)]
    defense = T.defense_plays(pp, frames(spark, plays, schemas.PLAYS))
    assert defense.where(F.col("nfl_id").isNull()).count() == 0
    assert sorted(r.nfl_id for r in defense.collect()) == [10, 11, 14]
    qb = tables["qb_stats"].where(F.col("play_id") == 1).first()
    assert qb.play_description == 'pass "deep", left' and qb.team == "AAA"
