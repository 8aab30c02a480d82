"""League, club and player jobs on invented tables, with every expected row written by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from pitchframe.plans import feed_tables, games, players

from .helpers import bag
from .test_matches import sample

FEED = (
    "league string, season int, split string, number int, team string, matches int, wins int, draws int, loses int, goals int, "
    "ga int, points int, xG double, NPxG double, xGA double, xPTS double, fetched_at timestamp"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Games with a late correction and a missing score, one league's table with an older snapshot, and a player list."""
    path = str(tmp_path_factory.mktemp("tables"))
    sample(spark).write.parquet(f"{path}/games.parquet")
    old, new = datetime(2024, 9, 1), datetime(2024, 9, 8)
    feed = [
        ("L1", 2024, "table", 1, "Past", 1, 1, 0, 0, 9, 0, 3, 9.0, 9.0, 0.0, 3.0, old),
        ("L1", 2024, "table", 1, "Blues", 2, 1, 0, 1, 3, 2, 3, 3.0, 2.5, 0.5, 3.0, new),
        ("L1", 2024, "table", 2, "Reds", 2, 1, 1, 0, 4, 1, 4, 2.5, 2.0, 1.0, 3.5, new),
        ("L1", 2024, "table", 3, "Greens", 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.25, new),
    ]
    spark.createDataFrame(feed, FEED).write.parquet(f"{path}/standings_feed.parquet")
    aliases = [("xg", "7", "Reds", "Reds City", 70)]
    spark.createDataFrame(aliases, "provider string, provider_team_id string, provider_name string, canonical_name string, club_id long").write.parquet(
        f"{path}/team_aliases.parquet"
    )
    people = [
        ("L1", 2024, "Ana", "Reds,Blues", "2", "180", "1", "2", "0.5", "1.25"),
        ("L1", 2024, "Bea", "Reds", "1", "90", "3", "0", "1.5", "0"),
        ("L1", 2024, "Cleo", "Blues", "0", "0", "0", "0", "0", "0"),
    ]
    spark.createDataFrame(
        people, "league string, season int, player string, team string, apps string, min string, goals string, a string, xG string, xA string"
    ).write.parquet(f"{path}/player_xg.parquet")
    return path


def test_running_points(spark, folder):
    assert bag(games.running_points(spark, folder).collect()) == bag([
        ("L1", 2024, 10, 1, 1, 1, 1), ("L1", 2024, 10, 2, 2, 3, 4), ("L1", 2024, 10, 5, 3, 3, 7),
        ("L1", 2024, 20, 1, 1, 1, 1), ("L1", 2024, 20, 3, 2, 1, 2),
        ("L1", 2024, 30, 2, 1, 0, 0), ("L1", 2024, 30, 3, 2, 1, 1), ("L1", 2024, 30, 5, 3, 0, 1),
        ("C1", 2024, 20, 6, 1, 3, 3), ("C1", 2024, 10, 6, 1, 0, 0),
    ])


def test_recent_form_is_newest_first(spark, folder):
    assert bag(games.recent_form(spark, folder).collect()) == bag([
        (10, "L1", list("WWD"), 7), (10, "C1", ["L"], 0), (10, "all", list("LWWD"), 7),
        (20, "L1", list("DD"), 2), (20, "C1", ["W"], 3), (20, "all", list("WDD"), 5),
        (30, "L1", list("LDL"), 1), (30, "all", list("LDL"), 1),
    ])
    assert {(r.club_id, r.points) for r in games.recent_form(spark, folder, n=2).collect() if r.scope == "all"} == {(10, 3), (20, 4), (30, 1)}


def test_club_records(spark, folder):
    assert bag(games.club_kpis(spark, folder).collect()) == bag([
        ("L1", 2024, 10, 3, 2, 1, 0, 7, 3, 1, 7), ("L1", 2024, 20, 2, 0, 2, 0, 3, 3, 0, 2), ("L1", 2024, 30, 3, 0, 1, 2, 2, 6, 0, 1),
        ("C1", 2024, 20, 1, 1, 0, 0, 4, 0, 1, 3), ("C1", 2024, 10, 1, 0, 0, 1, 0, 4, 0, 0),
    ])


def test_one_club_keeps_games_without_a_score(spark, folder):
    log = games.club_match_log(spark, folder, club_id=20, seasons=[2024]).select("game_id", "is_home", "goals_for", "goals_against", "result")
    assert bag(log.collect()) == bag([(1, False, 2, 2, "D"), (3, True, 1, 1, "D"), (4, False, 1, None, None), (6, True, 4, 0, "W")])
    found = games.search_matches(spark, folder, club_id=20, opponent="CLUB 30").select("game_id", "date", "result")
    assert bag(found.collect()) == bag([(3, date(2024, 8, 3), "D"), (4, date(2024, 8, 4), None)])


def test_latest_league_table_and_its_comparisons(spark, folder):
    table = feed_tables.standings_splits(spark, folder).select("team", "team_raw", "position", "goal_diff", "points")
    assert bag(table.collect()) == bag([("Reds City", "Reds", 1, 3, 4), ("Blues", "Blues", 2, 1, 3), ("Greens", "Greens", 3, 0, 0)])
    expected = feed_tables.points_vs_expected(spark, folder).select("team", "diff", "verdict")
    assert bag(expected.collect()) == bag([("Reds", 0.5, "over"), ("Blues", 0.0, "level"), ("Greens", -0.25, "under")])
    best = feed_tables.league_leaders(spark, folder).select("metric", "rank", "team", "value")
    assert bag(best.collect()) == bag([("points", 1, "Reds City", 4.0), ("goals_for", 1, "Reds City", 4.0), ("xg", 1, "Blues", 3.0), ("xga", 1, "Greens", 0.0)])
    compared = feed_tables.compare_leagues(spark, folder).select("team", "xgd", "points_per_game")
    assert bag(compared.collect()) == bag([("Reds City", 1.5, 2.0), ("Blues", 2.5, 1.5), ("Greens", 0.0, None)])


def test_active_and_leading_players(spark, folder):
    assert {r.player for r in players.active_players(spark, folder).collect()} == {"Ana", "Bea"}
    best = players.top_performers(spark, folder).select("metric", "player", "team", "value")
    assert bag(best.collect()) == bag([
        ("goals", "Bea", "Reds City", 3.0), ("assists", "Ana", "Reds City", 2.0), ("goals_assists", "Ana", "Reds City", 3.0),
        ("minutes", "Ana", "Reds City", 180.0), ("xg", "Bea", "Reds City", 1.5),
    ])
    totals = players.squad_totals(spark, folder).select("team", "key", "value")
    assert bag(totals.collect()) == bag([("Reds City", "goals", 4.0), ("Reds City", "assists", 2.0), ("Reds City", "xg", 2.0)])
    order = players.order_by_minutes(spark, folder).select("team", "player", "slot")
    assert bag(order.collect()) == bag([("Reds City", "Ana", 1), ("Reds City", "Bea", 2), ("Blues", "Cleo", 1)])
