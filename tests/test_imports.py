"""Loading of delivered files, on invented files written for the test."""

from __future__ import annotations

from pitchframe.plans import imports
from pitchframe.plans.feed_tables import compare_tables
from tests.test_feeds import write


def test_standings_files_without_an_away_table(spark, scratch_dir):
    rows = '1;"Xalder";2;1;0;1;4;3;3;2.345;2;1;3\n2;"Birch";2;1;0;1;5;2;3;2.5;2;1;3\n'
    header = "number;team;matches;wins;draws;loses;goals;ga;points;xG;NPxG;xGA;xPTS\n"
    for split in ("table", "home"):
        write(f"{scratch_dir}/league=L1/season=2025/split={split}/f.csv", header + rows)
    aliases = spark.createDataFrame([("xg", "Xalder", "Alder", 1), ("stats", "Birch", "Other", 2)], "provider string, provider_name string, canonical_name string, club_id long")
    got = [(r.league, r.season, r.split, r.position, r.team, r.team_raw, r.goal_diff, r.xg) for r in imports.load_standings(spark, scratch_dir, aliases).collect()]
    want = [("L1", 2025, s, p, *t) for s in ("home", "table") for p, t in enumerate([("Birch", "Birch", 3, 2.5), ("Alder", "Xalder", 1, 2.34)], 1)]
    assert sorted(got) == want


def test_player_files(spark, scratch_dir):
    write(f"{scratch_dir}/league=L1/season=2025/f.csv", 'xA;xG;a;goals;min;apps;team;player\n"0.126";"";"x";"2.0";"90";"1";"Birch, Xalder";" O""Hara;\n\\ "\n')
    aliases = spark.createDataFrame([("xg", "Birch", "FC Birch", 1)], "provider string, provider_name string, canonical_name string, club_id long")
    (r,) = imports.load_players(spark, scratch_dir, aliases).collect()
    assert tuple(r) == ("L1", 2025, 'O"Hara;\n\\', "FC Birch", "Birch", 1, 90, 2, None, 0.0, 0.13)


def test_feeds_are_stored_typed_with_their_totals(spark, scratch_dir):
    write(f"{scratch_dir}/games/a.csv", "game_id,home_club_name,home_club_goals,away_club_goals\n1,Ödil ,2,\n1,Ödil ,2,\n", bom=False)
    write(f"{scratch_dir}/games/b.csv", "away_club_goals,home_club_goals,home_club_name,game_id\n3,none,,2\n")
    write(f"{scratch_dir}/tr/a.csv", "player_id,transfer_date,transfer_fee,player_name\n")
    tables = imports.load_feeds(spark, {"games": f"{scratch_dir}/games", "transfers": f"{scratch_dir}/tr"})
    assert dict(tables["games"].dtypes)["game_id"] == "bigint" and tables["games"].count() == 3
    totals = {r.feed: (r.rows, float(r.amount), r.name_chars) for r in imports.control_totals(tables).collect()}
    assert totals == {"games": (3, 7.0, 10), "transfers": (0, 0.0, 0)}


def test_every_row_of_two_tables_is_compared(spark):
    cols = "league string, season int, club_id long, played int, points int"
    results = spark.createDataFrame([("L1", 2025, 1, 2, 6), ("L1", 2025, 2, 2, None), ("L1", 2025, 3, 2, 1), ("L1", 2025, None, 2, 0)], cols)
    feed = spark.createDataFrame([("a", "L1", 2025, 1, 2, 6), ("b", "L1", 2025, 2, 2, None), ("c", "L1", 2025, 3, 2, 4), ("d", "L1", 2025, None, 2, 0), ("a", "L1", 2024, 1, 2, 6)], "team_raw string, " + cols)
    got = {(r.season, r.club_id, r.team_raw, r.results_points, r.feed_points, r.status) for r in compare_tables(results, feed, ["played", "points"]).collect()}
    assert got == {
        (2025, 1, "a", 6, 6, "equal"), (2025, 2, "b", None, None, "equal"), (2025, 3, "c", 1, 4, "different"),
        (2025, None, None, 0, None, "results_only"), (2025, None, "d", None, 0, "feed_only"), (2024, 1, "a", None, 6, "feed_only"),
    }
