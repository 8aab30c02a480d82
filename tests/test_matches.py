"""Current games, the team match log, tables and their invariants, on invented rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from pitchframe.operators import matches as M
from pitchframe.operators import standings as S
from pitchframe.plans import games as G

from .helpers import bag, plan_text

GAMES_SCHEMA = (
    "game_id long, competition_id string, competition_type string, season int, round string, date date, "
    "home_club_id long, away_club_id long, home_club_goals int, away_club_goals int, home_club_name string, "
    "away_club_name string, home_club_formation string, away_club_formation string, stadium string, "
    "attendance int, referee string, ingested_at timestamp"
)


def game(gid, home, away, hg, ag, *, md=1, comp="L1", ctype="domestic_league", season=2024, at=1, d=None):
    return (
        gid, comp, ctype, season, f"{md}. Matchday", d or date(2024, 8, 1 + md % 28), home, away, hg, ag,
        f"Club {home} ", f" Club {away}", "4-4-2", "4-3-3", "Park", 1000, "Ref", datetime(2024, 9, 1, 0, at),
    )


def games_df(spark, rows):
    return spark.createDataFrame(rows, GAMES_SCHEMA)


def sample(spark):
    # Invented results: a corrected score arriving late, exact repeats, a missing score.
    rows = [
        game(1, 10, 20, 1, 0, md=1),
        game(1, 10, 20, 1, 0, md=1),
        game(1, 10, 20, 2, 2, md=1, at=5),
        game(2, 30, 10, 0, 3, md=2),
        game(3, 20, 30, 1, 1, md=2),
        game(4, 30, 20, None, 1, md=3),
        game(5, 10, 30, 2, 1, md=3, at=0),
        game(6, 20, 10, 4, 0, md=4, comp="C1", ctype="international_cup"),
    ]
    return games_df(spark, rows)


def test_current_games_latest_record_wins(spark):
    cur = {r.game_id: r for r in M.current_games(sample(spark)).collect()}
    assert len(cur) == 6
    assert (cur[1].home_club_goals, cur[1].away_club_goals) == (2, 2)


def test_team_matches_two_rows_per_game(spark):
    cur = M.current_games(sample(spark))
    tm = M.team_matches(cur)
    assert tm.count() == 2 * cur.count()
    dropped = M.team_matches(cur, missing_score="drop")
    assert dropped.count() == 2 * (cur.count() - 1)
    zero = {(r.game_id, r.club_id): (r.goals_for, r.goals_against, r.result) for r in tm.collect()}
    assert zero[(4, 30)] == (0, 1, "L")
    assert zero[(1, 20)] == (2, 2, "D")


def test_league_table_laws_and_ranking(spark):
    t = G.competition_tables(sample(spark), "domestic_league")
    rows = {r.club_id: r for r in t.collect()}
    for r in rows.values():
        assert r.wins + r.draws + r.losses == r.played
        assert r.points == 3 * r.wins + r.draws
        assert r.goal_diff == r.goals_for - r.goals_against
    assert sum(r.goals_for for r in rows.values()) == sum(r.goals_against for r in rows.values())
    # Club 10: draw 2-2, win 3-0, win 2-1 -> 7 points; club 20: draw, draw -> 2; club 30: draw, 2 losses -> 1.
    assert [rows[c].position for c in (10, 20, 30)] == [1, 2, 3]
    assert rows[10].points == 7


def test_ranking_ties_fall_back_to_club_id(spark):
    rows = [game(1, 2, 1, 1, 1), game(2, 3, 4, 1, 1, md=1)]
    t = {r.club_id: r.position for r in G.competition_tables(games_df(spark, rows), "domestic_league").collect()}
    assert t == {1: 1, 2: 2, 3: 3, 4: 4}


def test_home_away_sum_to_total(spark):
    g = sample(spark)
    cur = M.current_games(g).filter(F.col("competition_type") == "domestic_league")
    tm = M.team_matches(cur, "drop")
    split = S.split_tables(tm, ["competition_id", "season"]).groupBy("club_id").agg(
        F.sum("played").alias("p"), F.sum("points").alias("pts"), F.sum("goals_for").alias("gf")
    )
    total = G.competition_tables(g, "domestic_league").select("club_id", "played", "points", "goals_for")
    assert bag(split.collect()) == bag(total.collect())


def test_results_do_not_depend_on_partitioning(spark):
    g = sample(spark)
    a = G.competition_tables(g, "domestic_league").collect()
    b = G.competition_tables(g.repartition(7, "ingested_at"), "domestic_league").collect()
    assert bag(a) == bag(b)


def test_club_side_views(spark):
    cur = M.current_games(sample(spark))
    res = {r.game_id: r.result for r in M.club_result(cur, 10).collect()}
    assert res == {1: "D", 2: "W", 3: None, 4: None, 5: "W", 6: "L"}
    by_name = M.club_games(cur, None, ["Club 30 "]).select("game_id").collect()
    assert sorted(r.game_id for r in by_name) == [2, 4]


def test_countable_games_and_matchday(spark):
    rows = [game(1, 1, 2, 1, 0, md=1), game(2, 1, 2, 1, 0, md=90), game(3, 3, 4, None, 0, md=2)]
    g = games_df(spark, rows).withColumn("round", F.when(F.col("game_id") == 1, "Matchday 1").otherwise(F.col("round")))
    kept = M.countable_games(M.current_games(g)).collect()
    assert kept == []
    ok = M.countable_games(M.current_games(games_df(spark, [game(7, 1, 2, 0, 0, md=12)]))).collect()
    assert [(r.game_id, r.matchday) for r in ok] == [(7, 12)]


def test_plan_has_no_cartesian_product_or_python(spark, small_dir):
    plan = plan_text(G.league_standings_table(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_search_cup_teams_folds_names_and_keeps_full_table_positions(spark, tmp_path):
    # Invented cup games: a club renamed between games, an accented name and a missing score.
    cup = dict(comp="C1", ctype="international_cup")
    rows = [
        game(1, 10, 20, 3, 0, md=1, **cup),
        game(2, 20, 30, 1, 1, md=2, **cup),
        game(3, 30, 10, 0, 1, md=3, **cup),
        game(4, 30, 20, None, 2, md=4, **cup),
    ]
    rows = [list(r) for r in rows]
    rows[0][10] = "Søndre Vík "
    rows[2][11] = "Søndre Vík FC"
    rows[1][11] = "Ålby"
    rows[2][10] = "Ålby"
    folder = tmp_path / "tables"
    games_df(spark, [tuple(r) for r in rows]).write.parquet(str(folder / "games.parquet"))
    got = {r.club_id: r for r in G.search_cup_teams(spark, str(folder), text="SONDRE vik").collect()}
    assert list(got) == [10]
    assert (got[10].club_name, got[10].position, got[10].played, got[10].points) == ("Søndre Vík FC", 1, 2, 6)
    every = {r.club_id: r.position for r in G.search_cup_teams(spark, str(folder)).collect()}
    assert every == {10: 1, 30: 2, 20: 3}
    assert G.search_cup_teams(spark, str(folder), competition_id="C2").count() == 0
