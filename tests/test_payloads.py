"""Embedded-JSON decoding, payload status and API flattening on invented payloads."""

from __future__ import annotations

import json
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import functions as F

from pitchframe.operators import payloads as PY
from pitchframe.plans import payloads as PP

SCHEMA = (
    "payload_id long, provider string, kind string, league string, season int, entity_ref string, page int, "
    "fetched_at timestamp, http_status int, body string"
)


def x_escape(text: str) -> str:
    return "".join(f"\\x{b:02x}" if (b < 0x30 or b > 0x7a or chr(b) in "\"'{}[]:,") else chr(b) for b in text.encode())


def page(var: str, inner: str) -> str:
    return f"<html><script>\n\tvar {var}\t= JSON.parse('{inner}');\n</script></html>"


def payloads(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_decode_forms(spark):
    # Invented page content with a literal '+' and '%' in values.
    doc = {"70": {"id": "70", "title": "Gastà 1+1 100%", "history": []}}
    text = json.dumps(doc, ensure_ascii=False, separators=(",", ":"))
    rows = [
        (1, "xg", "league_page", "L1", 2024, "L1", 1, datetime(2025, 1, 1), 200, page("teamsData", x_escape(text))),
        (2, "xg", "league_page", "L1", 2024, "L1", 1, datetime(2025, 1, 1), 200, page("teamsData", quote(text, safe=""))),
        (3, "xg", "league_page", "L1", 2024, "L1", 1, datetime(2025, 1, 1), 200, page("teamsData", x_escape(text)[:-9])),
        (4, "xg", "club_page", "L1", 2024, "70", 1, datetime(2025, 1, 1), 200, "<html>no data</html>"),
    ]
    out = {r.payload_id: r.json for r in PY.embedded_variables(payloads(spark, rows)).collect()}
    assert out[1] == text and out[2] == text
    assert out[3] is None
    assert 4 not in out


def test_status_and_currency(spark):
    good = json.dumps({"content": [{"id": "1", "name": "Alder FC", "club": {"abbr": "ALD"}, "grounds": []}]})
    rows = [
        (1, "league_api", "teams", "L1", 2025, "L1", 0, datetime(2025, 1, 1), 200, good),
        (2, "league_api", "teams", "L1", 2025, "L1", 0, datetime(2025, 1, 2), 503, "<html>Service Unavailable</html>"),
        (3, "league_api", "teams", "L1", 2025, "L1", 0, datetime(2025, 1, 3), 200, "[1, 2]"),
        (4, "league_api", "teams", "L1", 2025, "L1", 0, datetime(2025, 1, 1), 200, good),
        (5, "xg", "league_page", "L1", 2025, "L1", 1, datetime(2025, 1, 1), 200, page("datesData", x_escape("[]"))),
    ]
    got = {r.payload_id: (r.status, r.is_current) for r in PY.land(payloads(spark, rows)).collect()}
    assert got == {
        1: ("ok", False), 2: ("failed", False), 3: ("unparseable", False), 4: ("ok", True), 5: ("unparseable", False),
    }


def test_flatten_teams_defaults(spark):
    body = json.dumps({"content": [
        {"id": "1", "name": "Alder FC", "shortName": "Alder", "club": {"abbr": "ALD"},
         "grounds": [{"name": "Alder Park", "city": "Alder", "capacity": None}]},
        {"id": "2", "name": "Birch United", "club": {"abbr": "BIR"}},
    ]})
    rows = [(1, "league_api", "teams", "L1", 2025, "L1", 0, datetime(2025, 1, 1), 200, body)]
    got = {r.team_id: r for r in PY.teams_rows(payloads(spark, rows)).collect()}
    assert (got["1"].short_name, got["1"].ground, got["1"].capacity) == ("Alder", "Alder Park", 0)
    assert (got["2"].short_name, got["2"].ground, got["2"].city, got["2"].capacity) == ("Birch United", "", "", 0)


def test_fixture_result_comes_from_outcome(spark):
    teams = json.dumps({"content": [{"id": "1", "name": "Alder FC", "club": {"abbr": "ALD"}, "grounds": []}]})
    fx = json.dumps({"content": [
        {"id": "9", "status": "C", "gameweek": {"gameweek": "1"}, "kickoff": {"millis": "1755114300000"},
         "teams": [{"team": {"name": "Alder FC"}, "score": "1"}, {"team": {"name": "Birch"}, "score": "3"}], "outcome": "H"},
        {"id": "10", "status": "C", "gameweek": {"gameweek": "2"}, "kickoff": {"millis": "1755632700000"},
         "teams": [{"team": {"name": "Cedar"}, "score": None}, {"team": {"name": "Alder FC"}, "score": "2"}]},
        {"id": "11", "status": "U", "teams": [{"team": {"name": "Alder FC"}}, {"team": {"name": "Cedar"}}]},
        {"id": "12", "status": "C", "teams": [{"team": {"name": "Alder FC"}, "score": "1"}]},
    ]})
    rows = [
        (1, "league_api", "teams", "L1", 2025, "L1", 0, datetime(2025, 1, 1), 200, teams),
        (2, "league_api", "fixtures", "L1", 2025, "1", 0, datetime(2025, 1, 1), 200, fx),
    ]
    p = payloads(spark, rows)
    got = {r.match_id: r for r in PY.fixture_rows(p, PY.teams_rows(p)).collect()}
    assert set(got) == {"9", "10"}
    assert (got["9"].is_home, got["9"].goals_for, got["9"].goals_against, got["9"].result) == (True, 1, 3, "W")
    assert (got["10"].is_home, got["10"].opponent, got["10"].goals_for, got["10"].goals_against, got["10"].result) == (False, "Cedar", 2, 0, "D")


def test_history_tables_last_and_sum(spark):
    hist = [
        {"matches": "1", "wins": "1", "draws": "0", "loses": "0", "scored": "2", "missed": "0", "pts": "3", "xG": "1.25", "xGA": "0.5", "npxG": "1.0"},
        {"matches": "2", "wins": "1", "draws": "1", "loses": "0", "scored": "3", "missed": "1", "pts": "1", "xG": "0.5", "xGA": "1.005", "npxG": "0.5"},
    ]
    text = json.dumps({"70": {"id": "70", "title": "Alder", "history": hist}, "71": {"id": "71", "title": "Empty", "history": []}})
    rows = [(1, "xg", "league_page", "L1", 2024, "L1", 1, datetime(2025, 1, 1), 200, page("teamsData", x_escape(text)))]
    p = payloads(spark, rows)
    last = PP.history_tables(p, "last").collect()
    summed = PP.history_tables(p, "sum").collect()
    assert len(last) == 1 and last[0].points == 1 and last[0].played == 2 and last[0].xg == 1.75
    assert summed[0].points == 4
    ranked = PP.xg_tables(p).first()
    assert (ranked.position, ranked.goal_diff) == (1, 2)


def test_club_matches_orientation(spark):
    dates = [
        {"id": "1", "isResult": True, "side": "a", "h": {"title": "Birch"}, "a": {"title": "Alder"},
         "datetime": "2025-08-13 20:00:00", "xG": {"h": "1.5", "a": "0.5"}, "goals": {"h": "0", "a": "2"}},
        {"id": "2", "isResult": True, "h": {"title": "Alder"}, "a": {"title": "Cedar"}, "datetime": "2025-08-20 20:00:00"},
        {"id": "3", "isResult": True, "side": "h", "h": {"title": "Alder"}, "a": {"title": "Dune"},
         "datetime": "2025-08-27 20:00:00", "goals": {"h": "-", "a": "1"}},
        {"id": "4", "isResult": False, "side": "h", "h": {"title": "Alder"}, "a": {"title": "Elm"},
         "datetime": "2025-09-03 20:00:00", "goals": {"h": None, "a": None}},
    ]
    rows = [(1, "xg", "club_page", "L1", 2025, "70", 1, datetime(2025, 9, 1), 200, page("datesData", x_escape(json.dumps(dates))))]
    got = {r.match_id: r for r in PP.club_match_rows(payloads(spark, rows)).collect()}
    assert (got["1"].is_home, got["1"].goals_for, got["1"].goals_against, got["1"].result, got["1"].xg) == (False, 2, 0, "W", 0.5)
    assert (got["2"].is_home, got["2"].goals_for, got["2"].result, got["2"].xg) == (True, 0, "D", None)
    assert (got["3"].goals_for, got["3"].goals_against, got["3"].result) == (None, None, None)
    assert got["4"].result is None


def test_label_stats_last_entry_wins(spark):
    body = json.dumps({"stats": [
        {"name": "wins", "value": "3"}, {"name": "wins", "value": "4.256"}, {"name": "shots", "value": "N/A"},
        {"name": "mystery", "value": "1.5"}, {"name": "fouls", "value": None},
    ]})
    rows = [(1, "league_api", "team_stats", "L1", 2025, "1", 0, datetime(2025, 1, 1), 200, body)]
    labels = spark.createDataFrame([("wins", "Wins")], "stat_key string, label string")
    got = {r.key: (r.label, r.value) for r in PY.stats_rows(payloads(spark, rows), labels).collect()}
    assert got == {"wins": ("Wins", 4.26), "mystery": ("mystery", 1.5)}
    assert PY.stats_rows(payloads(spark, rows), labels).filter(F.col("key") == "shots").count() == 0


def test_team_reports_keep_only_failed_sections_of_the_previous_call(spark, tmp_path):
    # Invented league-API fetches: a later run whose statistics fetch failed.
    teams = json.dumps({"content": [{"id": "1", "name": "Alder FC", "club": {"abbr": "ALD"}, "grounds": []}]})
    stats = json.dumps({"stats": [{"name": "wins", "value": "3"}]})

    def fixtures(match_id, score):
        return json.dumps({"content": [
            {"id": match_id, "status": "C", "kickoff": {"millis": "1755114300000"}, "outcome": "H",
             "teams": [{"team": {"name": "Alder FC"}, "score": score}, {"team": {"name": "Birch"}, "score": "0"}]},
        ]})

    def fetch(pid, kind, ref, status, body, day):
        return (pid, "league_api", kind, "L1", 2025, ref, 0, datetime(2025, 1, day), status, body)

    base = str(tmp_path / "tables")
    spark.createDataFrame([("wins", "Wins")], "stat_key string, label string").write.parquet(f"{base}/stat_labels.parquet")
    first = [fetch(1, "teams", "L1", 200, teams, 1), fetch(2, "team_stats", "1", 200, stats, 1),
             fetch(3, "fixtures", "1", 200, fixtures("9", "2"), 1)]
    payloads(spark, first).write.parquet(f"{base}/payloads.parquet")
    one = PP.league_api_team_reports(spark, base).collect()[0]
    assert [(s.key, s.value) for s in one.stats] == [("wins", 3.0)]

    later = [fetch(1, "teams", "L1", 200, teams, 2), fetch(4, "team_stats", "1", 503, "", 2),
             fetch(5, "fixtures", "1", 200, fixtures("10", "4"), 2)]
    payloads(spark, later).write.mode("overwrite").parquet(f"{base}/payloads.parquet")
    again = PP.league_api_team_reports(spark, base)
    two = again.collect()[0]
    assert [(s.key, s.label, s.value) for s in two.stats] == [("wins", "Wins", 3.0)]
    assert [(m.match_id, m.goals_for, m.result) for m in two.matches] == [("10", 4, "W")]
    assert two.squad == []

    # Fetched without entries: the sections are empty, not kept; the earlier result stays readable.
    last = [fetch(1, "teams", "L1", 200, teams, 3), fetch(6, "team_stats", "1", 200, '{"stats": []}', 3),
            fetch(7, "fixtures", "1", 200, '{"content": []}', 3)]
    payloads(spark, last).write.mode("overwrite").parquet(f"{base}/payloads.parquet")
    three = PP.league_api_team_reports(spark, base).collect()[0]
    assert (three.stats, three.matches) == ([], [])
    assert [m.match_id for m in again.collect()[0].matches] == ["10"]


def test_team_reports_cover_every_season(spark):
    # Invented league-API fetches of two seasons; neither may merge into the other's report.
    def teams(name):
        return json.dumps({"content": [{"id": "1", "name": name, "club": {"abbr": "ALD"}, "grounds": []}]})

    def roster(pid, pos):
        return json.dumps({"pageInfo": {"numPages": 1}, "content": [
            {"playerId": pid, "name": {"display": f"Player {pid}"}, "info": {"shirtNum": "4", "position": pos},
             "currentTeam": {"id": "1"}},
        ]})

    def fixtures(match_id):
        return json.dumps({"content": [
            {"id": match_id, "status": "C", "kickoff": {"millis": "1755114300000"}, "outcome": "H",
             "teams": [{"team": {"name": "Alder FC"}, "score": "1"}, {"team": {"name": "Birch"}, "score": "0"}]},
        ]})

    def fetch(pid, kind, ref, season, body):
        return (pid, "league_api", kind, "L1", season, ref, 0, datetime(season, 8, 1), 200, body)

    rows = [
        fetch(1, "teams", "L1", 2024, teams("Alder")), fetch(2, "roster", "1", 2024, roster("p1", "D")),
        fetch(3, "fixtures", "1", 2024, fixtures("8")),
        fetch(4, "teams", "L1", 2025, teams("Alder FC")), fetch(5, "roster", "1", 2025, roster("p2", "F")),
        fetch(6, "fixtures", "1", 2025, fixtures("9")),
    ]
    labels = spark.createDataFrame([("wins", "Wins")], "stat_key string, label string")
    got = {r.season: r for r in PP.api_team_reports(payloads(spark, rows), labels).collect()}
    assert {s: (r.name, [p.player_id for p in r.squad]) for s, r in got.items()} == {2024: ("Alder", ["p1"]), 2025: ("Alder FC", ["p2"])}
    assert [(m.match_id, m.is_home, m.result) for m in got[2025].matches] == [("9", True, "W")]


def test_fixture_side_uses_the_team_name_of_the_same_season(spark):
    # Invented league-API fetches: the club was renamed between seasons.
    def teams(name):
        return json.dumps({"content": [{"id": "1", "name": name, "club": {"abbr": "ALD"}, "grounds": []}]})

    fixtures = json.dumps({"content": [
        {"id": "9", "status": "C", "kickoff": {"millis": "1755114300000"}, "outcome": "H",
         "teams": [{"team": {"name": "Alder FC"}, "score": "2"}, {"team": {"name": "Birch"}, "score": "0"}]},
    ]})

    def fetch(pid, kind, ref, season, body):
        return (pid, "league_api", kind, "L1", season, ref, 0, datetime(season, 8, 1), 200, body)

    p = payloads(spark, [
        fetch(1, "teams", "L1", 2024, teams("Alder")), fetch(2, "teams", "L1", 2025, teams("Alder FC")),
        fetch(3, "fixtures", "1", 2025, fixtures),
    ])
    got = PY.fixture_rows(p, PY.teams_rows(p)).collect()
    assert [(r.match_id, r.is_home, r.goals_for, r.result) for r in got] == [("9", True, 2, "W")]


def test_season_rules_of_statements_and_jobs_agree_on_two_seasons(spark, tmp_path):
    # Invented league-API fetches of two seasons, the club renamed between them.
    import duckdb

    from .helpers import bag

    def teams(name):
        return json.dumps({"content": [{"id": "1", "name": name, "club": {"abbr": "ALD"}, "grounds": []}]})

    def roster(pid):
        return json.dumps({"pageInfo": {"numPages": 1}, "content": [
            {"playerId": pid, "name": {"display": f"Player {pid}"}, "info": {"shirtNum": "4", "position": "D"},
             "currentTeam": {"id": "1"}},
        ]})

    def fixtures(match_id, first):
        return json.dumps({"content": [
            {"id": match_id, "status": "C", "kickoff": {"millis": "1755114300000"}, "outcome": "H",
             "teams": [{"team": {"name": first}, "score": "1"}, {"team": {"name": "Birch"}, "score": "0"}]},
        ]})

    def fetch(pid, kind, ref, season, body):
        return (pid, "league_api", kind, "L1", season, ref, 0, datetime(season, 8, 1), 200, body)

    base = str(tmp_path / "tables")
    payloads(spark, [
        fetch(1, "teams", "L1", 2024, teams("Alder")), fetch(2, "roster", "1", 2024, roster("p1")),
        fetch(3, "fixtures", "1", 2024, fixtures("8", "Alder")),
        fetch(4, "teams", "L1", 2025, teams("Alder FC")), fetch(5, "roster", "1", 2025, roster("p2")),
        fetch(6, "fixtures", "1", 2025, fixtures("9", "Alder FC")),
    ]).write.parquet(f"{base}/payloads.parquet")
    spark.createDataFrame([("wins", "Wins")], "stat_key string, label string").write.parquet(f"{base}/stat_labels.parquet")

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("payloads", "stat_labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet/*.parquet')")
    for job, sql in [(PP.load_summary, PP.LOAD_SUMMARY_SQL), (PP.flatten_fixtures, PP.FLATTEN_FIXTURES_SQL)]:
        assert bag(job(spark, base).collect()) == bag(con.execute(sql).fetchall())
    assert [tuple(r) for r in PP.load_summary(spark, base).collect()] == [("L1", 2, 2, 2)]
    fixtures_seen = {(r.match_id, r.is_home) for r in PP.flatten_fixtures(spark, base).collect()}
    assert fixtures_seen == {("8", True), ("9", True)}


def test_find_team_takes_the_first_title_of_the_newest_usable_page(spark):
    # Invented league pages; the newest one cannot be read.
    teams = json.dumps({"9": {"title": "Vallmar Atlètic"}, "7": {"title": "FC Vallmar"}, "3": {"title": "Vallmar B"}, "4": {"title": None}})
    rows = [
        (1, "xg", "league_page", "L1", 2025, "L1", 0, datetime(2025, 1, 1), 200, page("teamsData", quote(teams))),
        (2, "xg", "league_page", "L1", 2025, "L1", 0, datetime(2025, 1, 2), 200, page("teamsData", "broken")),
    ]
    found = lambda *texts: [tuple(r) for r in PP.team_by_title(payloads(spark, rows), *texts).collect()]
    assert found("Vallmar", "Atlètic") == [("L1", 2025, "7", "FC Vallmar")]
    assert found("Vallmar", "") == [("L1", 2025, "9", "Vallmar Atlètic")]
    assert found("vallmar", "") == []


def test_fetch_gaps_list_failed_and_never_fetched_responses(spark):
    # Invented league-API fetches: one team, a roster of two pages, failed statistics, no fixtures.
    def fetch(pid, kind, ref, day, status, body):
        return (pid, "league_api", kind, "L1", 2025, ref, 0, datetime(2025, 1, day), status, body)

    rows = [
        fetch(1, "teams", "L1", 1, 200, '{"content": [{"id": "5"}, {"id": null}]}'),
        fetch(2, "roster", "5", 1, 200, '{"pageInfo": {"numPages": 2}, "content": []}'), fetch(3, "roster", "5", 2, 500, ""),
        fetch(4, "team_stats", "5", 1, 500, ""), fetch(5, "team_stats", "5", 2, 404, None),
    ]
    got = {(r.kind, r.page): (r.attempts, r.last_attempt, r.last_http_status) for r in PP.fetch_gaps(payloads(spark, rows)).collect()}
    assert got == {("roster", 1): (0, None, None), ("team_stats", 0): (2, datetime(2025, 1, 2), 404), ("fixtures", 0): (0, None, None)}
