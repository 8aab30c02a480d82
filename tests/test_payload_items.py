"""Items, players, statistics and whole squads from invented pages and responses."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pitchframe.operators import payloads as PY
from pitchframe.plans import payloads as PP
from tests.helpers import plan_text
from tests.test_payloads import page, payloads, x_escape


def fetch(pid, provider, kind, ref, body, number=0, day=1, status=200, league="L1"):
    return (pid, provider, kind, league, 2025, ref, number, datetime(2025, 8, day), status, body)


@pytest.mark.parametrize("text,whole", [
    ('{"a": 1}', True), (' \n{"a": {"b": [1, 2]}}\t ', True), ("{}", True), ('{"a": 1} <html>', False), ('{"a": 1}}', False),
    ('{"a": 1}]', False), ('{"a": 1}, {"b": 2}', False), ('{"a": 1}, "b": 2', False), ("[1]", False), ('"a"', False), ('{"a": ', False), ("", False), (None, False),
])
def test_only_a_whole_object_is_usable(spark, text, whole):
    assert spark.createDataFrame([(text,)], "t string").select(PY.is_json_object(F.col("t"))).first()[0] is whole


def test_items_of_every_kind(spark, tmp_path):
    rows = [
        fetch(1, "xg", "league_page", "L1", page("teamsData", x_escape('{"9":{"title":"Zed"},"10":{"title":"Ålder"}}'))),
        fetch(2, "xg", "club_page", "9", page("datesData", x_escape('[{"id":"5","xG":{"h":1.5}},{"side":"h"}]'))),
        fetch(3, "league_api", "roster", "9", '{"content": [{"playerId": 7}, {"playerId": 7}, null]}'),
        fetch(4, "league_api", "roster", "9", '{"content": []}', number=1),
        fetch(5, "league_api", "team_stats", "9", '{"stats": [{"name": "wins", "value": "N/A"}]}'),
        fetch(6, "league_api", "fixtures", "9", '{"other": 1}'),
        fetch(7, "club_api", "club_roster", "9", '{"players": [{"player": {"name": "Zoë"}}]}'),
        fetch(8, "club_api", "club_roster", "9", '{"players": [{"player": {"name": "Old"}}]}', league="L2", status=500),
    ]
    payloads(spark, rows).write.parquet(f"{tmp_path}/payloads.parquet")
    items = [(r.payload_id, r.pos, r.item_id, json.loads(r.item)) for r in PP.current_payload_kinds(spark, str(tmp_path)).collect()]
    assert sorted(items, key=lambda i: i[:2]) == [
        (1, 0, "9", {"title": "Zed"}), (1, 1, "10", {"title": "Ålder"}), (2, 0, "5", {"id": "5", "xG": {"h": 1.5}}), (2, 1, None, {"side": "h"}),
        (3, 0, "7", {"playerId": 7}), (3, 1, "7", {"playerId": 7}), (3, 2, None, None), (5, 0, "wins", {"name": "wins", "value": "N/A"}),
        (7, 0, "Zoë", {"player": {"name": "Zoë"}}),
    ]
    some = PP.current_payload_kinds(spark, str(tmp_path), ["roster"])
    assert {r.kind for r in some.collect()} == {"roster"}
    scans = [line for line in plan_text(some).splitlines() if "PartitionFilters" in line]
    assert len(scans) == 1 and "= roster" in scans[0]
    assert PP.current_payload_kinds(spark, str(tmp_path), []).count() == 0


def test_players_and_statistics_of_club_pages(spark):
    players = json.dumps([{"player": " O'Neil \"+\" 50%&é\\ ", "apps": "2.0", "min": "", "goals": "n/a", "a": "1", "xG": "0.126", "xA": "0"}], ensure_ascii=False)
    numbers = '{"shot zone": {"box.in": {"stat": "442", "shots": 3, "against": {"shots": 1.5, "deep": {"x": 2}}}}, "top": 4, "none": {}}'
    rows = [
        fetch(1, "xg", "club_page", "9", page("playersData", x_escape(players)) + page("statisticsData", x_escape(numbers))),
        fetch(2, "xg", "club_page", "8", page("playersData", "\\x5b\\x7b") + page("statisticsData", "%7B")),
        fetch(3, "xg", "club_page", "7", "<html></html>"),
    ]
    made = payloads(spark, rows)
    assert [tuple(r) for r in PP.club_page_players(made).collect()] == [("L1", 2025, "9", " O'Neil \"+\" 50%&é\\ ", 2, 0, None, 1, 0.13, 0.0)]
    found = {tuple(r)[3:] for r in PP.club_page_statistics(made).collect()}
    assert found == {("shot zone", "box.in", "shots", 3.0), ("shot zone", "box.in", "against.shots", 1.5), ("shot zone", "box.in", "against.deep.x", 2.0)}


def test_a_squad_with_a_missing_page_keeps_the_stored_one(spark, tmp_path):
    teams = '{"content": [{"id": "1", "name": "Alder", "club": {"abbr": "ALD"}, "grounds": []}]}'

    def roster(ids):
        return json.dumps({"pageInfo": {"numPages": 2}, "content": [{"playerId": i, "name": {"display": i}, "info": {"shirtNum": "1", "position": "M"}} for i in ids]})

    def squad(rows):
        payloads(spark, [fetch(1, "league_api", "teams", "L1", teams), *rows]).write.mode("overwrite").parquet(f"{tmp_path}/payloads.parquet")
        return sorted(p.player_id for p in PP.league_api_team_reports(spark, str(tmp_path)).first().squad)

    spark.createDataFrame([], "stat_key string, label string").write.parquet(f"{tmp_path}/stat_labels.parquet")
    first = fetch(2, "league_api", "roster", "1", roster(["a", "b"]))
    assert squad([first]) == ["a", "b"]  # nothing stored yet, so what there is
    assert squad([first, fetch(3, "league_api", "roster", "1", roster(["c"]), 1)]) == ["a", "b", "c"]
    assert squad([fetch(4, "league_api", "roster", "1", roster(["d"]), day=2), fetch(5, "league_api", "roster", "1", "", 1, 2, 503)]) == ["a", "b", "c"]
    assert squad([fetch(6, "league_api", "roster", "1", roster(["d"]), day=3), fetch(7, "league_api", "roster", "1", roster([]), 1, 3)]) == ["d"]


def test_first_season_with_three_leagues_is_chosen(spark):
    cols = "league string, season int, team_id string, position int, points int"
    tables = spark.createDataFrame([(f"L{k}", s, str(t), t, 0) for s, leagues in ((2025, 2), (2024, 3), (2023, 4)) for k in range(leagues) for t in (1, 2)], cols)
    assert {(r.season, r.league) for r in PP.pick_season(tables, None, 3).collect()} == {(2024, f"L{k}") for k in range(3)}
    assert {r.season for r in PP.pick_season(tables, [2025, 2023, 2024], 3).collect()} == {2023}
    assert PP.pick_season(tables, None, 5).count() == 0
