"""Links between providers, on invented rows with results written by hand."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

from pitchframe.plans import crosswalks

from .helpers import bag

ALIASES = "provider string, provider_team_id string, provider_name string, canonical_name string, club_id long"


def test_expected_goals_join_games_by_day_and_side(spark):
    """Made-up league page: an entry repeated on one day, a value that is no number, and a club unknown to the crosswalk."""
    def entry(side, day, xg):
        return {"h_a": side, "date": f"{day} 15:00:00", "xG": xg}

    teams = {
        "7": {"id": "7", "title": "Reds", "history": [entry("h", "2024-08-10", 1.5), entry("h", "2024-08-10", 9), entry("a", "2024-08-17", "?")]},
        "8": {"id": "8", "title": "Blues", "history": [entry("a", "2024-08-10", 0.25), entry("h", "2024-08-17", "2")]},
        "9": {"id": "9", "title": "Greens", "history": [entry("h", "2024-08-24", 3)]},
    }
    page = f"<script>var teamsData = JSON.parse('{json.dumps(teams)}')</script>"
    payloads = spark.createDataFrame(
        [(1, page, 1), (2, "<html>", 2)],  # the later fetch is unusable, so the earlier one stays current
        "payload_id long, body string, day int",
    ).selectExpr("payload_id", "'xg' provider", "'league_page' kind", "'L1' league", "2024 season", "'L1' entity_ref", "0 page",
                 "timestamp'2024-09-01' + make_interval(0, 0, 0, day) fetched_at", "200 http_status", "body")
    aliases = spark.createDataFrame([("xg", "7", "Reds", "Reds", 70), ("xg", "7", "Reds", "Reds", 71), ("xg", "8", "Blues", "Blues", 80)], ALIASES)
    games = spark.createDataFrame(
        [(1, "L1", 2024, date(2024, 8, 10), 70, 80), (2, "L1", 2024, date(2024, 8, 17), 80, 70), (3, "L1", 2024, None, 70, 80), (4, "L2", 2024, date(2024, 8, 10), 70, 80)],
        "game_id long, competition_id string, season int, date date, home_club_id long, away_club_id long",
    )
    got = crosswalks.with_expected_goals(games, crosswalks.expected_goals_by_day(payloads, aliases))
    assert bag(got.select("game_id", "home_xg", "away_xg").collect()) == bag([(1, 1.5, 0.25), (2, 2.0, None), (3, None, None), (4, None, None)])


def test_values_need_one_player_of_that_name_club_and_season(spark):
    def value(player, day, amount, club):
        return player, day, None if amount is None else Decimal(amount), club, "Club", datetime(2025, 1, 1)

    valuations = spark.createDataFrame(
        [
            value(1, date(2024, 8, 1), 5, 70), value(1, date(2025, 2, 1), 9, 80), value(1, date(2024, 8, 1), 5, 70),
            value(2, date(2024, 9, 1), 3, 70), value(3, date(2024, 9, 1), 4, 70), value(4, date(2024, 9, 1), None, 70),
        ],
        "player_id long, date date, market_value_in_eur decimal(18,2), current_club_id long, current_club_name string, recorded_at timestamp",
    )
    transfers = spark.createDataFrame([(1, "José Ruiz"), (1, "JOSE RUIZ"), (1, "Pepe"), (2, "Kim"), (3, "kim"), (4, "Lee")], "player_id long, player_name string")
    got = crosswalks.valued_names(valuations, transfers).select("name_key", "season", "club_id", "player_id", "value")
    assert bag(got.collect()) == bag([(n, 2024, c, 1, 9) for n in ("jose ruiz", "pepe") for c in (70, 80)])


def test_unmapped_names_are_listed_once_with_a_suggestion(spark):
    aliases = spark.createDataFrame(
        [("xg", "1", "Vélez", "Velez City", 1), ("stats", None, "velez", "Atletico Velez", 1), ("xg", "2", None, "Ostra", 2)], ALIASES
    )
    delivered = spark.createDataFrame(
        [("xg", "Vélez", 2020), ("xg", " VELEZ ", 2021), ("xg", "VELEZ", 2019), ("results", "ostra", 2020), ("results", "New", 2020), ("results", " ", 2020), ("xg", None, 2020)],
        "provider string, provider_name string, season int",
    )
    got = crosswalks.unmapped_names(delivered, aliases)
    assert bag(got.collect()) == bag([("xg", "VELEZ", 2019, 2021, "Atletico Velez"), ("results", "ostra", 2020, 2020, "Ostra"), ("results", "New", 2020, 2020, None)])
