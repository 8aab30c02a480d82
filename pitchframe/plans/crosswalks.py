"""Jobs that bring providers together by club: expected goals of games, values of players, names without a club."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.columns import count_text, fold_name, fold_sql, primary_team, rate_text, trim_ws
from pitchframe.operators import payloads as PY
from pitchframe.operators.matches import current_games
from pitchframe.plans.games import CURRENT_GAMES_SQL
from pitchframe.plans.market import INGEST_VALUATIONS_SQL, VALUE_BY_SEASON_SQL, typed_valuations
from pitchframe.plans.payloads import EXTRACT_EMBEDDED_JSON_SQL, LAND_PAYLOADS_SQL
from pitchframe.plans.players import count_sql, rate_sql
from pitchframe.sources.tables import read_table


def club_ids(aliases: DataFrame, provider: str, key: str) -> DataFrame:
    """``key`` and ``club_id`` of one provider's aliases; the least id where several share a key."""
    known = aliases.filter((F.col("provider") == provider) & F.col(key).isNotNull())
    return known.groupBy(key).agg(F.min("club_id").alias("club_id"))


# --- expected goals of games ------------------------------------------------------------------

LEAGUE_GAMES_XG_SQL = f"""
WITH ids AS (SELECT provider_team_id AS team_id, min(club_id) AS club_id FROM team_aliases WHERE provider = 'xg' GROUP BY ALL),
pages AS (SELECT l.league, l.season, payload_id, v.json, json_keys(v.json) AS teams
          FROM ({LAND_PAYLOADS_SQL}) l JOIN ({EXTRACT_EMBEDDED_JSON_SQL}) v USING (payload_id)
          WHERE l.is_current AND l.kind = 'league_page' AND v.variable = 'teamsData'),
t AS (SELECT league, season, payload_id, json, unnest(teams) AS team_id, generate_subscripts(teams, 1) AS team_at FROM pages),
h AS (SELECT league, season, payload_id, team_id, team_at,
             from_json(json_extract(json, '$."' || team_id || '".history'), '[{{"h_a": "VARCHAR", "date": "VARCHAR", "xG": "VARCHAR"}}]') AS games
      FROM t),
e AS (SELECT league, season, payload_id, team_id, team_at, unnest(games) AS g, generate_subscripts(games, 1) AS game_at FROM h),
x AS (SELECT league, season, club_id, g.h_a AS side, TRY_CAST(left(g.date, 10) AS DATE) AS date, TRY_CAST(g.xG AS DOUBLE) AS xg,
             row_number() OVER (PARTITION BY league, season, club_id, side, TRY_CAST(left(g.date, 10) AS DATE)
                                ORDER BY payload_id, team_at, game_at) AS rn
      FROM e JOIN ids USING (team_id))
SELECT g.game_id, g.competition_id, g.season, g.date, g.home_club_id, g.away_club_id, g.home_club_goals, g.away_club_goals,
       h.xg AS home_xg, a.xg AS away_xg
FROM ({CURRENT_GAMES_SQL}) g
LEFT JOIN x h ON h.rn = 1 AND h.side = 'h' AND h.league = g.competition_id AND h.season = g.season AND h.date = g.date AND h.club_id = g.home_club_id
LEFT JOIN x a ON a.rn = 1 AND a.side = 'a' AND a.league = g.competition_id AND a.season = g.season AND a.date = g.date AND a.club_id = g.away_club_id
WHERE g.competition_type = 'domestic_league'
"""


def expected_goals_by_day(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """``xg`` by ``league``, ``season``, ``club_id``, ``side`` (h or a) and ``date`` from the current league pages.

    Of several entries for one day the first as written counts. It may be
    null: a value that is no finite number is unknown.
    """
    pages = payloads.filter((F.col("provider") == "xg") & (F.col("kind") == "league_page"))
    usable = PY.payload_status(pages).filter("status = 'ok'").drop("body", "status")
    docs = PY.xg_variable(pages, "league_page", "teamsData", PY.TEAMS_DATA)
    # Outer forms: plain explodes make Spark decode each page once more for a filter on its size.
    teams = docs.select("payload_id", "league", "season", F.posexplode_outer("doc").alias("team_at", "provider_team_id", "team"))
    entries = PY.current(teams, usable).join(club_ids(aliases, "xg", "provider_team_id"), "provider_team_id").select(
        "payload_id", "league", "season", "club_id", "team_at", F.posexplode("team.history").alias("game_at", "game")
    )
    xg = F.col("game.xG").try_cast("double")
    return entries.groupBy(
        "league", "season", "club_id", F.col("game.h_a").alias("side"), F.left("game.date", F.lit(10)).try_cast("date").alias("date")
    ).agg(F.min_by(F.when(F.abs(xg) < float("inf"), xg), F.struct("payload_id", "team_at", "game_at")).alias("xg"))


def with_expected_goals(games: DataFrame, by_day: DataFrame) -> DataFrame:
    """The games with ``home_xg`` and ``away_xg``; both stay null where no page knows the game.

    The clubs of one league's day are gathered in a map for either side, so
    pages are decoded once and games joined once.
    """
    def by_club(side: str) -> Column:
        return F.map_from_entries(F.collect_list(F.when(F.col("side") == side, F.struct("club_id", "xg"))))

    days = by_day.groupBy(F.col("league").alias("competition_id"), "season", "date").agg(by_club("h").alias("home"), by_club("a").alias("away"))
    return games.join(days, ["competition_id", "season", "date"], "left").withColumns(
        {f"{side}_xg": F.try_element_at(side, F.col(f"{side}_club_id")) for side in ("home", "away")}
    ).drop("home", "away")


def league_games_xg(spark: SparkSession, base: str) -> DataFrame:
    """Every current league game with the expected goals of both sides from the stored league pages."""
    games = current_games(read_table(spark, base, "games")).filter("competition_type = 'domestic_league'")
    by_day = expected_goals_by_day(read_table(spark, base, "payloads"), read_table(spark, base, "team_aliases"))
    return with_expected_goals(games, by_day).select(
        "game_id", "competition_id", "season", "date", "home_club_id", "away_club_id", "home_club_goals", "away_club_goals", "home_xg", "away_xg"
    )


# --- market values of players -----------------------------------------------------------------

PLAYERS_WITH_VALUES_SQL = f"""
WITH clubs AS (SELECT provider_name, min(club_id) AS club_id FROM team_aliases WHERE provider = 'xg' GROUP BY ALL),
names AS (SELECT DISTINCT player_id, {fold_sql('player_name')} AS name_key FROM transfers),
fits AS (SELECT name_key, season, current_club_id AS club_id, min(player_id) AS player_id
         FROM names JOIN ({INGEST_VALUATIONS_SQL}) USING (player_id) WHERE is_valid
         GROUP BY ALL HAVING count(DISTINCT player_id) = 1)
SELECT x.league, x.season, x.player, x.team, f.player_id, {count_sql('x.min')} AS minutes, {count_sql('x.goals')} AS goals,
       {count_sql('x.a')} AS assists, {rate_sql('x.xG')} AS xg, {rate_sql('x.xA')} AS xa, v.value
FROM player_xg x LEFT JOIN clubs c ON c.provider_name = trim(split_part(x.team, ',', 1))
LEFT JOIN fits f ON f.name_key = {fold_sql('x.player')} AND f.season = x.season AND f.club_id = c.club_id
LEFT JOIN ({VALUE_BY_SEASON_SQL}) v ON v.player_id = f.player_id AND v.season = x.season
"""


def valued_names(valuations: DataFrame, transfers: DataFrame) -> DataFrame:
    """``player_id`` and season ``value`` by ``name_key``, ``season`` and ``club_id``, where these fit one player only.

    A player goes by every name in ``transfers`` and is found at every club
    that valued them in the season. The value is the season's last, whichever
    club it was recorded at.
    """
    seasons = typed_valuations(valuations).filter("is_valid").groupBy("player_id", "season").agg(
        F.max_by("market_value_in_eur", F.struct("date", "recorded_at", "market_value_in_eur")).alias("value"),
        F.collect_set("current_club_id").alias("clubs"),  # the few clubs of one player in one season
    )
    names = transfers.select("player_id", fold_name(F.col("player_name")).alias("name_key")).distinct()
    found = seasons.join(names, "player_id").select("name_key", "season", F.explode("clubs").alias("club_id"), "player_id", "value")
    # Names of one player are distinct, so each row here is another player.
    return found.groupBy("name_key", "season", "club_id").agg(
        F.count(F.lit(1)).alias("players"), F.min("player_id").alias("player_id"), F.min("value").alias("value")
    ).filter("players = 1").drop("players")


def players_with_values(spark: SparkSession, base: str) -> DataFrame:
    """Every expected-goals player with the market value of the season, null where no single player fits."""
    clubs = club_ids(read_table(spark, base, "team_aliases"), "xg", "provider_name")
    players = read_table(spark, base, "player_xg").withColumns(
        {"provider_name": primary_team(F.col("team")), "name_key": fold_name(F.col("player"))}
    )
    values = valued_names(read_table(spark, base, "valuations"), read_table(spark, base, "transfers"))
    return players.join(clubs, "provider_name", "left").join(values, ["name_key", "season", "club_id"], "left").select(
        "league", "season", "player", "team", "player_id",
        count_text(F.col("min")).alias("minutes"), count_text(F.col("goals")).alias("goals"), count_text(F.col("a")).alias("assists"),
        rate_text(F.col("xG")).alias("xg"), rate_text(F.col("xA")).alias("xa"), "value",
    )


# --- names without a club ---------------------------------------------------------------------

UNMAPPED_TEAMS_SQL = f"""
WITH d AS (
  SELECT 'results' AS provider, unnest([home_club_name, away_club_name]) AS name, season FROM ({CURRENT_GAMES_SQL})
  UNION ALL SELECT 'xg', team, season FROM standings_feed
  UNION ALL SELECT 'xg', unnest(string_split(team, ',')), season FROM player_xg
  UNION ALL SELECT 'stats', squad, season FROM player_season_stats
  UNION ALL SELECT 'league_api', unnest(from_json(p.body, '{{"content": [{{"name": "VARCHAR"}}]}}').content).name, l.season
            FROM ({LAND_PAYLOADS_SQL}) l JOIN payloads p USING (payload_id) WHERE l.is_current AND l.kind = 'teams'),
n AS (SELECT provider, trim(name) AS provider_name, min(season) AS first_season, max(season) AS last_season
      FROM d WHERE trim(name) <> '' GROUP BY ALL),
s AS (SELECT name_key, min(canonical_name) AS suggestion
      FROM (SELECT {fold_sql('provider_name')} AS name_key, canonical_name FROM team_aliases WHERE provider_name IS NOT NULL
            UNION ALL SELECT {fold_sql('canonical_name')}, canonical_name FROM team_aliases)
      GROUP BY name_key)
SELECT n.provider, n.provider_name, n.first_season, n.last_season, s.suggestion
FROM n ANTI JOIN team_aliases a ON a.provider = n.provider AND a.provider_name = n.provider_name
LEFT JOIN s ON s.name_key = {fold_sql('n.provider_name')}
"""


def unmapped_names(delivered: DataFrame, aliases: DataFrame) -> DataFrame:
    """Names in ``delivered`` (``provider``, ``provider_name``, ``season``) that ``aliases`` lacks, with their seasons.

    ``suggestion`` is the least canonical name that some alias gives a name
    equal but for case and accents. Surrounding white space is ignored and
    empty names are left out.
    """
    names = delivered.withColumn("provider_name", trim_ws(F.col("provider_name"))).filter("provider_name <> ''").groupBy(
        "provider", "provider_name"
    ).agg(F.min("season").alias("first_season"), F.max("season").alias("last_season"))
    spellings = aliases.select(F.explode(F.array("provider_name", "canonical_name")).alias("name"), "canonical_name").filter("name is not null")
    known = spellings.groupBy(fold_name(F.col("name")).alias("name_key")).agg(F.min("canonical_name").alias("suggestion"))
    missing = names.join(aliases, ["provider", "provider_name"], "left_anti").withColumn("name_key", fold_name(F.col("provider_name")))
    return missing.join(known, "name_key", "left").select("provider", "provider_name", "first_season", "last_season", "suggestion")


def delivered_names(spark: SparkSession, base: str) -> DataFrame:
    """Every team name that the results, expected-goals, statistics and league-API feeds deliver, by season."""

    def named(df: DataFrame, provider: str, name: Column) -> DataFrame:
        return df.select(F.lit(provider).alias("provider"), name.alias("provider_name"), "season")

    responses = read_table(spark, base, "payloads").filter((F.col("provider") == "league_api") & (F.col("kind") == "teams"))
    usable = PY.payload_status(responses).filter("status = 'ok'")
    teams = usable.select("payload_id", "season", F.explode(F.from_json("body", "content array<struct<name: string>>")["content"]["name"]).alias("name"))
    return (
        named(current_games(read_table(spark, base, "games")), "results", F.explode(F.array("home_club_name", "away_club_name")))
        .union(named(read_table(spark, base, "standings_feed"), "xg", F.col("team")))
        .union(named(read_table(spark, base, "player_xg"), "xg", F.explode(F.split("team", ","))))
        .union(named(read_table(spark, base, "player_season_stats"), "stats", F.col("squad")))
        .union(named(PY.current(teams, usable), "league_api", F.col("name")))
    )


def unmapped_teams(spark: SparkSession, base: str) -> DataFrame:
    """Delivered team names that the crosswalk lacks, each with a suggested canonical name."""
    return unmapped_names(delivered_names(spark, base), read_table(spark, base, "team_aliases"))
