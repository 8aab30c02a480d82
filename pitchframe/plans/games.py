"""Jobs over the results feed: current games, club views, match logs and tables.

Each job takes a SparkSession and the folder holding the delivered tables
and returns a DataFrame. Jobs that store results write below the shared
folder named by ``spark.checkpoint.dir``. The ``*_SQL`` constants state the
same result in plain SQL over the delivered tables and serve as tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import fold_name, fold_sql, result_code, trim_ws
from pitchframe.operators import matches as M
from pitchframe.operators import standings as S
from pitchframe.sources.sinks import stored_table, write_partitioned
from pitchframe.sources.tables import output_dir, read_table

DEFAULT_CLUB = 1310
DEFAULT_CLUB_NAMES = ("Futbol Club Vallmar",)
DEFAULT_SEASONS = (2024, 2025)

# Current record of every game: latest ingested_at per game_id.
CURRENT_GAMES_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS _rn FROM games
) WHERE _rn = 1
"""

# Whole number before the first '.' of round, else null.
MATCHDAY_SQL = (
    "CASE WHEN regexp_matches(trim(split_part(round, '.', 1)), '^[0-9]{1,9}$') "
    "THEN CAST(trim(split_part(round, '.', 1)) AS INTEGER) END"
)

_GAME_COLS = (
    "game_id, competition_id, competition_type, season, round, date, home_club_id, away_club_id, "
    "home_club_goals, away_club_goals"
)


def _current(spark: SparkSession, base: str) -> DataFrame:
    return M.current_games(read_table(spark, base, "games"))


def _cols(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols)


# --- current games and their projections -------------------------------------------------

INGEST_GAMES_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL})
SELECT game_id, competition_id, competition_type, season, round, {MATCHDAY_SQL} AS matchday, date,
       home_club_id, away_club_id, home_club_goals, away_club_goals,
       trim(home_club_name) AS home_club_name, trim(away_club_name) AS away_club_name,
       trim(stadium) AS stadium, attendance, trim(referee) AS referee, ingested_at,
       coalesce(home_club_goals >= 0 AND away_club_goals >= 0 AND date IS NOT NULL
                AND home_club_id <> away_club_id, false) AS is_valid
FROM cur
"""

INGEST_GAMES_COLUMNS = [
    "game_id", "competition_id", "competition_type", "season", "round", "matchday", "date",
    "home_club_id", "away_club_id", "home_club_goals", "away_club_goals", "home_club_name",
    "away_club_name", "stadium", "attendance", "referee", "ingested_at", "is_valid",
]


def clean_games(games: DataFrame) -> DataFrame:
    """Current game records, trimmed, with ``matchday``, ``is_valid`` and an invalidity ``reason``."""
    cur = M.with_matchday(M.trim_names(M.current_games(games)))
    reason = (
        F.when(F.col("home_club_goals").isNull() | F.col("away_club_goals").isNull(), "missing score")
        .when((F.col("home_club_goals") < 0) | (F.col("away_club_goals") < 0), "negative score")
        .when(F.col("date").isNull(), "missing date")
        .when(F.col("home_club_id") == F.col("away_club_id"), "same club on both sides")
    )
    return cur.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def ingest_games(spark: SparkSession, base: str) -> DataFrame:
    """Load the results feed, keep the current record of every game and store it.

    One write stores valid games under ``status=clean`` and invalid ones,
    with the reason, under ``status=quarantine``, both partitioned by
    competition. The write overwrites the folder, so a rerun, or a restart
    after a stop, leaves the same stored table.
    """
    out = output_dir(spark, "ingest_games", base)
    games = clean_games(read_table(spark, base, "games"))
    games = games.withColumn("status", F.when(F.col("is_valid"), "clean").otherwise("quarantine"))
    write_partitioned(games, out, ["status", "competition_id"])
    return stored_table(games, out).select(*INGEST_GAMES_COLUMNS)


GAMES_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL})
SELECT {_GAME_COLS}, trim(home_club_name) AS home_club_name, trim(away_club_name) AS away_club_name,
       home_club_formation, away_club_formation, trim(stadium) AS stadium, attendance, trim(referee) AS referee
FROM cur
"""


def games_profile(spark: SparkSession, base: str) -> DataFrame:
    """Current games projected on the published game columns, names trimmed."""
    return _cols(M.trim_names(_current(spark, base)), M.PROFILE_COLUMNS)


FILTER_GAMES_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL})
SELECT {_GAME_COLS} FROM cur WHERE season IN (2024, 2025)
"""


def filter_games(spark: SparkSession, base: str, seasons=DEFAULT_SEASONS, competition_ids=None, competition_type=None) -> DataFrame:
    """Current games of chosen seasons, competitions or competition type."""
    g = M.filter_games(_current(spark, base), seasons, competition_ids, competition_type)
    return _cols(g, M.GAME_COLUMNS)


COUNTABLE_GAMES_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
m AS (SELECT *, {MATCHDAY_SQL} AS matchday FROM cur)
SELECT {_GAME_COLS}, matchday FROM m
WHERE competition_type = 'domestic_league' AND home_club_goals IS NOT NULL
  AND away_club_goals IS NOT NULL AND matchday BETWEEN 1 AND 89
"""


def countable_games(spark: SparkSession, base: str) -> DataFrame:
    """Current domestic-league games that count towards tables and progression."""
    return _cols(M.countable_games(_current(spark, base)), M.GAME_COLUMNS + ["matchday"])


CLUB_GAMES_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL})
SELECT {_GAME_COLS} FROM cur
WHERE home_club_id = 1310 OR away_club_id = 1310
   OR home_club_name = 'Futbol Club Vallmar' OR away_club_name = 'Futbol Club Vallmar'
"""


def club_games(spark: SparkSession, base: str, club_id=DEFAULT_CLUB, names=DEFAULT_CLUB_NAMES) -> DataFrame:
    """Current games of one club, by id or by an exact delivered name."""
    return _cols(M.club_games(_current(spark, base), club_id, names), M.GAME_COLUMNS)


CLUB_RESULT_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL})
SELECT {_GAME_COLS},
  CASE WHEN home_club_id = 1310 THEN
         CASE WHEN home_club_goals > away_club_goals THEN 'W' WHEN home_club_goals < away_club_goals THEN 'L'
              WHEN home_club_goals = away_club_goals THEN 'D' END
       WHEN away_club_id = 1310 THEN
         CASE WHEN away_club_goals > home_club_goals THEN 'W' WHEN away_club_goals < home_club_goals THEN 'L'
              WHEN away_club_goals = home_club_goals THEN 'D' END
  END AS result
FROM cur
"""


def club_result(spark: SparkSession, base: str, club_id=DEFAULT_CLUB) -> DataFrame:
    """Every current game with the result from one club's side."""
    return _cols(M.club_result(_current(spark, base), club_id), M.GAME_COLUMNS + ["result"])


DISTINCT_COMPETITIONS_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL})
SELECT competition_id, min(competition_type) AS competition_type, CAST(count(*) AS INTEGER) AS games
FROM cur WHERE season IN (2024, 2025) GROUP BY competition_id
"""


def distinct_competitions(spark: SparkSession, base: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Competitions with current games in the chosen seasons, with their type and game count."""
    g = M.filter_games(_current(spark, base), seasons)
    return g.groupBy("competition_id").agg(
        F.min("competition_type").alias("competition_type"), F.count(F.lit(1)).cast("int").alias("games")
    )


# --- team match log and tables ------------------------------------------------------------

TEAM_MATCHES_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
s AS (
  SELECT game_id, home_club_id AS club_id, competition_id, season, date, round, true AS is_home,
         away_club_id AS opponent_id, coalesce(home_club_goals, 0) AS goals_for,
         coalesce(away_club_goals, 0) AS goals_against FROM cur
  UNION ALL
  SELECT game_id, away_club_id, competition_id, season, date, round, false,
         home_club_id, coalesce(away_club_goals, 0), coalesce(home_club_goals, 0) FROM cur
)
SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for < goals_against THEN 'L' ELSE 'D' END AS result
FROM s
"""

TEAM_MATCH_COLUMNS = [
    "game_id", "club_id", "competition_id", "season", "date", "round", "is_home", "opponent_id",
    "goals_for", "goals_against", "result",
]


def team_matches(spark: SparkSession, base: str, missing_score: str = "zero") -> DataFrame:
    """Two rows per current game, one from each club's side."""
    return _cols(M.team_matches(_current(spark, base), missing_score), TEAM_MATCH_COLUMNS)


def _table_sql(ctype: str) -> str:
    return f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
g AS (SELECT * FROM cur WHERE competition_type = '{ctype}'
      AND home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL),
s AS (
  SELECT competition_id, season, home_club_id AS club_id, home_club_goals AS gf, away_club_goals AS ga FROM g
  UNION ALL
  SELECT competition_id, season, away_club_id, away_club_goals, home_club_goals FROM g
),
t AS (
  SELECT competition_id, season, club_id, CAST(count(*) AS INTEGER) AS played,
         CAST(count(*) FILTER (WHERE gf > ga) AS INTEGER) AS wins,
         CAST(count(*) FILTER (WHERE gf = ga) AS INTEGER) AS draws,
         CAST(count(*) FILTER (WHERE gf < ga) AS INTEGER) AS losses,
         CAST(sum(gf) AS INTEGER) AS goals_for, CAST(sum(ga) AS INTEGER) AS goals_against
  FROM s GROUP BY ALL
)
SELECT competition_id, season, club_id,
       CAST(row_number() OVER (PARTITION BY competition_id, season
            ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, goals_for DESC, club_id) AS INTEGER) AS position,
       played, wins, draws, losses, goals_for, goals_against, goals_for - goals_against AS goal_diff,
       3 * wins + draws AS points
FROM t
"""


LEAGUE_STANDINGS_SQL = _table_sql("domestic_league")
CUP_TABLES_SQL = _table_sql("international_cup")

TABLE_COLUMNS = [
    "competition_id", "season", "club_id", "position", "played", "wins", "draws", "losses",
    "goals_for", "goals_against", "goal_diff", "points",
]


def competition_tables(games: DataFrame, competition_type: str) -> DataFrame:
    """Ranked table per competition and season from current games of one competition type."""
    cur = M.current_games(games).filter(F.col("competition_type") == competition_type)
    tm = M.team_matches(cur, missing_score="drop")
    keys = ["competition_id", "season"]
    return S.rank_table(S.table_from_matches(tm, keys), keys).select(*TABLE_COLUMNS)


def league_standings_table(spark: SparkSession, base: str) -> DataFrame:
    """League table of every domestic league and season, ranked (not stored)."""
    return competition_tables(read_table(spark, base, "games"), "domestic_league")


def league_standings(spark: SparkSession, base: str) -> DataFrame:
    """League table of every domestic league and season from the results feed, ranked,
    and stored partitioned by competition and season."""
    out = output_dir(spark, "league_standings", base)
    table = league_standings_table(spark, base)
    write_partitioned(table, out, ["competition_id", "season"])
    return stored_table(table, out)


def cup_tables(spark: SparkSession, base: str) -> DataFrame:
    """Group-style table of every international cup and season, knockout games included."""
    return competition_tables(read_table(spark, base, "games"), "international_cup")


SEARCH_CUP_TEAMS_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
g AS (SELECT * FROM cur WHERE competition_type = 'international_cup'
      AND home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL),
s AS (
  SELECT competition_id, season, game_id, date, home_club_id AS club_id, trim(home_club_name) AS club_name,
         home_club_goals AS gf, away_club_goals AS ga FROM g
  UNION ALL
  SELECT competition_id, season, game_id, date, away_club_id, trim(away_club_name), away_club_goals, home_club_goals FROM g
),
t AS (
  SELECT competition_id, season, club_id,
         arg_max(club_name, (coalesce(date, DATE '0001-01-01'), game_id)) AS club_name,
         CAST(count(*) AS INTEGER) AS played,
         CAST(count(*) FILTER (WHERE gf > ga) AS INTEGER) AS wins,
         CAST(count(*) FILTER (WHERE gf = ga) AS INTEGER) AS draws,
         CAST(count(*) FILTER (WHERE gf < ga) AS INTEGER) AS losses,
         CAST(sum(gf) AS INTEGER) AS goals_for, CAST(sum(ga) AS INTEGER) AS goals_against
  FROM s GROUP BY competition_id, season, club_id
),
r AS (
  SELECT competition_id, season, club_id, club_name,
         CAST(row_number() OVER (PARTITION BY competition_id, season
              ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, goals_for DESC, club_id) AS INTEGER) AS position,
         played, wins, draws, losses, goals_for, goals_against, goals_for - goals_against AS goal_diff,
         3 * wins + draws AS points
  FROM t
)
SELECT * FROM r WHERE contains({fold_sql('club_name')}, {fold_sql("''")})
"""


def search_cup_teams(spark: SparkSession, base: str, text: str = "", competition_id: str | None = None) -> DataFrame:
    """Rows of the international cup tables whose club name contains ``text``, ignoring
    case and accents, optionally for one competition.

    The whole table of each cup-season is ranked first, so a row keeps its
    position in the full table. The club's name is the trimmed name on its
    side of its latest counted game in that cup-season, taken in the same
    aggregate that counts the table.
    """
    cur = M.current_games(read_table(spark, base, "games")).filter(F.col("competition_type") == "international_cup")
    if competition_id is not None:
        cur = cur.filter(F.col("competition_id") == competition_id)
    tm = M.team_matches(cur, missing_score="drop").withColumn(
        "club_name", trim_ws(F.when(F.col("is_home"), F.col("home_club_name")).otherwise(F.col("away_club_name")))
    )
    latest = F.struct(F.coalesce(F.col("date"), F.lit("0001-01-01").cast("date")), F.col("game_id"))
    keys = ["competition_id", "season"]
    table = S.table_from_matches(tm, keys, extra=[F.max_by("club_name", latest).alias("club_name")])
    ranked = S.rank_table(table, keys)
    found = ranked.filter(F.contains(fold_name(F.col("club_name")), fold_name(F.lit(text))))
    return found.select(*keys, "club_id", "club_name", *TABLE_COLUMNS[3:])


HOME_AWAY_STANDINGS_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
g AS (SELECT * FROM cur WHERE competition_type = 'domestic_league'
      AND home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL),
s AS (
  SELECT competition_id, season, home_club_id AS club_id, 'home' AS split, home_club_goals AS gf, away_club_goals AS ga FROM g
  UNION ALL
  SELECT competition_id, season, away_club_id, 'away', away_club_goals, home_club_goals FROM g
),
t AS (
  SELECT competition_id, season, club_id, split, CAST(count(*) AS INTEGER) AS played,
         CAST(count(*) FILTER (WHERE gf > ga) AS INTEGER) AS wins,
         CAST(count(*) FILTER (WHERE gf = ga) AS INTEGER) AS draws,
         CAST(count(*) FILTER (WHERE gf < ga) AS INTEGER) AS losses,
         CAST(sum(gf) AS INTEGER) AS goals_for, CAST(sum(ga) AS INTEGER) AS goals_against
  FROM s GROUP BY ALL
)
SELECT competition_id, season, club_id, split,
       CAST(row_number() OVER (PARTITION BY competition_id, season, split
            ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, goals_for DESC, club_id) AS INTEGER) AS position,
       played, wins, draws, losses, goals_for, goals_against, 3 * wins + draws AS points
FROM t
"""


def home_away_standings(spark: SparkSession, base: str) -> DataFrame:
    """Home and away tables per domestic league season, each ranked separately."""
    cur = _current(spark, base).filter(F.col("competition_type") == "domestic_league")
    tm = M.team_matches(cur, missing_score="drop")
    t = S.split_tables(tm, ["competition_id", "season"])
    return t.select(
        "competition_id", "season", "club_id", "split", "position", "played", "wins", "draws",
        "losses", "goals_for", "goals_against", "points",
    )


QUALIFICATION_ZONES_SQL = f"""
WITH t AS ({LEAGUE_STANDINGS_SQL})
SELECT competition_id, season, club_id, position,
  CASE WHEN position BETWEEN 1 AND 4 THEN 'champions' WHEN position = 5 THEN 'europa'
       WHEN position = 6 THEN 'conference'
       WHEN position > max(position) OVER (PARTITION BY competition_id, season) - 3 THEN 'relegation' END AS zone
FROM t
"""


def qualification_zones(spark: SparkSession, base: str, zones=None, relegated: int = 3) -> DataFrame:
    """Each final league position tagged with its qualification or relegation zone."""
    t = league_standings_table(spark, base)
    z = S.qualification_zones(t, ["competition_id", "season"], zones, relegated)
    return z.select("competition_id", "season", "club_id", "position", "zone")


CLUB_KPIS_SQL = f"""
WITH t AS (SELECT * FROM ({TEAM_MATCHES_SQL.replace("coalesce(home_club_goals, 0)", "home_club_goals").replace("coalesce(away_club_goals, 0)", "away_club_goals")})
           WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL)
SELECT competition_id, season, club_id, CAST(count(*) AS INTEGER) AS played,
       CAST(count(*) FILTER (WHERE result = 'W') AS INTEGER) AS wins,
       CAST(count(*) FILTER (WHERE result = 'D') AS INTEGER) AS draws,
       CAST(count(*) FILTER (WHERE result = 'L') AS INTEGER) AS losses,
       CAST(sum(goals_for) AS INTEGER) AS goals_for, CAST(sum(goals_against) AS INTEGER) AS goals_against,
       CAST(count(*) FILTER (WHERE goals_against = 0) AS INTEGER) AS clean_sheets,
       CAST(3 * count(*) FILTER (WHERE result = 'W') + count(*) FILTER (WHERE result = 'D') AS INTEGER) AS points
FROM t GROUP BY ALL
"""


def club_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Record, goals, clean sheets and points per club, competition and season."""
    tm = M.team_matches(_current(spark, base), missing_score="drop")
    return (
        tm.groupBy("competition_id", "season", "club_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("played"),
            F.count_if(F.col("result") == "W").cast("int").alias("wins"),
            F.count_if(F.col("result") == "D").cast("int").alias("draws"),
            F.count_if(F.col("result") == "L").cast("int").alias("losses"),
            F.sum("goals_for").cast("int").alias("goals_for"),
            F.sum("goals_against").cast("int").alias("goals_against"),
            F.count_if(F.col("goals_against") == 0).cast("int").alias("clean_sheets"),
            F.sum("points").cast("int").alias("points"),
        )
    )


# --- one club's log -----------------------------------------------------------------------

CLUB_MATCH_LOG_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
c AS (
  SELECT *, home_club_id = 1310 AS is_home,
         CASE WHEN home_club_id = 1310 THEN home_club_goals ELSE away_club_goals END AS goals_for,
         CASE WHEN home_club_id = 1310 THEN away_club_goals ELSE home_club_goals END AS goals_against
  FROM cur WHERE season IN (2024, 2025) AND (home_club_id = 1310 OR away_club_id = 1310)
)
SELECT game_id, competition_id, season, round, date, home_club_id, away_club_id, home_club_goals,
       away_club_goals, is_home, goals_for, goals_against,
       CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for < goals_against THEN 'L'
            WHEN goals_for = goals_against THEN 'D' END AS result
FROM c
"""

CLUB_LOG_COLUMNS = [
    "game_id", "competition_id", "season", "round", "date", "home_club_id", "away_club_id",
    "home_club_goals", "away_club_goals", "is_home", "goals_for", "goals_against", "result",
]


def club_log(games: DataFrame, club_id: int, seasons) -> DataFrame:
    """One club's current games of the given seasons, oriented to the club."""
    g = M.filter_games(M.current_games(games), seasons)
    g = g.filter((F.col("home_club_id") == club_id) | (F.col("away_club_id") == club_id))
    is_home, gf, ga = M.club_side(club_id)
    return (
        g.withColumn("is_home", is_home)
        .withColumn("goals_for", gf)
        .withColumn("goals_against", ga)
        .withColumn("result", result_code(F.col("goals_for"), F.col("goals_against")))
        .select(*CLUB_LOG_COLUMNS)
    )


def club_match_log(spark: SparkSession, base: str, club_id=DEFAULT_CLUB, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Every game of one club in chosen seasons, stored as one output per competition."""
    out = output_dir(spark, "club_match_log", base)
    log = club_log(read_table(spark, base, "games"), club_id, seasons)
    write_partitioned(log, out, ["competition_id"])
    return stored_table(log, out)


SEARCH_MATCHES_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
c AS (
  SELECT game_id, competition_id, season, date,
         CASE WHEN home_club_id = 1310 THEN away_club_name ELSE home_club_name END AS opponent,
         CASE WHEN home_club_id = 1310 THEN home_club_goals ELSE away_club_goals END AS goals_for,
         CASE WHEN home_club_id = 1310 THEN away_club_goals ELSE home_club_goals END AS goals_against
  FROM cur WHERE home_club_id = 1310 OR away_club_id = 1310
)
SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for < goals_against THEN 'L'
               WHEN goals_for = goals_against THEN 'D' END AS result
FROM c
"""


def search_matches(spark: SparkSession, base: str, club_id=DEFAULT_CLUB, opponent: str = "", result: str | None = None, competition_id: str | None = None) -> DataFrame:
    """A club's matches filtered by opponent text (case and accents ignored), result and competition."""
    g = _current(spark, base).filter((F.col("home_club_id") == club_id) | (F.col("away_club_id") == club_id))
    is_home, gf, ga = M.club_side(club_id)
    opp = F.when(is_home, F.col("away_club_name")).otherwise(F.col("home_club_name"))
    df = g.select(
        "game_id", "competition_id", "season", "date",
        opp.alias("opponent_name"), gf.alias("goals_for"), ga.alias("goals_against"),
    ).withColumn("result", result_code(F.col("goals_for"), F.col("goals_against")))
    if opponent:
        needle = fold_name(F.lit(opponent))
        df = df.filter(F.contains(fold_name(F.col("opponent_name")), needle))
    if result:
        df = df.filter(F.col("result") == result)
    if competition_id:
        df = df.filter(F.col("competition_id") == competition_id)
    return df.select(
        "game_id", "competition_id", "season", "date",
        F.col("opponent_name").alias("opponent"), "goals_for", "goals_against", "result",
    )


RUNNING_POINTS_SQL = f"""
WITH t AS (SELECT * FROM ({TEAM_MATCHES_SQL}) WHERE game_id IN (
  SELECT game_id FROM ({CURRENT_GAMES_SQL}) WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL)),
p AS (SELECT *, CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points FROM t)
SELECT competition_id, season, club_id, game_id,
       CAST(row_number() OVER w AS INTEGER) AS seq, points,
       CAST(sum(points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS total
FROM p
WINDOW w AS (PARTITION BY competition_id, season, club_id ORDER BY date NULLS LAST, game_id)
"""


def running_points(spark: SparkSession, base: str) -> DataFrame:
    """Each club's cumulative points game by game in date order, per competition and season."""
    tm = M.team_matches(_current(spark, base), missing_score="drop")
    w = Window.partitionBy("competition_id", "season", "club_id").orderBy(
        F.col("date").asc_nulls_last(), F.col("game_id")
    )
    return tm.select(
        "competition_id", "season", "club_id", "game_id",
        F.row_number().over(w).alias("seq"),
        F.col("points").cast("int").alias("points"),
        F.sum("points").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("total"),
    )


def recent_form(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The last ``n`` results of every club, overall and per competition, newest first.

    Each match row is emitted once per scope (its competition and 'all'); a
    window with a rank limit keeps the newest ``n`` per club and scope, which
    Spark plans as a per-partition group limit before the sort of the kept rows.
    """
    tm = M.team_matches(_current(spark, base), missing_score="drop").filter(F.col("date").isNotNull())
    scoped = tm.select(
        "club_id", "date", "game_id", "result", "points",
        F.explode(F.array(F.col("competition_id"), F.lit("all"))).alias("scope"),
    )
    w = Window.partitionBy("club_id", "scope").orderBy(F.col("date").desc(), F.col("game_id").desc())
    last = scoped.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)
    return last.groupBy("club_id", "scope").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rn", "result"))), lambda s: s["result"]
        ).alias("form"),
        F.sum("points").cast("int").alias("points"),
    )


RECENT_FORM_SQL = f"""
WITH t AS (SELECT * FROM ({TEAM_MATCHES_SQL}) WHERE date IS NOT NULL AND game_id IN (
  SELECT game_id FROM ({CURRENT_GAMES_SQL}) WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL)),
s AS (SELECT club_id, competition_id AS scope, date, game_id, result FROM t
      UNION ALL SELECT club_id, 'all', date, game_id, result FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY club_id, scope ORDER BY date DESC, game_id DESC) AS rn FROM s)
SELECT club_id, scope, list(result ORDER BY rn) AS form,
       CAST(sum(CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS INTEGER) AS points
FROM r WHERE rn <= 10 GROUP BY ALL
"""


def canonical_game_sides(games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Current league games with both sides mapped to canonical names; unmapped games dropped."""
    lk = S.alias_names(aliases, "results").select(
        F.col("provider_name").alias("_name"), F.col("canonical")
    )
    cur = M.current_games(games).filter(F.col("competition_type") == "domestic_league")
    h = lk.select(F.col("_name").alias("_hn"), F.col("canonical").alias("home"))
    a = lk.select(F.col("_name").alias("_an"), F.col("canonical").alias("away"))
    g = cur.withColumn("_hn", trim_ws(F.col("home_club_name"))).withColumn("_an", trim_ws(F.col("away_club_name")))
    return g.join(h, "_hn").join(a, "_an").select(
        "game_id", "competition_id", "season", "home", "away", "home_club_goals", "away_club_goals"
    )


CANONICAL_GAMES_SQL = f"""
WITH cur AS ({CURRENT_GAMES_SQL}),
lk AS (SELECT provider_name, min(canonical_name) AS canonical FROM team_aliases
       WHERE provider = 'results' GROUP BY provider_name)
SELECT game_id, competition_id, season, h.canonical AS home, a.canonical AS away, home_club_goals, away_club_goals
FROM cur JOIN lk h ON h.provider_name = trim(cur.home_club_name)
         JOIN lk a ON a.provider_name = trim(cur.away_club_name)
WHERE competition_type = 'domestic_league'
"""


def canonical_games(spark: SparkSession, base: str) -> DataFrame:
    """Current league games with both sides in canonical spelling."""
    return canonical_game_sides(read_table(spark, base, "games"), read_table(spark, base, "team_aliases"))
