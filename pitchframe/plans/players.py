"""Jobs over player feeds: expected-goals players, season statistics and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.columns import (
    classify_position,
    count_text,
    fold_name,
    fold_sql,
    primary_team,
    rate_text,
)
from pitchframe.operators import players as PL
from pitchframe.operators.standings import alias_names
from pitchframe.plans.feed_tables import leaders
from pitchframe.sources.sinks import stored_table, write_partitioned
from pitchframe.sources.tables import output_dir, read_table


def count_sql(c: str) -> str:
    """SQL text of the count cleaning applied to text column ``c``."""
    return f"CASE WHEN trim({c}) = '' THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS INTEGER) END"


def rate_sql(c: str) -> str:
    """SQL text of the rate cleaning applied to text column ``c``."""
    return f"CASE WHEN trim({c}) = '' THEN 0.0 ELSE round_even(TRY_CAST(trim({c}) AS DOUBLE), 2) END"


POSITION_SQL = (
    "CASE WHEN list_contains(list_transform(string_split(coalesce(pos, ''), ','), lambda x: upper(trim(x))), 'GK') THEN 'G' "
    "WHEN list_contains(list_transform(string_split(coalesce(pos, ''), ','), lambda x: upper(trim(x))), 'FW') THEN 'F' "
    "WHEN upper(trim(string_split(coalesce(pos, ''), ',')[1])) = 'DF' THEN 'D' ELSE 'M' END"
)


def _xg_players(spark: SparkSession, base: str) -> DataFrame:
    return PL.league_players(read_table(spark, base, "player_xg"), read_table(spark, base, "team_aliases"))


LEAGUE_PLAYERS_SQL = f"""
WITH lk AS (SELECT provider_name, min(canonical_name) AS canonical FROM team_aliases WHERE provider = 'xg' GROUP BY provider_name),
p AS (SELECT league, season, trim(player) AS player, trim(split_part(team, ',', 1)) AS team_raw,
             {count_sql('apps')} AS apps, {count_sql('min')} AS minutes, {count_sql('goals')} AS goals,
             {count_sql('a')} AS assists, {rate_sql('xG')} AS xg, {rate_sql('xA')} AS xa FROM player_xg)
SELECT league, season, player, coalesce(lk.canonical, team_raw) AS team, team_raw, apps, minutes, goals, assists, xg, xa
FROM p LEFT JOIN lk ON lk.provider_name = p.team_raw
"""


def league_players(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned expected-goals player list of every league and season, primary team canonical."""
    return _xg_players(spark, base)


CLEAN_NUMBERS_SQL = f"""
SELECT league, season, player, {count_sql('apps')} AS apps, {count_sql('min')} AS minutes,
       {count_sql('goals')} AS goals, {count_sql('a')} AS assists, {rate_sql('xG')} AS xg, {rate_sql('xA')} AS xa
FROM player_xg
"""


def clean_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Typed counts and rates from the expected-goals feed's number text."""
    x = read_table(spark, base, "player_xg")
    return x.select(
        "league", "season", "player",
        count_text(F.col("apps")).alias("apps"), count_text(F.col("min")).alias("minutes"),
        count_text(F.col("goals")).alias("goals"), count_text(F.col("a")).alias("assists"),
        rate_text(F.col("xG")).alias("xg"), rate_text(F.col("xA")).alias("xa"),
    )


PRIMARY_TEAM_SQL = "SELECT DISTINCT team, trim(split_part(team, ',', 1)) AS \"primary\" FROM player_xg"


def primary_team_job(spark: SparkSession, base: str) -> DataFrame:
    """The first team of every distinct comma list in the expected-goals feed."""
    t = read_table(spark, base, "player_xg").select("team").distinct()
    return t.select("team", primary_team(F.col("team")).alias("primary"))


NORMALIZE_NAMES_SQL = f"SELECT DISTINCT player, {fold_sql('player')} AS name_key FROM player_xg"


def normalize_names(spark: SparkSession, base: str) -> DataFrame:
    """Folded matching key of every distinct player name in the expected-goals feed."""
    p = read_table(spark, base, "player_xg").select("player").distinct()
    return p.select("player", fold_name(F.col("player")).alias("name_key"))


ACTIVE_PLAYERS_SQL = f"""
SELECT league, season, player, team, apps, minutes FROM ({LEAGUE_PLAYERS_SQL})
WHERE coalesce(minutes, 0) <> 0 OR coalesce(apps, 0) <> 0
"""


def active_players(spark: SparkSession, base: str) -> DataFrame:
    """Expected-goals players who actually played (minutes or appearances above 0)."""
    p = _xg_players(spark, base)
    return p.filter(PL.is_active(F.col("minutes"), F.col("apps"))).select(
        "league", "season", "player", "team", "apps", "minutes"
    )


DEDUPE_PLAYERS_SQL = f"""
WITH p AS (SELECT *, {fold_sql('player')} AS name_key FROM ({LEAGUE_PLAYERS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY league, season, team, name_key
                                   ORDER BY coalesce(minutes, 0) DESC, player) AS rn FROM p)
SELECT league, season, team, name_key, player, minutes FROM r WHERE rn = 1
"""


def dedupe_players(spark: SparkSession, base: str) -> DataFrame:
    """One player per folded name in each league, season and team, keeping most minutes."""
    d = PL.dedupe_by_minutes(_xg_players(spark, base), ["league", "season", "team"])
    return d.select("league", "season", "team", "name_key", "player", "minutes")


TOP_PERFORMERS_SQL = f"""
WITH p AS ({LEAGUE_PLAYERS_SQL}),
u AS (SELECT league, season, 'goals' AS metric, player, team, CAST(goals AS DOUBLE) AS value FROM p
      UNION ALL SELECT league, season, 'assists', player, team, assists FROM p
      UNION ALL SELECT league, season, 'goals_assists', player, team, goals + assists FROM p
      UNION ALL SELECT league, season, 'minutes', player, team, minutes FROM p
      UNION ALL SELECT league, season, 'xg', player, team, xg FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY league, season, metric ORDER BY value DESC, player, team) AS rank
      FROM u WHERE value IS NOT NULL)
SELECT league, season, metric, CAST(rank AS INTEGER) AS rank, player, team, value FROM r WHERE rank <= 1
"""


def top_performers(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    """Top players per league and season for goals, assists, goals plus assists, minutes and xG."""
    p = _xg_players(spark, base).withColumn("goals_assists", F.col("goals") + F.col("assists"))
    metrics = {"goals": True, "assists": True, "goals_assists": True, "minutes": True, "xg": True}
    top = leaders(p, ["league", "season"], metrics, ["player", "team"], k)
    return top.select("league", "season", "metric", "rank", "player", "team", "value")


ORDER_BY_MINUTES_SQL = f"""
SELECT league, season, team, player,
       CAST(row_number() OVER (PARTITION BY league, season, team ORDER BY minutes DESC NULLS LAST, player) AS INTEGER) AS slot
FROM ({LEAGUE_PLAYERS_SQL})
"""


def order_by_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Squad order per team: position group (unknown here, so 'other'), then minutes, then name."""
    p = _xg_players(spark, base)
    s = PL.order_slots(p, ["league", "season", "team"], F.lit(None).cast("string"),
                       [F.col("minutes").desc_nulls_last(), F.col("player")])
    return s.select("league", "season", "team", "player", "slot")


SQUAD_TOTALS_SQL = f"""
WITH g AS (SELECT league, season, team, sum(coalesce(goals, 0)) AS goals, sum(coalesce(assists, 0)) AS assists,
                  sum(CAST(coalesce(xg, 0) AS DECIMAL(18,2))) AS xg
           FROM ({LEAGUE_PLAYERS_SQL}) GROUP BY ALL)
SELECT league, season, team, 'goals' AS key, CAST(goals AS DOUBLE) AS value FROM g WHERE goals > 0
UNION ALL SELECT league, season, team, 'assists', CAST(assists AS DOUBLE) FROM g WHERE goals > 0
UNION ALL SELECT league, season, team, 'xg', round_even(CAST(xg AS DOUBLE), 2) FROM g WHERE xg > 0
"""


def squad_totals(spark: SparkSession, base: str) -> DataFrame:
    """Goals, assists and expected goals per team and season, only the non-zero totals."""
    p = _xg_players(spark, base)
    g = p.groupBy("league", "season", "team").agg(
        F.sum(F.coalesce("goals", F.lit(0))).alias("goals"),
        F.sum(F.coalesce("assists", F.lit(0))).alias("assists"),
        F.sum(F.coalesce("xg", F.lit(0.0)).cast("decimal(18,2)")).alias("xg"),
    )
    stats = F.filter(
        F.array(
            F.struct(F.lit("goals").alias("key"), F.col("goals").cast("double").alias("value"), (F.col("goals") > 0).alias("keep")),
            F.struct(F.lit("assists").alias("key"), F.col("assists").cast("double").alias("value"), (F.col("goals") > 0).alias("keep")),
            F.struct(F.lit("xg").alias("key"), F.bround(F.col("xg").cast("double"), 2).alias("value"), (F.col("xg") > 0).alias("keep")),
        ),
        lambda s: s["keep"],
    )
    return g.select("league", "season", "team", F.inline(stats)).drop("keep")


ASSIGN_TEAMS_SQL = f"""
WITH x AS (SELECT league, season, player, trim(split_part(team, ',', 1)) AS team_raw FROM player_xg),
ex AS (SELECT provider_name, min(canonical_name) AS c FROM team_aliases WHERE provider = 'xg' GROUP BY 1),
fo AS (SELECT {fold_sql('provider_name')} AS k, min(canonical_name) AS c FROM team_aliases WHERE provider = 'xg' GROUP BY 1)
SELECT league, season, player, team_raw, coalesce(ex.c, fo.c) AS team
FROM x LEFT JOIN ex ON ex.provider_name = x.team_raw LEFT JOIN fo ON fo.k = {fold_sql('x.team_raw')}
WHERE coalesce(ex.c, fo.c) IS NOT NULL
"""


def assign_teams(spark: SparkSession, base: str) -> DataFrame:
    """Canonical team for each expected-goals row: exact alias, then folded alias; unresolved rows dropped."""
    aliases = read_table(spark, base, "team_aliases")
    exact = alias_names(aliases, "xg").select(F.col("provider_name").alias("team_raw"), F.col("canonical").alias("_ex"))
    folded = (
        aliases.filter(F.col("provider") == "xg")
        .groupBy(fold_name(F.col("provider_name")).alias("_k"))
        .agg(F.min("canonical_name").alias("_fo"))
    )
    x = read_table(spark, base, "player_xg").select(
        "league", "season", "player", primary_team(F.col("team")).alias("team_raw")
    ).withColumn("_k", fold_name(F.col("team_raw")))
    out = x.join(exact, "team_raw", "left").join(folded, "_k", "left")
    return out.select(
        "league", "season", "player", "team_raw", F.coalesce(F.col("_ex"), F.col("_fo")).alias("team")
    ).filter(F.col("team").isNotNull())


# --- season statistics ----------------------------------------------------------------------

NATION_SQL = """
WITH t AS (SELECT nation, list_filter(string_split_regex(trim(coalesce(nation, '')), '\\s+'), lambda x: x <> '') AS toks
           FROM (SELECT DISTINCT nation FROM player_season_stats)),
f AS (SELECT DISTINCT flag FROM country_codes)
SELECT t.nation,
  CASE WHEN len(toks) < 2 THEN ''
       WHEN regexp_matches(toks[1], '^[[:alpha:]]{2}$') THEN upper(toks[1])
       WHEN f.flag IS NOT NULL THEN upper(f.flag)
       ELSE upper(substr(toks[1], 1, 2)) END AS flag,
  CASE WHEN len(toks) < 2 THEN '' ELSE coalesce(c.country, toks[2]) END AS country
FROM t LEFT JOIN f ON f.flag = toks[1] LEFT JOIN country_codes c ON c.code = toks[2]
"""

PARSE_NATIONALITIES_SQL = NATION_SQL


def parse_nationalities(spark: SparkSession, base: str) -> DataFrame:
    """Flag code and country name of every distinct nation text of the statistics feed."""
    n = read_table(spark, base, "player_season_stats").select("nation").distinct()
    return PL.parse_nationalities(n, "nation", read_table(spark, base, "country_codes")).select(
        "nation", "flag", "country"
    )


CLASSIFY_POSITIONS_SQL = f"SELECT DISTINCT pos, {POSITION_SQL} AS position FROM player_season_stats"


def classify_positions(spark: SparkSession, base: str) -> DataFrame:
    """One position letter for every distinct position list of the statistics feed."""
    p = read_table(spark, base, "player_season_stats").select("pos").distinct()
    return p.select("pos", classify_position(F.col("pos")).alias("position"))


INGEST_PLAYER_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM player_season_stats), n AS ({NATION_SQL})
SELECT trim(player) AS player, trim(squad) AS squad, trim(comp) AS comp, season, {POSITION_SQL} AS position,
       n.flag, n.country, age, minutes, matches, goals, assists,
       coalesce(minutes, 0) <> 0 OR coalesce(matches, 0) <> 0 AS is_active
FROM d LEFT JOIN n ON n.nation IS NOT DISTINCT FROM d.nation
WHERE trim(coalesce(player, '')) <> '' AND trim(coalesce(squad, '')) <> ''
"""


def ingest_player_stats(spark: SparkSession, base: str) -> DataFrame:
    """Load season statistics as typed rows stored by season; rows without player or squad
    are kept apart under ``status=rejected`` and left out of the result."""
    out = output_dir(spark, "ingest_player_stats", base)
    rows = PL.stats_rows(read_table(spark, base, "player_season_stats"), read_table(spark, base, "country_codes"))
    ok = (F.coalesce(F.col("player"), F.lit("")) != "") & (F.coalesce(F.col("squad"), F.lit("")) != "")
    rows = rows.withColumn("status", F.when(ok, "clean").otherwise("rejected"))
    write_partitioned(rows, out, ["status", "season"])
    return stored_table(rows, out).filter(F.col("status") == "clean").drop("status")


SEARCH_PLAYERS_SQL = f"""
SELECT player, squad, comp, season, {POSITION_SQL} AS position, minutes, goals, assists
FROM (SELECT DISTINCT * FROM player_season_stats)
"""


def search_players(spark: SparkSession, base: str, text: str = "", position: str | None = None) -> DataFrame:
    """Players whose folded name contains the folded ``text``, optionally of one position letter."""
    s = read_table(spark, base, "player_season_stats").distinct()
    s = s.withColumn("position", classify_position(F.col("pos")))
    if text:
        s = s.filter(F.contains(fold_name(F.col("player")), fold_name(F.lit(text))))
    if position:
        s = s.filter(F.col("position") == position)
    return s.select("player", "squad", "comp", "season", "position", "minutes", "goals", "assists")


GOALKEEPER_VIEW_SQL = """
SELECT player, squad, comp, season, minutes, goals_against, goals_against_per90 AS ga90,
       shots_on_target_against, saves, save_pct, clean_sheets, clean_sheet_pct
FROM (SELECT DISTINCT * FROM player_season_stats) WHERE upper(pos) LIKE '%GK%'
"""


def goalkeeper_view(spark: SparkSession, base: str) -> DataFrame:
    """Goalkeeping statistics of every keeper-season of the statistics feed."""
    s = read_table(spark, base, "player_season_stats").distinct()
    return s.filter(F.upper(F.col("pos")).contains("GK")).select(
        "player", "squad", "comp", "season", "minutes", "goals_against",
        F.col("goals_against_per90").alias("ga90"), "shots_on_target_against", "saves", "save_pct",
        "clean_sheets", "clean_sheet_pct",
    )


CHOOSE_SQUAD_SOURCE_SQL = f"""
WITH x AS ({LEAGUE_PLAYERS_SQL}),
lk AS (SELECT provider_name, min(canonical_name) AS canonical FROM team_aliases WHERE provider = 'stats' GROUP BY 1),
s AS (SELECT d.season, coalesce(lk.canonical, trim(d.squad)) AS team, d.player, d.minutes, d.goals, d.assists
      FROM (SELECT DISTINCT * FROM player_season_stats) d LEFT JOIN lk ON lk.provider_name = trim(d.squad))
SELECT season, team, player, minutes, goals, assists, xg, xa, 'xg' AS source FROM x
UNION ALL
SELECT season, team, player, minutes, goals, assists, 0.0, 0.0, 'stats' FROM s
WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.season = s.season AND x.team = s.team)
"""


def squads_by_source(xg_players: DataFrame, stats: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per season and team, expected-goals rows when the team has any, else statistics rows with zero xG."""
    lk = alias_names(aliases, "stats").select(F.col("provider_name").alias("_sq"), "canonical")
    st = (
        stats.distinct()
        .withColumn("_sq", PL.trim_ws(F.col("squad")))
        .join(lk, "_sq", "left")
        .select(
            "season", F.coalesce(F.col("canonical"), F.col("_sq")).alias("team"), "player", "minutes", "goals",
            "assists", F.lit(0.0).alias("xg"), F.lit(0.0).alias("xa"), F.lit("stats").alias("source"),
        )
    )
    xg = xg_players.select(
        "season", "team", "player", "minutes", "goals", "assists", "xg", "xa", F.lit("xg").alias("source")
    )
    covered = xg.select("season", "team").distinct()
    return xg.unionByName(st.join(covered, ["season", "team"], "left_anti"))


def choose_squad_source(spark: SparkSession, base: str) -> DataFrame:
    """Per team, the squad from the expected-goals feed when it has rows, else from the statistics feed."""
    return squads_by_source(
        _xg_players(spark, base), read_table(spark, base, "player_season_stats"), read_table(spark, base, "team_aliases")
    )


# --- statistics views -------------------------------------------------------------------------

# Column groups of the season-statistics views.
BASIC_PROFILE = [
    "player", "nation", "pos", "squad", "comp", "season", "age", "born", "matches", "starts", "minutes",
    "nineties", "goals", "assists", "goals_assists", "non_penalty_goals", "yellow_cards", "red_cards",
]
SHOOTING = [
    "player", "squad", "comp", "season", "goals", "shots", "shots_on_target", "shots_on_target_pct",
    "shots_per90", "shots_on_target_per90", "goals_per_shot", "goals_per_shot_on_target",
]
DEFENCE = [
    "player", "squad", "comp", "season", "tackles_won", "interceptions", "fouls", "fouled", "offsides",
    "yellow_cards", "red_cards",
]
PLAYING_TIME = [
    "player", "squad", "comp", "season", "matches", "starts", "minutes", "minutes_per_match", "minutes_pct",
    "starts_playing_time", "subs", "points_per_match", "on_goals_for", "on_goals_against", "plus_minus",
    "plus_minus_per90",
]


def stat_view(stats: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct statistics rows projected on a column group; absent columns are skipped."""
    return stats.distinct().select(*[c for c in columns if c in stats.columns])


CLUB_PLAYERS_SQL = f"""
SELECT {', '.join(BASIC_PROFILE)} FROM (SELECT DISTINCT * FROM player_season_stats)
WHERE contains(squad, 'Vallmar')
"""


def club_players(spark: SparkSession, base: str, pattern: str = "Vallmar") -> DataFrame:
    """Season statistics of the squads whose name contains ``pattern`` (case-sensitive), basic profile."""
    s = read_table(spark, base, "player_season_stats")
    s = s.filter(F.coalesce(F.contains(F.col("squad"), F.lit(pattern)), F.lit(False)))
    return stat_view(s, BASIC_PROFILE)


SHOOTING_VIEW_SQL = f"SELECT {', '.join(SHOOTING)} FROM (SELECT DISTINCT * FROM player_season_stats)"
DEFENCE_VIEW_SQL = f"SELECT {', '.join(DEFENCE)} FROM (SELECT DISTINCT * FROM player_season_stats)"
PLAYING_TIME_VIEW_SQL = f"SELECT {', '.join(PLAYING_TIME)} FROM (SELECT DISTINCT * FROM player_season_stats)"


def shooting_view(spark: SparkSession, base: str) -> DataFrame:
    """Shooting statistics of every player-season."""
    return stat_view(read_table(spark, base, "player_season_stats"), SHOOTING)


def defence_view(spark: SparkSession, base: str) -> DataFrame:
    """Defensive and discipline statistics of every player-season."""
    return stat_view(read_table(spark, base, "player_season_stats"), DEFENCE)


def playing_time_view(spark: SparkSession, base: str) -> DataFrame:
    """Playing-time and on-pitch statistics of every player-season."""
    return stat_view(read_table(spark, base, "player_season_stats"), PLAYING_TIME)


GOALS_VS_XG_SQL = f"""
SELECT league, season, player, team, goals, xg, goals - xg AS goals_minus_xg,
       CASE WHEN goals - xg > 0 THEN 'over' WHEN goals - xg < 0 THEN 'under' WHEN goals - xg = 0 THEN 'level' END AS verdict
FROM ({LEAGUE_PLAYERS_SQL})
"""


def goals_vs_xg(spark: SparkSession, base: str) -> DataFrame:
    """Goals against expected goals of every expected-goals player row, with a verdict."""
    p = _xg_players(spark, base)
    d = F.col("goals") - F.col("xg")
    return p.select(
        "league", "season", "player", "team", "goals", "xg", d.alias("goals_minus_xg"),
        F.when(d > 0, "over").when(d < 0, "under").when(d == 0, "level").alias("verdict"),
    )
