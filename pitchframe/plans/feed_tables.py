"""Jobs over the expected-goals standings feed: current tables, comparisons, leaders,
refresh of the stored table and nested league documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchframe.operators import standings as S
from pitchframe.plans.games import LEAGUE_STANDINGS_SQL, league_standings_table
from pitchframe.sources.partitions import read_groups, replace_groups
from pitchframe.sources.sinks import write_json_documents
from pitchframe.sources.tables import job_root, output_dir, read_table

# Latest snapshot of every league and season of the standings feed.
LATEST_FEED_SQL = """
SELECT * FROM standings_feed f
WHERE fetched_at = (SELECT max(fetched_at) FROM standings_feed g WHERE g.league = f.league AND g.season = f.season)
"""

# Provider name to canonical name for the expected-goals provider (least on several).
XG_ALIASES_SQL = """
SELECT provider_name, min(canonical_name) AS canonical FROM team_aliases WHERE provider = 'xg' GROUP BY provider_name
"""

STANDINGS_SPLITS_SQL = f"""
WITH cur AS ({LATEST_FEED_SQL}), lk AS ({XG_ALIASES_SQL})
SELECT league, season, split, coalesce(lk.canonical, team) AS team, team AS team_raw,
       CAST(row_number() OVER (PARTITION BY league, season, split
            ORDER BY points DESC, goals - ga DESC, goals DESC, number) AS INTEGER) AS position,
       matches AS played, wins, draws, loses AS losses, goals AS goals_for, ga AS goals_against,
       goals - ga AS goal_diff, points, round_even(xG, 2) AS xg, round_even(NPxG, 2) AS npxg,
       round_even(xGA, 2) AS xga, round_even(xPTS, 2) AS xpts
FROM cur LEFT JOIN lk ON lk.provider_name = cur.team
"""

SPLIT_COLUMNS = [
    "league", "season", "split", "team", "team_raw", "position", "played", "wins", "draws",
    "losses", "goals_for", "goals_against", "goal_diff", "points", "xg", "npxg", "xga", "xpts",
]


def splits_table(spark: SparkSession, base: str) -> DataFrame:
    """Ranked current split tables of the expected-goals feed with all working columns."""
    return S.standings_splits(read_table(spark, base, "standings_feed"), read_table(spark, base, "team_aliases"))


def standings_splits(spark: SparkSession, base: str) -> DataFrame:
    """Current total, home and away tables of every league and season, canonical names, ranked."""
    return splits_table(spark, base).select(*SPLIT_COLUMNS)


COMPARE_LEAGUES_SQL = f"""
WITH s AS ({STANDINGS_SPLITS_SQL})
SELECT league, season, team, xg, xga, xg - xga AS xgd,
       CASE WHEN played = 0 THEN NULL ELSE points / played END AS points_per_game
FROM s WHERE split = 'table'
"""


def compare_leagues(spark: SparkSession, base: str) -> DataFrame:
    """Expected goals for and against of every team of every league's current table, stacked."""
    t = splits_table(spark, base).filter(F.col("split") == "table")
    return t.select(
        "league", "season", "team", "xg", "xga",
        (F.col("xg") - F.col("xga")).alias("xgd"),
        F.when(F.col("played") != 0, F.col("points") / F.col("played")).alias("points_per_game"),
    )


PREFER_SOURCE_SQL = f"""
WITH p AS (SELECT league, season, team, position, points, 'xg' AS source
           FROM ({STANDINGS_SPLITS_SQL}) WHERE split = 'table'),
rn AS (SELECT club_id, min(canonical_name) AS canonical FROM team_aliases WHERE provider = 'results' GROUP BY club_id),
f AS (SELECT l.competition_id AS league, l.season, coalesce(rn.canonical, CAST(l.club_id AS VARCHAR)) AS team,
             l.position, l.points, 'results' AS source
      FROM ({LEAGUE_STANDINGS_SQL}) l LEFT JOIN rn ON rn.club_id = l.club_id
      WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.league = l.competition_id AND p.season = l.season))
SELECT * FROM p UNION ALL SELECT * FROM f
"""


def prefer_source(spark: SparkSession, base: str) -> DataFrame:
    """League tables from the expected-goals feed where it has the league-season, else from results."""
    primary = splits_table(spark, base).filter(F.col("split") == "table").select(
        "league", "season", "team", "position", "points", F.lit("xg").alias("source")
    )
    names = (
        read_table(spark, base, "team_aliases")
        .filter(F.col("provider") == "results")
        .groupBy("club_id")
        .agg(F.min("canonical_name").alias("canonical"))
    )
    fallback = (
        league_standings_table(spark, base)
        .withColumnRenamed("competition_id", "league")
        .join(primary.select("league", "season").distinct(), ["league", "season"], "left_anti")
        .join(names, "club_id", "left")
        .select(
            "league", "season",
            F.coalesce(F.col("canonical"), F.col("club_id").cast("string")).alias("team"),
            "position", "points", F.lit("results").alias("source"),
        )
    )
    return primary.unionByName(fallback)


POINTS_VS_EXPECTED_SQL = f"""
SELECT league, season, team, points, xPTS AS xpts, points - xPTS AS diff,
       CASE WHEN points - xPTS > 0 THEN 'over' WHEN points - xPTS < 0 THEN 'under' ELSE 'level' END AS verdict
FROM ({LATEST_FEED_SQL}) WHERE split = 'table'
"""


def points_vs_expected(spark: SparkSession, base: str) -> DataFrame:
    """Whether each team of the current tables earned more, fewer or the same points as expected."""
    cur = S.latest_snapshot(read_table(spark, base, "standings_feed")).filter(F.col("split") == "table")
    diff = F.col("points") - F.col("xPTS")
    return cur.select(
        "league", "season", "team", "points", F.col("xPTS").alias("xpts"), diff.alias("diff"),
        F.when(diff > 0, "over").when(diff < 0, "under").otherwise("level").alias("verdict"),
    )


LEAGUE_LEADERS_SQL = f"""
WITH s AS (SELECT * FROM ({STANDINGS_SPLITS_SQL}) WHERE split = 'table'),
u AS (
  SELECT league, season, 'points' AS metric, team, CAST(points AS DOUBLE) AS value, -CAST(points AS DOUBLE) AS k FROM s
  UNION ALL SELECT league, season, 'goals_for', team, goals_for, -goals_for FROM s
  UNION ALL SELECT league, season, 'xg', team, xg, -xg FROM s
  UNION ALL SELECT league, season, 'xga', team, xga, xga FROM s
),
r AS (SELECT *, row_number() OVER (PARTITION BY league, season, metric ORDER BY k, team) AS rank
      FROM u WHERE value IS NOT NULL)
SELECT league, season, metric, CAST(rank AS INTEGER) AS rank, team, value FROM r WHERE rank <= 1
"""


def leaders(df: DataFrame, keys: list[str], metrics: dict[str, bool], name_cols: list[str], k: int) -> DataFrame:
    """Top ``k`` rows per ``keys`` and metric; ``metrics`` maps a column to True when highest wins.

    The metrics are unpivoted with ``stack`` and ranked by one window with a
    rank limit, which Spark evaluates as a per-group top-k.
    """
    stack = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    long = df.select(*keys, *name_cols, F.expr(f"stack({len(metrics)}, {stack}) AS (metric, value)"))
    long = long.filter(F.col("value").isNotNull())
    highest = F.col("metric").isin([m for m, hi in metrics.items() if hi])
    sort_key = F.when(highest, -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy(*keys, "metric").orderBy(sort_key, *[F.col(c).asc_nulls_last() for c in name_cols])
    return long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def league_leaders(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    """Champion, best attack, highest expected goals and lowest expected goals against per league season."""
    t = splits_table(spark, base).filter(F.col("split") == "table")
    top = leaders(t, ["league", "season"], {"points": True, "goals_for": True, "xg": True, "xga": False}, ["team"], k)
    return top.select("league", "season", "metric", "rank", "team", "value")


CANONICAL_TEAMS_SQL = """
WITH lk AS (SELECT provider_name, min({'c': canonical_name, 'i': club_id}) AS a FROM team_aliases
            WHERE provider = 'xg' GROUP BY provider_name),
t AS (SELECT DISTINCT league, season, team FROM standings_feed)
SELECT league, season, team, coalesce(lk.a.c, team) AS canonical, lk.a.i AS club_id
FROM t LEFT JOIN lk ON lk.provider_name = t.team
"""


def canonical_teams(spark: SparkSession, base: str, provider: str = "xg") -> DataFrame:
    """Every distinct standings team with its canonical name and club id; unknown names pass through."""
    teams = read_table(spark, base, "standings_feed").select("league", "season", "team").distinct()
    named = S.canonical_teams(teams, read_table(spark, base, "team_aliases"), provider)
    return named.select("league", "season", "team", "canonical", F.col("alias_club_id").alias("club_id"))


# --- stored table refresh -------------------------------------------------------------------

UPSERT_COLUMNS = [
    "league", "season", "split", "fetched_at", "number", "team", "matches", "wins", "draws",
    "loses", "goals", "ga", "points", "xG", "NPxG", "xGA", "xPTS",
]

UPSERT_STANDINGS_SQL = f"SELECT {', '.join(UPSERT_COLUMNS)} FROM ({LATEST_FEED_SQL})"


def apply_standings_batch(batch: DataFrame, root: str) -> int:
    """Merge a fetched standings batch into the table stored below ``root``; returns the league-seasons written.

    Each league-season of the batch replaces the stored rows of that
    league-season, unless these come from a newer fetch; others are kept.
    Only league-seasons that change are written, so applying a batch twice
    writes nothing the second time.
    """
    return replace_groups(S.latest_snapshot(batch), root, ["league", "season"], "fetched_at")


def upsert_standings(spark: SparkSession, base: str) -> DataFrame:
    """Merge the fetched standings into the stored table, replacing whole league-seasons
    present in the batch and keeping all others; returns the stored table."""
    root = job_root(spark, "upsert_standings", base)
    feed = read_table(spark, base, "standings_feed").select(*UPSERT_COLUMNS)
    apply_standings_batch(feed, root)
    return read_groups(spark, root, feed.schema, ["league", "season"])


# --- documents and team numbers -------------------------------------------------------------

DOC_ROW = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("played", T.IntegerType()),
        T.StructField("wins", T.IntegerType()),
        T.StructField("draws", T.IntegerType()),
        T.StructField("losses", T.IntegerType()),
        T.StructField("goals_for", T.IntegerType()),
        T.StructField("goals_against", T.IntegerType()),
        T.StructField("points", T.IntegerType()),
        T.StructField("xg", T.DoubleType()),
        T.StructField("xga", T.DoubleType()),
        T.StructField("xpts", T.DoubleType()),
    ]
)

LEAGUE_DOCUMENT = T.StructType(
    [
        T.StructField("league", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("splits", T.MapType(T.StringType(), T.ArrayType(DOC_ROW))),
    ]
)


def league_documents(splits: DataFrame) -> DataFrame:
    """One row per league and season mapping each split to its rows in position order."""
    row = F.struct(*[F.col(f.name) for f in DOC_ROW.fields])

    def part(name: str):
        rows = F.collect_list(F.when(F.col("split") == name, F.struct(F.col("position").alias("_p"), row.alias("r"))))
        return F.transform(F.sort_array(rows), lambda x: x["r"])

    return splits.groupBy("league", "season").agg(
        F.create_map(
            F.lit("table"), part("table"), F.lit("home"), part("home"), F.lit("away"), part("away")
        ).alias("splits")
    )


EXPORT_LEAGUE_DOCUMENTS_SQL = f"""
WITH s AS ({STANDINGS_SPLITS_SQL}),
r AS (SELECT league, season, split, position,
             {{'position': position, 'team': team, 'played': played, 'wins': wins, 'draws': draws,
              'losses': losses, 'goals_for': goals_for, 'goals_against': goals_against, 'points': points,
              'xg': xg, 'xga': xga, 'xpts': xpts}} AS row FROM s),
a AS (SELECT league, season,
             list(row ORDER BY position) FILTER (WHERE split = 'table') AS t,
             list(row ORDER BY position) FILTER (WHERE split = 'home') AS h,
             list(row ORDER BY position) FILTER (WHERE split = 'away') AS w
      FROM r GROUP BY league, season)
SELECT league, season, MAP {{'table': coalesce(t, []), 'home': coalesce(h, []), 'away': coalesce(w, [])}} AS splits FROM a
"""


def export_league_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write one nested standings document per league and season and read them back."""
    out = output_dir(spark, "export_league_documents", base)
    docs = league_documents(splits_table(spark, base))
    write_json_documents(docs, out)
    return spark.read.schema(LEAGUE_DOCUMENT).json(out)


UNPIVOT_KEYS = ["wins", "draws", "losses", "goals_for", "goals_against", "goal_diff", "points", "xg", "xga", "npxg", "xpts"]

UNPIVOT_TEAM_STATS_SQL = f"""
WITH s AS (SELECT * FROM ({STANDINGS_SPLITS_SQL}) WHERE split = 'table'),
u AS ({' UNION ALL '.join(f"SELECT league, season, team, '{k}' AS key, CAST({k} AS DOUBLE) AS value FROM s" for k in UNPIVOT_KEYS)}),
k AS (SELECT * FROM (VALUES {', '.join(f"({i + 1}, '{k}')" for i, k in enumerate(UNPIVOT_KEYS))}) AS k(ord, key))
SELECT u.league, u.season, u.team, k.ord, u.key, coalesce(l.label, u.key) AS label, coalesce(u.value, 0) AS value
FROM u JOIN k ON k.key = u.key LEFT JOIN stat_labels l ON l.stat_key = u.key
"""


def unpivot_measures(df: DataFrame, keys: list[str], measures: list[str], labels: DataFrame) -> DataFrame:
    """Turn ``measures`` into ordered (ord, key, label, value) rows; a null measure gives 0."""
    stack = ", ".join(f"{i + 1}, '{m}', CAST(`{m}` AS DOUBLE)" for i, m in enumerate(measures))
    long = df.select(*keys, F.expr(f"stack({len(measures)}, {stack}) AS (ord, key, value)"))
    lk = labels.select(F.col("stat_key").alias("key"), F.col("label"))
    return (
        long.join(lk, "key", "left")
        .select(
            *keys, F.col("ord").cast("int").alias("ord"), "key",
            F.coalesce(F.col("label"), F.col("key")).alias("label"),
            F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
        )
    )


def unpivot_team_stats(spark: SparkSession, base: str) -> DataFrame:
    """Eleven season measures of each team's current table row as ordered key, label, value rows."""
    t = splits_table(spark, base).filter(F.col("split") == "table")
    return unpivot_measures(t, ["league", "season", "team"], UNPIVOT_KEYS, read_table(spark, base, "stat_labels"))


TEAM_SEASON_STATS_SQL = f"""
WITH teams AS (SELECT DISTINCT club_id, canonical_name FROM team_aliases),
xg AS (SELECT DISTINCT provider_name, club_id FROM team_aliases WHERE provider = 'xg'),
cur AS (SELECT c.*, xg.club_id FROM ({LATEST_FEED_SQL}) c JOIN xg ON xg.provider_name = c.team WHERE c.split = 'table'),
found AS (SELECT t.club_id, t.canonical_name, c.league, c.season, c.wins, c.draws, c.loses AS losses,
                 c.goals AS goals_for, c.ga AS goals_against, c.points, c.xG AS xg, c.xGA AS xga, c.xPTS AS xpts
          FROM teams t JOIN cur c ON c.club_id = t.club_id)
SELECT club_id, canonical_name, league, season, coalesce(wins, 0) AS wins, coalesce(draws, 0) AS draws,
       coalesce(losses, 0) AS losses, coalesce(goals_for, 0) AS goals_for, coalesce(goals_against, 0) AS goals_against,
       coalesce(points, 0) AS points, coalesce(xg, 0) AS xg, coalesce(xga, 0) AS xga, coalesce(xpts, 0) AS xpts
FROM found
UNION ALL
SELECT club_id, canonical_name, NULL, NULL, 0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0
FROM teams WHERE club_id NOT IN (SELECT club_id FROM found)
"""


def team_season_stats(spark: SparkSession, base: str) -> DataFrame:
    """Each configured team's total-split season numbers; zeros where the team or a number is missing."""
    aliases = read_table(spark, base, "team_aliases")
    teams = aliases.select("club_id", "canonical_name").distinct()
    xg = aliases.filter(F.col("provider") == "xg").select(F.col("provider_name").alias("team"), "club_id").distinct()
    cur = S.latest_snapshot(read_table(spark, base, "standings_feed")).filter(F.col("split") == "table")
    nums = cur.join(xg, "team").select(
        "club_id", "league", "season", "wins", "draws", F.col("loses").alias("losses"),
        F.col("goals").alias("goals_for"), F.col("ga").alias("goals_against"), "points",
        F.col("xG").alias("xg"), F.col("xGA").alias("xga"), F.col("xPTS").alias("xpts"),
    )
    found = teams.join(nums, "club_id")
    missing = teams.join(nums.select("club_id").distinct(), "club_id", "left_anti")
    out = found.unionByName(missing, allowMissingColumns=True)
    zeros = {c: 0 for c in ["wins", "draws", "losses", "goals_for", "goals_against", "points"]}
    zeros.update({c: 0.0 for c in ["xg", "xga", "xpts"]})
    return out.fillna(zeros).select(
        "club_id", "canonical_name", "league", "season", *zeros.keys()
    )


RECONCILED = ["played", "points", "goals_for", "goals_against"]

RECONCILE_STANDINGS_SQL = f"""
WITH lk AS (SELECT provider_name, min(club_id) AS club_id FROM team_aliases WHERE provider = 'xg' GROUP BY provider_name),
r AS (SELECT competition_id, season, club_id, {', '.join(RECONCILED)} FROM ({LEAGUE_STANDINGS_SQL})),
f AS (SELECT s.league, s.season, lk.club_id, s.team_raw, {', '.join(f's.{c}' for c in RECONCILED)}
      FROM ({STANDINGS_SPLITS_SQL}) s LEFT JOIN lk ON lk.provider_name = s.team_raw WHERE s.split = 'table')
SELECT coalesce(r.competition_id, f.league) AS league, coalesce(r.season, f.season) AS season,
       coalesce(r.club_id, f.club_id) AS club_id, f.team_raw,
       {', '.join(f'r.{c} AS results_{c}, f.{c} AS feed_{c}' for c in RECONCILED)},
       CASE WHEN f.league IS NULL THEN 'results_only' WHEN r.competition_id IS NULL THEN 'feed_only'
            WHEN {' AND '.join(f'r.{c} IS NOT DISTINCT FROM f.{c}' for c in RECONCILED)} THEN 'equal' ELSE 'different' END AS status
FROM r FULL JOIN f ON r.competition_id = f.league AND r.season = f.season AND r.club_id = f.club_id
"""


def compare_tables(results: DataFrame, feed: DataFrame, measures: list[str]) -> DataFrame:
    """Rows of two league tables side by side, paired by league, season and club.

    One full outer join keeps the rows that only one side has; a null club
    never pairs. ``status`` is 'equal' if all measures agree, 'different' if
    any does not, else 'results_only' or 'feed_only'.
    """
    r, f = results.withColumn("_in", F.lit(True)).alias("r"), feed.withColumn("_in", F.lit(True)).alias("f")
    keys = ["league", "season", "club_id"]
    both = r.join(f, [F.col(f"r.{k}") == F.col(f"f.{k}") for k in keys], "full")
    agree = F.lit(True)
    for m in measures:
        agree = agree & F.col(f"r.{m}").eqNullSafe(F.col(f"f.{m}"))
    status = F.when(F.col("f._in").isNull(), "results_only").when(F.col("r._in").isNull(), "feed_only").when(agree, "equal").otherwise("different")
    return both.select(
        *[F.coalesce(f"r.{k}", f"f.{k}").alias(k) for k in keys], "f.team_raw",
        *[F.col(f"{side}.{m}").alias(f"{name}_{m}") for m in measures for side, name in (("r", "results"), ("f", "feed"))],
        status.alias("status"),
    )


def reconcile_standings(spark: SparkSession, base: str) -> DataFrame:
    """Every club's league table row from the results feed next to its row from the expected-goals feed."""
    clubs = read_table(spark, base, "team_aliases").filter("provider = 'xg'").groupBy(F.col("provider_name").alias("team_raw")).agg(F.min("club_id").alias("club_id"))
    feed = splits_table(spark, base).filter("split = 'table'").join(clubs, "team_raw", "left")
    results = league_standings_table(spark, base).withColumnRenamed("competition_id", "league")
    return compare_tables(results, feed, RECONCILED)
