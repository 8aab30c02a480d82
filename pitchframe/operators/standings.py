"""League tables: from the team match log, from the expected-goals feed, ranked and compared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import trim_ws


def table_from_matches(team_matches: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Played, wins, draws, losses, goals, goal difference and points per ``keys`` and club.

    One hash aggregate; the partial aggregation runs before the shuffle, so
    a club with many games costs one pre-aggregated row per map task.
    ``extra`` aggregates (such as the club's latest name) are computed in
    the same pass.
    """
    return (
        team_matches.groupBy(*keys, "club_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("played"),
            F.count_if(F.col("result") == "W").cast("int").alias("wins"),
            F.count_if(F.col("result") == "D").cast("int").alias("draws"),
            F.count_if(F.col("result") == "L").cast("int").alias("losses"),
            F.sum("goals_for").cast("int").alias("goals_for"),
            F.sum("goals_against").cast("int").alias("goals_against"),
            *extra,
        )
        .withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
        .withColumn("points", 3 * F.col("wins") + F.col("draws"))
    )


def rank_table(table: DataFrame, keys: Sequence[str], tie: Column | str = "club_id") -> DataFrame:
    """Add ``position`` 1..n within ``keys``: points, goal difference, goals for (all
    descending), then ``tie`` ascending. No shared positions, no head-to-head."""
    tie_col = F.col(tie) if isinstance(tie, str) else tie
    w = Window.partitionBy(*keys).orderBy(
        F.col("points").desc_nulls_last(),
        F.col("goal_diff").desc_nulls_last(),
        F.col("goals_for").desc_nulls_last(),
        tie_col.asc_nulls_last(),
    )
    return table.withColumn("position", F.row_number().over(w))


def split_tables(team_matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Home and away tables: each game counts for the home club in 'home' and the away club in 'away'."""
    tm = team_matches.withColumn("split", F.when(F.col("is_home"), "home").otherwise("away"))
    return rank_table(table_from_matches(tm, [*keys, "split"]), [*keys, "split"])


def latest_snapshot(feed: DataFrame, keys: Sequence[str] = ("league", "season")) -> DataFrame:
    """Rows of the latest ``fetched_at`` per league and season.

    The latest time is found by a small aggregate and joined back on the
    keys, so the feed is never sorted as a whole.
    """
    latest = feed.groupBy(*keys).agg(F.max("fetched_at").alias("_latest"))
    return (
        feed.join(latest, list(keys))
        .filter(F.col("fetched_at") == F.col("_latest"))
        .drop("_latest")
    )


def alias_names(aliases: DataFrame, provider: str) -> DataFrame:
    """One row per provider name: the least canonical name and, for it, the least club id."""
    return (
        aliases.filter(F.col("provider") == provider)
        .groupBy("provider_name")
        .agg(F.min(F.struct("canonical_name", "club_id")).alias("a"))
        .select("provider_name", F.col("a.canonical_name").alias("canonical"), F.col("a.club_id").alias("club_id"))
    )


def canonical_teams(df: DataFrame, aliases: DataFrame, provider: str, col: str = "team") -> DataFrame:
    """Add ``canonical`` and ``alias_club_id`` for the provider's name in ``col``; unknown names pass through."""
    lk = alias_names(aliases, provider).withColumnRenamed("club_id", "alias_club_id")
    return (
        df.join(lk, df[col] == lk["provider_name"], "left")
        .withColumn("canonical", F.coalesce(F.col("canonical"), F.col(col)))
        .drop("provider_name")
    )


def standings_splits(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Current total, home and away tables of the expected-goals feed in the shared vocabulary, ranked."""
    return ranked_splits(latest_snapshot(feed), aliases)


def ranked_splits(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Delivered table rows, of one snapshot per league and season, in the shared vocabulary, ranked."""
    named = canonical_teams(rows, aliases, "xg")
    table = named.select(
        "league",
        "season",
        "split",
        F.col("canonical").alias("team"),
        F.col("team").alias("team_raw"),
        "number",
        F.col("matches").alias("played"),
        "wins",
        "draws",
        F.col("loses").alias("losses"),
        F.col("goals").alias("goals_for"),
        F.col("ga").alias("goals_against"),
        (F.col("goals") - F.col("ga")).alias("goal_diff"),
        "points",
        F.bround("xG", 2).alias("xg"),
        F.bround("NPxG", 2).alias("npxg"),
        F.bround("xGA", 2).alias("xga"),
        F.bround("xPTS", 2).alias("xpts"),
    )
    return rank_table(table, ["league", "season", "split"], tie="number")


def upsert_by_keys(existing: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole key groups present in ``fresh`` and keep every other group of ``existing``."""
    present = fresh.select(*keys).distinct()
    kept = existing.join(present, list(keys), "left_anti")
    return kept.unionByName(fresh, allowMissingColumns=True)


def qualification_zones(table: DataFrame, keys: Sequence[str], zones: Sequence[tuple[int, int, str]] | None = None, relegated: int = 3) -> DataFrame:
    """Tag each position with a zone from ranges ``(first, last, name)``; the last
    ``relegated`` positions of each table are 'relegation'."""
    zones = zones if zones is not None else [(1, 4, "champions"), (5, 5, "europa"), (6, 6, "conference")]
    size = F.max("position").over(Window.partitionBy(*keys))
    z: Column | None = None
    for lo, hi, name in zones:
        hit = F.col("position").between(lo, hi)
        z = F.when(hit, name) if z is None else z.when(hit, name)
    releg = F.col("position") > F.col("_size") - relegated
    z = F.when(releg, "relegation") if z is None else z.when(releg, "relegation")
    return table.withColumn("_size", size).withColumn("zone", z).drop("_size")


def trimmed(c: str) -> Column:
    """Column ``c`` trimmed of surrounding white space."""
    return trim_ws(F.col(c)).alias(c)
