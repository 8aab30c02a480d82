"""Player tables: cleaned expected-goals rows, season statistics, nationalities and orderings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import (
    classify_position,
    count_text,
    fold_name,
    position_rank,
    primary_team,
    rate_text,
    trim_ws,
)
from pitchframe.operators.standings import alias_names


def league_players(player_xg: DataFrame, aliases: DataFrame) -> DataFrame:
    """Expected-goals rows with trimmed player, primary team in canonical spelling and typed numbers."""
    lk = alias_names(aliases, "xg").select(F.col("provider_name").alias("team_raw"), F.col("canonical"))
    rows = player_xg.select(
        "league", "season",
        trim_ws(F.col("player")).alias("player"),
        primary_team(F.col("team")).alias("team_raw"),
        count_text(F.col("apps")).alias("apps"),
        count_text(F.col("min")).alias("minutes"),
        count_text(F.col("goals")).alias("goals"),
        count_text(F.col("a")).alias("assists"),
        rate_text(F.col("xG")).alias("xg"),
        rate_text(F.col("xA")).alias("xa"),
    )
    return rows.join(lk, "team_raw", "left").select(
        "league", "season", "player",
        F.coalesce(F.col("canonical"), F.col("team_raw")).alias("team"),
        "team_raw", "apps", "minutes", "goals", "assists", "xg", "xa",
    )


def is_active(minutes: Column, apps: Column) -> Column:
    """False when both minutes and appearances are 0 or missing."""
    return (F.coalesce(minutes, F.lit(0)) != 0) | (F.coalesce(apps, F.lit(0)) != 0)


def best_per_key(df: DataFrame, keys: list[str], order: list[Column], cols: list[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (all ascending).

    Written as a ``min`` over a struct, a hash aggregate that combines
    map-side, instead of a window that sorts every row of a group.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.min(packed).alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def dedupe_by_minutes(players: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and folded name keep the player with most minutes (missing as 0), then player text."""
    p = players.withColumn("name_key", fold_name(F.col("player")))
    rest = [c for c in p.columns if c not in keys and c != "name_key"]
    order = [-F.coalesce(F.col("minutes"), F.lit(0)), F.col("player")]
    return best_per_key(p, [*keys, "name_key"], order, rest)


def parse_nationalities(df: DataFrame, nation: str, codes: DataFrame) -> DataFrame:
    """Add ``flag`` and ``country`` from text such as ``'es ESP'``.

    Fewer than two tokens give '' for both. The flag is the first token
    upper-cased when it has two letters; else a listed flag equal to it,
    upper-cased; else its first two letters upper-cased. The country is the
    listed name of the second token's code, else that token.
    """
    toks = F.filter(F.split(trim_ws(F.coalesce(F.col(nation), F.lit(""))), r"\s+"), lambda t: t != "")
    d = df.withColumn("_t1", F.get(toks, 0)).withColumn("_t2", F.get(toks, 1)).withColumn("_n", F.size(toks))
    flags = codes.select(F.col("flag").alias("_t1"), F.upper("flag").alias("_lf")).distinct()
    names = codes.select(F.col("code").alias("_t2"), F.col("country").alias("_lc"))
    d = d.join(flags, "_t1", "left").join(names, "_t2", "left")
    two = d["_n"] >= 2
    flag = (
        F.when(~two, F.lit(""))
        .when(F.col("_t1").rlike(r"^\p{L}{2}$"), F.upper(F.col("_t1")))
        .when(F.col("_lf").isNotNull(), F.col("_lf"))
        .otherwise(F.upper(F.substring(F.col("_t1"), 1, 2)))
    )
    country = F.when(~two, F.lit("")).otherwise(F.coalesce(F.col("_lc"), F.col("_t2")))
    return d.withColumn("flag", flag).withColumn("country", country).drop("_t1", "_t2", "_n", "_lf", "_lc")


def stats_rows(stats: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct season-statistics rows typed for the squad jobs."""
    d = stats.distinct()
    d = parse_nationalities(d, "nation", codes)
    return d.select(
        trim_ws(F.col("player")).alias("player"),
        trim_ws(F.col("squad")).alias("squad"),
        trim_ws(F.col("comp")).alias("comp"),
        "season",
        classify_position(F.col("pos")).alias("position"),
        "flag", "country", "age", "minutes", "matches", "goals", "assists",
        is_active(F.col("minutes"), F.col("matches")).alias("is_active"),
    )


def order_slots(df: DataFrame, keys: list[str], position: Column, then: list[Column]) -> DataFrame:
    """Add ``slot`` 1..n per ``keys``: position group G, D, M, F, other, then ``then``."""
    w = Window.partitionBy(*keys).orderBy(position_rank(position), *then)
    return df.withColumn("slot", F.row_number().over(w))
