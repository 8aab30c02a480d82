"""Game records: current versions, filters, club views and the team match log.

The results feed delivers game records more than once: exact repeats,
late arrivals and re-sent corrections. ``current_games`` keeps the record
with the latest ``ingested_at`` per ``game_id`` using one aggregate with
map-side combining, so each task sends one record per game it holds.
Everything else builds on it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.columns import matchday_of, points_of, result_code, trim_ws

GAME_COLUMNS = [
    "game_id",
    "competition_id",
    "competition_type",
    "season",
    "round",
    "date",
    "home_club_id",
    "away_club_id",
    "home_club_goals",
    "away_club_goals",
]

PROFILE_COLUMNS = GAME_COLUMNS + [
    "home_club_name",
    "away_club_name",
    "home_club_formation",
    "away_club_formation",
    "stadium",
    "attendance",
    "referee",
]

NAME_COLUMNS = ["home_club_name", "away_club_name", "stadium", "referee"]


def current_games(games: DataFrame) -> DataFrame:
    """One row per ``game_id``: the record with the latest ``ingested_at``.

    Records with the same game and arrival time are copies, so the pick is
    unique. Late records and corrections win whatever order they arrive in.
    Each column is picked on its own, so Spark reads and shuffles only the
    columns that a job uses.
    """
    cols = [c for c in games.columns if c != "game_id"]
    return games.groupBy("game_id").agg(*[F.max_by(c, "ingested_at").alias(c) for c in cols])


def with_matchday(games: DataFrame) -> DataFrame:
    """Add ``matchday``: the whole number before the first '.' of ``round``, else null."""
    return games.withColumn("matchday", matchday_of(F.col("round")))


def trim_names(games: DataFrame) -> DataFrame:
    """Trim surrounding white space from the club names, stadium and referee."""
    return games.select(
        *[trim_ws(F.col(c)).alias(c) if c in NAME_COLUMNS else F.col(c) for c in games.columns]
    )


def filter_games(
    games: DataFrame,
    seasons: Iterable[int] | None = None,
    competition_ids: Iterable[str] | None = None,
    competition_type: str | None = None,
) -> DataFrame:
    """Keep games of the given seasons, competitions and competition type; ``None`` keeps all."""
    cond = F.lit(True)
    if seasons is not None:
        cond = cond & F.col("season").isin(list(seasons))
    if competition_ids is not None:
        cond = cond & F.col("competition_id").isin(list(competition_ids))
    if competition_type is not None:
        cond = cond & (F.col("competition_type") == competition_type)
    return games.filter(cond)


def countable_games(games: DataFrame) -> DataFrame:
    """Domestic-league games with both scores and a matchday in 1..89, ``matchday`` added."""
    return (
        with_matchday(games)
        .filter(
            (F.col("competition_type") == "domestic_league")
            & F.col("home_club_goals").isNotNull()
            & F.col("away_club_goals").isNotNull()
            & F.col("matchday").between(1, 89)
        )
    )


def club_games(games: DataFrame, club_id: int | None, names: Iterable[str] = ()) -> DataFrame:
    """Games in which a club took part, by id or by an exact delivered name on either side."""
    names = list(names)
    cond = F.lit(False)
    if club_id is not None:
        cond = cond | (F.col("home_club_id") == club_id) | (F.col("away_club_id") == club_id)
    if names:
        cond = cond | F.col("home_club_name").isin(names) | F.col("away_club_name").isin(names)
    return games.filter(F.coalesce(cond, F.lit(False)))


def club_side(club_id: int) -> tuple[Column, Column, Column]:
    """``is_home``, goals for and goals against from one club's side (home tested first)."""
    is_home = F.col("home_club_id") == club_id
    is_away = F.col("away_club_id") == club_id
    gf = F.when(is_home, F.col("home_club_goals")).when(is_away, F.col("away_club_goals"))
    ga = F.when(is_home, F.col("away_club_goals")).when(is_away, F.col("home_club_goals"))
    return is_home, gf, ga


def club_result(games: DataFrame, club_id: int) -> DataFrame:
    """Every game with ``result`` from the club's side; null when it did not play or a score is missing."""
    _, gf, ga = club_side(club_id)
    return games.withColumn("result", result_code(gf, ga))


def team_matches(games: DataFrame, missing_score: str = "zero") -> DataFrame:
    """Two rows per game, one from each club's side.

    One scan emits both sides with ``inline`` over a two-element array, which
    replaces a join of teams to games on "home or away". ``missing_score``
    'zero' reads a missing goal as 0; 'drop' leaves such games out.
    """
    if missing_score not in ("zero", "drop"):
        raise ValueError("missing_score must be 'zero' or 'drop'")
    g = games
    if missing_score == "drop":
        g = g.filter(F.col("home_club_goals").isNotNull() & F.col("away_club_goals").isNotNull())
    hg = F.coalesce(F.col("home_club_goals"), F.lit(0))
    ag = F.coalesce(F.col("away_club_goals"), F.lit(0))
    sides = F.array(
        F.struct(
            F.col("home_club_id").alias("club_id"),
            F.lit(True).alias("is_home"),
            F.col("away_club_id").alias("opponent_id"),
            hg.alias("goals_for"),
            ag.alias("goals_against"),
        ),
        F.struct(
            F.col("away_club_id").alias("club_id"),
            F.lit(False).alias("is_home"),
            F.col("home_club_id").alias("opponent_id"),
            ag.alias("goals_for"),
            hg.alias("goals_against"),
        ),
    )
    keep = [c for c in g.columns if c not in ("club_id", "is_home", "opponent_id")]
    return (
        g.select(*keep, F.inline(sides))
        .withColumn("result", result_code(F.col("goals_for"), F.col("goals_against")))
        .withColumn("points", points_of(F.col("result")))
    )
