"""Jobs that load provider files as delivered: feeds, league tables and expected-goals players."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.operators import players as PL
from pitchframe.operators import standings as S
from pitchframe.plans.feed_tables import SPLIT_COLUMNS
from pitchframe.sources.feeds import read_feed_csv, read_player_xg_csv, read_standings_csv
from pitchframe.sources.sinks import MAX_RECORDS_PER_FILE, stored_table
from pitchframe.sources.tables import output_dir

#: What a feed's control totals add up, and the text whose characters they count.
CONTROLS = {
    "games": (["home_club_goals", "away_club_goals"], "home_club_name"),
    "player_season_stats": (["minutes"], "player"),
    "transfers": (["transfer_fee"], "player_name"),
    "valuations": (["market_value_in_eur"], "current_club_name"),
}


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its rows, amounts and name characters, to compare with the provider's own totals."""
    totals = []
    for feed, table in tables.items():
        amounts, name = CONTROLS[feed]
        amount = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in amounts])
        totals.append(
            table.agg(
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(amount.cast("decimal(28,2)")), F.lit(0)).cast("decimal(38,2)").alias("amount"),
                F.coalesce(F.sum(F.length(name)), F.lit(0)).cast("long").alias("name_chars"),
            ).select(F.lit(feed).alias("feed"), "rows", "amount", "name_chars")
        )
    return reduce(DataFrame.unionByName, totals)


def load_feeds(spark: SparkSession, folders: Mapping[str, str]) -> dict[str, DataFrame]:
    """Typed tables of the delivered files of each feed, stored as Parquet.

    ``folders`` maps a feed (games, player_season_stats, transfers or
    valuations) to the folder or file that holds its delivery. Every record
    becomes a row, repeats included.
    """
    tables = {}
    for feed, folder in folders.items():
        rows, path = read_feed_csv(spark, folder, feed), f"{output_dir(spark, 'import_feed_files', folder)}/{feed}"
        rows.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
        tables[feed] = stored_table(rows, path)
    return tables


def load_standings(spark: SparkSession, folder: str, aliases: DataFrame) -> DataFrame:
    """Ranked total, home and away tables from the delivered league-table files of ``folder``.

    A league without a home or away file just lacks that table.
    """
    return S.ranked_splits(read_standings_csv(spark, folder), aliases).select(*SPLIT_COLUMNS)


def load_players(spark: SparkSession, folder: str, aliases: DataFrame) -> DataFrame:
    """Cleaned expected-goals players from the delivered player files of ``folder``."""
    return PL.league_players(read_player_xg_csv(spark, folder), aliases)
