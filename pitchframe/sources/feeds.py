"""Readers for provider files as delivered: comma and semicolon CSV with headers, and JSON documents.

Files of one feed may have their columns in different orders: they are grouped
by header, and each group is read with its own schema. Values are cast with
``try_cast``, so bad text becomes null instead of failing the job.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Season-statistics headers as the statistics site writes them, with our column names.
STATS_HEADERS = {
    "Season": "season", "Player": "player", "Nation": "nation", "Pos": "pos", "Squad": "squad", "Comp": "comp",
    "Age": "age", "Born": "born", "MP": "matches", "Starts": "starts", "Min": "minutes",
    "90s": "nineties", "Gls": "goals", "Ast": "assists", "G+A": "goals_assists",
    "G-PK": "non_penalty_goals", "CrdY": "yellow_cards", "CrdR": "red_cards",
    "GA": "goals_against", "GA90": "goals_against_per90", "SoTA": "shots_on_target_against",
    "Saves": "saves", "Save%": "save_pct", "CS": "clean_sheets", "CS%": "clean_sheet_pct",
    "Sh": "shots", "SoT": "shots_on_target", "SoT%": "shots_on_target_pct", "Sh/90": "shots_per90",
    "SoT/90": "shots_on_target_per90", "G/Sh": "goals_per_shot", "G/SoT": "goals_per_shot_on_target",
    "Mn/MP": "minutes_per_match", "Min%": "minutes_pct", "Starts_stats_playing_time": "starts_playing_time",
    "Subs": "subs", "PPM": "points_per_match", "onG": "on_goals_for", "onGA": "on_goals_against",
    "+/-": "plus_minus", "+/-90": "plus_minus_per90", "Fls": "fouls", "Fld": "fouled",
    "Int": "interceptions", "TklW": "tackles_won", "Off": "offsides",
}

# Season-statistics columns that hold rates; the others hold whole numbers or text.
STATS_RATES = [
    "nineties", "goals_against_per90", "save_pct", "clean_sheet_pct", "shots_on_target_pct", "shots_per90",
    "shots_on_target_per90", "goals_per_shot", "goals_per_shot_on_target", "minutes_pct", "points_per_match",
    "plus_minus_per90",
]

# Standings headers of the expected-goals site, kept under their delivered names.
STANDINGS_TYPES = {
    "number": "int", "team": "string", "matches": "int", "wins": "int", "draws": "int", "loses": "int",
    "goals": "int", "ga": "int", "points": "int", "xG": "double", "NPxG": "double", "xGA": "double",
    "NPxGD": "double", "ppda": "double", "ppda_allowed": "double", "deep": "int", "deep_allowed": "int",
    "xPTS": "double",
}

# Player headers of the expected-goals site; numbers stay text for the cleaning rules.
PLAYER_XG_COLUMNS = ["player", "team", "apps", "min", "goals", "a", "xG", "xA"]

# Target types of the entity tables read from comma CSV.
ENTITY_TYPES: dict[str, dict[str, str]] = {
    "games": {
        "game_id": "bigint", "competition_id": "string", "competition_type": "string", "season": "int",
        "round": "string", "date": "date", "home_club_id": "bigint", "away_club_id": "bigint",
        "home_club_goals": "int", "away_club_goals": "int", "home_club_name": "string",
        "away_club_name": "string", "home_club_formation": "string", "away_club_formation": "string",
        "stadium": "string", "attendance": "int", "referee": "string", "ingested_at": "timestamp",
    },
    "transfers": {
        "player_id": "bigint", "transfer_date": "date", "transfer_season": "string", "from_club_id": "bigint",
        "to_club_id": "bigint", "from_club_name": "string", "to_club_name": "string",
        "transfer_fee": "decimal(18,2)", "market_value_in_eur": "decimal(18,2)", "player_name": "string",
    },
    "valuations": {
        "player_id": "bigint", "date": "date", "market_value_in_eur": "decimal(18,2)",
        "current_club_id": "bigint", "current_club_name": "string",
        "recorded_at": "timestamp",
    },
    "player_season_stats": {c: "int" for c in STATS_HEADERS.values()}
    | dict.fromkeys(["player", "nation", "pos", "squad", "comp"], "string")
    | dict.fromkeys(STATS_RATES, "double"),
}

# Headers that only the first line of a feed's files has together.
NEEDED_HEADERS = {
    "games": ["game_id", "home_club_name"], "transfers": ["player_id", "transfer_date"],
    "valuations": ["player_id", "current_club_id"], "player_season_stats": ["player", "squad", "comp"],
}


def _typed(text: Column, dtype: str) -> Column:
    """Cast delivered text; whole numbers may be written as '2.0'."""
    if dtype in ("int", "bigint"):
        return F.coalesce(text.try_cast(dtype), text.try_cast("double").try_cast(dtype))
    return text if dtype == "string" else text.try_cast(dtype)


def _plain_path(file: str) -> str:
    """One spelling of a file's address: decoded, with one slash after the scheme."""
    return re.sub(r"^(\w+:)/+", r"\1/", unquote(file))


def first_lines(spark: SparkSession, files: Iterable[str]) -> dict[str, str]:
    """The first line of every file ('' if empty), read through Spark's own file systems without scanning the rest."""
    jvm, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    address, place = jvm.java.net.URI, jvm.org.apache.hadoop.fs.Path
    decoded, buffered = jvm.java.io.InputStreamReader, jvm.java.io.BufferedReader
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(settings)
    lines = {}
    for file in files:
        path = place(address(file))
        stream = path.getFileSystem(settings).open(path)
        try:
            codec = codecs.getCodec(path)
            lines[file] = buffered(decoded(codec.createInputStream(stream) if codec else stream, "UTF-8")).readLine() or ""
        finally:
            stream.close()
    return lines


def file_headers(spark: SparkSession, path: str, sep: str, needed: Iterable[str]) -> dict[tuple[str, ...], list[str]]:
    """Files below ``path`` grouped by their header.

    A header is the first line that has all ``needed`` names, whatever their
    case. Only files that do not begin with it are scanned for it, and only
    lines with all names leave that scan. A file without one raises an error, so none is lost.
    """
    files = spark.read.option("recursiveFileLookup", True).text(path).inputFiles()
    headers = {file: line for file, line in first_lines(spark, files).items() if all(name.lower() in line.lower() for name in needed)}
    if others := [unquote(file) for file in files if file not in headers]:
        place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
        marked = spark.read.text(others).select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"))
        for name in needed:
            marked = marked.filter(F.contains(F.lower("value"), F.lit(name.lower())))
        headers |= {row.file: row.header for row in marked.groupBy("file").agg(F.min_by("value", "place").alias("header")).collect()}
    found = {_plain_path(file) for file in headers}
    if strange := {_plain_path(file) for file in files} - found:
        raise ValueError(f"no header with {', '.join(needed)} in {', '.join(sorted(strange)[:5])}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in headers.items():
        names = next(csv.reader([header.lstrip("\ufeff")], delimiter=sep))
        groups.setdefault(tuple(names), []).append(file)
    return groups


def read_delimited(spark: SparkSession, path: str, sep: str, names: Mapping[str, str], needed: Iterable[str]) -> DataFrame:
    """Text of all delimited files below ``path``, each value under the column that its own file's header names.

    ``names`` maps delivered headers (case counts) to columns; other columns are
    left out, and one that a file lacks is null there. Files with one header
    are read together, with records that may span lines. Byte order marks are
    ignored and empty fields are null; where lines end in a carriage return and
    a line feed, breaks inside text become a line feed. ``file`` is the decoded path of the file.
    """
    parts = []
    for header, files in sorted(file_headers(spark, path, sep, needed).items()):
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        rows = spark.read.schema(schema).options(header=True, multiLine=True, sep=sep, quote='"', escape='"', encoding="UTF-8").csv([unquote(f) for f in files])
        place = {names[h]: i for i, h in reversed(list(enumerate(header))) if h in names}
        columns = [F.nullif(F.col(f"_c{place[c]}"), F.lit("")) if c in place else F.lit(None).cast("string") for c in dict.fromkeys(names.values())]
        parts.append(rows.select(*[c.alias(name) for c, name in zip(columns, dict.fromkeys(names.values()), strict=True)], F.try_url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("file")))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in [*dict.fromkeys(names.values()), "file"]]))
    return reduce(DataFrame.unionByName, parts)


def read_feed_csv(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Typed rows of all comma-separated files of one feed: games, transfers, valuations or player_season_stats.

    Headers are our column names or, for season statistics, those of the
    statistics site. Text that is no number or date is null in such a column.
    """
    types = ENTITY_TYPES[entity]
    names = {c: c for c in types} | (STATS_HEADERS if entity == "player_season_stats" else {})
    rows = read_delimited(spark, path, ",", names, NEEDED_HEADERS[entity])
    return rows.select(*[_typed(F.col(c), kind).alias(c) for c, kind in types.items()])


def _from_path(pattern: str, group: str) -> Column:
    """The named group of ``pattern`` in the file's path, or null."""
    order = sorted(re.compile(pattern).groupindex.items(), key=lambda item: item[1])
    nth = dict(order)[group]
    return F.nullif(F.regexp_extract("file", re.sub(r"\(\?P<\w+>", "(", pattern), nth), F.lit(""))


#: Where the path of a file names its league, season and split; other layouts are passed as ``pattern``.
STANDINGS_PATH = r"league=(?P<league>[^/]+)/season=(?P<season>\d+)/split=(?P<split>table|home|away)/"
PLAYERS_PATH = r"league=(?P<league>[^/]+)/season=(?P<season>\d+)/"


def read_standings_csv(spark: SparkSession, path: str, pattern: str = STANDINGS_PATH) -> DataFrame:
    """Rows of all semicolon-separated league tables; league, season and split come from each file's path."""
    rows = read_delimited(spark, path, ";", {c: c for c in STANDINGS_TYPES}, ["number", "team", "points"])
    where = [_from_path(pattern, "league").alias("league"), _from_path(pattern, "season").cast("int").alias("season"), _from_path(pattern, "split").alias("split")]
    return rows.select(*where, *[_typed(F.col(c), kind).alias(c) for c, kind in STANDINGS_TYPES.items()])


def read_player_xg_csv(spark: SparkSession, path: str, pattern: str = PLAYERS_PATH) -> DataFrame:
    """Rows of all semicolon-separated expected-goals player files; numbers stay text for the cleaning jobs.

    Empty fields are '' here, as the cleaning rules read a blank number as 0.
    """
    rows = read_delimited(spark, path, ";", {c: c for c in PLAYER_XG_COLUMNS}, ["player", "team", "xG"])
    text = [F.coalesce(c, F.lit("")).alias(c) for c in PLAYER_XG_COLUMNS]
    return rows.select(_from_path(pattern, "league").alias("league"), _from_path(pattern, "season").cast("int").alias("season"), *text)


def read_documents(spark: SparkSession, path: str, schema: T.StructType, one_per_file: bool = False) -> DataFrame:
    """Read JSON Lines, or with ``one_per_file`` a document or an array of them per file, with a declared schema.

    A missing path gives an empty table of that schema, so an optional
    input does not fail the job.
    """
    try:
        return spark.read.schema(schema).option("multiLine", one_per_file).json(path)
    except Exception as e:  # an optional document that was never written
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
