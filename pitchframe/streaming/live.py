"""Streaming jobs that keep stored tables current as records arrive.

Both jobs read a file stream and merge each micro-batch into stored
Parquet tables with ``foreachBatch``:

* the batch touches a set of partitions (league-seasons, or months);
* the stored rows of those partitions and the batch are merged with the
  same rule as the batch job (latest record per game, or distinct rows);
* the merged partitions are checkpointed (which cuts the lineage to the
  stored table being overwritten) and written back with dynamic partition
  overwrite, and the derived table is recomputed for those partitions only.

The merge is idempotent, so a micro-batch replayed after a failure or a
restart leaves the same tables, and there is no watermark: a record that
arrives hundreds of days late still lands in its partition.

The stored tables are versioned by run: each run merges into its own
version folder, which its first micro-batch seeds with a copy of the newest
earlier version. Earlier versions are only read, and the stream's
checkpoint, which is shared by all runs, decides what is still to process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from pitchframe.operators import matches as M
from pitchframe.operators import standings as S
from pitchframe.plans.market import name_matches, value_by_date
from pitchframe.sources.sinks import replace_partitions, write_partitioned
from pitchframe.sources.tables import latest_version, output_dir, read_version, version_dir

LEAGUE_KEYS = ["competition_id", "season"]


def _own_version(spark: SparkSession, root: str, schema, partition_by: list[str]) -> tuple[str, DataFrame | None]:
    """This run's version folder of the table kept below ``root``, and its rows.

    On the run's first use the newest earlier version, if any, is copied
    into the new folder, so later merges only replace partitions of a folder
    this run made.
    """
    path = version_dir(spark, root)
    own = read_version(spark, path, schema)
    if own is None:
        earlier = latest_version(spark, root, schema)
        if earlier is not None:
            write_partitioned(earlier, path, partition_by)
            own = read_version(spark, path, schema)
    return path, own


TABLE_COLUMNS = [
    "competition_id", "season", "club_id", "position", "played", "wins", "draws", "losses",
    "goals_for", "goals_against", "goal_diff", "points",
]

TABLE_SCHEMA = "competition_id string, season int, club_id long, " + ", ".join(f"{c} int" for c in TABLE_COLUMNS[3:])
VALUE_SCHEMA = "date date, total_value decimal(28,2), players int, month date"
TABLE_SCHEMA_STRUCT = StructType(
    [StructField("competition_id", StringType()), StructField("season", IntegerType()), StructField("club_id", LongType())]
    + [StructField(c, IntegerType()) for c in TABLE_COLUMNS[3:]]
)
VALUE_SCHEMA_STRUCT = StructType([
    StructField("date", DateType()), StructField("total_value", DecimalType(28, 2)),
    StructField("players", IntegerType()), StructField("month", DateType()),
])


def _drop_emptied(spark: SparkSession, path: str, touched: DataFrame, written: DataFrame, schema) -> None:
    """Remove the rows of touched league-seasons that the merge left empty.

    Dynamic partition overwrite only replaces partitions that receive rows;
    a league-season whose last game moved elsewhere is cleared here. This
    is rare, so the full rewrite it needs runs only when it happens.
    """
    emptied = touched.join(written.select(*LEAGUE_KEYS).distinct(), LEAGUE_KEYS, "left_anti")
    if not emptied.limit(1).count():
        return
    old = read_version(spark, path, schema)
    if old is not None:
        keep = old.join(emptied, LEAGUE_KEYS, "left_anti").checkpoint()
        keep.write.mode("overwrite").partitionBy(*LEAGUE_KEYS).parquet(path)


def merge_games_batch(batch: DataFrame, games_root: str, standings_root: str) -> None:
    """Merge one batch of game records into the current-games table and refresh the
    league tables of the league-seasons it touches."""
    spark = batch.sparkSession
    batch = batch.cache()
    games_path, stored = _own_version(spark, games_root, batch.schema, LEAGUE_KEYS)
    standings_path, _ = _own_version(spark, standings_root, TABLE_SCHEMA_STRUCT, LEAGUE_KEYS)
    keys = batch.select(*LEAGUE_KEYS)
    if stored is not None:
        moved = stored.join(batch.select("game_id").distinct(), "game_id", "left_semi").select(*LEAGUE_KEYS)
        keys = keys.unionByName(moved)
    keys = keys.distinct().checkpoint()
    rows = batch
    if stored is not None:
        rows = stored.join(keys, LEAGUE_KEYS, "left_semi").unionByName(batch)
    merged = M.current_games(rows).select(*batch.columns).checkpoint()
    replace_partitions(merged, games_path, LEAGUE_KEYS)
    _drop_emptied(spark, games_path, keys, merged, batch.schema)
    leagues = merged.filter(F.col("competition_type") == "domestic_league")
    tm = M.team_matches(leagues, missing_score="drop")
    table = S.rank_table(S.table_from_matches(tm, LEAGUE_KEYS), LEAGUE_KEYS).select(*TABLE_COLUMNS)
    replace_partitions(table, standings_path, LEAGUE_KEYS)
    _drop_emptied(spark, standings_path, keys, table, table.schema)
    batch.unpersist()


def table_stream(spark: SparkSession, base: str, name: str, schema: StructType, files_per_batch: int = 16) -> DataFrame:
    """Stream a delivered table, which is one Parquet file or a folder of them.

    A pattern finds both; a plain path to a single file is not accepted for
    streams.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")


def run_live_standings(games_stream: DataFrame, out: str, available_now: bool = True):
    """Start the stream that keeps league tables current; returns the streaming query."""
    writer = (
        games_stream.writeStream.foreachBatch(
            lambda df, epoch: merge_games_batch(df, f"{out}/current_games", f"{out}/standings")
        )
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def live_league_standings(spark: SparkSession, base: str) -> DataFrame:
    """League tables kept current from the game records as they arrive.

    The games table is read as a file stream; after every record has been
    processed the stored tables equal the batch league standings. Each call
    streams into its run's own folder, so it covers the whole input; a
    caller that keeps tables current across restarts passes a lasting folder
    to :func:`run_live_standings` instead.
    """
    out = output_dir(spark, "live_league_standings", base)
    schema = spark.read.parquet(f"{base.rstrip('/')}/games.parquet").schema
    stream = table_stream(spark, base, "games", schema)
    q = run_live_standings(stream, out)
    q.awaitTermination()
    return stored_standings(spark, out)


def stored_standings(spark: SparkSession, out: str) -> DataFrame:
    """The newest stored league tables of a live-standings job writing below ``out``."""
    table = latest_version(spark, f"{out}/standings", TABLE_SCHEMA_STRUCT)
    if table is None:
        return spark.createDataFrame([], TABLE_SCHEMA_STRUCT)
    return table.select(*TABLE_COLUMNS)


def merge_values_batch(batch: DataFrame, pattern: str, rows_root: str, totals_root: str) -> None:
    """Merge one batch of valuations into the stored matching rows and refresh the per-date
    totals of the months it touches."""
    spark = batch.sparkSession
    m = batch.filter(name_matches("current_club_name", pattern) & F.col("date").isNotNull())
    m = m.withColumn("month", F.trunc("date", "month")).cache()
    months = m.select("month").distinct()
    rows_path, stored = _own_version(spark, rows_root, m.schema, ["month"])
    totals_path, _ = _own_version(spark, totals_root, VALUE_SCHEMA_STRUCT, ["month"])
    rows = m if stored is None else stored.join(months, "month", "left_semi").unionByName(m)
    merged = rows.distinct().checkpoint()
    replace_partitions(merged, rows_path, ["month"])
    totals = value_by_date(merged.drop("month"), pattern).withColumn("month", F.trunc("date", "month"))
    replace_partitions(totals, totals_path, ["month"])
    m.unpersist()


def run_live_values(valuations_stream: DataFrame, pattern: str, out: str, available_now: bool = True):
    """Start the stream that keeps squad values current; returns the streaming query.

    ``out`` keeps the stream's checkpoint, so a later run goes on where this one stopped.
    """
    writer = valuations_stream.writeStream.foreachBatch(
        lambda df, epoch: merge_values_batch(df, pattern, f"{out}/rows", f"{out}/totals")
    ).option("checkpointLocation", f"{out}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stored_values(spark: SparkSession, out: str) -> DataFrame:
    """The newest stored squad values of a live job writing below ``out``."""
    totals = latest_version(spark, f"{out}/totals", VALUE_SCHEMA_STRUCT)
    if totals is None:
        totals = spark.createDataFrame([], VALUE_SCHEMA_STRUCT)
    return totals.select("date", "total_value", "players")


def live_squad_value(spark: SparkSession, base: str, pattern: str = "Vallmar") -> DataFrame:
    """Per-date squad value of a club-name pattern kept current as valuation records arrive.

    Each call covers the whole table in its own folder; a caller that keeps
    values current across restarts passes a lasting folder to
    :func:`run_live_values` instead.
    """
    out = output_dir(spark, "live_squad_value", base, pattern)
    schema = spark.read.parquet(f"{base.rstrip('/')}/valuations.parquet").schema
    run_live_values(table_stream(spark, base, "valuations", schema), pattern, out).awaitTermination()
    return stored_values(spark, out)
