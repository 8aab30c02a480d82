"""Incremental tables, stored-table refresh and document round trips."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from pitchframe.plans import feed_tables as FT
from pitchframe.plans import games as G
from pitchframe.plans import market as MK
from pitchframe.sources import tables as TB
from pitchframe.sources.partitions import read_groups
from pitchframe.sources.sinks import write_partitioned
from pitchframe.streaming import live

from .helpers import bag
from .test_matches import GAMES_SCHEMA, game, games_df


def test_live_standings_survive_restart_and_corrections(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    first = [game(1, 10, 20, 1, 0, md=1), game(2, 20, 30, 2, 2, md=1), game(3, 30, 10, 0, 1, md=2)]
    # Later arrivals: a corrected score for game 1 and a record for an old game that arrives late.
    second = [game(1, 10, 20, 0, 3, md=1, at=9), game(4, 10, 30, 5, 0, md=3, season=2023), game(2, 20, 30, 2, 2, md=1)]
    games_df(spark, first).coalesce(1).write.parquet(f"{landing}/batch=1")
    schema = spark.read.parquet(f"{landing}/batch=1").schema

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        live.run_live_standings(stream, out).awaitTermination()
        return live.stored_standings(spark, out).collect()

    run()
    games_df(spark, second).coalesce(1).write.parquet(f"{landing}/batch=2")
    after_restart = run()
    again = run()
    expected = G.competition_tables(games_df(spark, first + second), "domestic_league").collect()
    assert bag(after_restart) == bag(expected)
    assert bag(again) == bag(expected)


def test_live_squad_value_matches_batch(spark, small_dir):
    got = live.live_squad_value(spark, small_dir).collect()
    want = MK.squad_value_history(spark, small_dir).collect()
    assert bag(got) == bag(want)


def test_live_jobs_read_tables_stored_as_folders(spark, small_dir, scratch_dir):
    for name in ("games", "valuations"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    values = live.live_squad_value(spark, scratch_dir)
    assert live.live_squad_value(spark, scratch_dir, "no such club").count() == 0
    assert bag(values.collect()) == bag(MK.squad_value_history(spark, small_dir).collect())
    got = live.live_league_standings(spark, scratch_dir).collect()
    assert got and bag(got) == bag(live.live_league_standings(spark, small_dir).collect())


def standings_batch(spark, ts, league, teams):
    """Invented standings rows of one fetch: one league, season 2025, the listed teams in order."""
    rows = [
        (league, 2025, "table", datetime(2026, 3, ts), i + 1, t, 1, 1, 0, 0, 1, 0, 3, 1.0, 1.0, 0.5, 2.0)
        for i, t in enumerate(teams)
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(FT.UPSERT_COLUMNS, [
        "string", "int", "string", "timestamp", "int", "string", "int", "int", "int", "int", "int", "int", "int",
        "double", "double", "double", "double"])))


def stored_teams(spark, root):
    rows = read_groups(spark, root, standings_batch(spark, 1, "L0", []).schema, ["league", "season"]).collect()
    return sorted((r.league, r.team) for r in rows)


def test_upsert_replaces_whole_league_seasons_and_ignores_older_batches(spark, scratch_dir):
    root = f"{scratch_dir}/standings"
    FT.apply_standings_batch(standings_batch(spark, 1, "L1", ["A", "B", "C"]), root)
    FT.apply_standings_batch(standings_batch(spark, 1, "L2", ["X"]), root)
    FT.apply_standings_batch(standings_batch(spark, 8, "L1", ["A", "B"]), root)
    FT.apply_standings_batch(standings_batch(spark, 8, "L1", ["A", "B"]), root)
    FT.apply_standings_batch(standings_batch(spark, 2, "L1", ["Old"]), root)
    FT.apply_standings_batch(standings_batch(spark, 2, "L1", []).limit(0), root)
    assert stored_teams(spark, root) == [("L1", "A"), ("L1", "B"), ("L2", "X")]


def test_a_batch_writes_only_what_changed_and_leaves_earlier_results_readable(spark, scratch_dir):
    root = f"{scratch_dir}/standings"

    def files():
        return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(root) for f in fs}

    assert stored_teams(spark, root) == []
    both = standings_batch(spark, 1, "L 1/%é", ["A", "B"]).union(standings_batch(spark, 1, "L2", ["X"]))
    assert FT.apply_standings_batch(both, root) == 2
    first, before = read_groups(spark, root, both.schema, ["league", "season"]), files()
    assert FT.apply_standings_batch(both, root) == 0 and files() == before
    assert FT.apply_standings_batch(standings_batch(spark, 4, "L2", ["Y"]).union(standings_batch(spark, 1, "L 1/%é", ["A", "B"])), root) == 1
    after = files()
    assert {f: after[f] for f in before} == before
    new_rows = [f for f in after if f not in before and "/rows/" in f and f.endswith(".parquet")]
    assert len(new_rows) == 1 and "league=L2" in new_rows[0]
    assert stored_teams(spark, root) == [("L 1/%é", "A"), ("L 1/%é", "B"), ("L2", "Y")]
    assert sorted(r.team for r in first.collect()) == ["A", "B", "X"]


def test_stored_standings_of_two_calls_stay_readable(spark, small_dir):
    first = FT.upsert_standings(spark, small_dir)
    second = FT.upsert_standings(spark, small_dir)
    assert first.count() and bag(first.collect()) == bag(second.collect())


def test_live_squad_value_goes_on_after_a_stop(spark, scratch_dir):
    """Invented valuations that arrive in two deliveries; the second run reads only the new one."""
    rows = [(1, "2025-08-01", 5.0, 1, "Vallmar B"), (2, "2025-08-01", 7.0, 1, "Vallmar"), (3, "2025-09-01", 1.0, 2, "Alder")]
    cols = "player_id long, date string, market_value_in_eur double, current_club_id long, current_club_name string"
    made = spark.createDataFrame(rows, cols).withColumn("date", F.to_date("date")).withColumn("market_value_in_eur", F.col("market_value_in_eur").cast("decimal(18,2)"))

    def run():
        stream = spark.readStream.schema(made.schema).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/in")
        query = live.run_live_values(stream, "Vallmar", f"{scratch_dir}/out")
        query.awaitTermination()
        values = {str(r.date): (float(r.total_value), r.players) for r in live.stored_values(spark, f"{scratch_dir}/out").collect()}
        return values, sum(p.numInputRows for p in query.recentProgress)

    made.filter("player_id = 1").write.parquet(f"{scratch_dir}/in/one")
    assert run() == ({"2025-08-01": (5.0, 1)}, 1)
    made.filter("player_id > 1").write.parquet(f"{scratch_dir}/in/two")
    assert run()[0] == {"2025-08-01": (12.0, 2)}
    assert run() == ({"2025-08-01": (12.0, 2)}, 0)


def test_league_documents_round_trip(spark, small_dir):
    got = FT.export_league_documents(spark, small_dir).collect()
    want = FT.league_documents(FT.splits_table(spark, small_dir)).collect()
    assert bag(got) == bag(want)
    one = got[0].asDict(recursive=True)
    assert set(one["splits"]) == {"table", "home", "away"}
    positions = [r["position"] for r in one["splits"]["table"]]
    assert positions == sorted(positions)


def test_value_quantiles_rank_error(spark, small_dir):
    q = {(r.current_club_id, r.season): r for r in MK.value_quantiles(spark, small_dir).collect()}
    v = MK.clean_valuations(spark.read.parquet(f"{small_dir}/valuations.parquet")).filter("is_valid")
    groups = {}
    for r in v.select("current_club_id", "season", F.col("market_value_in_eur").cast("double").alias("x")).collect():
        groups.setdefault((r.current_club_id, r.season), []).append(r.x)
    for key, xs in groups.items():
        xs.sort()
        n = len(xs)
        assert q[key].rows == n
        for p, got in ((0.25, q[key].q25), (0.5, q[key].q50), (0.75, q[key].q75), (0.9, q[key].q90)):
            lo = sum(1 for x in xs if x < got)
            hi = sum(1 for x in xs if x <= got)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, p)


def test_written_tables_keep_partition_types(spark, small_dir):
    got = G.league_standings(spark, small_dir)
    assert dict(got.dtypes)["competition_id"] == "string"
    assert os.path.isdir(TB.shared_dir(spark))
    assert json.dumps(sorted(got.columns))


def test_number_of_files_follows_the_data_not_the_tasks(spark, scratch_dir):
    rows = spark.range(0, 900, 1, 32).selectExpr("id", "id % 9 AS part")
    write_partitioned(rows, f"{scratch_dir}/few", ["part"])
    stored = spark.read.parquet(f"{scratch_dir}/few")
    assert stored.count() == 900
    assert len(stored.inputFiles()) == 9
