"""Squad jobs on small made-up tables."""

from __future__ import annotations

from pitchframe.plans import payloads
from pitchframe.sources.tables import read_table


def test_expected_goals_tables_keep_league_seasons_of_earlier_fetches(spark, small_dir, scratch_dir):
    pages = read_table(spark, small_dir, "payloads")
    seasons = {(r.league, r.season) for r in payloads.xg_league_tables(spark, small_dir).select("league", "season").distinct().collect()}
    league = min(seasons)[0]
    pages.write.parquet(f"{scratch_dir}/payloads.parquet")
    payloads.xg_league_tables(spark, scratch_dir)
    pages.filter(pages["league"] == league).write.mode("overwrite").parquet(f"{scratch_dir}/payloads.parquet")
    spark.catalog.refreshByPath(scratch_dir)
    again = payloads.xg_league_tables(spark, scratch_dir)
    assert {(r.league, r.season) for r in again.select("league", "season").distinct().collect()} == seasons
