"""Provider file readers, on invented CSV and JSON files written for the test."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import types as T

from pitchframe.sources import feeds


def write(path, text, bom=True, crlf=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if crlf:
        text = text.replace("\n", "\r\n")
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as f:
        f.write(text)


def test_read_stats_csv_binds_by_header(spark, scratch_dir):
    # Invented statistics rows; columns in an unusual order with quoted headers.
    write(f"{scratch_dir}/stats/p.csv",
          '"Squad","Player","G+A","Save%","Min","Nation","GA","Pos","Comp","Born"\n'
          'Alder,"Ana Vélez",3,,900,es ESP,,"MF,FW",es Premier,1999\n'
          'Alder,Ben Strøm,x,71.5,90.0,no NOR,4,GK,es Premier,2001\n')
    df = feeds.read_feed_csv(spark, f"{scratch_dir}/stats", "player_season_stats")
    rows = {r.player: r for r in df.collect()}
    assert {"squad", "player", "goals_assists", "save_pct", "season", "offsides"} <= set(df.columns)
    assert (rows["Ana Vélez"].goals_assists, rows["Ana Vélez"].minutes, rows["Ana Vélez"].pos) == (3, 900, "MF,FW")
    assert (rows["Ben Strøm"].goals_assists, rows["Ben Strøm"].save_pct, rows["Ben Strøm"].minutes) == (None, 71.5, 90)


def test_read_entity_csv_types(spark, scratch_dir):
    write(f"{scratch_dir}/tr/t.csv",
          "player_id,transfer_date,transfer_season,from_club_id,to_club_id,from_club_name,to_club_name,transfer_fee,market_value_in_eur,player_name\n"
          "1,2025-07-01,25/26,5,1,Birch,FC Alder,1000000.5,,Ana\n"
          "2,bad-date,25/26,1,6,FC Alder,Cedar,,200,Ben\n", bom=False)
    df = feeds.read_feed_csv(spark, f"{scratch_dir}/tr", "transfers")
    assert dict(df.dtypes)["transfer_fee"] == "decimal(18,2)"
    rows = {r.player_id: r for r in df.collect()}
    assert str(rows[1].transfer_date) == "2025-07-01" and rows[2].transfer_date is None
    assert rows[2].transfer_fee is None and float(rows[1].transfer_fee) == 1000000.5


def test_read_standings_csv_takes_league_season_and_split_from_the_path(spark, scratch_dir):
    header = "number;team;matches;wins;draws;loses;goals;ga;points;xG;NPxG;xGA;NPxGD;ppda;ppda_allowed;deep;deep_allowed;xPTS\n"
    write(f"{scratch_dir}/st/l1_2025_table.csv", header + '1;"Alder";2;2;0;0;5;1;6;3.456;3.1;1.005;2.0;8.1;;10;4;4.2\n')
    write(f"{scratch_dir}/st/l1_2025_home.csv", 'team;points;number;xG\n"Alder";3;1;2.0\n')
    df = feeds.read_standings_csv(spark, f"{scratch_dir}/st", r"(?P<league>\w+?)_(?P<season>\d+)_(?P<split>\w+)\.csv$")
    rows = {r.split: r for r in df.collect()}
    assert set(rows) == {"table", "home"}
    assert (rows["table"].league, rows["table"].season, rows["table"].xG, rows["table"].ppda_allowed) == ("l1", 2025, 3.456, None)
    assert (rows["home"].team, rows["home"].number, rows["home"].points, rows["home"].wins) == ("Alder", 1, 3, None)


def test_read_player_xg_keeps_text(spark, scratch_dir):
    write(f"{scratch_dir}/px/league=L1/season=2025/p.csv", "player;team;apps;min;goals;a;xG;xA\n Ana ;Alder,Birch;3;n/a;2.0;;0.5;0.1\n")
    r = feeds.read_player_xg_csv(spark, f"{scratch_dir}/px").first()
    assert (r.league, r.season, r.player, r.team, r.min, r.goals, r.a) == ("L1", 2025, " Ana ", "Alder,Birch", "n/a", "2.0", "")


def test_each_file_is_read_by_its_own_header(spark, scratch_dir):
    """Invented files of one feed: other column orders, a byte order mark, and text with every sign that has a meaning."""
    odd = 'Birch; "the\nsecond", \\ and \\" + 100%'
    cell = '"' + odd.replace('"', '""') + '"'
    write(f"{scratch_dir}/tr/new folder/a.csv", f"player_id,transfer_date,from_club_name,to_club_name,transfer_fee\n9007199254740993,2025-07-01,{cell},FC Alder,1.5\n", bom=False, crlf=False)
    write(f"{scratch_dir}/tr/b.csv", f'"transfer_fee","to_club_name","unknown","transfer_date","player_id"\n"free",{cell},x,"2025-07-02","2"\n,,,,3\n', crlf=False)
    rows = {r.player_id: r for r in feeds.read_feed_csv(spark, f"{scratch_dir}/tr", "transfers").collect()}
    assert set(rows) == {9007199254740993, 2, 3}
    first, second, third = rows[9007199254740993], rows[2], rows[3]
    assert (first.from_club_name, first.to_club_name, float(first.transfer_fee)) == (odd, "FC Alder", 1.5)
    assert (second.to_club_name, second.transfer_fee, str(second.transfer_date), second.from_club_name) == (odd, None, "2025-07-02", None)
    assert (third.to_club_name, third.transfer_date, third.player_name) == (None, None, None)


def test_headers_are_found_without_scanning_files_that_begin_with_them(spark, scratch_dir):
    # Invented files: plain with a byte order mark, in a folder with a space and a percent sign, compressed, and with a note above the header.
    write(f"{scratch_dir}/px/a.csv", "Player;team;xG\nAna;Alder;0.5\n")
    write(f"{scratch_dir}/px/5% new/b.csv", "xG;team;player\n0.5;Alder;Ben\n", bom=False, crlf=False)
    with gzip.open(f"{scratch_dir}/px/c.csv.gz", "wt", encoding="utf-8") as f:
        f.write("xG;team;player\n0.5;Alder;Cy\n")

    def headers(group):
        spark.sparkContext.setJobGroup(group, "headers of delivered files")
        try:
            found = feeds.file_headers(spark, f"{scratch_dir}/px", ";", ["player", "team", "xG"])
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return {names: len(files) for names, files in found.items()}, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert headers(f"{scratch_dir}/begin") == ({("Player", "team", "xG"): 1, ("xG", "team", "player"): 2}, 0)
    assert {r.player for r in feeds.read_player_xg_csv(spark, f"{scratch_dir}/px").collect()} == {"", "Ben", "Cy"}
    write(f"{scratch_dir}/px/d.csv", "delivered today\nteam;player;xG\nAlder;Di;0.5\n")
    found, jobs = headers(f"{scratch_dir}/later")
    assert found == {("Player", "team", "xG"): 1, ("xG", "team", "player"): 2, ("team", "player", "xG"): 1} and jobs > 0


def test_a_file_without_header_is_reported(spark, scratch_dir):
    write(f"{scratch_dir}/px/a.csv", "player;team;xG\nAna;Alder;0.5\n")
    write(f"{scratch_dir}/px/b.csv", "Ben;Birch;0.5\n")
    with pytest.raises(ValueError, match="b.csv"):
        feeds.read_player_xg_csv(spark, f"{scratch_dir}/px")


def test_read_documents_and_missing_path(spark, scratch_dir):
    schema = T.StructType([T.StructField("league", T.StringType()), T.StructField("teams", T.MapType(T.StringType(), T.IntegerType()))])
    os.makedirs(f"{scratch_dir}/docs")
    with open(f"{scratch_dir}/docs/a.json", "w") as f:
        json.dump({"league": "L1", "teams": {"St. Alder": 3, "Birch": None}}, f, indent=2)
    got = feeds.read_documents(spark, f"{scratch_dir}/docs", schema, one_per_file=True).first()
    assert got.teams == {"St. Alder": 3, "Birch": None}
    assert feeds.read_documents(spark, f"{scratch_dir}/nothing", schema).count() == 0


def test_read_documents_takes_every_line(spark, scratch_dir):
    write(f"{scratch_dir}/lines/a.json", '{"league": "L1"}\n{"league": "L2"}\n{"league": "L3"}\n')
    schema = T.StructType([T.StructField("league", T.StringType())])
    assert sorted(r.league for r in feeds.read_documents(spark, f"{scratch_dir}/lines", schema).collect()) == ["L1", "L2", "L3"]
