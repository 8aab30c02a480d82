"""Column helpers: name folding, positions, matchdays, number cleaning, nationalities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchframe.functions.columns import (
    classify_position,
    clean_position,
    count_text,
    fold_name,
    matchday_of,
    primary_team,
    rate_text,
    season_of,
)
from pitchframe.operators.players import parse_nationalities


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_fold_name_examples(spark):
    got = one_col(spark, [" Søren Vélez ", "Weiß", "İlkın", None, "ÆRØ Łódź", "Jean-Luc  Ðoe", "\tAna "], fold_name)
    assert got == ["soren velez", "weiss", "ilkın", "", "aero lodz", "jean-luc  doe", "ana"]


def test_fold_name_is_idempotent_and_ignores_case_and_accents(spark):
    names = ["Müller", "MÜLLER", "muller", "Çağlar Söyüncü", "Þór Œuvre", "Ŋoma"]
    df = spark.createDataFrame([(n,) for n in names], "x string")
    rows = df.select(fold_name(F.col("x")).alias("k"), fold_name(fold_name(F.col("x"))).alias("kk")).collect()
    assert all(r.k == r.kk for r in rows)
    assert rows[0].k == rows[1].k == rows[2].k == "muller"
    assert rows[3].k == "caglar soyuncu"
    assert rows[4].k == "thor oeuvre"
    assert rows[5].k == "noma"


def test_fold_name_removes_accents_of_other_scripts(spark):
    assert one_col(spark, ["Άρης", "Андрій"], fold_name) == ["αρης", "андріи"]


def test_classify_position(spark):
    got = one_col(spark, ["MF,FW", "DF,MF", "MF,DF", "GK", " df ", "FW,GK", None, ""], classify_position)
    assert got == ["F", "D", "M", "G", "D", "G", "M", "M"]


def test_clean_position(spark):
    assert one_col(spark, [" g ", "d", "X", None, "F"], clean_position) == ["G", "D", "M", "M", "F"]


def test_matchday(spark):
    got = one_col(spark, ["12. Matchday", "7", "Matchday 7", "Group Stage", None, "3.", " 5 . Matchday"], matchday_of)
    assert got == [12, 7, None, None, None, 3, 5]


def test_count_and_rate_text(spark):
    # Rates round half-even on the written decimal digits: 2.675 -> 2.68, 0.125 -> 0.12.
    values = ["", "3", "2.0", "2.7", "-1.5", "n/a", " 4 ", None]
    assert one_col(spark, values, count_text) == [0, 3, 2, 2, -1, None, 4, None]
    assert one_col(spark, ["", "1.005", "2.675", "x", "0.125"], rate_text) == [0.0, 1.0, 2.68, None, 0.12]


def test_season_of(spark):
    df = spark.createDataFrame([("2024-06-30",), ("2024-07-01",), (None,)], "d string")
    got = [r[0] for r in df.select(season_of(F.to_date("d"))).collect()]
    assert got == [2023, 2024, None]


def test_primary_team(spark):
    assert one_col(spark, ["Alder, Birch", " Oak ", "A,B,C"], primary_team) == ["Alder", "Oak", "A"]


def test_parse_nationalities(spark):
    # Invented lookup rows for the test.
    codes = spark.createDataFrame(
        [("ESP", "es", "Spain"), ("ENG", "gb-eng", "England"), ("SCO", "gb-sct", "Scotland")],
        "code string, flag string, country string",
    )
    df = spark.createDataFrame(
        [("es ESP",), ("eng ENG",), ("gb-sct SCO",), ("ESP",), (None,), ("xk KOS",), ("zzz ZZZ",)], "nation string"
    )
    got = {r.nation: (r.flag, r.country) for r in parse_nationalities(df, "nation", codes).collect()}
    assert got["es ESP"] == ("ES", "Spain")
    assert got["eng ENG"] == ("EN", "England")
    assert got["gb-sct SCO"] == ("GB-SCT", "Scotland")
    assert got["ESP"] == ("", "")
    assert got[None] == ("", "")
    assert got["xk KOS"] == ("XK", "KOS")
    assert got["zzz ZZZ"] == ("ZZ", "ZZZ")


@pytest.mark.parametrize("text", ["", "   "])
def test_blank_counts_are_zero(spark, text):
    assert one_col(spark, [text], count_text) == [0]
