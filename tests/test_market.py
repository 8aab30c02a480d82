"""Squad values, latest player values and transfer views on invented rows."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal

from pitchframe.plans import market as MK
from tests.helpers import plan_text

VAL_SCHEMA = (
    "player_id long, date date, market_value_in_eur decimal(18,2), current_club_id long, "
    "current_club_name string, recorded_at timestamp"
)
TR_SCHEMA = (
    "player_id long, transfer_date date, transfer_season string, from_club_id long, to_club_id long, "
    "from_club_name string, to_club_name string, transfer_fee decimal(18,2), market_value_in_eur decimal(18,2), "
    "player_name string"
)


def vals(spark):
    # Invented valuations: repeats, a null value, an undated row and a similarly named club.
    t = datetime(2025, 1, 1)
    rows = [
        (1, date(2025, 1, 1), Decimal("10.00"), 1, "FC Alder", t),
        (1, date(2025, 1, 1), Decimal("10.00"), 1, "FC Alder", t),
        (2, date(2025, 1, 1), None, 1, "FC Alder", t),
        (3, date(2025, 1, 1), Decimal("5.00"), 2, "FC Alder B", t),
        (4, date(2025, 1, 1), Decimal("7.00"), 3, "Birch", t),
        (1, date(2025, 2, 1), Decimal("12.00"), 1, "FC Alder", t),
        (1, None, Decimal("99.00"), 1, None, datetime(2025, 3, 1)),
        (2, date(2025, 2, 1), None, 1, "FC Alder", t),
    ]
    return spark.createDataFrame(rows, VAL_SCHEMA)


def test_value_by_date_counts_repeats_once_and_carries_nothing(spark):
    got = {r.date: (r.total_value, r.players) for r in MK.value_by_date(vals(spark), "Alder").collect()}
    assert got == {date(2025, 1, 1): (Decimal("15.00"), 3), date(2025, 2, 1): (Decimal("12.00"), 2)}


def test_latest_values_pick_columns_separately(spark):
    got = {r.player_id: r for r in MK.latest_values(vals(spark), "Alder").collect()}
    assert got[1].date == date(2025, 2, 1)
    assert got[1].market_value_in_eur == Decimal("12.00")
    assert got[2].market_value_in_eur is None
    assert 4 not in got


def test_transfers_direction_and_balance(spark):
    # Invented moves: a reserve-to-first-team move, unknown and free fees, an exact repeat.
    rows = [
        (1, date(2025, 7, 1), "25/26", 5, 1, "Birch", "FC Alder", Decimal("10.00"), None, "Ana"),
        (1, date(2025, 7, 1), "25/26", 5, 1, "Birch", "FC Alder", Decimal("10.00"), None, "Ana"),
        (2, date(2025, 8, 1), "25/26", 1, 6, "FC Alder", "Cedar", Decimal("4.00"), None, "Ben"),
        (3, date(2025, 8, 2), "25/26", 2, 1, "FC Alder B", "FC Alder", Decimal("0.00"), None, "Cy"),
        (4, date(2024, 8, 2), "24/25", 1, 7, "FC Alder", "Dune", None, None, "Di"),
        (5, date(2024, 8, 2), "24/25", 8, 9, "Elm", "Fir", Decimal("1.00"), None, "Ed"),
    ]
    t = spark.createDataFrame(rows, TR_SCHEMA)
    moves = {r.player_id: r.direction for r in MK.transfers_of(t, "Alder").collect()}
    assert moves == {1: "IN", 2: "OUT", 3: "IN", 4: "OUT"}
    assert MK.transfers_of(t, "Alder").count() == 4
    bal = {r.transfer_season: r for r in MK.balance(t, "Alder").collect()}
    assert (bal["25/26"].spent, bal["25/26"].received, bal["25/26"].net) == (Decimal("10.00"), Decimal("4.00"), Decimal("-6.00"))
    assert (bal["24/25"].spent, bal["24/25"].received, bal["24/25"].unknown_fees) == (Decimal("0.00"), Decimal("0.00"), 1)
    assert (bal[None].spent, bal[None].received, bal[None].unknown_fees) == (Decimal("10.00"), Decimal("4.00"), 1)


def brute_value_trend(rows, stale):
    """Month-by-month replay of the trend rule over plain Python rows."""

    def month_index(d):
        return d.year * 12 + d.month - 1

    valid = [r for r in rows if r[1] is not None and r[2] is not None and r[2] >= 0]
    dated = [r[1] for r in rows if r[1] is not None]
    horizon = month_index(max(dated)) + 1
    last = {}
    for r in valid:
        key = (r[0], month_index(r[1]))
        rank = (r[1], r[5], r[2], r[3])
        if key not in last or rank > last[key][0]:
            last[key] = (rank, r[3], r[2])
    by_player = {}
    for (player, m), (_, club, value) in last.items():
        by_player.setdefault(player, []).append((m, club, value))
    out = {}
    for months in by_player.values():
        months.sort()
        for i, (m, club, value) in enumerate(months):
            nxt = months[i + 1][0] if i + 1 < len(months) else horizon
            for k in range(m, min(nxt, m + stale, horizon)):
                total, n = out.get((club, k), (Decimal("0"), 0))
                out[(club, k)] = (total + value, n + 1)
    return {(club, date(k // 12, k % 12 + 1, 1)): v for (club, k), v in out.items()}


def test_value_trend_equals_month_by_month_replay(spark):
    # Invented valuations: two in one month, a repeat, a move, a long gap, null and negative values.
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 6, 1)
    rows = [
        (1, date(2024, 1, 5), Decimal("10.00"), 1, "Alder", t1),
        (1, date(2024, 1, 20), Decimal("11.00"), 1, "Alder", t1),
        (1, date(2024, 1, 20), Decimal("11.00"), 1, "Alder", t1),
        (1, date(2024, 4, 2), Decimal("15.00"), 2, "Birch", t1),
        (2, date(2024, 1, 9), Decimal("3.00"), 1, "Alder", t2),
        (2, date(2024, 1, 9), Decimal("4.00"), 1, "Alder", t1),
        (2, date(2025, 9, 1), Decimal("6.00"), 1, "Alder", t1),
        (3, date(2024, 2, 1), None, 2, "Birch", t1),
        (3, date(2024, 3, 1), Decimal("-1.00"), 2, "Birch", t1),
        (3, None, Decimal("50.00"), 2, "Birch", t1),
        (4, date(2025, 12, 30), Decimal("8.00"), 2, None, t1),
    ]
    df = spark.createDataFrame(rows, VAL_SCHEMA)
    for stale in (1, 3, 12):
        got = {(r.current_club_id, r.month): (r.total_value, r.players) for r in MK.value_trend(df, stale).collect()}
        assert got == brute_value_trend(rows, stale)
    got = {(r.current_club_id, r.month): r for r in MK.value_trend(df, 12).collect()}
    assert got[(1, date(2024, 1, 1))].total_value == Decimal("14.00")
    assert got[(1, date(2024, 4, 1))].players == 1
    assert (1, date(2025, 1, 1)) not in got
    assert max(m for _, m in got) == date(2025, 12, 1)


def test_value_trend_is_unchanged_by_repartitioning(spark, small_dir):
    v = spark.read.parquet(f"{small_dir}/valuations.parquet")
    a = MK.value_trend(v).collect()
    b = MK.value_trend(v.repartition(7, "date")).collect()
    assert sorted(a) == sorted(b)


def test_net_by_club_counts_both_sides_of_each_move(spark):
    # Invented moves: an exact repeat, an unknown fee and a club that both buys and sells.
    rows = [
        (1, date(2025, 7, 1), "25/26", 5, 1, "Birch ", "Alder", Decimal("10.00"), None, "Ana"),
        (1, date(2025, 7, 1), "25/26", 5, 1, "Birch ", "Alder", Decimal("10.00"), None, "Ana"),
        (2, date(2025, 8, 1), "25/26", 1, 6, "Alder FC", "Cedar", Decimal("4.00"), None, "Ben"),
        (3, date(2025, 8, 2), "25/26", 7, 1, "Dune", "Alder", None, None, "Cy"),
        (4, date(2024, 8, 2), "24/25", 1, 5, "Alder", "Birch", Decimal("0.00"), None, "Di"),
    ]
    got = {(r.club_id, r.transfer_season): r for r in MK.net_by_club(spark.createDataFrame(rows, TR_SCHEMA)).collect()}
    a = got[(1, "25/26")]
    assert (a.spent, a.received, a.net) == (Decimal("10.00"), Decimal("4.00"), Decimal("-6.00"))
    assert (a.arrivals, a.departures, a.unknown_fees, a.club_name) == (2, 1, 1, "Alder")
    assert got[(5, "25/26")].club_name == "Birch"
    assert got[(5, "25/26")].received == Decimal("10.00")
    assert got[(7, "25/26")].received == Decimal("0.00")
    assert (got[(5, "24/25")].arrivals, got[(5, "24/25")].spent) == (1, Decimal("0.00"))
    assert len(got) == 6


def test_transfer_balance_without_matches_has_the_overall_row(spark, small_dir):
    row = MK.transfer_balance(spark, small_dir, "no such club").collect()
    assert [tuple(r) for r in row] == [(None, 0, 0, 0, 0)]


def test_fees_are_compared_with_the_last_value_before_the_move(spark):
    # Invented moves: repeated, before any valuation, undated, and of an unknown player.
    def move(player, day, fee):
        return (player, day, "24/25", 1, 2, "Alder", "Birch", fee, None, "Ana")

    early, late = datetime(2025, 1, 1), datetime(2025, 2, 1)
    values = [
        (1, date(2025, 1, 1), Decimal(10), 1, "Alder", early), (1, date(2025, 1, 1), Decimal(8), 1, "Alder", late),
        (1, date(2025, 3, 1), Decimal(99), 1, "Alder", early), (1, date(2025, 1, 5), None, 1, "Alder", late),
        (None, date(2025, 1, 1), Decimal(7), 1, "Alder", early),
    ]
    moves = [
        move(1, date(2025, 1, 6), Decimal(20)), move(1, date(2025, 1, 6), Decimal(20)), move(1, date(2024, 1, 1), Decimal(0)),
        move(1, date(2025, 3, 1), None), move(1, None, Decimal(5)), move(None, date(2025, 2, 1), Decimal(5)),
    ]
    rows = MK.fee_premiums(spark.createDataFrame(moves, TR_SCHEMA), spark.createDataFrame(values, VAL_SCHEMA)).collect()
    got = {(r.player_id, r.transfer_date): (r.value_date, r.value, r.premium) for r in rows}
    assert len(rows) == 5
    assert got == {
        (1, date(2025, 1, 6)): (date(2025, 1, 1), 8, 12), (1, date(2024, 1, 1)): (None, None, None),
        (1, date(2025, 3, 1)): (date(2025, 3, 1), 99, None), (1, None): (None, None, None), (None, date(2025, 2, 1)): (None, None, None),
    }


def test_valuations_reach_the_fee_comparison_as_player_day_and_value(spark):
    # Invented valuations of one day: the latest record counts, then the highest value; a record without a time is the oldest.
    t = datetime(2025, 1, 1)
    values = [(1, date(2025, 1, 1), Decimal(v), 1, "Alder", at) for v, at in ((30, None), (9, t), (10, t), (10, t))]
    move = (1, date(2025, 1, 1), "24/25", 1, 2, "Alder", "Birch", Decimal(12), None, None)
    got = MK.fee_premiums(spark.createDataFrame([move], TR_SCHEMA), spark.createDataFrame(values, VAL_SCHEMA))
    (dealt,) = [step for step in plan_text(got).split("\n\n") if ") Exchange" in step and "spread" in step]
    columns = re.findall(r"(\w+)#", dealt.split("Arguments")[0])
    assert columns == ["player_id", "day", "move", "spread", "value"]
    assert [tuple(r) for r in got.collect()] == [(1, None, date(2025, 1, 1), 1, 2, 12, date(2025, 1, 1), 10, 2)]
