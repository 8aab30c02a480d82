"""Jobs over market valuations and transfers.

Valuations is the largest table and one club may hold a large share of its
rows, so no job here groups or partitions by club alone: squad values group
by date, per-player picks group by player, and quantiles use a mergeable
sketch that is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import season_of, trim_ws
from pitchframe.sources.sinks import stored_table, write_partitioned
from pitchframe.sources.tables import output_dir, read_table

DEFAULT_PATTERN = "Vallmar"
DEFAULT_TRANSFER_SEASON = "25/26"


def name_matches(col: str, pattern: str) -> Column:
    """Case-sensitive match of ``pattern`` anywhere in ``col``; null never matches."""
    return F.coalesce(F.contains(F.col(col), F.lit(pattern)), F.lit(False))


# --- valuations ---------------------------------------------------------------------------

def clean_valuations(valuations: DataFrame) -> DataFrame:
    """Distinct valuation rows with ``season``, ``is_valid`` and a trimmed club name."""
    return typed_valuations(valuations.distinct())


def typed_valuations(valuations: DataFrame) -> DataFrame:
    """Valuation rows as delivered, repeats kept, with ``season``, ``is_valid`` and a trimmed club name.

    For jobs whose result does not change when a row repeats, this skips the
    full-row shuffle that removing repeats from the largest table costs.
    """
    return valuations.select(
        "player_id", "date", "market_value_in_eur", "current_club_id",
        trim_ws(F.col("current_club_name")).alias("current_club_name"), "recorded_at",
        season_of(F.col("date")).alias("season"),
        F.coalesce(
            F.col("date").isNotNull() & F.col("market_value_in_eur").isNotNull() & (F.col("market_value_in_eur") >= 0),
            F.lit(False),
        ).alias("is_valid"),
    )


INGEST_VALUATIONS_SQL = """
SELECT player_id, date, market_value_in_eur, current_club_id, trim(current_club_name) AS current_club_name,
       recorded_at, CAST(year(date) - CASE WHEN month(date) < 7 THEN 1 ELSE 0 END AS INTEGER) AS season,
       coalesce(date IS NOT NULL AND market_value_in_eur IS NOT NULL AND market_value_in_eur >= 0, false) AS is_valid
FROM (SELECT DISTINCT * FROM valuations)
"""


def ingest_valuations(spark: SparkSession, base: str) -> DataFrame:
    """Load valuations without repeats and store them by season in one write: valid rows
    under ``status=clean``, the rest under ``status=quarantine``."""
    out = output_dir(spark, "ingest_valuations", base)
    v = clean_valuations(read_table(spark, base, "valuations"))
    v = v.withColumn("status", F.when(F.col("is_valid"), "clean").otherwise("quarantine"))
    write_partitioned(v, out, ["status", "season"])
    return stored_table(v, out).drop("status")


SQUAD_VALUE_HISTORY_SQL = """
SELECT date, CAST(coalesce(sum(market_value_in_eur), 0) AS DECIMAL(28,2)) AS total_value,
       CAST(count(DISTINCT player_id) AS INTEGER) AS players
FROM (SELECT DISTINCT * FROM valuations)
WHERE contains(current_club_name, 'Vallmar') AND date IS NOT NULL
GROUP BY date
"""


def value_by_date(valuations: DataFrame, pattern: str) -> DataFrame:
    """Sum of values recorded on each date for matching club names; repeats count once.

    Only the players valued on a date count for it: nothing is carried
    forward from earlier dates.

    Rows are hash-partitioned by (date, player) once; removing repeats and
    the per-player step of the distinct count both reuse that partitioning,
    so only the small per-date partial sums shuffle again. (date, player) is
    fine-grained, so a club holding most of the rows still spreads evenly.
    """
    m = (
        valuations.filter(name_matches("current_club_name", pattern) & F.col("date").isNotNull())
        .repartition("date", "player_id")
        .distinct()
    )
    return m.groupBy("date").agg(
        F.coalesce(F.sum("market_value_in_eur"), F.lit(0)).cast("decimal(28,2)").alias("total_value"),
        F.count_distinct("player_id").cast("int").alias("players"),
    )


def squad_value_history(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per-date squad value of the clubs whose name contains ``pattern``."""
    return value_by_date(read_table(spark, base, "valuations"), pattern)


LATEST_PLAYER_VALUES_SQL = """
WITH m AS (SELECT * FROM valuations WHERE contains(current_club_name, 'Vallmar'))
SELECT player_id,
  last(date ORDER BY date NULLS LAST, recorded_at) FILTER (WHERE date IS NOT NULL) AS date,
  last(market_value_in_eur ORDER BY date NULLS LAST, recorded_at, market_value_in_eur) FILTER (WHERE market_value_in_eur IS NOT NULL) AS market_value_in_eur,
  last(current_club_id ORDER BY date NULLS LAST, recorded_at, current_club_id) FILTER (WHERE current_club_id IS NOT NULL) AS current_club_id,
  last(current_club_name ORDER BY date NULLS LAST, recorded_at, current_club_name) FILTER (WHERE current_club_name IS NOT NULL) AS current_club_name
FROM m GROUP BY player_id
"""


def latest_values(valuations: DataFrame, pattern: str) -> DataFrame:
    """Per player, the last non-null value of each column in (date, recorded_at) order,
    undated rows last. Columns are picked separately, so a row can mix dates."""
    m = valuations.filter(name_matches("current_club_name", pattern))
    cols = ["date", "market_value_in_eur", "current_club_id", "current_club_name"]

    def last_known(c: str) -> Column:
        order = F.struct(F.col("date").isNull(), F.col("date"), F.col("recorded_at"), F.col(c))
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)

    return m.groupBy("player_id").agg(*[last_known(c) for c in cols])


def latest_player_values(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Most recent known value of each valuation column for every player of matching clubs."""
    return latest_values(read_table(spark, base, "valuations"), pattern)


def value_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of valid values per club and season.

    ``percentile_approx`` keeps a mergeable sketch per group, combined
    map-side, so a club holding a large share of rows does not concentrate
    its raw values in one task. Rank error is at most ``rows / accuracy``.
    """
    v = clean_valuations(read_table(spark, base, "valuations")).filter("is_valid")
    x = F.col("market_value_in_eur").cast("double")
    q = F.percentile_approx(x, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        v.groupBy("current_club_id", "season")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "current_club_id", "season", "rows",
            F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"), F.col("q")[3].alias("q90"),
        )
    )


VALUE_BY_SEASON_SQL = f"""
WITH v AS (SELECT * FROM ({INGEST_VALUATIONS_SQL}) WHERE is_valid),
s AS (SELECT player_id, season, arg_max(market_value_in_eur, (date, recorded_at, market_value_in_eur)) AS value
      FROM v GROUP BY ALL)
SELECT a.player_id, a.season, a.value, CAST(a.value - b.value AS DECIMAL(19,2)) AS change
FROM s a LEFT JOIN s b ON b.player_id = a.player_id AND b.season = a.season - 1
"""


def value_by_season(spark: SparkSession, base: str) -> DataFrame:
    """Each player's last valid value of every season and the change from the season before.

    Repeated rows cannot change a per-season ``max_by``, so they are not removed first.
    """
    v = typed_valuations(read_table(spark, base, "valuations")).filter("is_valid")
    per = v.groupBy("player_id", "season").agg(
        F.max_by("market_value_in_eur", F.struct("date", "recorded_at", "market_value_in_eur")).alias("value")
    )
    w = Window.partitionBy("player_id").orderBy("season")
    prev_season = F.lag("season").over(w)
    prev_value = F.lag("value").over(w)
    return per.select(
        "player_id", "season", "value",
        F.when(prev_season == F.col("season") - 1, F.col("value") - prev_value).cast("decimal(19,2)").alias("change"),
    )


CLUB_VALUE_TREND_SQL = """
WITH v AS (
  SELECT player_id, CAST(date_trunc('month', date) AS DATE) AS month, date, recorded_at,
         market_value_in_eur, current_club_id
  FROM valuations WHERE date IS NOT NULL AND market_value_in_eur IS NOT NULL AND market_value_in_eur >= 0),
last AS (
  SELECT player_id, month,
         arg_max(current_club_id, (date, recorded_at, market_value_in_eur, current_club_id)) AS club_id,
         arg_max(market_value_in_eur, (date, recorded_at, market_value_in_eur, current_club_id)) AS value
  FROM v GROUP BY player_id, month),
h AS (SELECT CAST(date_trunc('month', max(date)) + INTERVAL 1 MONTH AS DATE) AS horizon FROM valuations),
spans AS (
  SELECT club_id, value, month AS since,
         least(coalesce(lead(month) OVER (PARTITION BY player_id ORDER BY month), DATE '9999-12-01'),
               (SELECT horizon FROM h)) AS until
  FROM last),
months AS (
  SELECT CAST(unnest(generate_series(min(since), max(until), INTERVAL 1 MONTH)) AS DATE) AS month FROM spans)
SELECT s.club_id AS current_club_id, m.month,
       CAST(sum(s.value) AS DECIMAL(28,2)) AS total_value, CAST(count(*) AS INTEGER) AS players
FROM months m JOIN spans s ON m.month >= s.since AND m.month < s.until
GROUP BY s.club_id, m.month
"""


def value_trend(valuations: DataFrame, stale_months: int | None = None) -> DataFrame:
    """Squad value of every club in every month, carried forward between valuations.

    A player counts for the club of their latest valid valuation, at that
    value, from its month until the month of their next valuation, and never
    past the last month of the data. ``stale_months`` limits how long a
    valuation counts; by default there is no limit.
    Unlike the per-date sums, a month in which few players were revalued
    keeps the value of the rest of the squad.

    Each (player, month) is first reduced to its last valuation with a
    map-side-combined ``max_by``. Its span then becomes two deltas, +value
    at the start month and -value at the end month, which are summed per
    (club, month) before any window runs. The running sum per club
    therefore orders at most one row per month, however many valuation rows
    the club holds.
    """
    if stale_months is not None and stale_months < 1:
        raise ValueError("stale_months must be at least 1")
    valid = valuations.filter(
        F.col("date").isNotNull() & F.col("market_value_in_eur").isNotNull() & (F.col("market_value_in_eur") >= 0)
    )
    last = valid.groupBy("player_id", F.trunc("date", "month").alias("month")).agg(
        F.max_by(
            F.struct("current_club_id", "market_value_in_eur"),
            F.struct("date", "recorded_at", "market_value_in_eur", "current_club_id"),
        ).alias("v")
    )
    # One value for the whole plan: the month after the last dated valuation.
    horizon = F.add_months(valuations.select(F.max(F.trunc("date", "month"))).scalar(), 1)
    following = F.lead("month").over(Window.partitionBy("player_id").orderBy("month"))
    spans = last.select(
        F.col("v.current_club_id").alias("current_club_id"),
        F.col("v.market_value_in_eur").alias("value"),
        F.col("month"),
        F.least(F.coalesce(following, horizon), horizon if stale_months is None else F.add_months("month", stale_months), horizon).alias("until"),
    )
    deltas = spans.select(
        "current_club_id",
        F.inline(F.array(
            F.struct(F.col("month").alias("month"), F.col("value").alias("dv"), F.lit(1).alias("dp")),
            F.struct(F.col("until").alias("month"), (-F.col("value")).alias("dv"), F.lit(-1).alias("dp")),
        )),
    )
    changes = deltas.groupBy("current_club_id", "month").agg(F.sum("dv").alias("dv"), F.sum("dp").alias("dp"))
    w = Window.partitionBy("current_club_id").orderBy("month")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select(
        "current_club_id", "month",
        F.sum("dv").over(upto).alias("total_value"),
        F.sum("dp").over(upto).alias("players"),
        F.lead("month").over(w).alias("next_change"),
    ).filter(F.col("players") > 0)
    return levels.select(
        "current_club_id",
        F.explode(F.sequence("month", F.add_months("next_change", -1), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.col("total_value").cast("decimal(28,2)").alias("total_value"),
        F.col("players").cast("int").alias("players"),
    )


def club_value_trend(spark: SparkSession, base: str, stale_months: int | None = None) -> DataFrame:
    """Monthly squad value of every club, each player carried at their latest valuation."""
    return value_trend(read_table(spark, base, "valuations"), stale_months)


# --- transfers ----------------------------------------------------------------------------

INGEST_TRANSFERS_SQL = """
SELECT player_id, transfer_date,
       CAST(year(transfer_date) - CASE WHEN month(transfer_date) < 7 THEN 1 ELSE 0 END AS INTEGER) AS season,
       from_club_id, to_club_id, trim(from_club_name) AS from_club_name, trim(to_club_name) AS to_club_name,
       transfer_fee, transfer_fee IS NOT NULL AS fee_known, trim(player_name) AS player_name
FROM (SELECT DISTINCT * FROM transfers)
"""

TRANSFER_COLUMNS = [
    "player_id", "transfer_date", "season", "from_club_id", "to_club_id", "from_club_name",
    "to_club_name", "transfer_fee", "fee_known", "player_name",
]


def ingest_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Load transfers without exact repeats, typed, and store them by season."""
    out = output_dir(spark, "ingest_transfers", base)
    t = read_table(spark, base, "transfers").distinct().select(
        "player_id", "transfer_date", season_of(F.col("transfer_date")).alias("season"),
        "from_club_id", "to_club_id",
        trim_ws(F.col("from_club_name")).alias("from_club_name"),
        trim_ws(F.col("to_club_name")).alias("to_club_name"),
        "transfer_fee", F.col("transfer_fee").isNotNull().alias("fee_known"),
        trim_ws(F.col("player_name")).alias("player_name"),
    )
    write_partitioned(t, out, ["season"])
    return stored_table(t, out)


CLUB_TRANSFERS_SQL = """
SELECT *, CASE WHEN contains(to_club_name, 'Vallmar') THEN 'IN' ELSE 'OUT' END AS direction
FROM (SELECT DISTINCT * FROM transfers)
WHERE contains(from_club_name, 'Vallmar') OR contains(to_club_name, 'Vallmar')
"""


def transfers_of(transfers: DataFrame, pattern: str) -> DataFrame:
    """Distinct transfers touching a club-name pattern, marked 'IN' when the destination matches."""
    t = transfers.filter(name_matches("from_club_name", pattern) | name_matches("to_club_name", pattern)).distinct()
    return t.withColumn("direction", F.when(name_matches("to_club_name", pattern), "IN").otherwise("OUT"))


def club_transfers(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Transfers involving clubs whose name contains ``pattern``, as arrivals or departures."""
    return transfers_of(read_table(spark, base, "transfers"), pattern)


TRANSFER_BALANCE_SQL = f"""
WITH t AS ({CLUB_TRANSFERS_SQL}),
g AS (SELECT transfer_season,
             CAST(coalesce(sum(transfer_fee) FILTER (WHERE direction = 'IN'), 0) AS DECIMAL(28,2)) AS spent,
             CAST(coalesce(sum(transfer_fee) FILTER (WHERE direction = 'OUT'), 0) AS DECIMAL(28,2)) AS received,
             CAST(count(*) FILTER (WHERE transfer_fee IS NULL) AS INTEGER) AS unknown_fees
      FROM t GROUP BY ROLLUP (transfer_season))
SELECT transfer_season, spent, received, CAST(received - spent AS DECIMAL(28,2)) AS net, unknown_fees FROM g
"""


def transfer_balance(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Money spent and received per transfer season, plus an overall row with null season."""
    return balance(read_table(spark, base, "transfers"), pattern)


def balance(transfers: DataFrame, pattern: str) -> DataFrame:
    """Spending and income of a club-name pattern per season and overall; unknown fees are counted."""
    t = transfers_of(transfers, pattern)

    def total(direction: str) -> Column:
        s = F.sum(F.when(F.col("direction") == direction, F.col("transfer_fee")))
        return F.coalesce(s, F.lit(0)).cast("decimal(28,2)")

    sums = [
        total("IN").alias("spent"),
        total("OUT").alias("received"),
        F.count_if(F.col("transfer_fee").isNull()).cast("int").alias("unknown_fees"),
    ]
    # An aggregate without keys gives the overall row even when no transfer matches.
    overall = t.agg(*sums).select(F.lit(None).cast("string").alias("transfer_season"), "*")
    g = t.groupBy("transfer_season").agg(*sums).unionByName(overall)
    return g.select(
        "transfer_season", "spent", "received",
        (F.col("received") - F.col("spent")).cast("decimal(28,2)").alias("net"), "unknown_fees",
    )


TRANSFER_NET_BY_CLUB_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
sides AS (
  SELECT to_club_id AS club_id, trim(to_club_name) AS club_name, 'IN' AS direction, transfer_season, transfer_date, transfer_fee FROM t
  UNION ALL
  SELECT from_club_id, trim(from_club_name), 'OUT', transfer_season, transfer_date, transfer_fee FROM t)
SELECT club_id, transfer_season, arg_max(club_name, (transfer_date, club_name)) AS club_name,
       CAST(coalesce(sum(transfer_fee) FILTER (WHERE direction = 'IN'), 0) AS DECIMAL(28,2)) AS spent,
       CAST(coalesce(sum(transfer_fee) FILTER (WHERE direction = 'OUT'), 0) AS DECIMAL(28,2)) AS received,
       CAST(coalesce(sum(transfer_fee) FILTER (WHERE direction = 'OUT'), 0)
            - coalesce(sum(transfer_fee) FILTER (WHERE direction = 'IN'), 0) AS DECIMAL(28,2)) AS net,
       CAST(count(*) FILTER (WHERE direction = 'IN') AS INTEGER) AS arrivals,
       CAST(count(*) FILTER (WHERE direction = 'OUT') AS INTEGER) AS departures,
       CAST(count(*) FILTER (WHERE transfer_fee IS NULL) AS INTEGER) AS unknown_fees
FROM sides GROUP BY club_id, transfer_season
"""


def net_by_club(transfers: DataFrame) -> DataFrame:
    """Spending, income and move counts of every club id in every transfer season.

    Each distinct move is emitted twice from one scan, as an arrival at the
    destination and a departure from the origin, and one aggregate on
    (club, season) sums both; its map-side combine keeps a club with many
    moves from sending them raw to one task. Unknown fees add nothing to
    the sums and are counted. The club name is the one of its latest move
    in the season.
    """
    t = transfers.distinct()

    def side(club: str, name: str, direction: str) -> Column:
        return F.struct(
            F.col(club).alias("club_id"), trim_ws(F.col(name)).alias("club_name"), F.lit(direction).alias("direction")
        )

    sides = t.select(
        "transfer_season", "transfer_date", "transfer_fee",
        F.inline(F.array(side("to_club_id", "to_club_name", "IN"), side("from_club_id", "from_club_name", "OUT"))),
    )

    def total(direction: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("direction") == direction, F.col("transfer_fee"))), F.lit(0))

    g = sides.groupBy("club_id", "transfer_season").agg(
        F.max_by("club_name", F.struct("transfer_date", "club_name")).alias("club_name"),
        total("IN").cast("decimal(28,2)").alias("spent"),
        total("OUT").cast("decimal(28,2)").alias("received"),
        F.count_if(F.col("direction") == "IN").cast("int").alias("arrivals"),
        F.count_if(F.col("direction") == "OUT").cast("int").alias("departures"),
        F.count_if(F.col("transfer_fee").isNull()).cast("int").alias("unknown_fees"),
    )
    return g.select(
        "club_id", "transfer_season", "club_name", "spent", "received",
        (F.col("received") - F.col("spent")).cast("decimal(28,2)").alias("net"),
        "arrivals", "departures", "unknown_fees",
    )


def transfer_net_by_club(spark: SparkSession, base: str) -> DataFrame:
    """Transfer spending and income per club id and season over the whole transfers table."""
    return net_by_club(read_table(spark, base, "transfers"))


SEARCH_TRANSFERS_SQL = f"""
SELECT player_id, transfer_date, transfer_season, from_club_name, to_club_name, transfer_fee, player_name, direction
FROM ({CLUB_TRANSFERS_SQL}) WHERE transfer_season = '25/26'
"""


def search_transfers(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN, direction: str | None = None, season: str | None = DEFAULT_TRANSFER_SEASON) -> DataFrame:
    """Transfers of a club pattern filtered by direction and season label (``None`` keeps all)."""
    t = transfers_of(read_table(spark, base, "transfers"), pattern)
    if direction:
        t = t.filter(F.col("direction") == direction)
    if season:
        t = t.filter(F.col("transfer_season") == season)
    return t.select(
        "player_id", "transfer_date", "transfer_season", "from_club_name", "to_club_name",
        "transfer_fee", "player_name", "direction",
    )


FEES_VS_VALUES_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
v AS (SELECT player_id, date, arg_max(market_value_in_eur, (recorded_at, market_value_in_eur)) AS value
      FROM valuations WHERE date IS NOT NULL AND market_value_in_eur IS NOT NULL GROUP BY ALL)
SELECT t.player_id, player_name, transfer_date, from_club_id, to_club_id, transfer_fee, v.date AS value_date, v.value,
       transfer_fee - v.value AS premium
FROM t ASOF LEFT JOIN v ON t.player_id = v.player_id AND t.transfer_date >= v.date
"""


def fee_premiums(transfers: DataFrame, valuations: DataFrame) -> DataFrame:
    """Every distinct transfer with the player's latest valuation up to its date, and the fee less that value.

    Valuations are first reduced to one per player and day. Both tables are
    then read in date order within each player, so no transfer is paired with
    all valuations of its player. Transfers without a player are spread over
    many groups and have no value.

    Most rows are valuations. Only their player, day and value move to the
    tasks that compare them: the columns of a transfer are one field, null in
    a valuation, and rows are dealt by player before the window adds its own.
    """
    days = valuations.filter("player_id IS NOT NULL AND date IS NOT NULL AND market_value_in_eur IS NOT NULL").groupBy("player_id", F.col("date").alias("day")).agg(
        F.max(F.struct("recorded_at", "market_value_in_eur"))["market_value_in_eur"].alias("value")
    )
    columns = ["player_id", "player_name", "transfer_date", "from_club_id", "to_club_id", "transfer_fee"]
    moves = transfers.distinct().select(
        "player_id", F.col("transfer_date").alias("day"), F.struct(*columns).alias("move"),
        F.when(F.col("player_id").isNull(), F.xxhash64(*columns)).alias("spread"),
    )
    both = moves.unionByName(days, allowMissingColumns=True).repartition("player_id", "spread")
    is_move = F.col("move").isNotNull()
    order = Window.partitionBy("player_id", "spread").orderBy(F.col("day").asc_nulls_first(), is_move)
    known = F.when(~is_move, F.struct(F.col("day").alias("value_date"), "value"))
    latest = F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn("v", latest).filter(is_move).select("move.*", "v.value_date", "v.value", (F.col("move.transfer_fee") - F.col("v.value")).alias("premium"))


def fees_vs_values(spark: SparkSession, base: str) -> DataFrame:
    """Transfer fees against the players' market values at the time of the move."""
    return fee_premiums(read_table(spark, base, "transfers"), read_table(spark, base, "valuations"))
