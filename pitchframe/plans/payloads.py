"""Jobs over landed provider payloads: status, embedded JSON, flattened API responses,
expected-goals tables and club match lists, and nested API team reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchframe.functions.columns import clean_position, count_text, position_rank, rate_text, result_code, trim_ws
from pitchframe.operators import payloads as PY
from pitchframe.operators import standings as S
from pitchframe.sources.partitions import read_groups, replace_groups
from pitchframe.sources.sinks import write_json_documents, write_partitioned
from pitchframe.sources.tables import job_root, latest_version, output_dir, read_table


def _payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "payloads")


# --- landing ------------------------------------------------------------------------------

LAND_COLUMNS = ["payload_id", "provider", "kind", "league", "season", "entity_ref", "page", "fetched_at", "status", "is_current"]


def land_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Classify every stored fetch and mark the newest usable one per entity.

    Failed and unparseable fetches are written to a quarantine table; the
    current usable payloads, bodies included, are written for the
    flattening jobs, partitioned by provider and kind.
    """
    return store_landed(_payloads(spark, base), output_dir(spark, "land_payloads", base)).select(*LAND_COLUMNS)


def store_landed(p: DataFrame, out: str) -> DataFrame:
    """Store unusable fetches and current payloads below ``out``; returns the status of every fetch."""
    landed = PY.land(p).checkpoint()
    write_partitioned(landed.filter("status <> 'ok'"), f"{out}/quarantine", ["provider", "kind"])
    cur = p.join(landed.filter("is_current").select("payload_id"), "payload_id", "left_semi")
    write_partitioned(cur, f"{out}/current", ["provider", "kind"], gather=False)
    return landed


def stored_items(spark: SparkSession, landed: str, schema: StructType, kinds: list[str] | None = None) -> DataFrame:
    """Items of the current payloads stored below ``landed``, of the wanted kinds.

    The stored table is partitioned by kind, so the files of other kinds are not opened.
    """
    cur = spark.read.schema(schema).parquet(f"{landed}/current")
    wanted = [k for k in PY.ITEM_LISTS if kinds is None or k in kinds]
    if not wanted:
        return PY.payload_items(cur, "teams").limit(0)
    return reduce(DataFrame.unionByName, [PY.payload_items(cur, kind) for kind in wanted])


def current_payload_kinds(spark: SparkSession, base: str, kinds: list[str] | None = None) -> DataFrame:
    """Items of every current payload, read from the landed table kind by kind."""
    p, out = _payloads(spark, base), output_dir(spark, "land_payloads", base)
    store_landed(p, out)
    return stored_items(spark, out, p.schema, kinds).select(*ITEM_COLUMNS)


ITEM_COLUMNS = ["provider", "kind", "league", "season", "entity_ref", "page", "payload_id", "pos", "item_id", "item"]


def fetch_gaps(payloads: DataFrame) -> DataFrame:
    """Needed responses that no usable fetch supplies, with the attempts made so far.

    Needed is whatever was ever fetched, the roster, statistics and fixtures
    of every team in a current teams response, and all pages of every roster.
    Attempts and needs are summed up together, so nothing is joined.
    """
    landed = PY.land(payloads)
    attempts = landed.select(
        *PY.ENTITY_KEYS, F.lit(1).alias("attempt"), (F.col("status") == "ok").alias("ok"),
        F.struct("fetched_at", "payload_id", "http_status").alias("last"),
    )
    now = landed.filter("is_current").select("payload_id")
    teams = PY.parsed_bodies(payloads, "teams", PY.TEAMS_RESPONSE).join(now, "payload_id", "left_semi")
    of_teams = teams.select("league", "season", F.explode("doc.content.id").alias("entity_ref")).filter("entity_ref IS NOT NULL").select(
        F.lit("league_api").alias("provider"), F.explode(F.array(*map(F.lit, SECTION_KINDS.values()))).alias("kind"),
        "league", "season", "entity_ref", F.lit(0).alias("page"),
    )
    first = PY.parsed_bodies(payloads, "roster", PY.ROSTER_RESPONSE).filter("page = 0").join(now, "payload_id", "left_semi")
    last_page = F.coalesce(F.col("doc.pageInfo.numPages").try_cast("double").try_cast("int"), F.lit(1)) - 1
    more_pages = first.withColumn("last_page", last_page).filter("last_page >= 1").select(
        "provider", "kind", "league", "season", "entity_ref", F.explode(F.sequence(F.lit(1), "last_page")).alias("page")
    )
    needs = of_teams.unionByName(more_pages).withColumns({"attempt": F.lit(0), "ok": F.lit(False)})
    every = attempts.unionByName(needs, allowMissingColumns=True).groupBy(*PY.ENTITY_KEYS).agg(
        F.sum("attempt").cast("int").alias("attempts"), F.bool_or("ok").alias("ok"), F.max("last").alias("last")
    )
    return every.filter(~F.coalesce("ok", F.lit(False))).select(
        *PY.ENTITY_KEYS, "attempts", F.col("last.fetched_at").alias("last_attempt"), F.col("last.http_status").alias("last_http_status")
    )


def missing_fetches(spark: SparkSession, base: str) -> DataFrame:
    """Pages and API responses that the reports need and that have to be fetched again."""
    return fetch_gaps(_payloads(spark, base))


def _decodes_sql(inner: str) -> str:
    a = f"url_decode(regexp_replace(replace(replace({inner}, '%', '%25'), '+', '%2B'), '\\\\x([0-9a-fA-F]{{2}})', '%\\1', 'g'))"
    return f"(coalesce(json_valid({a}), false) OR coalesce(json_valid(url_decode({inner})), false))"


def _decode_sql(inner: str) -> str:
    a = f"url_decode(regexp_replace(replace(replace({inner}, '%', '%25'), '+', '%2B'), '\\\\x([0-9a-fA-F]{{2}})', '%\\1', 'g'))"
    b = f"url_decode({inner})"
    return f"CASE WHEN json_valid({a}) THEN {a} WHEN json_valid({b}) THEN {b} END"


_VARS_SQL = f"""
SELECT payload_id, provider, kind, league, season, entity_ref, page, fetched_at, http_status, v.variable,
       {_decode_sql('v.inner')} AS json
FROM (SELECT *, unnest([
        {{'variable': 'teamsData', 'inner': regexp_extract(body, 'var\\s+teamsData\\s*=\\s*JSON\\.parse\\(''([^'']*)''\\)', 1)}},
        {{'variable': 'datesData', 'inner': regexp_extract(body, 'var\\s+datesData\\s*=\\s*JSON\\.parse\\(''([^'']*)''\\)', 1)}}]) AS v
      FROM payloads WHERE provider = 'xg')
WHERE regexp_matches(body, 'var\\s+' || v.variable || '\\s*=\\s*JSON\\.parse\\(''[^'']*''\\)')
"""

EXTRACT_EMBEDDED_JSON_SQL = f"SELECT payload_id, variable, json FROM ({_VARS_SQL})"

_VAR_RE = "var\\s+(\\w+)\\s*=\\s*JSON\\.parse\\(''([^'']*)''\\)"

LAND_PAYLOADS_SQL = f"""
WITH s AS (
  SELECT *, CASE
    WHEN http_status <> 200 OR body IS NULL OR trim(body) = '' THEN 'failed'
    WHEN provider = 'xg' THEN CASE
      WHEN coalesce(list_bool_or(list_transform(regexp_extract_all(body, '{_VAR_RE}', 2), lambda v: {_decodes_sql('v')})), false)
           AND (kind <> 'league_page' OR list_contains(regexp_extract_all(body, '{_VAR_RE}', 1), 'teamsData'))
      THEN 'ok' ELSE 'unparseable' END
    WHEN json_valid(body) AND starts_with(trim(body), '{{') THEN 'ok' ELSE 'unparseable' END AS status
  FROM payloads)
SELECT payload_id, provider, kind, league, season, entity_ref, page, fetched_at, status,
       coalesce(status = 'ok' AND payload_id = max_by(payload_id, (fetched_at, payload_id)) FILTER (WHERE status = 'ok')
         OVER (PARTITION BY provider, kind, league, season, entity_ref, page), false) AS is_current
FROM s
"""


MISSING_FETCHES_SQL = f"""
WITH l AS (SELECT l.*, p.http_status, p.body FROM ({LAND_PAYLOADS_SQL}) l JOIN payloads p USING (payload_id)),
t AS (SELECT league, season, unnest(from_json(body, '{{"content": [{{"id": "VARCHAR"}}]}}').content).id AS entity_ref
      FROM l WHERE is_current AND kind = 'teams'),
r AS (SELECT provider, kind, league, season, entity_ref,
             unnest(range(1, coalesce(TRY_CAST(json_extract_string(body, '$.pageInfo.numPages') AS INTEGER), 1))) AS page
      FROM l WHERE is_current AND kind = 'roster' AND page = 0),
n AS (SELECT provider, kind, league, season, entity_ref, page FROM l
      UNION SELECT 'league_api', k.kind, league, season, entity_ref, 0 FROM t, (VALUES ('roster'), ('team_stats'), ('fixtures')) k(kind)
            WHERE entity_ref IS NOT NULL
      UNION SELECT provider, kind, league, season, entity_ref, page FROM r)
SELECT n.provider, n.kind, n.league, n.season, n.entity_ref, n.page, CAST(count(DISTINCT l.payload_id) AS INTEGER) AS attempts,
       max(l.fetched_at) AS last_attempt, arg_max(l.http_status, (l.fetched_at, l.payload_id)) AS last_http_status
FROM n LEFT JOIN l ON l.provider = n.provider AND l.kind = n.kind AND l.league = n.league AND l.season = n.season
                  AND l.entity_ref = n.entity_ref AND l.page = n.page
GROUP BY ALL HAVING NOT coalesce(bool_or(l.status = 'ok'), false)
"""


def extract_embedded_json(spark: SparkSession, base: str, variables: tuple[str, ...] = ("teamsData", "datesData")) -> DataFrame:
    """Decoded JSON text of the wanted variables embedded in stored expected-goals pages."""
    p = _payloads(spark, base).filter(F.col("provider") == "xg")
    return PY.embedded_variables(p).filter(F.col("variable").isin(*variables)).select("payload_id", "variable", "json")


# --- league API -----------------------------------------------------------------------------

_CURRENT_OK_SQL = """
SELECT * FROM payloads p WHERE http_status = 200 AND payload_id = (
  SELECT max_by(payload_id, (fetched_at, payload_id)) FROM payloads q
  WHERE q.http_status = 200 AND q.provider = p.provider AND q.kind = p.kind AND q.league = p.league
    AND q.season = p.season AND q.entity_ref = p.entity_ref AND q.page = p.page)
"""

_TEAM_ROWS_SQL = f"""
WITH d AS (SELECT league, season, unnest(from_json(body, '{{"content": [{{"id": "VARCHAR", "name": "VARCHAR", "shortName": "VARCHAR",
             "club": {{"abbr": "VARCHAR"}}, "grounds": [{{"name": "VARCHAR", "city": "VARCHAR", "capacity": "VARCHAR"}}]}}]}}').content) AS t
           FROM ({_CURRENT_OK_SQL}) WHERE kind = 'teams' AND json_valid(body))
SELECT league, season, t.id AS team_id, t.name, coalesce(nullif(t.shortName, ''), t.name) AS short_name, t.club.abbr AS abbr,
       coalesce(t.grounds[1].name, '') AS ground, coalesce(t.grounds[1].city, '') AS city,
       coalesce(TRY_CAST(TRY_CAST(t.grounds[1].capacity AS DOUBLE) AS INTEGER), 0) AS capacity
FROM d
"""

FLATTEN_TEAMS_SQL = _TEAM_ROWS_SQL


def flatten_teams(spark: SparkSession, base: str) -> DataFrame:
    """One row per team of each current league-API teams response, with its first ground."""
    return PY.teams_rows(_payloads(spark, base)).select(
        "league", "season", "team_id", "name", "short_name", "abbr", "ground", "city", "capacity"
    )


def flatten_pages(spark: SparkSession, base: str) -> DataFrame:
    """Items of pages 0..numPages-1 of every paged roster response, in page order."""
    items = PY.paged_items(_payloads(spark, base))
    return items.select("entity_ref", "page", F.col("pos").cast("int").alias("pos"), F.col("item.playerId").alias("player_id"))


_ROSTER_JSON = (
    '{"pageInfo": {"numPages": "VARCHAR"}, "content": [{"playerId": "VARCHAR", "age": "VARCHAR", '
    '"name": {"display": "VARCHAR"}, "info": {"shirtNum": "VARCHAR", "position": "VARCHAR"}, '
    '"nationalTeam": {"country": "VARCHAR", "isoCode": "VARCHAR"}, "currentTeam": {"id": "VARCHAR"}}]}'
)

_ROSTER_ITEMS_SQL = f"""
SELECT league, season, entity_ref, page, coalesce(TRY_CAST(TRY_CAST(doc.pageInfo.numPages AS DOUBLE) AS INTEGER), 1) AS num_pages,
       generate_subscripts(doc.content, 1) - 1 AS pos, unnest(doc.content) AS item
FROM (SELECT *, from_json(body, '{_ROSTER_JSON}') AS doc FROM ({_CURRENT_OK_SQL}) WHERE kind = 'roster' AND json_valid(body))
"""

_PAGED_ITEMS_SQL = f"""
WITH i AS ({_ROSTER_ITEMS_SQL}),
n AS (SELECT league, season, entity_ref, arg_min(num_pages, page) AS n FROM i GROUP BY ALL)
SELECT i.* FROM i JOIN n USING (league, season, entity_ref) WHERE page >= 0 AND page < n
"""

FLATTEN_PAGES_SQL = f"""
SELECT entity_ref, page, CAST(pos AS INTEGER) AS pos, item.playerId AS player_id FROM ({_PAGED_ITEMS_SQL})
"""

FLATTEN_LEAGUE_ROSTERS_SQL = f"""
SELECT entity_ref AS team_id, item.playerId AS player_id, item.name.display AS name,
       coalesce(TRY_CAST(TRY_CAST(item.info.shirtNum AS DOUBLE) AS INTEGER), 0) AS shirt,
       item.info.position AS position, item.nationalTeam.country AS country, item.nationalTeam.isoCode AS iso_code,
       item.age AS age, item.currentTeam.id AS current_team_id, coalesce(item.currentTeam.id = entity_ref, false) AS is_current
FROM ({_ROSTER_ITEMS_SQL})
"""

ROSTER_COLUMNS = ["team_id", "player_id", "name", "shirt", "position", "country", "iso_code", "age", "current_team_id", "is_current"]


def flatten_league_rosters(spark: SparkSession, base: str) -> DataFrame:
    """Flat league-API roster rows of every current page."""
    return PY.all_roster_rows(_payloads(spark, base)).select(*ROSTER_COLUMNS)


CURRENT_SQUAD_SQL = f"SELECT team_id, player_id, name FROM ({FLATTEN_LEAGUE_ROSTERS_SQL}) WHERE is_current"


def current_squad(spark: SparkSession, base: str) -> DataFrame:
    """League-API roster players whose current team is the team they are listed under."""
    return PY.all_roster_rows(_payloads(spark, base)).filter("is_current").select("team_id", "player_id", "name")


ORDER_BY_SHIRT_SQL = f"""
WITH r AS (SELECT entity_ref AS team_id, item.playerId AS player_id, upper(trim(item.info.position)) AS position,
                  TRY_CAST(TRY_CAST(item.info.shirtNum AS DOUBLE) AS INTEGER) AS shirt FROM ({_ROSTER_ITEMS_SQL}))
SELECT team_id, player_id, position, shirt,
       CAST(row_number() OVER (PARTITION BY team_id ORDER BY
            CASE position WHEN 'G' THEN 0 WHEN 'D' THEN 1 WHEN 'M' THEN 2 WHEN 'F' THEN 3 ELSE 4 END,
            CASE WHEN shirt IS NULL OR shirt = 0 THEN 1 ELSE 0 END, shirt, player_id) AS INTEGER) AS slot
FROM r
"""


def shirt_order(shirt: Column) -> list[Column]:
    """Sort keys for shirt numbers ascending with 0 or none last."""
    return [F.when(F.coalesce(shirt, F.lit(0)) == 0, 1).otherwise(0), shirt.asc_nulls_last()]


def order_by_shirt(spark: SparkSession, base: str) -> DataFrame:
    """League-API roster order per team: position group, then shirt (0 or none last), then id."""
    r = PY.all_roster_rows(_payloads(spark, base))
    pos = F.upper(trim_ws(F.col("position")))
    r = r.withColumn("position", pos)
    w = Window.partitionBy("team_id").orderBy(position_rank(F.col("position")), *shirt_order(F.col("shirt_raw")), "player_id")
    return r.select(
        "team_id", "player_id", "position", F.col("shirt_raw").alias("shirt"), F.row_number().over(w).alias("slot")
    )


FLATTEN_CLUB_ROSTERS_SQL = f"""
WITH d AS (SELECT entity_ref, from_json(body, '{{"players": [{{"shirtNumber": "VARCHAR", "player": {{"name": "VARCHAR",
             "position": "VARCHAR", "country": {{"name": "VARCHAR", "alpha2": "VARCHAR"}}}}}}]}}').players AS ps
           FROM ({_CURRENT_OK_SQL}) WHERE kind = 'club_roster' AND json_valid(body)),
e AS (SELECT entity_ref, generate_subscripts(ps, 1) - 1 AS ord, unnest(ps) AS p FROM d)
SELECT entity_ref AS club_id, CAST(ord AS INTEGER) AS ord, p.player.name AS name,
       TRY_CAST(TRY_CAST(p.shirtNumber AS DOUBLE) AS INTEGER) AS shirt,
       CASE WHEN upper(trim(p.player.position)) IN ('G', 'D', 'M', 'F') THEN upper(trim(p.player.position)) ELSE 'M' END AS position,
       p.player.country.name AS country, p.player.country.alpha2 AS flag
FROM e
"""


def flatten_club_rosters(spark: SparkSession, base: str) -> DataFrame:
    """Flat rows of the club-roster feed."""
    return PY.club_roster_rows(_payloads(spark, base)).select("club_id", "ord", "name", "shirt", "position", "country", "flag")


_FIXTURE_ROWS_SQL = f"""
WITH t AS ({_TEAM_ROWS_SQL}),
d AS (SELECT league, season, entity_ref AS team_id, unnest(from_json(body, '{{"content": [{{"id": "VARCHAR", "status": "VARCHAR",
        "gameweek": {{"gameweek": "VARCHAR"}}, "kickoff": {{"millis": "VARCHAR"}},
        "teams": [{{"team": {{"name": "VARCHAR"}}, "score": "VARCHAR"}}], "outcome": "VARCHAR"}}]}}').content) AS m
      FROM ({_CURRENT_OK_SQL}) WHERE kind = 'fixtures' AND json_valid(body)),
k AS (SELECT d.*, coalesce(m.teams[1].team.name = t.name, false) AS is_home,
             coalesce(TRY_CAST(TRY_CAST(m.teams[1].score AS DOUBLE) AS INTEGER), 0) AS hs,
             coalesce(TRY_CAST(TRY_CAST(m.teams[2].score AS DOUBLE) AS INTEGER), 0) AS aws
      FROM d LEFT JOIN t ON t.league = d.league AND t.season = d.season AND t.team_id = d.team_id
      WHERE m.status = 'C' AND len(m.teams) >= 2)
SELECT league, season, team_id, m.id AS match_id, make_timestamp(TRY_CAST(m.kickoff.millis AS BIGINT) * 1000) AS kickoff,
       TRY_CAST(TRY_CAST(m.gameweek.gameweek AS DOUBLE) AS INTEGER) AS gameweek, is_home,
       CASE WHEN is_home THEN m.teams[2].team.name ELSE m.teams[1].team.name END AS opponent,
       CASE WHEN is_home THEN hs ELSE aws END AS goals_for, CASE WHEN is_home THEN aws ELSE hs END AS goals_against,
       CASE WHEN (is_home AND m.outcome = 'H') OR (NOT is_home AND m.outcome = 'A') THEN 'W'
            WHEN (is_home AND m.outcome = 'A') OR (NOT is_home AND m.outcome = 'H') THEN 'L' ELSE 'D' END AS result
FROM k
"""

FLATTEN_FIXTURES_SQL = f"SELECT * EXCLUDE (league, season) FROM ({_FIXTURE_ROWS_SQL})"

FIXTURE_COLUMNS = ["team_id", "match_id", "kickoff", "gameweek", "is_home", "opponent", "goals_for", "goals_against", "result"]


def _fixtures(spark: SparkSession, base: str) -> DataFrame:
    p = _payloads(spark, base)
    return PY.fixture_rows(p, PY.teams_rows(p))


def flatten_fixtures(spark: SparkSession, base: str) -> DataFrame:
    """Completed league-API fixtures as match rows of the fetched team."""
    return _fixtures(spark, base).select(*FIXTURE_COLUMNS)


_STATS_ROWS_SQL = f"""
WITH d AS (SELECT league, season, entity_ref AS team_id,
                  from_json(body, '{{"stats": [{{"name": "VARCHAR", "value": "VARCHAR"}}]}}').stats AS st
           FROM ({_CURRENT_OK_SQL}) WHERE kind = 'team_stats' AND json_valid(body)),
e AS (SELECT league, season, team_id, generate_subscripts(st, 1) AS ord, unnest(st) AS s FROM d),
n AS (SELECT league, season, team_id, ord, s.name AS key, TRY_CAST(s.value AS DOUBLE) AS num FROM e),
l AS (SELECT league, season, team_id, key, arg_max(num, ord) AS num FROM n
      WHERE num IS NOT NULL AND NOT isnan(num) AND NOT isinf(num) GROUP BY ALL)
SELECT league, season, team_id, key, coalesce(sl.label, key) AS label, round_even(num, 2) AS value
FROM l LEFT JOIN stat_labels sl ON sl.stat_key = l.key
"""

LABEL_STATS_SQL = f"SELECT * EXCLUDE (season) FROM ({_STATS_ROWS_SQL})"


def label_stats(spark: SparkSession, base: str) -> DataFrame:
    """League-API team statistics with display labels; unknown keys label themselves."""
    s = PY.stats_rows(_payloads(spark, base), read_table(spark, base, "stat_labels"))
    return s.select("league", "team_id", "key", "label", "value")


#: Team statistics of the overview, in display order.
KEY_STATS = [
    "wins", "draws", "losses", "goals", "goals_conceded", "clean_sheet", "total_scoring_att", "ontarget_scoring_att",
    "big_chance_created", "big_chance_scored", "possession_percentage", "total_pass", "accurate_pass", "total_tackle",
    "won_tackle", "aerial_won", "saves", "total_cross", "hit_woodwork", "total_yel_card",
]

KEY_STATS_SQL = f"""
SELECT league, season, team_id, CAST(list_position({KEY_STATS}, key) AS INTEGER) AS ord, key, label,
       round_even(value, 1) AS value
FROM ({_STATS_ROWS_SQL}) WHERE list_contains({KEY_STATS}, key)
"""


def key_stats(spark: SparkSession, base: str, wanted: list[str] | None = None) -> DataFrame:
    """The wanted metrics of every team and season, numbered by their place in the list, rounded to one place."""
    s = PY.stats_rows(_payloads(spark, base), read_table(spark, base, "stat_labels"))
    keys = F.array(*map(F.lit, KEY_STATS if wanted is None else wanted)).cast("array<string>")
    return s.withColumn("ord", F.array_position(keys, F.col("key")).cast("int")).filter("ord > 0").select(
        "league", "season", "team_id", "ord", "key", "label", F.bround("value", 1).alias("value")
    )


# --- expected-goals pages -------------------------------------------------------------------

def history_tables(payloads: DataFrame, counters: str = "last") -> DataFrame:
    """Team rows rebuilt from the team histories of current league pages.

    Counters come from the last history entry ('last') or are summed over
    entries ('sum'); expected goals are always summed, in entry order.
    """
    if counters not in ("last", "sum"):
        raise ValueError("counters must be 'last' or 'sum'")
    docs = PY.xg_variable(payloads, "league_page", "teamsData", PY.TEAMS_DATA)
    teams = PY.explode_doc(docs, ["payload_id", "league", "season"], "team_id", "t")
    teams = PY.xg_current(teams, payloads, "league_page").filter(F.size("t.history") > 0)
    h = F.col("t.history")

    def num(field: str) -> Column:
        return F.aggregate(h, F.lit(0.0), lambda acc, e: acc + F.coalesce(e[field].try_cast("double"), F.lit(0.0)))

    def counter(field: str) -> Column:
        if counters == "last":
            return F.element_at(h, -1)[field].try_cast("double").try_cast("int")
        return F.aggregate(h, F.lit(0), lambda acc, e: acc + F.coalesce(e[field].try_cast("double").try_cast("int"), F.lit(0)))

    return teams.select(
        "league", "season", "team_id", F.col("t.title").alias("team"),
        counter("matches").alias("played"), counter("wins").alias("wins"), counter("draws").alias("draws"),
        counter("loses").alias("losses"), counter("scored").alias("goals_for"),
        counter("missed").alias("goals_against"), counter("pts").alias("points"),
        F.bround(num("xG"), 2).alias("xg"), F.bround(num("xGA"), 2).alias("xga"), F.bround(num("npxG"), 2).alias("npxg"),
    ).withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))


XG_TABLE_COLUMNS = [
    "league", "season", "team_id", "team", "position", "played", "wins", "draws", "losses",
    "goals_for", "goals_against", "goal_diff", "points", "xg", "xga", "npxg",
]


def xg_tables(payloads: DataFrame) -> DataFrame:
    """Ranked league tables from the embedded team histories."""
    t = history_tables(payloads)
    return S.rank_table(t, ["league", "season"], tie="team_id").select(*XG_TABLE_COLUMNS)


def xg_league_tables(spark: SparkSession, base: str) -> DataFrame:
    """League tables rebuilt from stored expected-goals league pages, merged into the stored
    tables by league and season; page outcomes are counted alongside."""
    root, p = job_root(spark, "xg_league_tables_stored", base), _payloads(spark, base)
    tables = xg_tables(p)
    replace_groups(tables, root, ["league", "season"])
    pages = PY.payload_status(p.filter((F.col("provider") == "xg") & (F.col("kind") == "league_page"))).drop("body")
    counts = pages.groupBy("league", "season", "status").agg(F.count(F.lit(1)).alias("pages"))
    write_partitioned(counts, f"{output_dir(spark, 'xg_league_tables', base)}/page_status", ["league"])
    return read_groups(spark, root, tables.schema, ["league", "season"])


def team_by_title(payloads: DataFrame, include: str, exclude: str) -> DataFrame:
    """Per league and season, the first team of the newest usable league page whose title has one text and lacks another.

    An empty ``exclude`` rules out no team. Titles are compared as delivered.
    """
    pages = payloads.filter((F.col("provider") == "xg") & (F.col("kind") == "league_page"))
    usable = PY.payload_status(pages).filter("status = 'ok'")
    docs = PY.xg_variable(payloads, "league_page", "teamsData", PY.TEAMS_DATA)
    teams = docs.select("payload_id", "league", "season", F.posexplode_outer("doc").alias("pos", "team_id", "t"))
    title = F.coalesce("t.title", F.lit(""))
    found = F.contains(title, F.lit(include)) & (F.lit(exclude == "") | ~F.contains(title, F.lit(exclude)))
    teams = PY.current(teams.filter(F.col("pos").isNotNull() & found), usable, ["league", "season"])
    first = F.min_by(F.struct("team_id", F.col("t.title").alias("team")), "pos").alias("first")
    return teams.groupBy("league", "season").agg(first).select("league", "season", "first.*")


def find_team(spark: SparkSession, base: str, include: str = "Vallmar", exclude: str = "Atlètic") -> DataFrame:
    """A club's provider id in each league page, found by its title."""
    return team_by_title(_payloads(spark, base), include, exclude)


FIND_TEAM_SQL = f"""
WITH p AS (SELECT league, season, max_by(payload_id, (fetched_at, payload_id)) AS payload_id
           FROM ({LAND_PAYLOADS_SQL}) WHERE provider = 'xg' AND kind = 'league_page' AND status = 'ok' GROUP BY ALL),
v AS (SELECT league, season, json, json_keys(json) AS ks FROM ({_VARS_SQL})
      WHERE variable = 'teamsData' AND json IS NOT NULL AND payload_id IN (SELECT payload_id FROM p)),
k AS (SELECT league, season, json, generate_subscripts(ks, 1) AS ord, unnest(ks) AS team_id FROM v),
t AS (SELECT league, season, ord, team_id, json_extract_string(json, '$."' || team_id || '".title') AS team FROM k)
SELECT league, season, arg_min(team_id, ord) AS team_id, arg_min(team, ord) AS team
FROM t WHERE contains(team, 'Vallmar') AND NOT contains(team, 'Atlètic') GROUP BY ALL
"""


# Shape of one team record of the embedded team histories, for DuckDB.
_TEAM_RECORD_JSON = (
    '{"id": "VARCHAR", "title": "VARCHAR", "history": [{"matches": "VARCHAR", "wins": "VARCHAR", '
    '"draws": "VARCHAR", "loses": "VARCHAR", "scored": "VARCHAR", "missed": "VARCHAR", "pts": "VARCHAR", '
    '"xG": "VARCHAR", "xGA": "VARCHAR", "npxG": "VARCHAR"}]}'
)


_CURRENT_XG_SQL = """
SELECT * FROM payloads p WHERE provider = 'xg' AND http_status = 200 AND payload_id = (
  SELECT max_by(payload_id, (fetched_at, payload_id)) FROM payloads q
  WHERE q.provider = 'xg' AND q.http_status = 200 AND q.kind = p.kind AND q.league = p.league
    AND q.season = p.season AND q.entity_ref = p.entity_ref)
"""


def _history_sql(last: bool) -> str:
    def c(f: str) -> str:
        if last:
            return f"TRY_CAST(TRY_CAST(h[-1].{f} AS DOUBLE) AS INTEGER)"
        return f"CAST(list_sum(list_transform(h, lambda e: coalesce(TRY_CAST(TRY_CAST(e.{f} AS DOUBLE) AS INTEGER), 0))) AS INTEGER)"

    def x(f: str) -> str:
        return f"round_even(list_reduce(list_transform(h, lambda e: coalesce(TRY_CAST(e.{f} AS DOUBLE), 0.0)), lambda a, b: a + b, 0.0), 2)"

    return f"""
WITH v AS (SELECT * FROM ({_VARS_SQL}) WHERE kind = 'league_page' AND variable = 'teamsData' AND json IS NOT NULL
           AND payload_id IN (SELECT payload_id FROM ({_CURRENT_XG_SQL}))),
k AS (SELECT league, season, json, unnest(json_keys(json)) AS team_id FROM v),
e AS (SELECT league, season, team_id, json_extract(json, '$."' || team_id || '"') AS tj FROM k),
t AS (SELECT league, season, team_id, json_transform(tj, '{_TEAM_RECORD_JSON}') AS t FROM e),
r AS (SELECT league, season, team_id, t.title AS team, t.history AS h FROM t WHERE len(t.history) > 0)
SELECT league, season, team_id, team, {c('matches')} AS played, {c('wins')} AS wins, {c('draws')} AS draws,
       {c('loses')} AS losses, {c('scored')} AS goals_for, {c('missed')} AS goals_against, {c('pts')} AS points,
       {x('xG')} AS xg, {x('xGA')} AS xga, {x('npxG')} AS npxg
FROM r
"""


XG_LEAGUE_TABLES_SQL = f"""
WITH r AS ({_history_sql(True)})
SELECT league, season, team_id, team,
       CAST(row_number() OVER (PARTITION BY league, season ORDER BY points DESC, goals_for - goals_against DESC,
                               goals_for DESC, team_id) AS INTEGER) AS position,
       played, wins, draws, losses, goals_for, goals_against, goals_for - goals_against AS goal_diff, points, xg, xga, npxg
FROM r
"""

STANDINGS_FROM_HISTORY_SQL = f"SELECT league, season, team_id, played, points, xg FROM ({_history_sql(True)})"


def standings_from_history(spark: SparkSession, base: str, counters: str = "last") -> DataFrame:
    """Team rows from embedded histories with counters from the last entry or summed."""
    return history_tables(_payloads(spark, base), counters).select("league", "season", "team_id", "played", "points", "xg")


CHOOSE_SEASON_SQL = f"""
WITH t AS ({XG_LEAGUE_TABLES_SQL}),
s AS (SELECT season FROM t GROUP BY season HAVING count(DISTINCT league) >= 3 ORDER BY season DESC LIMIT 1)
SELECT league, season, team_id, position, points FROM t WHERE season IN (SELECT season FROM s)
"""


def pick_season(tables: DataFrame, preference: list[int] | None = None, min_leagues: int = 3) -> DataFrame:
    """Rows of the first preferred season with at least ``min_leagues`` non-empty league tables.

    ``preference`` defaults to the seasons present, latest first. The
    decision is a one-row aggregate joined back to the tables, so nothing
    leaves the cluster.
    """
    per = tables.groupBy("season").agg(F.count_distinct("league").alias("n")).filter(F.col("n") >= min_leagues)
    if preference is None:
        rank = -F.col("season")
    else:
        order = F.create_map(*[x for i, s in enumerate(preference) for x in (F.lit(s), F.lit(i))])
        rank = order[F.col("season")]
    chosen = per.withColumn("_rank", rank).filter(F.col("_rank").isNotNull()).agg(
        F.min_by("season", "_rank").alias("season")
    )
    return tables.join(chosen, "season", "left_semi")


def choose_season(spark: SparkSession, base: str, preference: list[int] | None = None, min_leagues: int = 3) -> DataFrame:
    """League tables of the first preferred season with at least three non-empty leagues."""
    t = pick_season(xg_tables(_payloads(spark, base)), preference, min_leagues)
    return t.select("league", "season", "team_id", "position", "points")


def club_match_rows(payloads: DataFrame) -> DataFrame:
    """Each club's matches from current club pages, oriented to the club."""
    docs = PY.xg_variable(payloads, "club_page", "datesData", PY.DATES_DATA)
    m = PY.explode_doc(docs.withColumnRenamed("entity_ref", "team_id"), ["payload_id", "league", "season", "team_id"], "m")
    m = PY.xg_current(m, payloads, "club_page")
    is_home = F.coalesce(F.col("m.side") != "a", F.lit(True))
    goals = F.col("m.goals")
    gh, ga = goals["h"].try_cast("int"), goals["a"].try_cast("int")
    bad = gh.isNull() | ga.isNull()
    hg = F.when(goals.isNull(), F.lit(0)).when(~bad, gh)
    ag = F.when(goals.isNull(), F.lit(0)).when(~bad, ga)
    xh, xa = F.col("m.xG")["h"].try_cast("double"), F.col("m.xG")["a"].try_cast("double")
    is_result = F.col("m.isResult")
    gf = F.when(is_home, hg).otherwise(ag)
    gag = F.when(is_home, ag).otherwise(hg)
    return m.select(
        "league", "season", "team_id", F.col("m.id").alias("match_id"),
        F.substring("m.datetime", 1, 10).try_cast("date").alias("date"),
        is_result.alias("is_result"), is_home.alias("is_home"),
        F.when(is_home, F.col("m.a.title")).otherwise(F.col("m.h.title")).alias("opponent"),
        gf.alias("goals_for"), gag.alias("goals_against"),
        F.when(F.coalesce(is_result, F.lit(False)), result_code(gf, gag)).alias("result"),
        F.when(is_home, xh).otherwise(xa).alias("xg"),
        F.when(is_home, xa).otherwise(xh).alias("xga"),
    )


def xg_club_matches(spark: SparkSession, base: str) -> DataFrame:
    """Each club's match list from stored expected-goals club pages."""
    return club_match_rows(_payloads(spark, base))


def club_page_players(payloads: DataFrame) -> DataFrame:
    """Players of every current club page, with cleaned numbers; names stay as delivered."""
    docs = PY.xg_variable(payloads, "club_page", "playersData", PY.PLAYERS_DATA)
    p = PY.xg_current(PY.explode_doc(docs, ["payload_id", "league", "season", "entity_ref"], "p"), payloads, "club_page")
    counts = {"apps": "apps", "min": "minutes", "goals": "goals", "a": "assists"}
    return p.select(
        "league", "season", F.col("entity_ref").alias("team"), F.col("p.player").alias("player"),
        *[count_text(F.col(f"p.{c}")).alias(name) for c, name in counts.items()],
        rate_text(F.col("p.xG")).alias("xg"), rate_text(F.col("p.xA")).alias("xa"),
    )


def club_page_statistics(payloads: DataFrame) -> DataFrame:
    """Every number in the statistics of current club pages: ``group_name``, ``entry``, ``measure`` and ``value``.

    A measure inside other objects has all their names, joined by dots.
    """
    docs = PY.xg_variable(payloads, "club_page", "statisticsData", "variant")
    numbers = docs.select("payload_id", "league", "season", "entity_ref", F.explode_outer(PY.variant_numbers(F.col("doc"))).alias("n"))
    return PY.xg_current(numbers, payloads, "club_page").filter(F.size("n.path") > 2).select(
        "league", "season", "entity_ref", F.col("n.path")[0].alias("group_name"), F.col("n.path")[1].alias("entry"),
        F.array_join(F.slice("n.path", 3, PY.STATISTICS_DEPTH), ".").alias("measure"), F.col("n.value").alias("value"),
    )


XG_CLUB_MATCHES_SQL = f"""
WITH v AS (SELECT * FROM ({_VARS_SQL}) WHERE kind = 'club_page' AND variable = 'datesData' AND json IS NOT NULL
           AND payload_id IN (SELECT payload_id FROM ({_CURRENT_XG_SQL}))),
e AS (SELECT league, season, entity_ref AS team_id, unnest(json_transform(json, '[{{"id": "VARCHAR", "isResult": "BOOLEAN",
        "side": "VARCHAR", "h": {{"title": "VARCHAR"}}, "a": {{"title": "VARCHAR"}}, "datetime": "VARCHAR",
        "xG": "MAP(VARCHAR, VARCHAR)", "goals": "MAP(VARCHAR, VARCHAR)"}}]')) AS m FROM v),
g AS (SELECT *, coalesce(m.side <> 'a', true) AS is_home,
             TRY_CAST(m.goals['h'] AS INTEGER) AS gh, TRY_CAST(m.goals['a'] AS INTEGER) AS ga,
             TRY_CAST(m.xG['h'] AS DOUBLE) AS xh, TRY_CAST(m.xG['a'] AS DOUBLE) AS xa FROM e),
o AS (SELECT *, CASE WHEN m.goals IS NULL THEN 0 WHEN gh IS NOT NULL AND ga IS NOT NULL THEN gh END AS hg,
                CASE WHEN m.goals IS NULL THEN 0 WHEN gh IS NOT NULL AND ga IS NOT NULL THEN ga END AS ag FROM g),
f AS (SELECT league, season, team_id, m.id AS match_id, TRY_CAST(substr(m.datetime, 1, 10) AS DATE) AS date,
             m.isResult AS is_result, is_home, CASE WHEN is_home THEN m.a.title ELSE m.h.title END AS opponent,
             CASE WHEN is_home THEN hg ELSE ag END AS goals_for, CASE WHEN is_home THEN ag ELSE hg END AS goals_against,
             CASE WHEN is_home THEN xh ELSE xa END AS xg, CASE WHEN is_home THEN xa ELSE xh END AS xga FROM o)
SELECT league, season, team_id, match_id, date, is_result, is_home, opponent, goals_for, goals_against,
       CASE WHEN coalesce(is_result, false) THEN
         CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for < goals_against THEN 'L'
              WHEN goals_for = goals_against THEN 'D' END END AS result, xg, xga
FROM f
"""

MATCH_XG_SERIES_SQL = f"""
SELECT team_id, match_id, date,
       CAST(row_number() OVER (PARTITION BY team_id ORDER BY date, match_id) AS INTEGER) AS seq, xg, xga
FROM ({XG_CLUB_MATCHES_SQL}) WHERE is_result
"""


def match_xg_series(spark: SparkSession, base: str) -> DataFrame:
    """Expected goals for and against per club match, numbered in date order."""
    m = club_match_rows(_payloads(spark, base)).filter(F.col("is_result"))
    w = Window.partitionBy("team_id").orderBy(F.col("date").asc_nulls_last(), "match_id")
    return m.select("team_id", "match_id", "date", F.row_number().over(w).alias("seq"), "xg", "xga")


# --- nested API team reports ----------------------------------------------------------------

def api_team_reports(payloads: DataFrame, labels: DataFrame) -> DataFrame:
    """One nested report per team of each league and season: venue, ordered squad, labelled stats, match log.

    Each child table is aggregated to one array per team and season before
    the joins (so no join fans out); a section without rows is null here.
    """
    keys = ["league", "season", "team_id"]
    teams = PY.teams_rows(payloads)
    items = PY.paged_items(payloads)
    squad = PY.roster_rows(items).withColumn("position", clean_position(F.col("position")))
    sq_order = F.struct(
        position_rank(F.col("position")).alias("_p"),
        F.when(F.col("shirt") == 0, 1).otherwise(0).alias("_z"),
        F.col("shirt").alias("_s"), F.col("player_id").alias("_i"),
        F.struct("player_id", "name", "shirt", "position", "country").alias("r"),
    )
    squads = squad.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(sq_order)), lambda x: x["r"]).alias("squad")
    )
    stats = PY.stats_rows(payloads, labels).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("key", "label", "value"))).alias("stats")
    )
    fx = PY.fixture_rows(payloads, teams)
    mt = F.struct(
        F.col("kickoff").alias("_k"), F.col("match_id").alias("_m"),
        F.struct("match_id", "kickoff", "is_home", "opponent", "goals_for", "goals_against", "result").alias("r"),
    )
    matches = fx.groupBy(*keys).agg(F.transform(F.sort_array(F.collect_list(mt)), lambda x: x["r"]).alias("matches"))
    return (
        teams.join(squads, keys, "left")
        .join(stats, keys, "left")
        .join(matches, keys, "left")
        .select(*REPORT_COLUMNS)
    )


REPORT_COLUMNS = ["league", "season", "team_id", "name", "short_name", "abbr", "ground", "city", "capacity", "squad", "stats", "matches"]


#: Report section and the kind of response that fills it.
SECTION_KINDS = {"squad": "roster", "stats": "team_stats", "matches": "fixtures"}


def fetched_sections(payloads: DataFrame) -> DataFrame:
    """Per league, season and team, whether each report section has all its usable current responses, even without rows.

    A squad needs every page that its first page counts.
    """
    p = PY.fetched_ok(payloads).filter(F.col("kind").isin(*SECTION_KINDS.values()))
    wanted = F.when(F.col("kind") == "roster", F.get_json_object("body", "$.pageInfo.numPages").try_cast("double").try_cast("int"))
    readable = p.filter(PY.is_json_object(F.col("body"))).select(
        "payload_id", "kind", "league", "season", F.col("entity_ref").alias("team_id"), "page", F.coalesce(wanted, F.lit(1)).alias("pages")
    )
    fetched = PY.current(readable, p).groupBy("league", "season", "team_id", "kind").agg(
        F.count_distinct("page").alias("n"), F.min_by("pages", "page").alias("pages")
    )
    return fetched.filter("n >= pages").groupBy("league", "season", "team_id").agg(
        *[F.bool_or(F.col("kind") == kind).alias(f"_has_{section}") for section, kind in SECTION_KINDS.items()]
    )


def league_api_team_reports(spark: SparkSession, base: str) -> DataFrame:
    """Nested team reports from the league API, stored as one JSON document per league and season.

    A section of which a fetch failed, be it one page of a squad, keeps that
    season's section of the newest stored report; one that was fetched without rows, or never, is empty.
    The team always stays.
    """
    keys = ["league", "season", "team_id"]
    p = _payloads(spark, base)
    reports = api_team_reports(p, read_table(spark, base, "stat_labels"))
    types = {f.name: f.dataType for f in reports.schema}
    team = F.struct(*REPORT_COLUMNS[2:])
    documents = reports.groupBy("league", "season").agg(F.collect_list(team).alias("teams"))
    stored = latest_version(spark, job_root(spark, "league_api_season_reports", base), documents.schema, "json")
    if stored is not None:
        earlier = stored.select("league", "season", F.inline("teams")).select(*keys, *[F.col(c).alias(f"_old_{c}") for c in SECTION_KINDS])
        reports = reports.join(fetched_sections(p), keys, "left").join(earlier, keys, "left")
        for c in SECTION_KINDS:
            failed = ~F.coalesce(F.col(f"_has_{c}"), F.lit(False))
            reports = reports.withColumn(c, F.when(failed & (F.size(f"_old_{c}") > 0), F.col(f"_old_{c}")).otherwise(F.col(c)))
    for c in SECTION_KINDS:
        reports = reports.withColumn(c, F.coalesce(F.col(c), F.array().cast(types[c])))
    out = output_dir(spark, "league_api_season_reports", base)
    write_json_documents(reports.groupBy("league", "season").agg(F.collect_list(team).alias("teams")), out, ["league", "season"])
    return spark.read.schema(documents.schema).json(out).select("league", "season", F.inline("teams")).select(*REPORT_COLUMNS)


LOAD_SUMMARY_SQL = f"""
WITH t AS ({_TEAM_ROWS_SQL}),
sq AS (SELECT league, season, entity_ref AS team_id, count(*) AS n FROM ({_PAGED_ITEMS_SQL}) GROUP BY ALL),
fx AS (SELECT league, season, team_id, count(*) AS n FROM ({_FIXTURE_ROWS_SQL}) GROUP BY ALL)
SELECT t.league, CAST(count(*) AS INTEGER) AS teams, CAST(coalesce(sum(sq.n), 0) AS INTEGER) AS players,
       CAST(coalesce(sum(fx.n), 0) AS INTEGER) AS match_rows
FROM t LEFT JOIN sq ON sq.league = t.league AND sq.season = t.season AND sq.team_id = t.team_id
       LEFT JOIN fx ON fx.league = t.league AND fx.season = t.season AND fx.team_id = t.team_id
GROUP BY t.league
"""


def load_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts of teams, squad players and match-log rows in the API team reports, per league."""
    keys, p = ["league", "season", "team_id"], _payloads(spark, base)
    teams = PY.teams_rows(p)
    squads = PY.paged_items(p).groupBy("league", "season", F.col("entity_ref").alias("team_id")).agg(F.count(F.lit(1)).alias("players"))
    matches = PY.fixture_rows(p, teams).groupBy(*keys).agg(F.count(F.lit(1)).alias("match_rows"))
    return teams.join(squads, keys, "left").join(matches, keys, "left").groupBy("league").agg(
        F.count(F.lit(1)).cast("int").alias("teams"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("int").alias(c) for c in ("players", "match_rows")],
    )
