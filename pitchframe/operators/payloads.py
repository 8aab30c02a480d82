"""Landed provider payloads: currency, status, embedded JSON and flattening.

Bodies are large (a league page holds hundreds of kilobytes of escaped
JSON), so they are never shuffled. Parsing and flattening run map-side on
every usable payload; the choice of the current payload per entity is made
on the small metadata columns alone and applied afterwards with a semi join
on ``payload_id`` to the flattened rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchframe.functions.columns import clean_position

ENTITY_KEYS = ["provider", "kind", "league", "season", "entity_ref", "page"]

# Variables of the expected-goals pages that carry data.
EMBEDDED_VARIABLES = ["teamsData", "datesData", "playersData", "statisticsData"]

_VAR_PATTERN = r"var\s+(\w+)\s*=\s*JSON\.parse\('([^']*)'\)"

_S = T.StringType()

HISTORY_ENTRY = T.StructType(
    [T.StructField(n, _S) for n in ["matches", "wins", "draws", "loses", "scored", "missed", "pts", "xG", "xGA", "npxG", "h_a", "date"]]
)
TEAMS_DATA = T.MapType(
    _S,
    T.StructType(
        [
            T.StructField("id", _S),
            T.StructField("title", _S),
            T.StructField("history", T.ArrayType(HISTORY_ENTRY)),
        ]
    ),
)
SIDE_TITLE = T.StructType([T.StructField("title", _S)])
DATES_DATA = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", _S),
            T.StructField("isResult", T.BooleanType()),
            T.StructField("side", _S),
            T.StructField("h", SIDE_TITLE),
            T.StructField("a", SIDE_TITLE),
            T.StructField("datetime", _S),
            T.StructField("xG", T.MapType(_S, _S)),
            T.StructField("goals", T.MapType(_S, _S)),
        ]
    )
)

TEAMS_RESPONSE = T.StructType(
    [
        T.StructField(
            "content",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", _S),
                        T.StructField("name", _S),
                        T.StructField("shortName", _S),
                        T.StructField("club", T.StructType([T.StructField("abbr", _S)])),
                        T.StructField(
                            "grounds",
                            T.ArrayType(
                                T.StructType(
                                    [T.StructField("name", _S), T.StructField("city", _S), T.StructField("capacity", _S)]
                                )
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

ROSTER_RESPONSE = T.StructType(
    [
        T.StructField("pageInfo", T.StructType([T.StructField("page", _S), T.StructField("numPages", _S)])),
        T.StructField(
            "content",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", _S),
                        T.StructField("playerId", _S),
                        T.StructField("age", _S),
                        T.StructField("name", T.StructType([T.StructField("display", _S)])),
                        T.StructField(
                            "info",
                            T.StructType([T.StructField("shirtNum", _S), T.StructField("position", _S)]),
                        ),
                        T.StructField(
                            "nationalTeam",
                            T.StructType([T.StructField("country", _S), T.StructField("isoCode", _S)]),
                        ),
                        T.StructField("currentTeam", T.StructType([T.StructField("id", _S)])),
                    ]
                )
            ),
        ),
    ]
)

STATS_RESPONSE = T.StructType(
    [T.StructField("stats", T.ArrayType(T.StructType([T.StructField("name", _S), T.StructField("value", _S)])))]
)

FIXTURES_RESPONSE = T.StructType(
    [
        T.StructField(
            "content",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", _S),
                        T.StructField("status", _S),
                        T.StructField("gameweek", T.StructType([T.StructField("gameweek", _S)])),
                        T.StructField(
                            "kickoff", T.StructType([T.StructField("label", _S), T.StructField("millis", _S)])
                        ),
                        T.StructField(
                            "teams",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("team", T.StructType([T.StructField("name", _S)])),
                                        T.StructField("score", _S),
                                    ]
                                )
                            ),
                        ),
                        T.StructField("outcome", _S),
                    ]
                )
            ),
        )
    ]
)

CLUB_ROSTER_RESPONSE = T.StructType(
    [
        T.StructField(
            "players",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("shirtNumber", _S),
                        T.StructField(
                            "player",
                            T.StructType(
                                [
                                    T.StructField("name", _S),
                                    T.StructField("position", _S),
                                    T.StructField(
                                        "country",
                                        T.StructType([T.StructField("name", _S), T.StructField("alpha2", _S)]),
                                    ),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def fetched_ok(payloads: DataFrame) -> DataFrame:
    """Payloads whose fetch returned HTTP 200."""
    return payloads.filter(F.col("http_status") == 200)


def current_ids(payloads: DataFrame, keys: list[str] = ENTITY_KEYS) -> DataFrame:
    """``payload_id`` of the latest fetch (then highest id) per entity, from metadata only."""
    latest = F.max(F.struct("fetched_at", "payload_id")).alias("_w")
    return payloads.select(*keys, "fetched_at", "payload_id").groupBy(*keys).agg(latest).select(
        F.col("_w.payload_id").alias("payload_id")
    )


def current(rows: DataFrame, payloads: DataFrame, keys: list[str] = ENTITY_KEYS) -> DataFrame:
    """Keep the rows derived from current payloads (latest usable fetch per entity)."""
    return rows.join(current_ids(payloads, keys), "payload_id", "left_semi")


def decode_embedded(inner: Column) -> Column:
    """Decoded text of a ``JSON.parse('...')`` argument, or null.

    ``\\xNN`` byte escapes are read as UTF-8 (literal '%' and '+' are
    protected first); failing that, the text is read as percent-encoded.
    The first form that parses as JSON wins.
    """
    protected = F.replace(F.replace(inner, F.lit("%"), F.lit("%25")), F.lit("+"), F.lit("%2B"))
    from_bytes = F.try_url_decode(F.regexp_replace(protected, r"\\x([0-9a-fA-F]{2})", "%$1"))
    from_percent = F.try_url_decode(F.replace(inner, F.lit("+"), F.lit("%2B")))
    return (
        F.when(F.try_parse_json(from_bytes).isNotNull(), from_bytes)
        .when(F.try_parse_json(from_percent).isNotNull(), from_percent)
    )


def embedded_variables(payloads: DataFrame) -> DataFrame:
    """One row per payload and data variable found in its body: raw text and decoded JSON.

    A variable that appears twice counts by its first occurrence.
    """
    found = F.arrays_zip(
        F.regexp_extract_all(F.col("body"), F.lit(_VAR_PATTERN), 1).alias("name"),
        F.regexp_extract_all(F.col("body"), F.lit(_VAR_PATTERN), 2).alias("inner"),
    )
    meta = [c for c in payloads.columns if c != "body"]
    # The body is scanned once; the variables are then picked from the found list.
    scanned = payloads.select(*meta, found.alias("_found"))

    def first_inner(name: str) -> Column:
        return F.get(F.filter(F.col("_found"), lambda z: z["name"] == F.lit(name)), 0)["inner"]

    firsts = F.array(
        *[F.struct(F.lit(v).alias("variable"), first_inner(v).alias("inner")) for v in EMBEDDED_VARIABLES]
    )
    rows = scanned.select(*meta, F.explode(firsts).alias("v")).filter(F.col("v.inner").isNotNull())
    return rows.select(
        *meta,
        F.col("v.variable").alias("variable"),
        decode_embedded(F.col("v.inner")).alias("json"),
    )


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object.

    Spark's JSON functions ignore what follows a value. Inside a list and
    inside an object, whatever follows makes the text unreadable or adds
    another value, except for the bracket that closes the other one.
    """
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    named = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1
    return F.coalesce(F.startswith(F.ltrim(F.translate(text, "\r\n\t", "   ")), F.lit("{")) & listed & named, F.lit(False))


def payload_status(payloads: DataFrame) -> DataFrame:
    """Classify each fetch as 'failed', 'unparseable' or 'ok' (see :func:`land`)."""
    body = F.col("body")
    failed = (F.col("http_status") != 200) | body.isNull() | (F.trim(body) == "")
    found = F.regexp_extract_all(body, F.lit(_VAR_PATTERN), 1)
    inners = F.regexp_extract_all(body, F.lit(_VAR_PATTERN), 2)
    any_decodes = F.exists(inners, lambda s: decode_embedded(s).isNotNull())
    xg_ok = any_decodes & ((F.col("kind") != "league_page") | F.array_contains(found, "teamsData"))
    ok = F.when(F.col("provider") == "xg", xg_ok).otherwise(is_json_object(body))
    status = F.when(failed, "failed").when(F.coalesce(ok, F.lit(False)), "ok").otherwise("unparseable")
    return payloads.withColumn("status", status)


def land(payloads: DataFrame) -> DataFrame:
    """Status of every payload and whether it is the current usable one of its entity."""
    st = payload_status(payloads).drop("body")
    cur = current_ids(st.filter(F.col("status") == "ok")).withColumn("is_current", F.lit(True))
    return st.join(cur, "payload_id", "left").withColumn(
        "is_current", F.coalesce(F.col("is_current"), F.lit(False))
    )


def parsed_bodies(payloads: DataFrame, kind: str, schema: T.DataType) -> DataFrame:
    """Usable payloads of one kind with the body parsed as ``doc``; the body is dropped."""
    p = fetched_ok(payloads).filter(F.col("kind") == kind)
    return p.select(
        *[c for c in p.columns if c != "body"], F.from_json(F.col("body"), schema, {"mode": "PERMISSIVE"}).alias("doc")
    )


def roster_items(payloads: DataFrame) -> DataFrame:
    """Elements of every current roster page, with the page's own page count and position."""
    pages = parsed_bodies(payloads, "roster", ROSTER_RESPONSE).select(
        "payload_id", "league", "season", "entity_ref", "page",
        F.coalesce(F.col("doc.pageInfo.numPages").try_cast("double").try_cast("int"), F.lit(1)).alias("num_pages"),
        F.posexplode_outer("doc.content").alias("pos", "item"),
    )
    return current(pages, fetched_ok(payloads))


def paged_items(payloads: DataFrame) -> DataFrame:
    """Roster elements of pages 0..numPages-1 of each entity, with page and position.

    The page count comes from the lowest current page of the entity.
    """
    items = roster_items(payloads)
    counts = items.groupBy("league", "season", "entity_ref").agg(
        F.min(F.struct("page", "num_pages"))["num_pages"].alias("n_pages")
    )
    kept = items.join(counts, ["league", "season", "entity_ref"]).filter(
        (F.col("page") >= 0) & (F.col("page") < F.col("n_pages")) & F.col("item").isNotNull()
    )
    return kept.select("league", "season", "entity_ref", "page", "pos", "item")


def roster_rows(items: DataFrame) -> DataFrame:
    """Flat league-roster rows from roster elements."""
    i = F.col("item")
    shirt = i["info"]["shirtNum"].try_cast("double").try_cast("int")
    return items.select(
        "league", "season", "page", "pos",
        F.col("entity_ref").alias("team_id"),
        i["playerId"].alias("player_id"),
        i["name"]["display"].alias("name"),
        shirt.alias("shirt_raw"),
        F.coalesce(shirt, F.lit(0)).alias("shirt"),
        i["info"]["position"].alias("position"),
        i["nationalTeam"]["country"].alias("country"),
        i["nationalTeam"]["isoCode"].alias("iso_code"),
        i["age"].alias("age"),
        i["currentTeam"]["id"].alias("current_team_id"),
        F.coalesce(i["currentTeam"]["id"] == F.col("entity_ref"), F.lit(False)).alias("is_current"),
    )


def all_roster_rows(payloads: DataFrame) -> DataFrame:
    """Flat rows of every current roster page, whatever the page count says."""
    return roster_rows(roster_items(payloads).filter(F.col("item").isNotNull()))


def teams_rows(payloads: DataFrame) -> DataFrame:
    """One row per team of each current teams response, with its first ground."""
    docs = parsed_bodies(payloads, "teams", TEAMS_RESPONSE)
    t = current(docs.select("payload_id", "league", "season", F.posexplode("doc.content").alias("ord", "t")), fetched_ok(payloads))
    g = F.get(F.col("t.grounds"), 0)
    name = F.col("t.name")
    return t.select(
        "league", "season", "ord",
        F.col("t.id").alias("team_id"),
        name.alias("name"),
        F.coalesce(F.nullif(F.col("t.shortName"), F.lit("")), name).alias("short_name"),
        F.col("t.club.abbr").alias("abbr"),
        F.coalesce(g["name"], F.lit("")).alias("ground"),
        F.coalesce(g["city"], F.lit("")).alias("city"),
        F.coalesce(g["capacity"].try_cast("double").try_cast("int"), F.lit(0)).alias("capacity"),
    )


def stats_rows(payloads: DataFrame, labels: DataFrame) -> DataFrame:
    """Numeric team statistics of current responses, labelled; the last entry of a repeated key wins."""
    docs = parsed_bodies(payloads, "team_stats", STATS_RESPONSE)
    e = docs.select("payload_id", "league", "season", F.col("entity_ref").alias("team_id"), F.posexplode("doc.stats").alias("ord", "s"))
    e = current(e, fetched_ok(payloads))
    num = F.col("s.value").try_cast("double")
    e = e.select("league", "season", "team_id", "ord", F.col("s.name").alias("key"), num.alias("num")).filter(
        F.col("num").isNotNull() & ~F.isnan("num") & (F.abs("num") != float("inf"))
    )
    last = e.groupBy("league", "season", "team_id", "key").agg(F.max_by("num", "ord").alias("num"))
    lk = labels.select(F.col("stat_key").alias("key"), "label")
    return last.join(lk, "key", "left").select(
        "league", "season", "team_id", "key",
        F.coalesce(F.col("label"), F.col("key")).alias("label"),
        F.bround("num", 2).alias("value"),
    )


def fixture_rows(payloads: DataFrame, team_names: DataFrame) -> DataFrame:
    """Completed fixtures with two teams as rows of the fetched team; the result comes from ``outcome``.

    ``team_names`` maps ``league, season, team_id`` to the team's name in
    that season, which tells whether the team is the home side (the first
    listed). Joining on the season keeps one name per fixture when teams
    responses of several seasons are stored.
    """
    docs = parsed_bodies(payloads, "fixtures", FIXTURES_RESPONSE)
    m = docs.select("payload_id", "league", "season", F.col("entity_ref").alias("team_id"), F.explode("doc.content").alias("m"))
    m = current(m, fetched_ok(payloads))
    m = m.filter((F.col("m.status") == "C") & (F.size("m.teams") >= 2))
    m = m.join(team_names.select("league", "season", "team_id", F.col("name").alias("_tname")), ["league", "season", "team_id"], "left")
    home, away = F.get(F.col("m.teams"), 0), F.get(F.col("m.teams"), 1)
    hs = F.coalesce(home["score"].try_cast("double").try_cast("int"), F.lit(0))
    as_ = F.coalesce(away["score"].try_cast("double").try_cast("int"), F.lit(0))
    is_home = F.coalesce(home["team"]["name"] == F.col("_tname"), F.lit(False))
    outcome = F.col("m.outcome")
    result = (
        F.when((is_home & (outcome == "H")) | (~is_home & (outcome == "A")), "W")
        .when((is_home & (outcome == "A")) | (~is_home & (outcome == "H")), "L")
        .otherwise("D")
    )
    millis = F.col("m.kickoff.millis").try_cast("long")
    return m.select(
        "league", "season", "team_id",
        F.col("m.id").alias("match_id"),
        F.timestamp_millis(millis).alias("kickoff"),
        F.col("m.gameweek.gameweek").try_cast("double").try_cast("int").alias("gameweek"),
        is_home.alias("is_home"),
        F.when(is_home, away["team"]["name"]).otherwise(home["team"]["name"]).alias("opponent"),
        F.when(is_home, hs).otherwise(as_).alias("goals_for"),
        F.when(is_home, as_).otherwise(hs).alias("goals_against"),
        result.alias("result"),
    )


def club_roster_rows(payloads: DataFrame) -> DataFrame:
    """Flat rows of current club-roster responses: shirt from the entry, the rest from its player."""
    docs = parsed_bodies(payloads, "club_roster", CLUB_ROSTER_RESPONSE)
    p = docs.select("payload_id", "league", "season", F.col("entity_ref").alias("club_id"), F.posexplode("doc.players").alias("ord", "p"))
    p = current(p, fetched_ok(payloads))
    return p.select(
        "league", "season", "club_id", F.col("ord").cast("int").alias("ord"),
        F.col("p.player.name").alias("name"),
        F.col("p.shirtNumber").try_cast("double").try_cast("int").alias("shirt"),
        clean_position(F.col("p.player.position")).alias("position"),
        F.col("p.player.country.name").alias("country"),
        F.col("p.player.country.alpha2").alias("flag"),
    )


# Where the items of each kind of response lie, and the item's id. Expected-goals pages hold them in a variable.
ITEM_LISTS = {
    "league_page": ("teamsData", None), "club_page": ("datesData", "$.id"),
    "teams": ("content", "$.id"), "fixtures": ("content", "$.id"), "roster": ("content", "$.playerId"),
    "team_stats": ("stats", "$.name"), "club_roster": ("players", "$.player.name"),
}


def payload_items(payloads: DataFrame, kind: str) -> DataFrame:
    """One row per item of each payload of one kind: ``pos`` from 0 as written, ``item_id`` and the ``item`` as JSON text.

    Items are kept as variants, so no field has to be known. A payload whose
    list is missing, empty or unreadable gives no rows.
    """
    name, id_path = ITEM_LISTS[kind]
    rows = payloads.filter(F.col("kind") == kind)
    keep = [*ENTITY_KEYS, "payload_id"]
    if kind.endswith("_page"):
        texts = embedded_variables(rows).filter(F.col("variable") == name)
        items = F.from_json("json", "array<variant>" if id_path else "map<string,variant>")
    else:
        texts, items = rows, F.from_json("body", f"{name} array<variant>")[name]
    if id_path is None:
        found = texts.select(*keep, F.posexplode(items).alias("pos", "item_id", "v"))
    else:
        found = texts.select(*keep, F.posexplode(items).alias("pos", "v")).withColumn("item_id", F.try_variant_get("v", id_path, "string"))
    return found.select(*keep, "pos", "item_id", F.coalesce(F.to_json("v"), F.lit("null")).alias("item"))


PLAYERS_DATA = T.ArrayType(T.StructType([T.StructField(n, _S) for n in ["player", "apps", "min", "goals", "a", "xG", "xA"]]))

#: Levels below the top of a statistics variable that are searched for numbers.
STATISTICS_DEPTH = 6


def variant_numbers(value: Column, depth: int = STATISTICS_DEPTH) -> Column:
    """Every number inside the objects of a variant, as an array of its ``path`` of names and its ``value``.

    Names need not be known. Text is no number, whatever it says; lists are not entered.
    """
    def inside(v: Column, path: Column, left: int) -> Column:
        of_kind = F.schema_of_variant(v).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
        here = F.array(F.struct(path.alias("path"), F.when(of_kind, F.try_variant_get(v, "$", "double")).alias("value")))
        if not left:
            return here
        fields = F.coalesce(F.map_entries(F.try_variant_get(v, "$", "map<string,variant>")), F.array().cast("array<struct<key:string,value:variant>>"))
        return F.concat(here, F.flatten(F.transform(fields, lambda f: inside(f["value"], F.concat(path, F.array(f["key"])), left - 1))))

    return F.filter(inside(value, F.array().cast("array<string>"), depth), lambda n: n["value"].isNotNull())


XG_KEYS = ["kind", "league", "season", "entity_ref"]


def xg_variable(payloads: DataFrame, kind: str, variable: str, schema: T.DataType | str) -> DataFrame:
    """Usable expected-goals pages of one kind with one variable decoded and parsed as ``doc``.

    A page whose variable does not parse has a null ``doc``, and a page
    without the variable gives no row. Callers flatten ``doc`` with
    :func:`explode_doc` and then keep the rows of the current page with
    :func:`xg_current`, so the large decoded text is never shuffled. There
    is deliberately no filter on the decoded text: Spark would push it below
    the projection and decode every body twice.
    """
    p = fetched_ok(payloads).filter((F.col("provider") == "xg") & (F.col("kind") == kind))
    v = embedded_variables(p).filter(F.col("variable") == variable)
    return v.select(*[c for c in v.columns if c not in ("json", "variable")], F.from_json("json", schema).alias("doc"))


def explode_doc(docs: DataFrame, keep: list[str], *names: str) -> DataFrame:
    """One row per element of ``doc`` (a map gives key and value, an array position and element).

    Gives the same rows as ``explode``. The outer form is used because for a
    plain ``explode`` Spark infers a ``size(doc) > 0`` filter and pushes it
    below the projection that parses ``doc``, which would decode and parse
    every large body twice; the filter on the generated position or key
    here stays above the generator.
    """
    if isinstance(docs.schema["doc"].dataType, T.MapType):
        key, value = names
        return docs.select(*keep, F.explode_outer("doc").alias(key, value)).filter(F.col(key).isNotNull())
    (element,) = names
    return (
        docs.select(*keep, F.posexplode_outer("doc").alias("_pos", element))
        .filter(F.col("_pos").isNotNull())
        .drop("_pos")
    )


def xg_current(rows: DataFrame, payloads: DataFrame, kind: str) -> DataFrame:
    """Keep rows of the latest usable page per league, season and entity of an expected-goals kind."""
    p = fetched_ok(payloads).filter((F.col("provider") == "xg") & (F.col("kind") == kind))
    return current(rows, p, XG_KEYS)
