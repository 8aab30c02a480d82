"""Filters URLs by host and path rules, and by a language model where no rule fits.

Two character models, one of the URLs that the rules allow and one of those
that they block, give each URL a likelihood. The mean log ratio of the two per
character is compared with a threshold that is set on URLs kept out of the
models.

The models look at UTF-8 bytes, so every script counts. Each byte is foretold
from up to seven bytes before it, mixed with shorter contexts. Contexts of
several bytes are counted in a table that grows with the URLs and is joined
to them; only the counts of byte pairs are small enough to leave the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.text_arrays import eight_bytes, joined_bytes, slices
from pitchframe.sources.tables import read_table, shared_dir

#: (rule, verdict): a host with all its subdomains, then the start of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Lengths in bytes of the contexts that are counted beside single bytes and pairs of them.
CONTEXTS = (3, 5, 7)
#: Share of the ruled URLs, one in so many, that the threshold is set on.
HELD_OUT = 5
#: Log ratios are counted in bins of this width up to this limit on either side.
BIN, LIMIT = 0.005, 10.0

def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), letters, letters.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)

    ordered = sorted(rules, key=lambda r: (-len(r[0]), r))
    return F.coalesce(*[F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for rule, verdict in ordered])


def _grams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of every URL, and its end, as the highest byte of a number that holds the seven before it; and the URL of each."""
    data, offsets = joined_bytes(urls)
    url = np.repeat(np.arange(len(urls)), np.diff(offsets))
    before_start = np.maximum(7 - (np.arange(len(url)) - offsets[url]), 0).astype(np.uint64) * np.uint64(8)
    grams = eight_bytes(np.concatenate([np.zeros(7, np.uint8), data]))[: len(url)]
    return (grams >> before_start << before_start).view(np.int64), url


def gram_counts(urls: DataFrame) -> DataFrame:
    """How often each ``gram`` occurs in the ``url`` of ``label`` 0 (``blocked``) and 1 (``allowed``)."""

    def counted(batches):
        for part in slices(batches, "url"):
            grams, url = _grams(part["url"])
            distinct, at = np.unique(grams, return_inverse=True)
            label = part["label"].to_numpy()[url]
            counts = [np.bincount(at[label == k], minlength=len(distinct)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(distinct), *map(pa.array, counts)], names=["gram", "blocked", "allowed"])

    rows = urls.select("url", "label").mapInArrow(counted, "gram long, blocked long, allowed long")
    return rows.groupBy("gram").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))


def pair_model(counts: DataFrame) -> DataFrame:
    """Probability of the second byte of each ``pair`` after the first, in blocked and in allowed URLs.

    Witten-Bell smoothing: each context is mixed with the one that is
    shorter, the more so the more different bytes have followed it and the
    less often it was seen. An unseen context is the shorter one.
    """
    pair = F.shiftrightunsigned("gram", 48).alias("pair")
    table = counts.groupBy(pair).agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")).toPandas()  # at most 65,536 rows
    model = {"pair": np.arange(1 << 16)}
    for label in ("blocked", "allowed"):
        n = np.zeros(1 << 16)
        n[table["pair"]] = table[label]
        after, p = n.reshape(256, 256).T, np.full(256, 1 / 256)
        for seen in (after.sum(axis=0), after):
            total, followers = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
            p = np.where(total > 0, (seen + followers * p) / np.maximum(total + followers, 1), p)
        model[f"p_{label}"] = p.T.ravel()
    return counts.sparkSession.createDataFrame(pd.DataFrame(model))


def gram_ratios(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """``ratio`` of each ``gram``: how much likelier its last byte is in allowed URLs than in blocked ones, as a logarithm."""
    p = grams.withColumn("pair", F.shiftrightunsigned("gram", 48)).join(F.broadcast(pair_model(counts)), "pair").drop("pair")
    last = F.shiftrightunsigned("gram", 56)
    for length in CONTEXTS:
        context = F.shiftrightunsigned(F.shiftleft("gram", 8), 8 * (8 - length))
        followers = counts.groupBy(context.alias("context"), last.alias("last")).agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
        # A context has at most 256 followers, so its whole table fits in a row.
        seen = followers.groupBy("context").agg(
            *[F.struct(F.sum(k).alias("total"), F.count_if(F.col(k) > 0).alias("followers")).alias(k) for k in ("blocked", "allowed")],
            F.map_from_entries(F.collect_list(F.struct("last", F.struct("blocked", "allowed")))).alias("n"),
        )
        n = F.try_element_at("n", last)

        def mixed(k: str) -> Column:
            value = (F.coalesce(n[k], F.lit(0)) + F.col(k)["followers"] * F.col(f"p_{k}")) / (F.col(k)["total"] + F.col(k)["followers"])
            return F.when(F.col(k)["total"] > 0, value).otherwise(F.col(f"p_{k}")).alias(f"p_{k}")

        p = p.withColumn("context", context).join(seen, "context", "left").select("gram", mixed("blocked"), mixed("allowed"))
    return p.select("gram", (F.ln("p_allowed") - F.ln("p_blocked")).alias("ratio"))


def url_scores(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``score`` of each ``url_key``, the mean log ratio per byte of ``url``; a null is an empty URL."""

    def located(batches):
        for part in slices(batches, "url"):
            grams, url = _grams(part["url"])
            yield pa.RecordBatch.from_arrays([part["url_key"].take(pa.array(url)), pa.array(grams)], names=["url_key", "gram"])

    places = urls.select("url_key", "url").dropDuplicates(["url_key"]).mapInArrow(located, "url_key long, gram long")
    ratios = gram_ratios(places.select("gram").distinct(), counts)
    # Whole millionths add up to the same sum in any order, so reruns agree.
    millionths = F.sum(F.round(F.col("ratio") * 1e6).cast("long"))
    return places.join(ratios, "gram").groupBy("url_key").agg((millionths / F.count(F.lit(1)) / 1e6).alias("score"))


def best_threshold(scores: DataFrame) -> float:
    """The score that best parts ``label`` 1 from 0, each label counting as a half; 0 if one of them is missing."""
    bin_ = F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), "score")) / BIN)
    table = scores.groupBy("label", bin_.alias("bin")).count().toPandas()  # at most 4,001 bins for each label
    steps = int(LIMIT / BIN)
    counts = np.zeros((2, 2 * steps + 1))
    counts[table["label"].astype(int), table["bin"].astype(int) + steps] = table["count"]
    if not counts.sum(axis=1).all():
        return 0.0
    share = np.cumsum(counts, axis=1) / counts.sum(axis=1, keepdims=True)
    gap = share[0] - share[1]
    best = np.flatnonzero(gap >= gap.max() - 1e-12)
    return float((best[len(best) // 2] + 1 - steps) * BIN)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) of every page.

    The rule decides where one fits, else the score. Null and malformed URLs
    are scored as they are. Repeated rows keep their rows. If the rules fit no
    URL, all are allowed.
    """
    shared_dir(pages.sparkSession)
    url = F.col("url")
    parts = pages.select("page_id", "url", F.xxhash64(F.coalesce(url, F.lit(""))).alias("url_key"), url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = parts.withColumn("ruled", fitting_rule(F.col("host"), F.col("path"), rules))
    known = ruled.filter("ruled is not null").select("url", "url_key", (F.col("ruled.verdict") == "allow").cast("int").alias("label"))
    held_out = F.pmod("url_key", F.lit(HELD_OUT)) == 0
    scores = url_scores(parts, gram_counts(known.filter(~held_out)).checkpoint()).checkpoint()
    threshold = best_threshold(known.filter(held_out).join(scores, "url_key"))
    verdict = F.coalesce("ruled.verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return ruled.join(scores, "url_key", "left").select("page_id", "host", "path", F.col("ruled.rule").alias("rule"), "score", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the URL of each page is allowed."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
