"""Mixes the sources of a corpus to target weights by repeating and leaving out documents.

Every document of a source has the same chance of one more copy. Pivotal
rounding settles these chances: it takes two open documents and moves words
from one to the other at random until one of them is surely in or surely out.
The words of each pair stay the same, so a source ends within one document of
its target. Blocks of documents are settled apart, and the one document that
each leaves open moves up a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.llm.row_keys import chosen_rows, keyed, plain
from pitchframe.sources.tables import read_table, shared_dir

#: Words are runs of characters other than space, tab and line breaks.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS, SHARE, MOST_COPIES = (5, 2, 1), 1.5, 2
#: Documents settled in one block, and open documents joined in one node of the tree.
BLOCK_ROWS, FAN_IN = 10_000, 1_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Words that the mix takes from every ``source``: ``source_size``, ``target`` and ``documents``.

    The sources, in order of their names with null last, take the weights in
    turn and divide ``share`` times all words between them. None takes more
    than ``most`` times its words; the others share what it leaves. Filling
    the sources in order of words per weight gives the level at which the
    last of them is full.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (nth - 1) % len(weights) + 1))
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("source_size").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    level = (share * F.sum("source_size").over(everything) - full) / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", level)
    target = F.least(F.col("source_size") * float(most), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"), "documents")


def settle(chance: np.ndarray, size: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Pivotal rounding: the chances after each open document has met the next; at most one stays open.

    Between documents of a and b words, moving words changes their chances in
    the ratio b to a, so the expected words stay the same, and either way is
    drawn such that each chance stays the same on average.
    """
    chance, size, draw = chance.tolist(), size.tolist(), draw.tolist()
    i = 0
    for k in range(1, len(chance)):
        a, b, wa, wb = chance[i], chance[k], size[i], size[k]
        gain, loss = min((1 - a) * wa, b * wb), min(a * wa, (1 - b) * wb)
        if draw[k] * (gain + loss) < loss:
            full = (1 - a) * wa <= b * wb
            chance[i], chance[k] = (1.0, b - gain / wb) if full else (a + gain / wa, 0.0)
        else:
            full = a * wa > (1 - b) * wb
            chance[i], chance[k] = (a - loss / wa, 1.0) if full else (0.0, b + loss / wb)
        if chance[i] in (0.0, 1.0):
            i = k
    return np.array(chance)


def _settled(rows: DataFrame, blocks: Column, turn: int) -> DataFrame:
    """Settle every block of a source, larger documents first, so that a small one stays open."""

    def block(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "draw"], ascending=False, kind="stable")
        return group.assign(chance=settle(*(group[c].to_numpy() for c in ("chance", "size", "draw"))))

    draw = F.shiftrightunsigned(F.xxhash64("_key", F.lit(turn)), 11) * 2.0**-53
    ready = rows.withColumn("block", blocks.cast("long")).withColumn("draw", draw)
    return ready.groupBy("source", "block").applyInPandas(block, ready.schema).drop("draw")


def mix_plan(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """How often the mix takes every document: ``doc_id``, ``_key``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    The size is the number of words; null and empty texts have none and are
    not taken. Equal rows are drawn apart. The same documents give the same
    plan, however they are stored.
    """
    shared_dir(documents.sparkSession)
    sizes = keyed(documents).select("doc_id", "source", "_key", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, most).checkpoint()
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("whole", F.floor(rate)).withColumn("chance", rate - F.col("whole"))
    blocks = F.ceil(F.col("documents") / BLOCK_ROWS)
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    rows = _settled(planned.filter(is_open), F.pmod(F.xxhash64("_key"), blocks), 0).checkpoint()
    done = [planned.filter(~is_open), rows.filter(~is_open).drop("block")]
    width, turn = targets.agg(F.max(blocks)).first()[0] or 1, 1
    while width > 1:
        rows = _settled(rows.filter(is_open), F.floor(F.col("block") / FAN_IN), turn).checkpoint()
        done.append(rows.filter(~is_open).drop("block"))
        width, turn = -(-width // FAN_IN), turn + 1
    last = F.shiftrightunsigned(F.xxhash64("_key", F.lit(-1)), 11) * 2.0**-53
    done.append(rows.filter(is_open).drop("block").withColumn("chance", (last < F.col("chance")).cast("double")))
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    return every.select("doc_id", "_key", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """The documents that the mix takes, with all their columns and the number of ``copies``.

    Repeated rows are returned once, with their copies added up. Columns named
    ``copies`` or beginning with an underscore are left out.
    """
    documents = plain(documents, "copies")
    plan = mix_plan(documents, weights, share, most).groupBy("_key").agg(F.sum("copies").alias("copies"))
    return chosen_rows(documents, plan.filter("copies > 0"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    plan = mix_plan(read_table(spark, sf_dir, "documents"))
    return plan.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
