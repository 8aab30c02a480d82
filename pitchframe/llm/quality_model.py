"""Scores documents for quality with histogram gradient-boosted trees.

Each text is read once and reduced to a few ratios. The trees are fitted to a
bounded sample of labelled documents; every document is scored by walking all
trees at once through flat arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.text_arrays import slices
from pitchframe.llm.text_stats import text_stats
from pitchframe.sources.tables import read_table, shared_dir

FEATURES = ["log_words", "word_length", "symbol_share", "upper_share", "digit_share", "shout_share", "duplicate_lines", "repeated_words", "distinct_words", "words_per_line", "ended_lines", "ascii_letters"]
#: About how many labelled documents the trees are fitted to at most.
TRAINING_ROWS = 50_000


def document_features(documents: DataFrame, *keep: str) -> DataFrame:
    """The kept columns and one double column per name in FEATURES, from each whole text.

    Null and empty texts have 0 everywhere.
    """

    def ratios(batches):
        for part in slices(batches):
            t, _, _ = text_stats(part["text"])
            words, chars, lines = np.maximum(t["words"], 1), np.maximum(t["chars"], 1), np.maximum(t["lines"], 1)
            values = [np.log1p(t["words"]), t["chars"] / words, t["symbols"] / chars, t["upper"] / chars, t["digits"] / chars, t["shouts"] / words, t["dup_lines"] / lines, t["repeat_words"] / words, t["distinct_words"] / words, t["words"] / lines, t["ended_lines"] / lines, (t["upper"] + t["lower"]) / chars]
            yield pa.RecordBatch.from_arrays([*(part[k] for k in keep), *(pa.array(v, pa.float64()) for v in values)], names=[*keep, *FEATURES])

    source = documents.select(*keep, "text")
    kinds = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name in keep] + [f"{name} double" for name in FEATURES])
    return source.mapInArrow(ratios, kinds)


@dataclass
class Trees:
    """Complete trees of one depth as flat arrays: row t holds tree t, node n has children 2n+1 and 2n+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of x."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)] if len(x) else 0
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, penalty: float = 5.0) -> Trees:
    """Fit boosted trees for the logistic loss, choosing every split from histograms of binned features."""
    share = (y.sum() + 1) / (len(y) + 2)
    inner, start = 2**depth - 1, float(np.log(share / (1 - share)))
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    if not len(y):
        return out
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)])
    total = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gains = np.zeros((width, x.shape[1], bins))
            for f in range(x.shape[1]):
                cell = (node - first) * bins + binned[:, f]
                g = np.cumsum(np.bincount(cell, slope, width * bins).reshape(width, bins), axis=1)
                h = np.cumsum(np.bincount(cell, bend, width * bins).reshape(width, bins), axis=1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all**2 / (h_all + penalty)
                gain[:, len(cuts[f]) :] = 0
                gains[:, f] = gain
            best = gains.reshape(width, -1).argmax(axis=1)
            for k in range(width):
                if gains[k].flat[best[k]] > 1e-9:
                    f, b = divmod(int(best[k]), bins)
                    out.feature[t, first + k], out.threshold[t, first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[t, node]] > out.threshold[t, node])
        cell = node - inner
        out.leaf[t] = rate * np.bincount(cell, slope, inner + 1) / (np.bincount(cell, bend, inner + 1) + penalty)
        total += out.leaf[t][cell]
    return out


def training_sample(labelled: DataFrame, rows: int) -> pd.DataFrame:
    """About ``rows`` of the labelled rows, or all if there are fewer, chosen by a hash of the row.

    Rows are chosen before they leave their tasks. Twice as many are the most
    that can arrive, even if a single row repeats without end.
    """
    draw = F.pmod(F.xxhash64("doc_id", *FEATURES), F.lit(1_000_003)) / 1_000_003
    chosen = labelled.filter(draw < rows / max(labelled.count(), 1)).limit(2 * rows).toPandas()
    return chosen.sort_values(["doc_id", *FEATURES], ignore_index=True)


def score_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Quality score of every document: ``doc_id``, ``held_out``, ``score`` from 0 to 1.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; rows with nulls are
    left out). Documents whose crc32 of the id, written as text, is a multiple
    of five are held out: their labels are never used. Null ids are not held
    out and have no label. Without any label all scores are 0.5. Repeated rows
    each keep their row. Only the text enters a score.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    features = document_features(documents, "doc_id").checkpoint()
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    marked = labels.select("doc_id", "quality").dropna().filter(~fold)
    sample = training_sample(features.join(marked, "doc_id"), training_rows)
    trees = fit_trees(sample[FEATURES].to_numpy(), sample["quality"].to_numpy(float))

    def scored(batches):
        for part in batches:
            x = np.column_stack([part[name].to_numpy() for name in FEATURES])
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["held_out"], pa.array(trees.score(x))], names=["doc_id", "held_out", "score"])

    kind = features.schema["doc_id"].dataType.simpleString()
    return features.withColumn("held_out", fold).mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.3, as keeping a poor text costs less than losing a good one."""
    scores = score_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
