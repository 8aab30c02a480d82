"""Keeps documents whose lines are mostly content.

A linear-chain conditional random field labels the lines of each text as
content or boilerplate: its line weights read simple statistics of a line, and
its transition weights let neighbours decide doubtful lines. Viterbi decoding
finds the best labels of all lines of a text together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.text_arrays import slices
from pitchframe.llm.text_stats import LINE_COLUMNS, text_stats
from pitchframe.sources.tables import read_table

#: Most labelled documents that the field is fitted to; with more, those with the smallest hashed ids are taken.
TRAINING_DOCUMENTS = 4_000
#: Least share of a text's words that must lie in content lines.
CONTENT_SHARE = 0.5
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


def line_features(lines: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 that the field weighs, from the statistics of each line."""
    c = dict(zip(LINE_COLUMNS, lines.T, strict=True))
    words, chars = np.maximum(c["words"], 1), np.maximum(c["chars"], 1)
    return np.column_stack([
        np.ones(len(lines)),
        np.minimum(c["words"] / 20, 1),
        c["words"] <= 2,
        np.minimum(2 * c["symbols"] / words, 1),
        np.minimum(3 * c["upper"] / chars, 1),
        np.minimum(3 * c["digits"] / chars, 1),
        np.minimum(c["shouts"] / words, 1),
        c["ended"],
        c["duplicate"],
        c["repeated_words"] / words,
    ])


@dataclass
class LineField:
    """Weights of the field: content minus boilerplate for each feature, and from one label to the next."""

    line: np.ndarray
    follow: np.ndarray

    def decode(self, x: np.ndarray, text: np.ndarray) -> np.ndarray:
        """True for the content lines of the best labelling of each text; ties are content."""
        score = np.column_stack([np.zeros(len(x)), x @ self.line])
        best, steps = _chain(score, text)
        back = np.zeros((len(x), 2), np.int8)
        for before, now in steps:
            options = best[before][:, :, None] + self.follow
            back[now] = options[:, 1] >= options[:, 0]
            best[now] += options.max(axis=1)
        label = (best[:, 1] >= best[:, 0]).astype(np.int8)
        for before, now in reversed(steps):
            label[before] = back[now, label[now]]
        return label.astype(bool)


def _chain(score: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """A copy of the scores, and for each step the lines of all texts reached so far with their next lines."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    count = np.diff(np.append(first, len(text)))
    order = np.argsort(-count, kind="stable")
    first, longer = first[order], np.searchsorted(-count[order], -np.arange(1, count.max(initial=1)), side="left")
    return score.copy(), [(first[:n] + k, first[:n] + k + 1) for k, n in enumerate(longer)]


def fit_field(x: np.ndarray, text: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> LineField:
    """Maximise the conditional likelihood of line labels y by gradient steps over forward and backward sums."""
    field = LineField(np.zeros(x.shape[1]), np.zeros((2, 2)))
    if not len(y):
        return field
    theta, speed, size = np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4)
    _, steps = _chain(np.zeros((0, 2)), text)
    links = np.zeros((2, 2))
    for before, now in steps:
        np.add.at(links, (y[before], y[now]), 1)
    for k in range(1, rounds + 1):
        field.line, field.follow = theta[:-4], theta[-4:].reshape(2, 2)
        score = np.column_stack([np.zeros(len(x)), x @ field.line])
        ahead, behind = score.copy(), np.zeros_like(score)
        for before, now in steps:
            ahead[now] += np.logaddexp.reduce(ahead[before][:, :, None] + field.follow, axis=1)
        for before, now in reversed(steps):
            behind[before] = np.logaddexp.reduce((behind[now] + score[now])[:, None, :] + field.follow, axis=2)
        total = np.logaddexp(*(ahead + behind).T)
        expected = np.zeros((2, 2))
        for before, now in steps:
            pair = ahead[before][:, :, None] + field.follow + (behind[now] + score[now])[:, None, :]
            expected += np.exp(pair - total[now][:, None, None]).sum(axis=0)
        content = np.exp((ahead + behind)[:, 1] - total)
        slope = np.concatenate([x.T @ (y - content), (links - expected).ravel()]) / len(y) - penalty * theta
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        theta = theta + rate * (speed / (1 - 0.9**k)) / (np.sqrt(size / (1 - 0.99**k)) + 1e-8)
    return LineField(theta[:-4], theta[-4:].reshape(2, 2))


def train_field(documents: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field to a bounded sample of labelled documents, whose lines take the document's quality mark.

    Each mark is needed as often as the other, so the sample takes as many of both as there are.
    """
    marked = labels.select("doc_id", "quality").dropna()
    half = [marked.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(training_documents // 2) for q in (0, 1)]
    wanted = F.broadcast(half[0].union(half[1]))  # at most training_documents rows

    def lines(batches):
        for part in slices(batches):
            _, stats, text = text_stats(part["text"])
            x = line_features(stats)
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(text)), part["quality"].take(pa.array(text)), pa.array(np.arange(len(x))), pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))], names=["doc_id", "quality", "line", "x"])

    sample = documents.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(lines, "doc_id long, quality int, line long, x array<double>").toPandas()
    if sample.empty:
        return LineField(np.zeros(10), np.zeros((2, 2)))
    sample = sample.sort_values(["doc_id", "line"], kind="stable")
    return fit_field(np.stack(sample["x"].to_list()), np.unique(sample["doc_id"], return_inverse=True)[1], (sample["quality"].to_numpy() == 1).astype(int))


RESULT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, content_share double, kept boolean"


def judge_lines(part: pa.RecordBatch, field: LineField) -> dict[str, np.ndarray]:
    t, stats, text = text_stats(part["text"])
    content = field.decode(line_features(stats), text)
    words = np.maximum(t["words"], 1)
    share = np.bincount(text, stats[:, 0] * content, part.num_rows) / words
    failed = (t["words"] < MIN_WORDS) | (100 * t["repeat_words"] > MAX_REPEATED_PERCENT * t["words"])
    return {"n_words": t["words"], "word_chars": t["chars"], "n_symbols": t["symbols"], "n_dup_lines": t["dup_lines"], "n_repeat_words": t["repeat_words"], "base_failed": failed, "content_share": share, "kept": ~failed & (share >= CONTENT_SHARE)}


def line_quality(documents: DataFrame, field: LineField) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept.

    A text of under 50 words, or with over half of its words in repeated
    three-word windows, fails outright; so do null and empty texts. Any other
    is kept if at least half of its words lie in content lines. Repeated rows
    and null ids keep their rows.
    """

    def judged(batches):
        for part in slices(batches):
            values = judge_lines(part, field)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, values.values())], names=["doc_id", *values])

    source = documents.select("doc_id", "text")
    return source.mapInArrow(judged, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {RESULT}")


def keep_content(documents: DataFrame, field: LineField) -> DataFrame:
    """The documents that ``line_quality`` keeps, with all their columns."""

    def kept(batches):
        for part in slices(batches):
            yield part.filter(pa.array(judge_lines(part, field)["kept"]))

    return documents.mapInArrow(kept, documents.schema)


def document_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by its lines, with a field fitted to the quality labels."""
    documents = read_table(spark, sf_dir, "documents")
    return line_quality(documents, train_field(documents, read_table(spark, sf_dir, "labels")))
