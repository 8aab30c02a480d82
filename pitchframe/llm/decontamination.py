"""Finds documents that hold benchmark passages, whole or with their parts reordered.

Runs of five words that a document shares with a benchmark item make the two a
candidate pair. Greedy string tiling then covers the item with the longest
passages that the document also has, longest first and without overlap, and the
covered share of the item decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.text_arrays import Words, lists, ngram_hashes, slices, words_of
from pitchframe.sources.tables import read_table, shared_dir

SEED_WORDS = 5
#: Least share of an item's words that must be covered.
COVERAGE = 0.6
#: Seeds of the benchmark are marked in this many bits, whatever its size, so that tasks can skip most other runs of words.
MARK_BITS, BITS_PER_ROW = 1 << 25, 1 << 15

# Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"

_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def running_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` words, from differences of one running sum."""
    power = np.full(len(words), _BASE)
    undo = np.full(len(words), _INVERSE)
    power[:1] = undo[:1] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(power))])
    return (total[size:] - total[:-size]) * np.cumprod(undo)[: len(words) - size + 1]


def tiled_words(text: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> int:
    """How many words of the item greedy string tiling covers with tiles of at least ``least`` words.

    Each turn marks the longest run that both still have unmarked; of equally
    long ones, the first of the item and its first place in the text.
    """
    text, item = text.copy(), item.copy()
    covered, longest = 0, min(len(text), len(item))
    while True:
        low, high = least - 1, longest
        while low < high:
            size = (low + high + 1) // 2
            shared = np.isin(running_hashes(item, size), running_hashes(text, size)).any()
            low, high = (size, high) if shared else (low, size - 1)
        if low < least:
            return covered
        wanted, offered = running_hashes(item, low), running_hashes(text, low)
        i = int(np.flatnonzero(np.isin(wanted, offered))[0])
        j = int(np.flatnonzero(offered == wanted[i])[0])
        item[i : i + low], text[j : j + low] = 1, 0  # marks that never equal each other or a word
        covered, longest = covered + low, low


def _folded(text: str | Column = "text") -> Column:
    return F.coalesce(F.lower(text), F.lit(""))


def spaced(texts: pa.Array) -> pa.Array:
    """The texts with spaces around letters of scripts that have none."""
    if not pc.any(pc.match_substring_regex(texts, UNSPACED)).as_py():
        return texts
    return pc.replace_substring_regex(texts, UNSPACED, r" \1 ")


def _seeds(words: Words, lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of each length inside one text, in the order of their texts: hash, first word and length."""
    found = [(*ngram_hashes(words, n), n) for n in lengths]
    at = np.concatenate([at for _, at, _ in found])
    order = np.argsort(at, kind="stable") if len(found) > 1 else np.arange(len(at))
    return np.concatenate([seeds for seeds, _, _ in found])[order], at[order], np.repeat(lengths, [len(at) for _, at, _ in found])[order]


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Words and five-word seeds of every distinct item text, under its smallest ``item_id``.

    An item of fewer words is one seed.
    """

    def split(batches):
        for part in slices(batches):
            w = words_of(spaced(part["text"]))
            seeds, at, length = _seeds(w, list(range(1, SEED_WORDS + 1)))
            own = length == np.minimum(w.per_text[w.text[at]], SEED_WORDS)
            seeds, at, texts = seeds[own], at[own], np.arange(part.num_rows)
            yield pa.RecordBatch.from_arrays([part["item_id"], part["item"], lists(w.hash, w.text, texts), lists(seeds, w.text[at], texts)], names=["item_id", "item", "words", "seeds"])

    texts = benchmark.select("item_id", _folded().alias("text")).groupBy("text").agg(F.min("item_id").alias("item_id"))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    return texts.select("item_id", F.xxhash64("text").alias("item"), "text").mapInArrow(split, f"item_id {kind}, item long, words array<long>, seeds array<long>")


def seed_marks(seeds: DataFrame) -> np.ndarray:
    """One bit per possible remainder of a seed, set for those that occur."""
    slot = F.pmod("seed", F.lit(MARK_BITS))
    rows = seeds.select(F.floor(slot / BITS_PER_ROW).alias("row"), (slot % BITS_PER_ROW).alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    marks = np.zeros((MARK_BITS // BITS_PER_ROW, BITS_PER_ROW // 8), np.uint8)
    for row, bits in rows.toLocalIterator():  # at most MARK_BITS bits in all
        marks[row] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def shared_passages(texts: DataFrame, marks: np.ndarray, lengths: list[int]) -> DataFrame:
    """Seeds of the given lengths in each text (``node``, ``text``) that are marked, and the words they cover, with a 0 after each run."""

    def spotted(batches):
        for part in slices(batches):
            w = words_of(spaced(part["text"]))
            seeds, at, length = _seeds(w, lengths)
            slot = (seeds % np.uint64(MARK_BITS)).astype(np.int64)
            hit = (marks[slot >> 3] >> (slot & 7)) & 1 == 1
            seeds, at, length = seeds[hit], at[hit], length[hit]
            inside, words = np.zeros(len(w.hash) + 1, bool), np.append(w.hash, np.uint64(0))
            for k in range(SEED_WORDS):
                inside[at[length > k] + k] = True
            ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
            inside[ends], words[ends] = True, 0
            found = np.unique(w.text[at])
            kept = np.flatnonzero(inside[:-1] & np.isin(w.text, found)[: len(w.text)])
            yield pa.RecordBatch.from_arrays([part["node"].take(pa.array(found)), lists(seeds, w.text[at], found), lists(words[kept], w.text[kept], found)], names=["node", "seeds", "passages"])

    return texts.select("node", "text").mapInArrow(spotted, "node long, seeds array<long>, passages array<long>")


def leaked_texts(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``node`` (hash of the case-folded text), ``item_id`` and ``coverage`` for every text that holds a benchmark item.

    Items of fewer than five words are found where all their words stand in a
    row. Letters of scripts without spaces count as words. Items without a word
    and nulls are never found. Equal items are reported once, under the smallest id.
    """
    shared_dir(documents.sparkSession)
    items = benchmark_items(benchmark).checkpoint()
    seeds = items.select("item", F.explode("seeds").alias("seed")).distinct()
    texts = documents.select(_folded().alias("text")).withColumn("node", F.xxhash64("text"))
    sizes = items.select(F.least(F.size("words"), F.lit(SEED_WORDS)).alias("n")).filter("n > 0").distinct().collect()
    found = shared_passages(texts, seed_marks(seeds), sorted({row.n for row in sizes} | {SEED_WORDS})).dropDuplicates(["node"]).checkpoint()
    pairs = found.select("node", F.explode(F.array_distinct("seeds")).alias("seed")).join(seeds, "seed").select("node", "item").distinct()
    both = pairs.join(found.select("node", "passages"), "node").join(items.select("item", "item_id", "words"), "item")

    def covered(batches):
        for part in batches:
            pairs = [(text.values.to_numpy().view(np.uint64), item.values.to_numpy().view(np.uint64)) for text, item in zip(part["passages"], part["words"], strict=True)]
            share = [tiled_words(text, item, min(SEED_WORDS, len(item))) / len(item) for text, item in pairs]
            yield pa.RecordBatch.from_arrays([part["node"], part["item_id"], pa.array(share, pa.float64())], names=["node", "item_id", "coverage"])

    kind = items.schema["item_id"].dataType.simpleString()
    tiled = both.select("node", "item_id", "passages", "words").mapInArrow(covered, f"node long, item_id {kind}, coverage double")
    return tiled.filter(F.col("coverage") >= coverage)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id``, greatest ``coverage`` and the ``items`` found, for every document that holds a benchmark item."""
    leaks = leaked_texts(documents, benchmark, coverage).groupBy("node").agg(F.max("coverage").alias("coverage"), F.sort_array(F.collect_set("item_id")).alias("items"))
    return documents.select("doc_id", F.xxhash64(_folded()).alias("node")).join(leaks, "node").select("doc_id", "coverage", "items")


def without_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = leaked_texts(documents, benchmark, coverage).select("node").distinct()
    return documents.join(leaks, F.xxhash64(_folded(documents["text"])) == leaks["node"], "left_anti")


def leaking_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
