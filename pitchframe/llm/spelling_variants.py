"""Groups the spellings of words: which are one letter apart, and which of them is the usual one.

Two words one edit apart share a pair of letters that the edit does not touch.
Each word names its two rarest pairs that do not overlap (its pivots) and is
found under its three rarest ones. One of two near words then has a pivot among
the rarest pairs of the other, at the same place once a letter is left out.
The key of a pair of letters also covers the rest of the word without one letter,
so the words under a key do not grow with the square of the vocabulary.
Whatever meets under a key is compared letter by letter.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.text_arrays import joined_bytes, mix, slices
from pitchframe.sources.tables import shared_dir

#: Letters are a to z and the characters from U+00C0 to U+00FF, which UTF-8 writes as 0xC3 and one more byte.
ACCENTED = 0xC3
LETTERS = 26 + 64
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), ACCENTED]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 2**64))
_VALUE = mix(np.arange(1, LETTERS + 1, dtype=np.uint64))


def letter_runs(data: np.ndarray, letters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length in bytes, and number of letters, of every longest run of at least ``letters`` letters."""
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == ACCENTED
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, size = edges[::2], edges[1::2] - edges[::2]
    accents = np.concatenate([[0], np.cumsum(data == ACCENTED)])
    count = size - (accents[start + size] - accents[start])
    long = count >= letters
    return start[long], size[long], count[long]


def word_counts(documents: DataFrame, letters: int) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words of at least ``letters`` letters, A to Z in lower case."""

    def counted(batches):
        for part in slices(batches):
            data, _ = joined_bytes(part["text"])
            start, size, _ = letter_runs(data, letters)
            marks = np.zeros(len(data) + 1, np.int8)
            marks[start] += 1
            marks[start + size] -= 1
            chars = _LOWER[data[np.cumsum(marks[:-1], dtype=np.int8).astype(bool)]]
            ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            words = pa.StringArray.from_buffers(len(size), pa.py_buffer(ends), pa.py_buffer(chars))
            found = words.value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "n"])

    return documents.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words as numbers below LETTERS, the offset of each word in them, and the word of each letter."""
    data, offsets = joined_bytes(words)
    text = data[: offsets[-1]]
    second = np.concatenate([[False], text[:-1] == ACCENTED])
    code = np.where(second, text.astype(np.int64) - 0x80 + 26, text.astype(np.int64) - 97)
    letter = (text != ACCENTED) & (text != 0x0A)
    ends = np.concatenate([[0], np.cumsum(letter)])[offsets]
    return code[letter], ends, np.repeat(np.arange(len(words)), np.diff(ends))


def pair_order(words: DataFrame) -> np.ndarray:
    """Rank of every pair of letters, the rarest first. There are fewer than ten thousand pairs, whatever the number of words."""

    def counted(batches):
        for part in slices(batches, "word"):
            code, _, word = _codes(part["word"])
            pairs = np.bincount((code[:-1] * LETTERS + code[1:])[word[:-1] == word[1:]])
            seen = np.flatnonzero(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], names=["pair", "n"])

    total = np.zeros(LETTERS**2, np.int64)
    for row in words.select("word").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        total[row.pair] = row.n
    rank = np.empty(LETTERS**2, np.int64)
    rank[np.argsort(total, kind="stable")] = np.arange(LETTERS**2)
    return rank


def rare_pairs(code: np.ndarray, ends: np.ndarray, word: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the three rarest pairs of letters of each word, and which two are its pivots.

    Pairs of one rank count from left to right. A fourth place follows the
    third if the same pair begins there too, as an edit may have moved it by
    one; it is -1 otherwise.
    """
    size = np.diff(ends)
    place = np.arange(len(code)) - ends[word]
    order = np.full(len(code), np.iinfo(np.int64).max)
    begins = np.flatnonzero(place < size[word] - 1)
    order[begins] = (rank[code[begins] * LETTERS + code[begins + 1]] << 40) + place[begins]
    rarest = np.empty((len(size), 3), np.int64)
    left = order.copy()
    for k in range(3):
        rarest[:, k] = np.minimum.reduceat(left, ends[:-1])
        left[left == rarest[word, k]] = np.iinfo(np.int64).max
    third = rarest[:, 2]
    following = ends[:-1] + (third & (2**40 - 1)) + 1
    doubled = order[np.minimum(following, len(code) - 1)] == third + 1
    fourth = np.where(doubled & (following < ends[1:]), (third & (2**40 - 1)) + 1, -1)

    # The cheapest two pairs that do not overlap, taking pairs from left to right.
    by_place = np.argsort(rarest & (2**40 - 1), axis=1)
    places = np.take_along_axis(rarest & (2**40 - 1), by_place, 1)
    cost = np.take_along_axis(rarest >> 40, by_place, 1)
    best, chosen = np.full(len(size), np.iinfo(np.int64).max), np.zeros((len(size), 3), bool)
    for second in range(1, 3):
        for first in range(second):
            total = cost[:, first] + cost[:, second]
            better = (places[:, second] - places[:, first] >= 2) & (total < best)
            best[better] = total[better]
            chosen[better] = False
            chosen[better, first] = chosen[better, second] = True
    return np.column_stack([places, fourth]), np.column_stack([chosen, np.zeros(len(size), bool)])


def _keyed_words(words: DataFrame, rank: np.ndarray) -> DataFrame:
    """``key``, ``id`` and ``pivot`` for every rare pair of letters of every word, with each letter beside it left out and with none."""

    def keyed(batches):
        for part in slices(batches, "word"):
            code, ends, word = _codes(part["word"])
            places, pivots = rare_pairs(code, ends, word, rank)
            place = np.arange(len(code)) - ends[word]
            power = np.cumprod(np.full(int(np.diff(ends).max()), _STEP, np.uint64))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUE[code] * power[place], dtype=np.uint64)])
            whole = sums[ends[1:]] - sums[ends[:-1]]
            without = sums[:-1] - sums[ends[word]] + (sums[ends[word + 1]] - sums[1:]) * _BACK
            repeated = np.concatenate([(code[:-1] == code[1:]) & (word[:-1] == word[1:]), [False]])
            ids = part["id"].to_numpy()
            for at, pivot in zip(places.T, pivots.T, strict=True):
                start = at[word]
                # Leaving out either of two equal letters gives the same word; the later one stands for both.
                kept = (start >= 0) & (place != start) & (place != start + 1) & ~(repeated & (place + 1 != start))
                key = np.concatenate([without[kept] + mix((start - (place < start))[kept].astype(np.uint64)), (whole + mix(at.astype(np.uint64)))[at >= 0]])
                of = np.concatenate([word[kept], np.flatnonzero(at >= 0)])
                yield pa.RecordBatch.from_arrays([pa.array(mix(key).view(np.int64)), pa.array(ids[of]), pa.array(pivot[of])], names=["key", "id", "pivot"])

    return words.select("word", "id").mapInArrow(keyed, "key long, id long, pivot boolean")


def _meeting(batches):
    """Pairs of ids under equal keys of which at least one is a pivot; rows come ordered by key."""
    names, rest = ["a", "b"], None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        key, ids, pivot = (table[name].to_numpy() for name in ("key", "id", "pivot"))
        # The last key may go on in the next batch. Few words share a key: one letter more or less, or another one.
        done = int(np.searchsorted(key, key[-1])) if len(key) else 0
        rest = table.slice(done).to_batches()[0] if len(key) else None
        yield from _pairs(key[:done], ids[:done], pivot[:done], names)
    if rest is not None:
        yield from _pairs(*(rest[name].to_numpy(zero_copy_only=False) for name in ("key", "id", "pivot")), names)


def _pairs(key: np.ndarray, ids: np.ndarray, pivot: np.ndarray, names: list[str]):
    at, gap = np.arange(len(key)), 1
    while len(at):
        at = at[at + gap < len(key)]
        at = at[key[at] == key[at + gap]]
        met = at[(pivot[at] | pivot[at + gap]) & (ids[at] != ids[at + gap])]
        if len(met):
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[met], ids[met + gap])), pa.array(np.maximum(ids[met], ids[met + gap]))], names=names)
        gap += 1


def near_words(words: DataFrame) -> DataFrame:
    """Ids ``a`` < ``b`` of words that may be one edit apart: all that are, and a few more.

    ``words`` has ``id`` and ``word``, each of at least four letters.
    """
    keys = _keyed_words(words, pair_order(words))
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(_meeting, "a long, b long").distinct()


def spelling_variants(documents: DataFrame, letters: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the texts with its usual spelling.

    A word is a longest run of Latin letters (a to z and U+00C0 to U+00FF;
    only A to Z are lower-cased) with at least ``letters`` letters that occurs
    at least ``least`` times in all texts. Returns ``word``; ``form``, the most
    frequent word one inserted, deleted or replaced letter away (the first in
    code-point order of equally frequent ones) if it occurs at least ``ratio``
    times as often, else null; ``root``, the last word that forms lead to, or
    the word itself; ``n``, ``n_near`` (number of words one edit away) and
    ``form_n``. Null and empty texts have no words; repeated rows count each
    time; other columns are not read.
    """
    if letters < 4 or ratio < 2:
        raise ValueError("words need at least 4 letters, and a usual form at least twice the occurrences")
    shared_dir(documents.sparkSession)
    words = word_counts(documents, letters).filter(F.col("n") >= least).select(F.xxhash64("word").alias("id"), "word", "n").checkpoint()
    both = near_words(words).select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    near = both.select(F.col("p.a").alias("to"), F.col("p.b").alias("id")).join(words, "id").select("to", F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    judged = words.join(near, (F.col("id") == F.col("to")) & one_edit, "left").groupBy("id", "word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    forms = judged.select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", "n_near", F.when(usual, -F.col("best.n")).alias("form_n")
    ).checkpoint()
    return forms.join(roots(forms, ratio), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(forms: DataFrame, ratio: int) -> DataFrame:
    """``word`` and ``root`` of every word that has a form.

    Every round doubles how far a word has followed its forms. Forms occur
    ``ratio`` times as often at each step, which bounds the number of rounds.
    """
    found = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = math.log(forms.agg(F.coalesce(F.max("form_n"), F.lit(1))).first()[0], ratio) + 1
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        found = found.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")).checkpoint()
    return found
