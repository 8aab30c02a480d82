"""Groups documents that are near copies of each other.

A text is a weighted set of five-word shingles: how often the shingle occurs,
times the mean inverse document frequency of its words. Consistent weighted
sampling draws samples from each set such that two sets share one with a
probability equal to their weighted Jaccard similarity. Texts that share a band
of samples are candidates, and a pair counts only after its exact similarity
is computed. Each band's texts are first compared with one of them. Where that
does not join them all, as with pages of one template, the others are compared
with each other too.

Word frequencies are used, not those of the shingles: a shingle of a text with
thousands of near copies would itself count as common, and the copies would
hide each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.components import connected_components
from pitchframe.llm.row_keys import chosen_rows, id_order, keyed, plain
from pitchframe.llm.text_arrays import Words, mix, ngram_hashes, slices, words_of
from pitchframe.sources.tables import read_table, shared_dir

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: A band is four samples; two texts of similarity 0.8 share at least one of eight with probability 0.985, of similarity 0.9 with 0.9998.
BANDS, BAND_SAMPLES = 8, 4
#: Words are counted by hash value in a table of this many entries, which bounds what is sent to tasks.
WORD_SLOTS = 1 << 16
#: Texts of a band are compared with each other in blocks of about this many shingles; a text counts as TEXT_SHINGLES more.
BLOCK_SHINGLES, TEXT_SHINGLES = 150_000, 100

_draws = np.random.default_rng(7)
#: Quantiles of the two gamma-distributed draws, from which a shingle's hash picks.
GAMMA = np.sort(_draws.gamma(2.0, size=4096 * 64)).reshape(4096, 64).mean(axis=1)
LOG_GAMMA = np.log(np.sort(_draws.gamma(2.0, size=65536 * 16)).reshape(65536, 16).mean(axis=1))


def word_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of the words of each hash value, times 1024, counted over all documents."""

    def counted(batches):
        seen, texts = np.zeros(WORD_SLOTS, np.int64), 0
        for part in slices(batches):
            w = words_of(part["text"])
            slot = (w.hash % np.uint64(WORD_SLOTS)).astype(np.int64)
            seen += np.bincount(np.unique(w.text * WORD_SLOTS + slot) % WORD_SLOTS, minlength=WORD_SLOTS)
            texts += part.num_rows
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(seen[at], texts))], names=["slot", "n"])

    counts = documents.select("text").mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    by_slot = dict(zip(counts["slot"], counts["n"], strict=True))
    found = np.array([by_slot.get(k, 0) for k in range(WORD_SLOTS)], float)
    return np.round(1024 * (1 + np.log((1 + by_slot.get(-1, 0)) / (1 + found)))).astype(np.int64)


def shingle_weights(column: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, hash and weight of every distinct shingle, ordered by text and hash.

    A text of one to four words has one shingle, of all its words.
    """
    w = words_of(column)
    word_idf = idf[(w.hash % np.uint64(len(idf))).astype(np.int64)]
    values, at = ngram_hashes(w, SHINGLE_WORDS)
    running = np.concatenate([[0], np.cumsum(word_idf)])
    weight, text = (running[at + SHINGLE_WORDS] - running[at]) / SHINGLE_WORDS, w.text[at]
    few = np.flatnonzero((w.per_text > 0) & (w.per_text < SHINGLE_WORDS))
    if len(few):
        short, short_weight = _short_texts(w, word_idf, few)
        values, weight, text = np.append(values, short), np.append(weight, short_weight), np.append(text, few)
    key = (text.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16))
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(key)))
    return (key[first] >> np.uint64(48)).astype(np.int64), key[first] & np.uint64((1 << 48) - 1), weight[order[first]] * times


def _short_texts(w: Words, word_idf: np.ndarray, few: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.searchsorted(w.text, few)
    value, total, count = np.zeros(len(few), np.uint64), np.zeros(len(few)), w.per_text[few]
    for k in range(SHINGLE_WORDS - 1):
        has = np.flatnonzero(count > k)
        value[has] = mix(value[has]) + w.hash[first[has] + k]
        total[has] += word_idf[first[has] + k]
    return mix(value + count.astype(np.uint64)), total / count


def weighted_samples(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, samples: int) -> np.ndarray:
    """Improved consistent weighted sampling: one number per text and sample, equal where the same shingle and weight level was drawn.

    With r and c drawn from gamma distributions and b uniformly, all from the
    shingle's hash, the level is t = floor(ln w / r + b), and the shingle of
    least ln c - r (t - b + 1) is drawn. That least value stands for the pair
    of shingle and level. Texts without shingles get infinity.
    """
    out = np.full((texts, samples), np.inf)
    if not len(text):
        return out
    first = np.flatnonzero(np.diff(text, prepend=-1))
    log_weight = np.log(weight)
    for k in range(samples):
        draw = mix(shingle + np.uint64((k + 1) << 48))
        r = GAMMA[draw & np.uint64(4095)]
        b = (draw >> np.uint64(28)) * 2.0**-36
        level = np.floor(log_weight / r + b)
        level -= b
        level += 1
        level *= r
        np.subtract(LOG_GAMMA[(draw >> np.uint64(12)) & np.uint64(65535)], level, out=level)
        out[text[first], k] = np.minimum.reduceat(level, first)
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """Hashes of each band, then of each band with the next: the finer keys part crowded bands into closer groups."""
    bits = samples.view(np.uint64).reshape(len(samples), BANDS, BAND_SAMPLES)
    keys = np.zeros((len(samples), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_SAMPLES):
        keys = mix(keys) + bits[:, :, k]
    keys = mix(keys)
    return np.hstack([keys, mix(keys + mix(np.roll(keys, -1, axis=1)))]).view(np.int64)


def weighted_jaccard(one: pa.Array, other: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in each row; 0 if either has no word."""
    (ta, ha, wa), (tb, hb, wb) = shingle_weights(one, idf), shingle_weights(other, idf)
    a, b = [(t.astype(np.uint64) << np.uint64(48)) | h for t, h in ((ta, ha), (tb, hb))]
    at = np.minimum(np.searchsorted(b, a), max(len(b) - 1, 0))
    same = np.flatnonzero(b[at] == a) if len(b) else np.zeros(0, np.int64)
    shared = np.bincount(ta[same], np.minimum(wa[same], wb[at[same]]), len(one))
    union = np.bincount(ta, wa, len(one)) + np.bincount(tb, wb, len(one)) - shared
    return shared / np.maximum(union, 1e-9)


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of texts to compare, from the band keys of each ``node``.

    In each band every text is paired with the best-connected one: that whose
    bands hold the most texts in all. Among edited copies this is the text they
    come from, or the least edited. So the pairs grow with the texts, not with
    the square of a group.
    """
    members = texts.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    crowded = members.join(sizes, "band").checkpoint()
    known = crowded.groupBy("node").agg(F.sum("n").alias("known"))
    ranked = crowded.select("node", "band").join(known, "node")
    centers = ranked.groupBy("band").agg(F.max(F.struct("known", "node")).alias("top")).select("band", F.col("top.node").alias("center"))
    pairs = crowded.join(centers, "band").filter("node <> center")
    return pairs.select(F.greatest("node", "center").alias("a"), F.least("node", "center").alias("b")).distinct()


def unjoined_texts(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Texts of each band that the links leave in more than one component, with their ``root``, dealt to tiles of two blocks.

    A text is sent once for every block of its band, so each two texts of a
    band meet in a tile and no task holds a whole band. Bands of two texts have
    been compared.
    """
    rooted = texts.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = rooted.select("node", "first", "root", "shingles", F.explode(F.slice("bands", 1, BANDS)).alias("band"))
    bands = members.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("most"), F.sum(F.col("shingles") + TEXT_SHINGLES).alias("size"))
    apart = bands.filter("n > 2 and least < most").select("band", F.ceil(F.col("size") / BLOCK_SHINGLES).alias("blocks"))
    dealt = members.join(apart, "band").withColumn("block", F.pmod(F.xxhash64("band", "node"), "blocks"))
    sent = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return sent.select("node", "first", "root", "band", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def joining_links(table: pa.Table, idf: np.ndarray) -> pa.Table:
    """Links (``a``, ``b``) that join the components of a tile's texts, from all pairs across its blocks, or within its only one.

    Pairs that are joined already are skipped. Small components come first, so
    that the members of a large one are not compared with each other.
    """
    sizes = np.unique(table["root"].to_numpy(), return_inverse=True, return_counts=True)
    table = table.take(pa.array(np.lexsort((sizes[1], sizes[2][sizes[1]]))))
    node, root = table["node"].to_numpy(), table["root"].to_numpy().copy()
    text, shingle, weight = shingle_weights(table["text"].combine_chunks(), idf)
    total = np.bincount(text, weight, len(node))
    _, shingle, times = np.unique(shingle, return_inverse=True, return_counts=True)
    common = times[shingle] > 1
    text, shingle, weight = text[common], shingle[common], weight[common]
    ends = np.searchsorted(text, np.arange(len(node) + 1))
    upper = table["block"].to_numpy() == table["low"].to_numpy()
    across = table["low"][0] != table["high"][0]
    facing = {side: [x[upper[text] != side] if across else x for x in (text, shingle, weight)] for side in (False, True)}
    level, found = np.zeros(len(times)), [np.zeros((2, 0), np.int64)]
    for i in range(len(node)):
        if (root[i:] == root[i]).all():
            break
        own = slice(ends[i], ends[i + 1])
        level[shingle[own]] = weight[own]
        others, theirs, weights = facing[bool(upper[i])]
        later = np.searchsorted(others, i, side="right")
        shared = np.bincount(others[later:], np.minimum(weights[later:], level[theirs[later:]]), len(node))
        level[shingle[own]] = 0
        close = np.flatnonzero((shared / np.maximum(total + total[i] - shared, 1e-9) >= SIMILARITY) & (root != root[i]))
        if len(close):
            joined, at = np.unique(root[close], return_index=True)
            found.append(np.stack([np.full(len(at), node[i]), node[close[at]]]))
            root[np.isin(root, joined)] = root[i]
    return pa.table(list(np.hstack(found)), names=["a", "b"])


def near_duplicate_links(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document with its row key and its text's ``node``, and links (``a``, ``b``) between different texts of similarity 0.8 or more.

    The links join all texts that are near copies of each other, directly or
    through others; links between texts that are joined already are left out.
    """
    shared_dir(documents.sparkSession)
    idf = word_weights(documents)
    source = keyed(documents).select("doc_id", "_key", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))

    def signed(batches):
        for part in slices(batches):
            sets = shingle_weights(part["text"], idf)
            keys = band_keys(weighted_samples(*sets, part.num_rows, BANDS * BAND_SAMPLES))
            empty = np.bincount(sets[0], minlength=part.num_rows) == 0
            ends = np.concatenate([[0], np.cumsum(np.where(empty, 0, keys.shape[1]))]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[~empty].ravel()))
            shingles = pa.array(np.bincount(sets[0], minlength=part.num_rows))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["_key"], part["node"], bands, shingles], names=["doc_id", "_key", "node", "bands", "shingles"])

    signatures = source.mapInArrow(signed, "doc_id long, _key long, node long, bands array<long>, shingles long").checkpoint()
    texts = signatures.groupBy("node").agg(F.first("bands").alias("bands"), F.first("shingles").alias("shingles"), F.min("_key").alias("first"))
    pairs = candidate_pairs(texts).checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(texts.select("node", F.col("first").alias("_key")), "node")
    found = source.select("_key", "text").join(ends, "_key").select("node", "text")
    both = pairs.join(found.select(F.col("node").alias("a"), "text"), "a").join(found.select(F.col("node").alias("b"), F.col("text").alias("other")), "b")

    def compared(batches):
        for part in slices(batches):
            close = pa.array(weighted_jaccard(part["text"], part["other"], idf) >= SIMILARITY)
            yield part.select(["a", "b"]).filter(close)

    links = both.select("a", "b", "text", "other").mapInArrow(compared, "a long, b long").checkpoint()
    apart = unjoined_texts(texts, links).checkpoint()
    wanted = source.select(F.col("_key").alias("first"), "text").join(apart.select("first").distinct(), "first")
    tiles = apart.join(wanted, "first").groupBy("band", "low", "high")
    more = tiles.applyInArrow(lambda table: joining_links(table, idf), "a long, b long")
    return signatures.select("doc_id", "_key", "node"), links.union(more)


def _rooted(documents: DataFrame) -> DataFrame:
    """Every document with the ``root`` of its class."""
    members, links = near_duplicate_links(documents)
    return members.join(connected_components(links), "node", "left").select("doc_id", "_key", F.coalesce("root", "node").alias("root"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document: the smallest id among its exact and near copies.

    Documents without near copies form a class of their own. Null and empty
    texts are copies of each other; texts without a word are only copies of
    equal texts. A class of only null ids has a null class. Repeated rows keep
    their rows. Copies of one text are compared once.
    """
    rooted = _rooted(documents)
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rooted.join(classes, "root").select("doc_id", "class_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id, with all its columns but those that begin with an underscore."""
    documents = plain(documents)
    first = _rooted(documents).groupBy("root").agg(F.min(F.struct(id_order().alias("id"), "_key")).alias("first"))
    return chosen_rows(documents, first.select("first._key"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))
