"""Removes passages of 50 bytes or more that an earlier document has too.

Every 50-byte string is told by its anchor, the 20-byte string in it with the
least hash. Neighbouring strings with one anchor form a run, and equal strings
always lie in runs of equal anchors. So only runs whose anchor occurs with
different content need a closer look. Their suffixes are sorted in buckets, one
at a time, and neighbours in that order that agree in 50 bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.row_keys import id_order, keyed, plain
from pitchframe.llm.text_arrays import eight_bytes, joined_bytes, lists, mix, slices, span_hashes
from pitchframe.sources.tables import read_table, shared_dir

LENGTH, ANCHOR = 50, 20
#: Text whose runs are compared in one group, and suffixes sorted at a time.
GROUP_BYTES, BLOCK_SUFFIXES = 10_000_000, 400_000
#: An anchor with more different runs than this is dealt to groups by 50-byte strings instead.
CROWDED = 20_000
#: Positions whose remainder by 7 is in COVER are ranked. Any two positions reach two of them by one step of under 7.
PERIOD, COVER = 7, (0, 1, 3)
_STEP = np.array([[next(d for d in range(PERIOD) if {(a + d) % PERIOD, (b + d) % PERIOD} <= set(COVER)) for b in range(PERIOD)] for a in range(PERIOD)])
_SPREAD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class Runs:
    """Runs of 50-byte strings in a slice of texts: first and end position of their starts, text, place in it, anchor."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = joined_bytes(texts)
        ends, long = self.offsets[1:] - 1, np.diff(self.offsets) > LENGTH
        strings = max(int(self.offsets[-1]) - LENGTH + 1, 0)
        least = self._least_anchors(strings)
        edges = [np.flatnonzero(least[1:] != least[:-1]) + 1, self.offsets[:-1][long], ends[long] - LENGTH + 1]
        edges = np.unique(np.concatenate(edges))
        text = np.searchsorted(self.offsets, edges, side="right") - 1
        inside = np.flatnonzero(edges <= ends[np.minimum(text, len(ends) - 1)] - LENGTH) if len(ends) else np.zeros(0, int)
        self.first, self.end, self.text = edges[inside], edges[np.minimum(inside + 1, len(edges) - 1)], text[inside]
        self.anchor = least[self.first]
        self.nth = np.arange(len(inside)) - np.searchsorted(self.text, self.text)

    def _least_anchors(self, strings: int) -> np.ndarray:
        if not strings:
            return np.zeros(0, np.uint64)
        at, n = eight_bytes(self.data), strings + LENGTH - ANCHOR
        least = mix(at[:n] * _SPREAD[0] + at[8 : n + 8] * _SPREAD[1] + at[ANCHOR - 8 : n + ANCHOR - 8] * _SPREAD[2])
        width, wanted = 1, LENGTH - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        return least

    def content(self) -> np.ndarray:
        return span_hashes(self.data, self.first, self.end - self.first + LENGTH - 1)


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def compared_runs(texts: DataFrame, groups: int) -> DataFrame:
    """``_key`` of every text with such runs, and their places: ``repeated`` as a whole, ``open`` or ``crowded`` ones to compare further.

    A run that occurs more than once in a slice is sent on once, so the
    copies of a frequent passage do not meet in one task.
    """
    sent = "bucket long, key array<long>, id array<long>, n array<long>, anchor array<int>, content array<long>, nth array<int>"

    def send(batches):
        for part in slices(batches):
            runs, ids, keys = Runs(part["text"]), part["id"].to_numpy(), part["_key"].to_numpy()
            content, id_ = runs.content(), ids[runs.text]
            order = np.lexsort((id_, content))
            new = np.flatnonzero(np.diff(content[order], prepend=content[order][:1] + np.uint64(1)))
            least = np.repeat(id_[order][new], np.diff(np.append(new, len(order))))
            bucket = (runs.anchor >> np.uint64(32)).astype(np.int64) % groups
            later = order[id_[order] > least]
            bucket[later] = -1 - keys[runs.text[later]] % groups
            order = np.lexsort((runs.text, bucket))
            for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(at):
                    used, n = np.unique(runs.text[at], return_counts=True)
                    known = at if bucket[at[0]] >= 0 else at[:0]
                    row = [keys[used], ids[used], n, runs.anchor[known].astype(np.uint32).view(np.int32), content[known].view(np.int64), runs.nth[at].astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array([bucket[at[0]]]), *(pa.array([x]) for x in row)], names=["bucket", "key", "id", "n", "anchor", "content", "nth"])

    def classify(table: pa.Table) -> pa.Table:
        key, n, nth = _flat(table, "key"), _flat(table, "n"), _flat(table, "nth")
        state = np.ones(len(nth), np.int8)
        if table["bucket"][0].as_py() >= 0:
            anchor, content, id_ = _flat(table, "anchor"), _flat(table, "content"), np.repeat(_flat(table, "id"), n)
            order = np.lexsort((id_, content, anchor))
            anchor, content, id_ = anchor[order], content[order], id_[order]
            new_anchor = np.append(True, anchor[1:] != anchor[:-1])
            new = new_anchor | np.append(True, content[1:] != content[:-1])
            of, firsts = np.cumsum(new_anchor) - 1, np.flatnonzero(new)
            contents = np.bincount(of[firsts])[of]
            earlier = id_ > id_[firsts][np.cumsum(new) - 1]
            state[order] = np.select([earlier, contents == 1, contents <= CROWDED], [1, 0, 2], 3)
        text, kept = np.repeat(np.arange(len(key)), n), state > 0
        used = np.unique(text[kept])
        places = [lists(nth[state == k], text[state == k], used) if len(used) else pa.array([], pa.list_(pa.int32())) for k in (1, 2, 3)]
        return pa.table([pa.array(key[used]), *places], names=["_key", "repeated", "open", "crowded"])

    rows = texts.select("text", "_key", id_order().alias("id")).mapInArrow(send, sent)
    found = rows.groupBy("bucket").applyInArrow(classify, "_key long, repeated array<int>, open array<int>, crowded array<int>")
    return found.groupBy("_key").agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("repeated", "open", "crowded")])


def _chosen(runs: Runs, places: pa.Array) -> np.ndarray:
    """Indexes of the runs at the given places of each text."""
    text = np.repeat(np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return np.searchsorted(runs.text, text) + places.flatten().to_numpy()


def open_passages(texts: DataFrame, places: DataFrame, groups: int) -> DataFrame:
    """The bytes of all open runs, dealt to groups by anchor, and of each string of a crowded one, dealt by its own hash.

    Of equal strings of crowded runs in a slice only those of the least id are
    sent on. The later ones are repeats whatever else there is; their stretches
    (``at`` to ``end``) go without bytes to buckets below 0, dealt by row, so
    the copies of a frequent string do not meet in one task.
    """

    def cut(batches):
        for part in slices(batches):
            runs = Runs(part["text"])
            whole, crowded = _chosen(runs, part["open"]), _chosen(runs, part["crowded"])
            sizes = (runs.end - runs.first)[crowded]
            single = np.repeat(runs.first[crowded], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            string, owner = span_hashes(runs.data, single, np.full(len(single), LENGTH)), np.repeat(runs.text[crowded], sizes)
            id_ = part["id"].to_numpy()[owner]
            order = np.lexsort((id_, string))
            new = np.flatnonzero(np.append(True, string[order][1:] != string[order][:-1])) if len(order) else order
            later = np.zeros(len(single), bool)
            later[order] = id_[order] > np.repeat(id_[order][new], np.diff(np.append(new, len(order))))
            again = np.sort(single[later])
            begins = np.flatnonzero(np.append(True, np.diff(again) > 1)) if len(again) else again
            begin, starts = again[begins], np.diff(np.append(begins, len(again)))
            of = np.searchsorted(runs.offsets, begin, side="right") - 1
            single, string, owner = single[~later], string[~later], owner[~later]
            first = np.concatenate([runs.first[whole], single])
            size = np.concatenate([(runs.end - runs.first)[whole], np.ones(len(single), np.int64)]) + LENGTH - 1
            text = np.concatenate([runs.text[whole], owner, of])
            deal = np.concatenate([runs.anchor[whole], string])
            bucket = np.append((mix(deal) % np.uint64(groups)).astype(np.int64), -1 - part["_key"].to_numpy()[of] % groups)
            raw = runs.data.tobytes()
            passages = [raw[a:b] for a, b in zip(first.tolist(), (first + size).tolist(), strict=True)] + [b""] * len(of)
            texts_, at = pa.array(text), np.append(first, begin) - runs.offsets[text]
            end = at + np.append(np.zeros(len(first), np.int64), starts)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), part["_key"].take(texts_), part["id"].take(texts_), pa.array(at), pa.array(end), pa.array(passages, pa.binary())], names=["bucket", "_key", "id", "at", "end", "passage"])

    joined = texts.select("doc_id", "text", "_key").join(places.filter("size(open) + size(crowded) > 0"), "_key")
    return joined.select("text", "_key", id_order().alias("id"), "open", "crowded").mapInArrow(cut, "bucket long, _key long, id long, at long, end long, passage binary")


def cover_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of the cover positions by the 56 bytes that follow each, found by doubling; other positions have 0."""
    at = np.flatnonzero(np.isin(np.arange(len(data) - 7) % PERIOD, COVER))
    rank = np.unique(eight_bytes(data)[at].byteswap() >> np.uint64(8), return_inverse=True)[1]
    for ahead in (1, 2, 4):
        step = ahead * len(COVER)
        rank = np.unique((rank << 32) + np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)), return_inverse=True)[1]
    ranks = np.zeros(len(data), np.int64)
    ranks[at] = rank
    return ranks


def sorted_suffixes(data: np.ndarray, start: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The start positions in the order of the 50 bytes that follow, for suffixes of one bucket.

    The first seven bytes decide. Of suffixes that tie, each pair is compared
    by the ranks of two cover positions at the same distance. So a suffix's
    place is the number of lesser ones, counted for each remainder by 7.
    """
    begins = np.unique(eight_bytes(data)[start].byteswap() >> np.uint64(8), return_inverse=True)[1] << 32
    place = np.zeros(len(start), np.int64)
    of = [np.flatnonzero(start % PERIOD == k) for k in range(PERIOD)]
    for a in range(PERIOD):
        for b in range(PERIOD):
            step = _STEP[a, b]
            others = np.sort(begins[of[b]] + ranks[start[of[b]] + step])
            place[of[a]] += np.searchsorted(others, begins[of[a]] + ranks[start[of[a]] + step])
    return start[np.argsort(place, kind="stable")]


def repeats(data: np.ndarray, start: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Start positions of the 50-byte strings that also start where the ``owner`` (by position) is smaller.

    ``data`` ends with 64 zero bytes or more. Suffixes are dealt to buckets by
    their first bytes, and the buckets are sorted one after another.
    """
    ranks, at = cover_ranks(data), eight_bytes(data)
    start = start[np.argsort(at[start].byteswap() >> np.uint64(8), kind="stable")]
    begins, found = at[start].byteswap() >> np.uint64(8), []
    low = 0
    while low < len(start):
        high = int(np.searchsorted(begins, begins[min(low + BLOCK_SUFFIXES, len(start)) - 1], side="right"))
        order = sorted_suffixes(data, start[low:high], ranks)
        same = np.ones(len(order) - 1, bool)
        for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            same &= at[order[1:] + k] == at[order[:-1] + k]
        new = np.flatnonzero(np.append(True, ~same))
        least = np.repeat(np.minimum.reduceat(owner[order], new), np.diff(np.append(new, len(order))))
        found.append(order[owner[order] > least])
        low = high
    return np.sort(np.concatenate(found)) if found else start


def _repeats_in_group(table: pa.Table) -> pa.Table:
    """Repeated strings of a group of passages: ``_key`` and place of each stretch of neighbouring starts."""
    if table["bucket"][0].as_py() < 0:
        return table.select(["_key", "at", "end"]).rename_columns(["_key", "begin", "end"])
    sizes = table["passage"].combine_chunks()
    sizes = np.diff(np.frombuffer(sizes.buffers()[1], np.int32, len(sizes) + 1, sizes.offset * 4)).astype(np.int64)
    data = np.frombuffer(b"".join(table["passage"].to_pylist()) + bytes(64), np.uint8)
    first = np.cumsum(sizes) - sizes
    passage = np.repeat(np.arange(len(sizes)), sizes)
    start = np.flatnonzero(np.arange(len(passage)) - first[passage] <= sizes[passage] - LENGTH)
    found = repeats(data, start, table["id"].to_numpy()[passage])
    of = passage[found]
    new = np.flatnonzero(np.append(True, (np.diff(found) > 1) | (np.diff(of) > 0))) if len(found) else found
    length = np.diff(np.append(new, len(found)))
    begin = table["at"].to_numpy()[of[new]] + found[new] - first[of[new]]
    return pa.table([table["_key"].combine_chunks().take(pa.array(of[new])), pa.array(begin), pa.array(begin + length)], names=["_key", "begin", "end"])


def map_repeats(documents: DataFrame, result: Callable, schema: str) -> DataFrame:
    """Call ``result`` with slices of the documents, their joined bytes, offsets, and a mark on each repeated byte."""
    shared_dir(documents.sparkSession)
    texts = keyed(documents)
    groups = -(-(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // GROUP_BYTES)
    places = compared_runs(texts, groups).checkpoint()
    found = open_passages(texts, places, groups).groupBy("bucket").applyInArrow(_repeats_in_group, "_key long, begin long, end long")
    single = found.groupBy("_key").agg(F.collect_set(F.struct("begin", "end")).alias("pairs")).select("_key", F.col("pairs.begin").alias("_begin"), F.col("pairs.end").alias("_end"))
    whole = places.select("_key", F.col("repeated").alias("_repeated"))

    def marked(batches):
        for part in slices(batches):
            some = np.flatnonzero(part["_repeated"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            runs = Runs(part["text"].take(pa.array(some)))
            data, offsets = joined_bytes(part["text"])
            run = _chosen(runs, part["_repeated"].take(pa.array(some)))
            shift = offsets[some[runs.text[run]]] - runs.offsets[runs.text[run]]
            of = np.repeat(np.arange(part.num_rows), part["_begin"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            begin = np.concatenate([runs.first[run] + shift, part["_begin"].flatten().to_numpy() + offsets[of]]).astype(np.int64)
            end = np.concatenate([runs.end[run] + shift, part["_end"].flatten().to_numpy() + offsets[of]]).astype(np.int64) + LENGTH - 1
            depth = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
            yield result(part, data, offsets, np.cumsum(depth)[: len(data)] > 0)

    return texts.join(whole, "_key", "left").join(single, "_key", "left").mapInArrow(marked, schema)


def passage_digests(documents: DataFrame) -> DataFrame:
    """Bytes, removed bytes and removed stretches of every document, and the hash of what is left.

    A byte is removed if it lies in a 50-byte string that also starts in a
    document with a smaller id. A null text is empty. Rows with equal ids never
    count against each other; a null id counts as the largest.
    """

    def digest(part, data, offsets, gone):
        text = np.repeat(np.arange(part.num_rows), np.diff(offsets))
        begins = gone[: offsets[-1]] & ~np.append(False, gone[: offsets[-1] - 1])[: offsets[-1]]
        counts = [np.bincount(text, marks[: offsets[-1]], part.num_rows).astype(np.int64) for marks in (gone, begins)]
        kept = [hashlib.sha256(data[a : b - 1][~gone[a : b - 1]]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(offsets) - 1), *map(pa.array, counts), pa.array(kept)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_repeats(documents.select("doc_id", "text"), digest, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; those left without a word are dropped.

    A character that is cut in part goes as a whole. Columns that begin with an
    underscore are left out.
    """
    documents = plain(documents)

    columns = documents.columns

    def cut(part, data, offsets, gone):
        texts = [data[a : b - 1][~gone[a : b - 1]].tobytes().decode("utf-8", "ignore") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if name == "text" else part[name] for name in columns], names=columns)

    return map_repeats(documents, cut, documents.schema).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses when passages of earlier documents are removed."""
    return passage_digests(read_table(spark, sf_dir, "documents"))
