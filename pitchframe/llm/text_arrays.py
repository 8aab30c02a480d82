"""Words, lines and n-gram hashes of many texts at once, as numpy arrays.

Tasks receive texts as Arrow batches. The functions here work on the bytes of a
whole batch, so no Python code runs per document or per word. A word is a run
of characters other than space, tab, newline, vertical tab, form feed and
carriage return; these never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4_000_000
SLICE_ROWS = 8_000

IS_WORD = np.ones(256, np.uint8)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = 0
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * _ODD2
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of bounded text size; a longer single text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = int(np.searchsorted(ends, before + SLICE_BYTES, side="right"))
            stop = min(max(stop, at + 1), at + SLICE_ROWS)
            yield batch.slice(at, stop - at)
            at = stop


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by a newline, and the offset of each (one more than texts).

    A null text is empty. Eight zero bytes follow the last text, so that
    eight bytes can be read from any position.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    empty, newline = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    texts = pc.binary_join_element_wise(texts, empty, newline)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), out=offsets[1:])
    data = np.zeros(offsets[-1] + 8, np.uint8)
    if len(texts):
        data[:-8] = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
    return data, offsets


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at every position, as little-endian numbers over the same memory."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    parts = np.maximum((lengths + 7) >> 3, 1)
    first = np.zeros(len(parts), np.int64)
    np.cumsum(parts[:-1], out=first[1:])
    nth = np.arange(int(parts.sum()), dtype=np.int64) - np.repeat(first, parts)
    left = np.minimum(np.repeat(lengths, parts) - 8 * nth, 8)
    chunk = eight_bytes(data)[np.repeat(starts, parts) + 8 * nth] & _TAIL[left]
    return mix(np.add.reduceat(mix(chunk + (nth + 1).astype(np.uint64) * _ODD), first) + lengths.astype(np.uint64))


@dataclass
class Words:
    """Words of a slice of texts in order: byte start and length, number of the text, hash."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    length: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.offsets) - 1)


def words_of(column: pa.Array) -> Words:
    data, offsets = joined_bytes(column)
    inside = IS_WORD[data]
    inside[offsets[-1] :] = 0
    edges = np.flatnonzero(np.diff(inside, prepend=np.uint8(0)))
    start, length = edges[::2], edges[1::2] - edges[::2]
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, offsets, start, length, text, span_hashes(data, start, length))


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of n words inside one text, and the position of its first word."""
    if len(words.hash) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(words.hash) - n + 1
    value = words.hash[:last].copy()
    for k in range(1, n):
        value = mix(value) + words.hash[k : k + last]
    at = np.flatnonzero(words.text[:last] == words.text[n - 1 :])
    return mix(value[at]), at


def sums(values: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """Sum of values for each of n groups."""
    return np.bincount(group, weights=values, minlength=n)


def lists(values: np.ndarray, group: np.ndarray, groups: np.ndarray) -> pa.ListArray:
    """One list for each of the ordered groups, from values ordered by group. Unsigned 64-bit values become signed."""
    ends = np.concatenate([np.searchsorted(group, groups), np.searchsorted(group, groups[-1:], side="right")]) if len(groups) else np.zeros(1)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.view(np.int64) if values.dtype == np.uint64 else values))
