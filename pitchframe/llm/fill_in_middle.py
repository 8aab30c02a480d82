"""Rearranges texts so that a model learns to fill in the middle, and puts them back.

A text is cut into prefix, middle and suffix between two lines. Each part gets
a mark in front, and two neighbouring parts change places by a rotation inside
the text's own buffer: reverse each part, then both together. The same rotation
with the lengths exchanged restores the text.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchframe.llm.row_keys import plain
from pitchframe.llm.text_arrays import slices
from pitchframe.sources.tables import read_table

ADDED = ["n", "form", "prefix_chars", "middle_chars"]


@dataclass(frozen=True)
class Marks:
    """What stands in front of each part. No mark may begin inside another one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        every = self.encoded()
        if not all(every) or any(a[:1] in b[1:] for a in every for b in every) or any(a is not b and b.startswith(a) for a in every for b in every):
            raise ValueError("marks must not be empty, begin another mark or hold another one's first character")

    def encoded(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.suffix.encode(), self.middle.encode()


def rotate(text: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``text[start:middle]`` and ``text[middle:end]`` by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        text[a:b] = text[a:b][::-1]


def line_ends(text: bytes) -> np.ndarray:
    """The place after each line, with 0 before the first. A last line needs no line break."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    last = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], ends, last]).astype(np.int64)


def rearrange(text: bytearray, first: int, second: int, suffix_first: bool, marks: Marks) -> None:
    """Put prefix, middle and suffix of a text, cut at two places, into training order."""
    prefix, suffix, middle = marks.encoded()
    text[second:second] = suffix
    text[first:first] = middle
    text[:0] = prefix
    first += len(prefix)
    second += len(prefix) + len(middle)
    rotate(text, 0 if suffix_first else first, second, len(text))


def put_back(text: bytearray, suffix_first: bool, marks: Marks) -> None:
    """Undo :func:`rearrange`."""
    prefix, suffix, middle = marks.encoded()
    start = 0 if suffix_first else text.index(suffix)
    moved = text.index(prefix if suffix_first else middle) - start
    rotate(text, start, start + moved, len(text))
    second, first = len(text) - moved, text.index(middle)
    del text[second : second + len(suffix)]
    del text[first : first + len(middle)]
    del text[: len(prefix)]


def _draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50, marks: Marks = Marks()) -> DataFrame:
    """The documents with texts rearranged for filling in the middle.

    Both cuts fall between lines, at places that ``seed`` and ``doc_id``
    determine, so a rerun gives the same texts. ``percent`` of the texts are
    rearranged, ``suffix_first_percent`` of these with the suffix first.
    Adds ``n`` (lines), ``form`` (``psm``: prefix, suffix, middle; ``spm``:
    suffix, prefix, middle; ``plain``: as it was), ``prefix_chars`` and
    ``middle_chars`` (null if plain). Empty texts and those that hold a mark
    stay plain; null texts become empty. Other columns stay, except those
    named like the added ones. Repeated rows change alike.
    """
    every = marks.encoded()

    def changed(batches):
        for part in slices(batches):
            out, added = [], []
            for text, doc_id in zip(part["text"].cast(pa.binary()).to_pylist(), part["doc_id"].to_pylist(), strict=True):
                text = text or b""
                ends = line_ends(text)
                h1, h2, h3, h4 = _draws(seed, doc_id)
                if not text or h3 % 100 >= percent or any(mark in text for mark in every):
                    out.append(text)
                    added.append((len(ends) - 1, "plain", None, None))
                    continue
                first, second = sorted((int(ends[h1 % len(ends)]), int(ends[h2 % len(ends)])))
                suffix_first = h4 % 100 < suffix_first_percent
                chars = len(text[:first].decode()), len(text[first:second].decode())
                moved = bytearray(text)
                rearrange(moved, first, second, suffix_first, marks)
                out.append(bytes(moved))
                added.append((len(ends) - 1, "spm" if suffix_first else "psm", *chars))
            columns = {name: part[name] for name in part.schema.names} | {"text": pa.array(out, pa.string())}
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
            columns |= {name: pa.array([row[k] for row in added], kinds[k]) for k, name in enumerate(ADDED)}
            yield pa.RecordBatch.from_pydict(columns)

    source = plain(documents, *ADDED)
    added = [T.StructField(name, T.StringType() if name == "form" else T.LongType()) for name in ADDED]
    return source.mapInArrow(changed, T.StructType([*source.schema.fields, *added]))


def restored(rearranged: DataFrame, marks: Marks = Marks()) -> DataFrame:
    """The same rows with each text as it was before :func:`fill_in_middle`, found from ``text`` and ``form`` alone."""

    def changed(batches):
        for part in slices(batches):
            out = []
            for text, form in zip(part["text"].cast(pa.binary()).to_pylist(), part["form"].to_pylist(), strict=True):
                if form != "plain":
                    text = bytearray(text)
                    put_back(text, form == "spm", marks)
                out.append(bytes(text))
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(out, pa.string()))

    return rearranged.mapInArrow(changed, rearranged.schema)


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of every document's rearranged text and of the text restored from it."""
    changed = fill_in_middle(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    back = restored(changed.withColumn("output_sha256", F.sha2("text", 256)))
    return back.select("doc_id", *ADDED, "output_sha256", F.sha2("text", 256).alias("restored_sha256"))
