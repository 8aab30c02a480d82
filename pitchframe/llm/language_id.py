"""Tells the language of texts by how well samples of each language help to compress them.

A text in a language repeats the words and endings of other texts in it, so a
compressor that has just seen such texts makes it smaller. One sample of each
language is a raw-content dictionary; the language whose dictionary gives the
smallest result is chosen, and rejected if another comes close.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.text_arrays import slices
from pitchframe.sources.tables import read_table

#: Bytes of text in the dictionary of one language.
DICTIONARY_BYTES = 262_144
#: Letters taken from one sampled text, so that a dictionary holds many texts.
SAMPLED_LETTERS = 4_096
#: Texts are compressed in parts of this many bytes, so that the dictionary, not the text itself, foretells what comes.
PART_BYTES = 4_096
LEVEL = 6
#: Share by which the best language must beat the next one.
NARROW = 0.02
UNKNOWN = "und"

# Letters of languages are what counts: ASCII letters in lower case and all other characters, without digits and signs.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_SIGNS = bytes(b for b in range(33, 128) if not chr(b).isalpha())


def language_samples(labelled: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A sample of texts for each ``lang`` of ``labelled``, the language with the most texts first.

    Rows with a null are left out. The hash of ``doc_id`` chooses texts, about
    as many from each language, and the part taken from each; what reaches the
    caller is bounded by ``dictionary_bytes`` and the number of languages.
    """
    rows = labelled.select("doc_id", "lang", "text").dropna(subset=["lang", "text"])
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    wanted = max(2 * dictionary_bytes // SAMPLED_LETTERS, 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    start = F.pmod(F.xxhash64("doc_id", "lang"), F.greatest(F.length("text") - SAMPLED_LETTERS + 1, F.lit(1))) + 1
    picked = rows.join(F.broadcast(sizes), "lang").filter(draw < wanted / F.col("n")).select("lang", "n", draw.alias("draw"), F.substring("text", start.cast("int"), F.lit(SAMPLED_LETTERS)).alias("piece"))
    samples: dict[tuple[int, str], bytearray] = {}
    for row in picked.orderBy("lang", "draw", "piece").toLocalIterator():
        sample = samples.setdefault((-row.n, row.lang), bytearray())
        if len(sample) < dictionary_bytes:
            sample += row.piece.encode().translate(_LETTERS, _SIGNS) + b"\n"
    return {lang: bytes(samples[n, lang][:dictionary_bytes]) for n, lang in sorted(samples)}


class Compressors:
    """One compressor for each language, and what they make of a text."""

    def __init__(self, samples: dict[str, bytes], level: int = LEVEL) -> None:
        self.each = []
        for sample in samples.values():
            # Shorter content than eight bytes is no dictionary.
            known = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            self.each.append(zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False))

    def sizes(self, text: bytes) -> list[int]:
        """Compressed size of a text with each language's dictionary."""
        text = text.translate(_LETTERS, _SIGNS)
        parts = [text[at : at + PART_BYTES] for at in range(0, len(text), PART_BYTES)]
        return [sum(len(c.compress(part)) for part in parts) for c in self.each]


def detect_language(documents: DataFrame, samples: dict[str, bytes], narrow: float = NARROW) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``nearest`` and ``score`` of every document, from its text alone.

    ``nearest`` is the language that makes the text smallest; equal sizes go to
    the one first in ``samples``. ``lang_pred`` is the same, or ``und`` if the
    next language is less than ``narrow`` larger. ``score`` rises from 0 (a
    tie) through 0.5 (just as much larger as ``narrow``) towards 1, which a
    single known language has. Null texts, texts without a letter, and all
    texts if no language is known are ``und`` in both columns, with score 0.
    Repeated rows keep their rows.
    """
    sent = documents.sparkSession.sparkContext.broadcast(samples)

    def judged(batches):
        names, compressors = list(sent.value), Compressors(sent.value)

        def judge(text: bytes) -> tuple[str, float]:
            sizes = compressors.sizes(text)
            best = min(range(len(sizes)), key=sizes.__getitem__)
            others = sizes[:best] + sizes[best + 1 :]
            margin = min(others) / sizes[best] - 1 if others else float("inf")
            return names[best], 1.0 if margin == float("inf") else margin / (margin + narrow) if margin else 0.0

        for part in slices(batches):
            texts = zip(part["text"].cast(pa.binary()).to_pylist(), part["_letters"].to_pylist(), strict=True)
            found = [judge(text) if letters and names else (UNKNOWN, 0.0) for text, letters in texts]
            nearest, score = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            sure = pc.if_else(pc.greater_equal(score, 0.5), nearest, UNKNOWN)
            yield pa.RecordBatch.from_arrays([part["doc_id"], sure, nearest, score], names=["doc_id", "lang_pred", "nearest", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    source = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    return source.mapInArrow(judged, f"doc_id {kind}, lang_pred string, nearest string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those that state one.

    ``held_out`` documents are never learnt from. Each document gets its
    nearest language, however narrow the margin; ``score`` tells how sure it is.
    """
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = detect_language(documents, language_samples(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), "score")
