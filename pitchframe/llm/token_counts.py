"""Counts the tokens of texts under a unigram tokenizer without making them.

An Aho-Corasick automaton over the vocabulary finds every piece that ends at
each character. Dynamic programming keeps the best score up to there and how
many pieces it takes, so neither pieces nor paths are stored. Words are counted
once and remembered.
"""

from __future__ import annotations

import math
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pitchframe.llm.text_arrays import slices
from pitchframe.sources.tables import read_table

SPACE = "▁"
#: Words whose counts a task remembers; then it starts anew.
REMEMBERED = 1_000_000


def ranked_vocabulary(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece file that only ranks them, with log probabilities by Zipf's law.

    Control, unknown and byte pieces never match text and are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(pieces, 1)}


class UnigramCounter:
    """Number of tokens that a unigram tokenizer with byte fallback gives a word.

    Ties go to the path whose last piece starts first. A character that is no
    piece costs ten more than the worst piece and gives a token per byte.
    """

    def __init__(self, vocabulary: dict[str, float]) -> None:
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(vocabulary.values()) - 10
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        score, tokens = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        done = 0

        def close(end: int, single: bool) -> None:
            """Consider the last character as unknown unless it is a piece."""
            if not single and score[end - 1] + self.unknown > score[end]:
                score[end], tokens[end] = score[end - 1] + self.unknown, tokens[end - 1] + len(word[end - 1].encode())

        single = False
        for last, (length, value) in self.pieces.iter(word):
            end = last + 1
            while done + 1 < end:
                done += 1
                close(done, single)
                single = False
            if score[end - length] + value > score[end]:
                score[end], tokens[end] = score[end - length] + value, tokens[end - length] + 1
            single = single or length == 1
        while done < len(word):
            done += 1
            close(done, single)
            single = False
        return tokens[-1]

    def counts(self, words: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in words:
            if word not in self.known:
                self.known[word] = self.count(word.replace(" ", SPACE))
        return [self.known[word] for word in words]


def token_counts(documents: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document; null and empty texts have none.

    A space after another character begins a new word, which has all spaces
    up to its first letter, so pieces of several spaces are found too; no
    piece may have a space after a letter. A text begins with a space, as in
    SentencePiece. Other white space is an ordinary character. Repeated rows
    keep their rows.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches):
        counter = UnigramCounter(sent.value)
        for part in slices(batches):
            texts = pc.replace_substring(pc.fill_null(part["text"], ""), SPACE, " ")
            begun = pc.replace_substring_regex(texts, r"\A([^ ])", r" \1")
            words = pc.split_pattern(pc.replace_substring_regex(begun, "([^ ]) ", rf"\1{SPACE} "), SPACE)
            coded = words.flatten().dictionary_encode()
            tokens = np.array(counter.counts(coded.dictionary.to_pylist()), np.int64)[coded.indices.to_numpy()]
            text = np.repeat(np.arange(part.num_rows), pc.list_value_length(words).to_numpy(zero_copy_only=False))
            total = np.bincount(text, tokens, part.num_rows).astype(np.int64) * (pc.binary_length(texts).to_numpy() > 0)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(total)], names=["doc_id", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_tokens long")


def installed_vocabulary(tokenizer_dir: str | None = None) -> dict[str, float]:
    """The vocabulary in ``tokenizer_dir``, by default in the folder named by TOKENIZER_DIR."""
    return ranked_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the vocabulary in ``tokenizer_dir``, by default that named by TOKENIZER_DIR."""
    return token_counts(read_table(spark, sf_dir, "documents"), installed_vocabulary(tokenizer_dir))
