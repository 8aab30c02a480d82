"""Statistics of whole texts and of their lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pitchframe.llm.text_arrays import IS_WORD, mix, ngram_hashes, span_hashes, sums, words_of


def _marks(chars: str | range) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[[ord(c) for c in chars] if isinstance(chars, str) else list(chars)] = 1
    return table


SYMBOL = _marks("#*$%&|<>")
UPPER, LOWER, DIGIT = _marks(range(65, 91)), _marks(range(97, 123)), _marks(range(48, 58))
SENTENCE_END, SHOUT = _marks(".?!:;\"'"), _marks("!")
#: A character is counted at its first byte.
FIRST_BYTE = np.array([(b & 0xC0) != 0x80 for b in range(256)], np.uint8)


def _counts(table: np.ndarray, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many bytes between neighbouring edges the table marks."""
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(table[data], out=total[1:])
    return np.diff(total[edges])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have an equal key before them."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:][same]] = True
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again, before


#: Columns of the line statistics, in order.
LINE_COLUMNS = ["words", "symbols", "upper", "digits", "shouts", "chars", "ended", "duplicate", "repeated_words"]


def text_stats(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Whole-text counts, the statistics of each line that has a word, and the number of the text of each.

    ``repeat_words`` counts the words that lie in a three-word window found
    twice or more in the text; ``dup_lines`` the lines with a word that equal
    an earlier line of the text.
    """
    w = words_of(column)
    n = len(w.offsets) - 1
    breaks = np.flatnonzero(w.data[: w.offsets[-1]] == 0x0A) + 1
    edges = np.concatenate([[0], breaks]).astype(np.int64)
    line_text = np.searchsorted(w.offsets, edges[:-1], side="right") - 1
    word_line = np.searchsorted(edges, w.start, side="right") - 1
    words_in_line = np.bincount(word_line, minlength=len(edges) - 1)

    line_hash = span_hashes(w.data, edges[:-1], np.diff(edges)) + mix(line_text.astype(np.uint64) + np.uint64(1))
    duplicate = repeated(line_hash)[1] & (words_in_line > 0)

    window, at = ngram_hashes(w, 3)
    again = at[repeated(window + mix(w.text[at].astype(np.uint64) + np.uint64(1)))[0]]
    covered = np.zeros(len(w.start), bool)
    for k in range(3):
        covered[again + k] = True

    by_line = {name: _counts(table, w.data, edges) for name, table in (("symbols", SYMBOL), ("upper", UPPER), ("lower", LOWER), ("digits", DIGIT), ("shouts", SHOUT), ("chars", FIRST_BYTE * IS_WORD))}
    distinct = repeated(w.hash + mix(w.text.astype(np.uint64) + np.uint64(1)))[1]
    last_word = np.flatnonzero(np.diff(word_line, append=-1))
    ended = np.zeros(len(edges) - 1, np.int64)
    ended[word_line[last_word]] = SENTENCE_END[w.data[(w.start + w.length - 1)[last_word]]]
    per_text = lambda values: sums(values, line_text, n).astype(np.int64)
    totals = {name: per_text(values) for name, values in by_line.items()}
    totals |= {
        "words": w.per_text,
        "lines": per_text(words_in_line > 0),
        "dup_lines": per_text(duplicate),
        "repeat_words": sums(covered, w.text, n).astype(np.int64),
        "distinct_words": w.per_text - sums(distinct, w.text, n).astype(np.int64),
        "ended_lines": per_text(ended),
    }
    lines = np.column_stack([words_in_line, by_line["symbols"], by_line["upper"], by_line["digits"], by_line["shouts"], by_line["chars"], ended, duplicate, np.bincount(word_line, weights=covered, minlength=len(edges) - 1)])
    kept = words_in_line > 0
    return totals, lines[kept].astype(np.float64), line_text[kept]
