"""Rearranged texts are put back exactly; languages are told apart in held-out texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchframe.llm import fill_in_middle as fim
from pitchframe.llm import language_id

SCHEMA = "doc_id long, text string, form int, lang string"


def expected(doc_id, text, seed=7):
    """Form, text and lengths as plain string handling gives them."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    first, second = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", text, None, None
    if h[3] % 100 < 50:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_rearranged_texts(spark):
    """Made-up texts, with marks inside, line breaks at the ends, characters of several bytes, and an id that repeats."""
    texts = [None, "", "\n", "\n\n\n", "one line", "é\nñ\r\nü", "a <P> b\nc", "<<S\n>P>\n<M", "x\n" * 5000, "long" * 50_000 + "\nend", "мир\n😀\n\n世界"]
    rows = [(k, t, 1, "en") for k, t in enumerate(texts * 3)] + [(5, "another\ntext", 1, None), (None, "no\nid\n", None, None)]
    made = spark.createDataFrame(rows, SCHEMA).repartition(3)
    changed = fim.fill_in_middle(made)
    assert changed.columns == ["doc_id", "text", "lang", "n", "form", "prefix_chars", "middle_chars"]
    key = lambda row: tuple((x is None, x) for x in row)
    got = sorted(((r.doc_id, r.n, r.form, r.text, r.prefix_chars, r.middle_chars) for r in changed.collect()), key=key)
    assert got == sorted(((i, *expected(i, t or "")) for i, t, *_ in rows), key=key)
    back = fim.restored(changed).select("doc_id", "text").collect()
    assert sorted(map(tuple, back), key=key) == sorted(((i, t or "") for i, t, *_ in rows), key=key)
    none = fim.fill_in_middle(made, percent=0)
    assert {r.form for r in none.collect()} == {"plain"}
    assert fim.fill_in_middle(made.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text("ab<>PSM\né"), st.integers(0, 50), st.integers(0, 50), st.booleans())
def test_rotations_are_undone(text, a, b, suffix_first):
    encoded = text.encode()
    if any(mark in encoded for mark in fim.Marks().encoded()):
        return
    ends = fim.line_ends(encoded)
    first, second = sorted((int(ends[a % len(ends)]), int(ends[b % len(ends)])))
    moved = bytearray(encoded)
    fim.rearrange(moved, first, second, suffix_first, fim.Marks())
    assert len(moved) == len(encoded) + 9
    fim.put_back(moved, suffix_first, fim.Marks())
    assert moved == encoded


def test_marks_that_could_be_confused_are_refused():
    for marks in (("", "b", "c"), ("<P>", "<P>x", "<M>"), ("ab", "ba", "cc"), ("<P>", "<P>", "<M>")):
        with pytest.raises(ValueError):
            fim.Marks(*marks)


SYLLABLES = {"one": ["ta", "ri", "mon", "el"], "two": ["zu", "gek", "sch", "ober"], "три": ["мир", "ла", "но", "ве"]}


def words(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    """Made-up languages of a few syllables each; half of the texts are learnt from."""
    rng = random.Random(4)
    rows = [(k, words(rng, lang, rng.randint(20, 200)), 1, lang) for k, lang in enumerate(["one", "one", "two", "три"] * 60)]
    made = spark.createDataFrame(rows, SCHEMA)
    samples = language_id.language_samples(made.filter("doc_id < 120"), 20_000)
    assert list(samples)[0] == "one" and set(samples) == set(SYLLABLES)
    assert all(0 < len(s) <= 20_000 for s in samples.values())
    found = {r.doc_id: r for r in language_id.detect_language(made.filter("doc_id >= 120"), samples).collect()}
    right = [found[i].lang_pred == lang for i, _, _, lang in rows if i >= 120]
    assert len(right) == 120 and sum(right) >= 118
    assert all(0.5 <= r.score <= 1 for r in found.values() if r.lang_pred != "und")


def test_odd_texts_and_narrow_margins(spark):
    rng = random.Random(5)
    samples = {"one": words(rng, "one", 3000).encode(), "two": words(rng, "two", 3000).encode(), "short": b"x"}
    mixed = words(rng, "one", 40)
    odd = [(1, None), (2, ""), (3, "12 34 !?\n"), (None, words(rng, "two", 90)), (5, "q"), (6, words(rng, "one", 40_000)), (6, mixed)]
    made = spark.createDataFrame([(i, t, 1, None) for i, t in odd], SCHEMA)
    got = [(r.doc_id, r.lang_pred, r.nearest) for r in language_id.detect_language(made, samples).collect()]
    assert sorted(got, key=str) == sorted([(1, "und", "und"), (2, "und", "und"), (3, "und", "und"), (None, "two", "two"), (5, "und", "one"), (6, "one", "one"), (6, "one", "one")], key=str)
    same = {"a": samples["one"], "b": samples["one"]}
    assert {(r.lang_pred, r.nearest, r.score) for r in language_id.detect_language(made.filter("doc_id = 6"), same).collect()} == {("und", "a", 0.0)}
    assert {(r.lang_pred, r.score) for r in language_id.detect_language(made, {}).collect()} == {("und", 0.0)}
    assert {r.score for r in language_id.detect_language(made.filter("doc_id = 6"), {"a": b"x"}).collect()} == {1.0}
    assert language_id.language_samples(made) == {} and language_id.detect_language(made.limit(0), samples).count() == 0
