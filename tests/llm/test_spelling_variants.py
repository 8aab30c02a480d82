"""Usual spellings compared with a plain search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pitchframe.llm.spelling_variants import spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def plain_search(texts: list[str | None], letters: int, least: int, ratio: int) -> dict[str, tuple]:
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= letters)
    n = {w: c for w, c in n.items() if c >= least}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    usual = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= ratio * n[w] else None for w, v in usual.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def misspell(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abÉé÷")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


@pytest.mark.parametrize("letters,least,ratio", [(7, 2, 10), (4, 1, 2)])
def test_spellings_equal_plain_search(spark, letters, least, ratio):
    """Made-up words, some of them misspelt once or twice, runs of equal letters, and odd texts."""
    rng = random.Random(letters)
    words = ["".join(rng.choice(["ab", "ba", "aa", "é", "nd", "É", "o"]) for _ in range(rng.randint(2, 6))) for _ in range(60)]
    texts: list[str | None] = []
    for k, word in enumerate(words):
        once = misspell(rng, word)
        texts.append(" ".join([word] * (250 if k % 3 else 3) + [once] * 22 + [misspell(rng, once)] * 2 + [misspell(rng, word) for _ in range(6)]))
    texts += [texts[0], None, "", "12 \n!", "a" * 9, "a" * 10 + " " + "A" * 10, "b" * 3000 + " " + "b" * 2999 + "\n" + "b" * 3000, "Größe größe GRÖSSE", "naïveté", "Строка"]
    made = spark.createDataFrame([(k % 7, t, "n") for k, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    got = {r.word: tuple(r)[1:] for r in spelling_variants(made, letters, least, ratio).collect()}
    want = plain_search(texts, letters, least, ratio)
    assert got == want
    assert any(v[0] and v[1] != v[0] for v in want.values())  # a form of a form


def test_no_words(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling_variants(none).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling_variants(none).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(none, letters=3)
