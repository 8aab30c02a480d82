"""The character models of URLs against a plain Python version, and on scripts that differ in no ASCII character."""

from __future__ import annotations

import math
import random

import pytest

from pitchframe.llm import url_filter


def plain_log_probability(urls: list[str], url: str) -> list[float]:
    """Log probability of each byte of ``url`` and its end, from counts over ``urls``, context by context."""
    def steps(text):
        data = bytes(7) + text.encode() + b"\n"
        return [(data[i - 7 : i], data[i]) for i in range(7, len(data))]

    seen = [step for u in urls for step in steps(u)]
    out = []
    for context, byte in steps(url):
        p = 1 / 256
        for length in (0, 1, *url_filter.CONTEXTS):
            after = [b for c, b in seen if c[7 - length :] == context[7 - length :]]
            if after:
                p = (after.count(byte) + len(set(after)) * p) / (len(after) + len(set(after)))
        out.append(math.log(p))
    return out


def test_scores_equal_a_plain_model(spark):
    draw = random.Random(5)
    urls = ["http://" + "".join(draw.choices("ab/é", k=draw.randrange(12))) for _ in range(40)]
    known = [(u, i % 2) for i, u in enumerate(urls[:30])]
    counts = url_filter.gram_counts(spark.createDataFrame(known, "url string, label int"))
    asked = [*urls[25:], "", None, "ж" * 3000, urls[39]]
    frame = spark.createDataFrame([(hash(u or ""), u) for u in asked], "url_key long, url string")
    got = {r.url_key: r.score for r in url_filter.url_scores(frame, counts).collect()}
    assert len(got) == len({u or "" for u in asked})
    for url in {u or "" for u in asked if len(u or "") < 100}:
        blocked, allowed = (plain_log_probability([u for u, k in known if k == label], url) for label in (0, 1))
        assert got[hash(url)] == pytest.approx((sum(allowed) - sum(blocked)) / len(allowed), abs=2e-6)


def test_scripts_without_ascii_letters_are_told_apart(spark):
    """Made-up hosts: allowed ones speak of books, blocked ones of casinos, in Cyrillic letters of equal number."""
    ruled = [(i, f"http://{'книга' if i % 2 else 'казин'}{i:03}.example.{'org/fr' if i % 2 else 'net'}/") for i in range(120)]
    new = [(1001, "http://книга.example.info/"), (1000, "http://казин.example.info/")]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(ruled + new, "page_id long, url string")).collect()}
    assert got[1001].score > got[1000].score
    assert len(got) == 122 and [got[i].verdict for i in (1001, 1000)] == ["allow", "block"]
