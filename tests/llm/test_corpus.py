"""Corpus jobs on small made-up documents, compared with plain versions of what they compute."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pitchframe.llm import decontamination, line_quality, near_dedup, quality_model, repeated_passages, source_mix, text_stats
from pitchframe.llm.components import connected_components
from pitchframe.llm.row_keys import keyed

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, node long, copies int, _key string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ta", "ri", "mon", "el", "ñu", "sko"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, shared passages, nulls, empty and odd ones."""
    base, shared = prose(1, 300), prose(2, 40)
    edited = [*base[:150], "changed", *base[151:]]
    texts = [" ".join(base), " ".join(edited), " ".join(base), " ".join(prose(3, 200)), " ".join(prose(4, 60) + shared), " ".join(shared + prose(5, 90)), None, "", " \n\t", "x" * 70_000, "ab " * 400, "Short text.", "é" * 60, "line one two\n" * 30, "\n".join(map(str, range(3000)))]
    made = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 1, 1, "k") for i, t in enumerate(texts)]
    return [*made, made[3], (None, texts[3], None, None, None, None, None), (4, "another text of a used id", "en", "s1", 1, 1, "k")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_removed_passages_equal_brute_force(documents, rows, none, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_SUFFIXES", 2_000)
    for crowded in (20_000, 1):
        monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
        texts = [(2**63 - 1 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
        first: dict[bytes, int] = {}
        for i, t in sorted(texts, key=lambda x: x[0]):
            for k in range(len(t) - 49):
                first.setdefault(t[k : k + 50], i)
        want = []
        for i, t in texts:
            gone = np.zeros(len(t) + 1, bool)
            for k in range(len(t) - 49):
                if first[t[k : k + 50]] < i:
                    gone[k : k + 50] = True
            kept = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])
            want.append((i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()), hashlib.sha256(kept).hexdigest()))
        got = [(2**63 - 1 if r.doc_id is None else r.doc_id, *r[1:]) for r in repeated_passages.passage_digests(documents).collect()]
        assert sorted(got) == sorted(want)
    assert repeated_passages.passage_digests(none).count() == 0


def test_copies_of_a_frequent_string_do_not_meet(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED", 1)
    shared = " ".join(prose(2, 40))
    made = spark.createDataFrame([(i, f"{i * 7919} {shared} {i * 104729}") for i in range(400)], "doc_id long, text string")
    texts = keyed(made)
    sent = repeated_passages.open_passages(texts, repeated_passages.compared_runs(texts, 2), 2).filter("bucket >= 0")
    copies = [r["count"] for r in sent.groupBy("passage").count().collect()]
    assert copies and max(copies) <= 8  # one for each partition
    lost = {r.doc_id: r.n_removed for r in repeated_passages.passage_digests(made).collect()}
    assert lost[0] == 0 and all(lost[i] >= len(shared.encode()) + 2 for i in range(1, 400))


def test_texts_keep_what_no_earlier_document_has(documents):
    kept = {(r.doc_id, r.text) for r in repeated_passages.without_repeats(documents).collect()}
    ids = {i for i, _ in kept}
    assert {0, 1, 3, 4, 5, 11} <= ids and not {2, 6, 7, 8} & ids
    assert all(" ".join(prose(2, 40))[5:-5] not in t for i, t in kept if i == 5)


def test_near_copies_share_a_class(documents, none):
    classes = [(r.doc_id, r.class_id) for r in near_dedup.near_duplicate_classes(documents).collect()]
    assert len(classes) == 18
    of = dict(classes)
    assert of[0] == of[1] == of[2] == 0 and of[6] == of[7] == 6
    assert (None, 3) in classes and classes.count((3, 3)) == 2
    assert {(i, c) for i, c in classes if i in (5, 8, 9, 10, 11, 12, 13, 14)} == {(i, i) for i in (5, 8, 9, 10, 11, 12, 13, 14)}
    kept = near_dedup.without_near_duplicates(documents)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14]
    assert kept.columns == ["doc_id", "text", "lang", "source", "node", "copies"]
    assert near_dedup.near_duplicate_classes(none).count() == 0


def test_near_copies_within_a_template_share_a_class(spark, monkeypatch):
    """Made-up pages of one template, too different to be copies of each other, and edited copies of some."""
    rng, template = random.Random(6), prose(20, 300)

    def changed(words, times):
        words = list(words)
        for k in range(times):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        return words

    pages = [changed(template, 9) for _ in range(200)]
    texts = [" ".join(p) for p in pages + [changed(p, 4) for p in pages[:60]]]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf, column = near_dedup.word_weights(made), pa.array(texts)
    want = list(range(len(texts)))
    for i in range(len(texts)):
        near = near_dedup.weighted_jaccard(column.take(pa.array([i] * len(texts))), column, idf) >= near_dedup.SIMILARITY
        joined = {want[j] for j in np.flatnonzero(near)}
        want = [min(joined) if c in joined else c for c in want]
    assert len(set(want)) == len(pages)
    for shingles in (150_000, 9_000):
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", shingles)
        assert dict(near_dedup.near_duplicate_classes(made).collect()) == dict(enumerate(want))


def test_weighted_samples_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(3)
    shingle, weight = np.arange(600, dtype=np.uint64) * np.uint64(7919), rng.integers(1, 9, 600).astype(float)
    other = np.where(rng.random(600) < 0.3, rng.integers(1, 9, 600), weight)
    similarity = np.minimum(weight, other).sum() / np.maximum(weight, other).sum()
    samples = near_dedup.weighted_samples(np.repeat([0, 1], 600), np.tile(shingle, 2), np.concatenate([weight, other]), 2, 2000)
    assert abs((samples[0] == samples[1]).mean() - similarity) < 0.04


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(101, 100), (100, 102), (102, 101), (7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_reordered_benchmark_items_are_found(spark, documents, none):
    item = prose(9, 30)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item)), (3, " ".join(prose(10, 30))), (4, "too short"), (5, None), (6, "")], "item_id long, text string")
    held = [" ".join(prose(11, 50) + item[15:] + prose(12, 9) + item[:15]), " ".join(item[:8] + prose(13, 80)), " ".join(item).upper()]
    more = spark.createDataFrame([(100 + i, t, "en", "s", 1, 1, "k") for i, t in enumerate(held)], SCHEMA)
    leaks = {r.doc_id: (r.coverage, r["items"]) for r in decontamination.benchmark_leaks(documents.union(more), benchmark).collect()}
    assert leaks == {100: (1.0, [1]), 102: (1.0, [1])}
    assert decontamination.without_leaks(documents.union(more), benchmark).count() == documents.count() + 1
    assert decontamination.benchmark_leaks(none, benchmark).count() == 0
    assert decontamination.without_leaks(documents, benchmark.limit(0)).count() == documents.count()


def test_short_and_unspaced_benchmark_items_are_found(spark):
    """Made-up items of few words, and of a script without spaces, inside longer texts."""
    unspaced = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    benchmark = spark.createDataFrame([(1, unspaced), (2, "Who wrote zanto?"), (3, "นกบินสูง"), (4, "one"), (5, " ")], "item_id long, text string")
    texts = ["云腾致雨，" + unspaced + "。露结为霜", "天地玄黄", "so who  wrote\nzanto? nobody", "who wrote it, zanto?", "แมวนกบินสูงมาก", "no one", "none", " ", None]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.coverage, r["items"]) for r in decontamination.benchmark_leaks(made, benchmark).collect()}
    assert found == {0: (1.0, [1]), 2: (1.0, [2]), 4: (1.0, [3]), 5: (1.0, [4])}
    assert sorted(r.doc_id for r in decontamination.without_leaks(made, benchmark).collect()) == [1, 3, 6, 7, 8]


def test_tiles_are_longest_first_and_do_not_overlap():
    text, item = np.array([5, 6, 7, 8, 0, 1001, 1002, 5, 6, 7, 0], np.uint64), np.array([5, 6, 7, 8, 5, 6, 7, 9], np.uint64)
    assert decontamination.tiled_words(text, item, 3) == 7
    assert decontamination.tiled_words(text, item, 4) == 4
    assert decontamination.tiled_words(text[:0], item, 3) == 0


def test_mix_meets_targets(spark, documents, rows, none, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_ROWS", 50)
    monkeypatch.setattr(source_mix, "FAN_IN", 2)
    made = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', int(1 + id % 17)) AS text", "CASE WHEN id % 3 < 2 THEN 'a' WHEN id % 4 = 0 THEN null ELSE concat('b', id % 2) END AS source")
    plan = source_mix.mix_plan(made).toPandas()
    sources = plan.assign(taken=plan["copies"] * plan["size"]).groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sources["target"].sum() - 1.5 * sources["size"].sum()) < 1e-6
    assert (abs(sources["taken"] - sources["target"]) <= 17).all() and (sources["target"] <= 2 * sources["size"] + 1e-9).all()
    assert plan["copies"].max() <= 2
    again = source_mix.mix_plan(made.repartition(7)).toPandas()
    assert plan.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()
    odd = {(r.doc_id, r["size"]) for r in source_mix.mix_plan(documents).collect()}
    assert odd == {(r[0], len(WORD.findall(r[1] or ""))) for r in rows}
    assert source_mix.mixed_documents(documents).columns == ["doc_id", "text", "lang", "source", "node", "copies"]
    assert source_mix.mix_plan(none).count() == 0


def test_text_counts_equal_plain_ones(documents, rows, none):
    field = line_quality.LineField(np.zeros(10), np.zeros((2, 2)))
    want = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen: dict[tuple, int] = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        inside = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        want.append((str(doc_id), len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed))
    got = [(str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in line_quality.line_quality(documents, field).collect()]
    assert sorted(got) == sorted(want)
    assert line_quality.line_quality(none, field).count() == 0


def test_best_labels_equal_all_labellings():
    rng = np.random.default_rng(5)
    field = line_quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    text, x = np.repeat([0, 1, 2], [5, 1, 7]), rng.normal(size=(13, 3))
    got = field.decode(x, text)
    for t in range(3):
        lines = x[text == t] @ field.line

        def total(labels, lines=lines):
            return sum(s for s, y in zip(lines, labels, strict=True) if y) + sum(field.follow[a, b] for a, b in zip(labels, labels[1:], strict=False))

        every = [[(k >> j) & 1 for j in range(len(lines))] for k in range(2 ** len(lines))]
        assert max(every, key=total) == got[text == t].astype(int).tolist()


def test_quality_scores_on_held_out_documents(spark, documents, none):
    good = [(1000 + i, " ".join(prose(i, 80)), 1) for i in range(300)]
    poor = [(2000 + i, " ".join(w + "$$$" for w in prose(i, 80)), 0) for i in range(300)]
    made = spark.createDataFrame([r[:2] for r in good + poor], "doc_id long, text string").union(documents.select("doc_id", "text"))
    labels = spark.createDataFrame([(r[0], r[2]) for r in good + poor] + [(None, 1), (1, None)], "doc_id long, quality int")
    scores = quality_model.score_quality(made, labels).toPandas()
    assert len(scores) == 618 and scores["score"].between(0, 1).all()
    held = scores[scores["held_out"] & (scores["doc_id"] >= 1000)]
    assert ((held["score"] > 0.5) == (held["doc_id"] < 2000)).mean() > 0.97
    assert set(quality_model.score_quality(documents, labels.limit(0)).toPandas()["score"]) == {0.5}
    assert quality_model.score_quality(none, labels).count() == 0


def test_repeated_keys():
    again, before = text_stats.repeated(np.array([4, 2, 4, 9, 2, 4]))
    assert again.tolist() == [True, True, True, False, True, True] and before.tolist() == [False, False, True, False, True, True]


def test_training_sample_is_bounded(spark):
    rows = spark.range(0, 20_000, 1, 40).selectExpr("id AS doc_id", "1 AS quality", *[f"double(id % {k + 2}) AS {name}" for k, name in enumerate(quality_model.FEATURES)])
    assert 850 < len(quality_model.training_sample(rows, 1000)) < 1150
    assert quality_model.training_sample(rows, 20_000)["doc_id"].tolist() == list(range(20_000))
    same = rows.withColumns({"doc_id": rows.doc_id * 0, **{name: rows.quality * 1.0 for name in quality_model.FEATURES}})
    assert len(quality_model.training_sample(same, 1000)) <= 2000
