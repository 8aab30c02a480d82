"""The whole corpus pipeline on small made-up tables."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus import prose


def write_tables(spark, folder, documents):
    documents.write.parquet(f"{folder}/documents.parquet")
    benchmark = spark.createDataFrame([(1, " ".join(prose(9, 30)))], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_takes_effect_without_optional_columns(spark, tmp_path):
    shared = prose(50, 40)
    texts = [" ".join(prose(100 + i, 120)) + "." for i in range(40)]
    texts += [texts[1], " ".join(shared + prose(60, 90)), " ".join(prose(61, 90) + shared), " ".join(prose(62, 60) + prose(9, 30)), "too short", None, ""]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]
    write_tables(spark, tmp_path, spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, source string"))
    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not {40, 43, 44, 45, 46} & set(kept)  # a copy, a benchmark passage, and texts with too few words
    assert all(texts[i] == text for i, text in kept.items() if i < 40) and len(kept) > 20
    assert 42 not in kept or " ".join(shared)[5:-5] not in kept[42]


def test_report_adds_up_stage_by_stage(spark, tmp_path):
    texts = [" ".join(prose(100 + i, 120)) + "." for i in range(40)]
    rows = [(i, t, f"s{i % 2}") for i, t in enumerate([*texts, texts[1], "too short"])] + [(50, None, None)]
    write_tables(spark, tmp_path, spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = {(r.stage_no, r.source): r for r in corpus_pipeline.report(spark, str(tmp_path)).collect()}
    assert [got[0, s].documents for s in ("s0", "s1", None)] == [21, 21, 1] and got[0, "s0"].words == 21 * 120
    assert (got[1, None].stage, got[1, None].documents, got[1, None].dropped_documents) == ("quality_rules", 0, 1)
    for (number, source), r in got.items():
        before = got.get((number - 1, source))
        for m in ("documents", "words", "tokens"):
            assert r[f"dropped_{m}"] == (before[m] - r[m] if number else 0)
    assert (5, "s0") in got and got[2, "s1"].dropped_documents + got[2, "s0"].dropped_documents == 1


def test_report_counts_only_new_texts(spark, tmp_path, monkeypatch):
    shared = prose(50, 40)
    texts = [" ".join(prose(100 + i, 120)) + "." for i in range(20)] + [" ".join(shared + prose(60, 90)), " ".join(prose(61, 90) + shared)]
    write_tables(spark, tmp_path, spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string"))
    count, store, given, stages = corpus_pipeline.token_counts, corpus_pipeline.stored_stages, [], []
    monkeypatch.setattr(corpus_pipeline, "stored_stages", lambda *args: stages.extend(store(*args)) or stages)
    monkeypatch.setattr(corpus_pipeline, "token_counts", lambda docs, vocabulary: given.append(docs) or count(docs, vocabulary))
    corpus_pipeline.report(spark, str(tmp_path)).collect()
    counted = [r.text for docs in given for r in docs.filter("text is not null").select("text").collect()]
    assert sorted(counted[: len(texts)]) == sorted(texts) and len(counted) == len(texts) + 1  # one text lost a passage
    vocabulary = corpus_pipeline.installed_vocabulary()
    for _, docs in stages:
        anew = {r.doc_id: (len(r.text.split()), r.n_tokens) for r in count(docs, vocabulary).join(docs.select("doc_id", "text"), "doc_id").collect()}
        assert {r.doc_id: (r.words, r.tokens) for r in docs.collect()} == anew


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, spark.createDataFrame([], "doc_id long, text string, source string, n_chars int"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
