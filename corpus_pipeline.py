"""Turns raw documents into a training mix: quality, near copies, repeated passages, benchmark leaks, source weights.

Every stage takes the documents that the one before kept and returns those it
keeps, with the same columns. The last adds how many copies the mix takes.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.decontamination import without_leaks
from pitchframe.llm.line_quality import keep_content, train_field
from pitchframe.llm.near_dedup import without_near_duplicates
from pitchframe.llm.repeated_passages import without_repeats
from pitchframe.llm.source_mix import WORD, mixed_documents
from pitchframe.llm.token_counts import installed_vocabulary, token_counts
from pitchframe.sources.tables import read_table, shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose lines are mostly content."""
    return keep_content(docs, train_field(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of the texts that an earlier document has too."""
    kept = without_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose how often each document is taken, so that the sources have their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("source_mix", source_mix),
]

#: Stages that change texts; the others only choose among the documents.
REWRITING = ("repeated_passages",)


def stored_stages(spark: SparkSession, sf_dir: str, vocabulary: dict[str, float] | None = None) -> list[tuple[str, DataFrame]]:
    """What each stage keeps of the documents in ``sf_dir``, stored in the shared folder before the next stage reads it.

    With a vocabulary, the input comes first, and all documents have the
    columns of ``with_counts``.
    """
    folder = f"{shared_dir(spark)}/pitchframe/corpus/{uuid.uuid4().hex}"
    kept = []
    docs = read_table(spark, sf_dir, "documents")
    if vocabulary:
        with_counts(docs.withColumns({c: F.lit(None).cast("long") for c in COUNTS}), vocabulary).write.parquet(f"{folder}/input")
        docs = spark.read.parquet(f"{folder}/input")
        kept.append(("input", docs))
    for name, stage in STAGES:
        left = stage(spark, docs, sf_dir)
        (with_counts(left, vocabulary) if vocabulary and name in REWRITING else left).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept.append((name, docs))
    return kept


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the training mix."""
    return stored_stages(spark, sf_dir)[-1][1]


#: Words and tokens of a text, and the hash of the text that was counted.
COUNTS = ("words", "tokens", "counted_text")


def with_counts(docs: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """The documents with ``COUNTS`` brought up to date; only texts that changed since they were counted are counted again."""
    now = F.xxhash64("text")
    changed = ~now.eqNullSafe(F.col("counted_text"))
    words = F.when(changed, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).otherwise(F.col("words"))
    # The whole document goes through the token count in the place of the id.
    row = F.struct(*[c for c in docs.columns if c not in COUNTS], words.alias("words"), F.when(~changed, F.col("tokens")).alias("tokens"), now.alias("counted_text"))
    counted = token_counts(docs.select(row.alias("doc_id"), F.when(changed, F.col("text")).alias("text")), vocabulary)
    return counted.select("doc_id.*", "n_tokens").withColumn("tokens", F.coalesce("tokens", "n_tokens")).drop("n_tokens")


def report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents, words and tokens of every source that each stage keeps and drops.

    ``stage_no`` 0 is the input, of which nothing is dropped. A document that
    the mix takes more than once counts once. A source keeps its rows after
    the stage that drops the last of it, up to the next one.
    """
    tables = stored_stages(spark, sf_dir, installed_vocabulary(tokenizer_dir))
    measures, both = ("documents", "words", "tokens"), []
    for number, (_, docs) in enumerate(tables):
        kept = docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("words").alias("words"), F.sum("tokens").alias("tokens"))
        # What one stage keeps is what the next one starts from.
        both.append(kept.select(F.lit(number).alias("stage_no"), "source", *measures, *[(F.col(m) * (-1 if number else 0)).alias(f"dropped_{m}") for m in measures]))
        if number + 1 < len(tables):
            both.append(kept.select(F.lit(number + 1), "source", *[F.lit(0)] * 3, *measures))
    names = F.element_at(F.array(*[F.lit(name) for name, _ in tables]), F.col("stage_no") + 1)
    totals = reduce(DataFrame.union, both).groupBy("stage_no", "source").agg(*[F.sum(c).alias(c) for k in ("", "dropped_") for c in (f"{k}{m}" for m in measures)])
    return totals.select("stage_no", names.alias("stage"), "source", *[f"{k}{m}" for k in ("", "dropped_") for m in measures])
