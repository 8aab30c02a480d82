"""Keys that tell the rows of a document table apart, whatever their ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain(documents: DataFrame, *added: str) -> DataFrame:
    """The documents without columns named like those that a job adds: any that begin with an underscore, and ``added``."""
    return documents.drop(*[c for c in documents.columns if c.startswith("_") or c in added])


def keyed(documents: DataFrame) -> DataFrame:
    """The documents with ``_key``, a hash of id and text."""
    return documents.withColumn("_key", F.xxhash64("doc_id", "text"))


def id_order(doc_id: str = "doc_id") -> Column:
    """Ids to compare documents by; those without an id are last."""
    return F.coalesce(doc_id, F.lit(2**63 - 1))


def chosen_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents with a ``_key`` in ``keys``, and the other columns of ``keys``. Equal rows are returned once."""
    return keyed(documents).join(keys, "_key").dropDuplicates(["_key"]).drop("_key")
