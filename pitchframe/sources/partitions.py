"""A stored table whose groups of rows are replaced one by one.

Every write adds a folder with the groups it changes, and a small list of where
the newest version of each group lies. Readers open only the folders in the
newest list. Nothing is copied or removed, so tables read earlier stay readable
and a write that fails half-way changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchframe.sources.sinks import write_partitioned
from pitchframe.sources.tables import latest_version, new_version


def _list_schema(schema: T.StructType, keys: Sequence[str]) -> T.StructType:
    added = [T.StructField("_stamp", T.TimestampType()), T.StructField("_content", T.DecimalType(38, 0)), T.StructField("_folder", T.StringType())]
    return T.StructType([*[schema[k] for k in keys], *added])


def group_list(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame | None:
    """Keys, time stamp, content hash and folder of every stored group, or None before the first write."""
    return latest_version(spark, f"{root}/groups", _list_schema(schema, keys))


def read_groups(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The newest rows of every group stored below ``root``; empty before the first write."""
    listed = group_list(spark, root, schema, keys)
    folders = [] if listed is None else [row[0] for row in listed.select("_folder").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).option("basePath", f"{root}/rows/versions").parquet(*folders)
    return stored.select(*schema.fieldNames())


def replace_groups(fresh: DataFrame, root: str, keys: Sequence[str], stamp: str | None = None) -> int:
    """Store the groups of ``fresh`` that differ from the stored ones; returns how many.

    A group is all rows with the same ``keys``. With ``stamp``, a time column,
    a group older than the stored one is left out. Groups that ``fresh`` lacks
    stay as they are, and writing the same rows again writes nothing.
    """
    spark, schema, keys = fresh.sparkSession, fresh.schema, list(keys)
    when = F.max(stamp) if stamp else F.lit(None).cast("timestamp")
    content = F.sum(F.xxhash64(*fresh.columns).cast("decimal(20,0)")).cast("decimal(38,0)")
    groups = fresh.groupBy(*keys).agg(when.alias("_stamp"), content.alias("_content"))
    listed = group_list(spark, root, schema, keys)
    if listed is not None:
        old = listed.select(*keys, F.col("_stamp").alias("_old_stamp"), F.col("_content").alias("_old_content"))
        groups = groups.join(old, keys, "left").filter(
            F.coalesce(F.col("_stamp") >= F.col("_old_stamp"), F.lit(True)) & ~F.col("_content").eqNullSafe(F.col("_old_content"))
        ).select(*keys, "_stamp", "_content")
    groups = groups.checkpoint()
    changed = groups.count()
    if not changed:
        return 0
    path = new_version(spark, f"{root}/rows")
    write_partitioned(fresh.join(groups, keys, "left_semi"), path, keys)
    decode = F.try_url_decode(F.replace(F.regexp_replace("_metadata.file_path", "/[^/]*$", ""), F.lit("+"), F.lit("%2B")))
    written = spark.read.schema(schema).parquet(path).select(*keys, decode.alias("_folder")).distinct()
    newest = groups.join(written, keys)
    if listed is not None:
        newest = newest.unionByName(listed.join(groups, keys, "left_anti"))
    newest.coalesce(1).write.parquet(new_version(spark, f"{root}/groups"))
    return changed
