"""Access to the delivered Parquet tables and to the shared working folder."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one delivered table, ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their stored tables and checkpoints below it. On a local
    master with no folder configured, a fresh one is created and registered
    (one machine is its own shared storage); on a cluster the setting is
    required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitchframe-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_id(spark: SparkSession) -> str:
    """Name of this run's version folders: the application's start time and id.

    The zero-padded start time comes first, so version names sort in the
    order the runs started.
    """
    sc = spark.sparkContext
    return f"{sc.startTime:015d}-{re.sub(r'[^A-Za-z0-9_.-]', '_', sc.applicationId)}"


def version_dir(spark: SparkSession, root: str) -> str:
    """This run's own version folder, ``<root>/versions/run=<run id>``.

    Jobs write only into the version folder of their own run; folders of
    earlier runs are kept and only read, so nothing another run made is
    ever removed.
    """
    return f"{root.rstrip('/')}/versions/run={run_id(spark)}"


def job_root(spark: SparkSession, job: str, base: str, *parameters: object) -> str:
    """Folder holding every run's version of a job's output over the tables in ``base``.

    Other parameters have other folders. A path in a remote store is taken as
    it is given, so it does not depend on the working directory.
    """
    path = base.rstrip("/") if "://" in base else os.path.abspath(base)
    tag = hashlib.sha1("\n".join([path, *map(repr, parameters)]).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/pitchframe/{job}/{tag}"


_calls = itertools.count(1)


def new_version(spark: SparkSession, root: str) -> str:
    """A version folder below ``root`` that no other call writes to; later calls have later names."""
    return f"{version_dir(spark, root)}-{next(_calls):06d}"


def output_dir(spark: SparkSession, job: str, base: str, *parameters: object) -> str:
    """A new output folder for one call of a job over the tables in ``base``.

    Every call has its own version, so tables that an earlier call returned
    stay readable.
    """
    return new_version(spark, job_root(spark, job, base, *parameters))


def _missing(e: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e)


def latest_version(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame | None:
    """Rows of the newest version below ``root``, this run's included, or None if there is none.

    The versions are read as one table partitioned by ``run``, and a
    one-row aggregate picks the newest, so only that version's files are
    scanned for the rows. The columns are those of ``schema``.
    """
    try:
        every = spark.read.schema(schema).format(fmt).load(f"{root.rstrip('/')}/versions")
    except Exception as e:
        if _missing(e):
            return None
        raise
    if "run" not in every.columns:
        return None
    newest = every.select(F.max("run")).scalar()
    return every.filter(F.col("run") == newest).select(*schema.fieldNames())


def read_version(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame | None:
    """The table in one version folder, or None before its first write."""
    try:
        return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())
    except Exception as e:
        if _missing(e):
            return None
        raise
