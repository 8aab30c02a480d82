"""Writers for stored results: partitioned Parquet tables and JSON documents.

The jobs call these only with folders of their own run (see
:func:`pitchframe.sources.tables.version_dir`), so an overwrite never
removes what another run wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Upper bound of rows per written file, so a large partition becomes several files.
MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], gather: bool = True) -> None:
    """Replace the table at ``path`` with ``df``, partitioned by ``partition_by``.

    Rows of one partition value are brought together, so the number of files
    follows the size of the data. Adaptive execution splits a value that
    holds a large share of the rows among many tasks. With ``gather`` off
    nothing is shuffled and each task writes a file per value it holds, which
    suits few values and very wide rows.
    """
    cols = list(partition_by)
    (
        (df.hint("rebalance", *cols) if gather else df).sortWithinPartitions(*cols)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*cols)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` and keep all others.

    An empty ``df`` changes nothing, and writing the same rows twice leaves
    the same table, so a batch can be re-applied safely.
    """
    cols = list(partition_by)
    (
        df.hint("rebalance", *cols).sortWithinPartitions(*cols)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def write_json_documents(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as UTF-8 JSON Lines, one document per row, keeping null fields."""
    w = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def stored_table(df: DataFrame, path: str) -> DataFrame:
    """Read back a table written from ``df``, with ``df``'s schema and column order.

    Declaring the schema keeps partition columns at their written types
    instead of whatever their folder names look like.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
