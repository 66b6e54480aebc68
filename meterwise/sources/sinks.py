"""Writing results as Parquet tables and reading them back.

Writing a table both publishes a result and cuts the lineage behind it: a
job that reads the written table no longer depends on the executors that
computed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterwise.session import new_table_path, shared_dir


def write_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    rows_per_file: int = 0,
) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage.

    Without ``path`` the table goes to a fresh folder under the shared
    checkpoint folder, so runs never overwrite each other's output. No file gets
    more than ``rows_per_file`` rows, if given. A task reads a number of files
    that Spark limits, so this bounds its rows even where they take few bytes.
    """
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    back = spark.read.schema(df.schema).parquet(target)
    return back.select(*df.columns)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan would otherwise recompute an expensive input twice,
    such as quantile edges learned from the same rows they then bin.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
