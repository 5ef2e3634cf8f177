"""Reading the text tables, and intermediate tables in the shared working folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from equisift.sources.storage import work_path


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    This cuts the lineage, so an executor lost later costs no recomputation, and it gives
    the table a known size, from which Spark itself decides whether a join may broadcast it.
    """
    return _written(df, work_path(df.sparkSession, "text", name, unique=True))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """:func:`materialize` for a table that nothing reads after the block, which removes it.

    What the block returns must not read from it: write that first.
    """
    context = df.sparkSession.sparkContext
    path = work_path(df.sparkSession, "text", name, unique=True)
    try:
        yield _written(df, path)
    finally:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
