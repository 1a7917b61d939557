"""Intermediate results as Parquet files in the folder that all executors share.

A written table cuts the lineage, so a lost executor costs only its own tasks, and it pins down row order and task
ids where a later step refers back to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from revlens.session import work_dir

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint location and read back."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_to_executors(table: DataFrame) -> list[str]:
    """Have every executor fetch the files of a saved ``table``; ``SparkFiles.get`` finds them by the names returned.

    Tasks that each need the whole table get it this way without a copy in the driver's memory.
    """
    paths = table.inputFiles()
    for path in paths:
        table.sparkSession.sparkContext.addFile(path)
    return [path.rpartition("/")[2] for path in paths]


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """The folders that :func:`saved` writes meanwhile, for :func:`remove` once nothing reads them any more."""
    token = _written.set([])
    try:
        yield _written.get()
    finally:
        _written.reset(token)


def remove(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders that :func:`saved` wrote in this run."""
    jvm = spark.sparkContext._jvm
    for name in paths:
        path = jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
