"""Numbering the rows of each class without bringing a class together.

A window over a class would put all of its rows into one task. Here every task numbers its own rows per class while
they stream past; only the counts per task and class are then summed up, and each row adds the count of the tasks
before its own. Classes must be few (sizes, ring arcs): the counts hold at most classes x tasks rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from revlens.llm.storage import saved


def order_within(classes: np.ndarray) -> np.ndarray:
    """For each element, how many equal elements stand before it."""
    order = np.argsort(classes, kind="stable")
    ordered = classes[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]] if len(ordered) else np.zeros(0, bool)
    starts = np.flatnonzero(first)
    out = np.empty(len(classes), np.int64)
    out[order] = np.arange(len(classes)) - np.repeat(starts, np.diff(np.r_[starts, len(classes)]))
    return out


def numbered(
    df: DataFrame, classify: Callable[[pa.RecordBatch], np.ndarray], classes: int, name: str
) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``class`` and ``nth`` (from 0, gapless within each class), and the rows ``n`` per ``class``.

    ``classify`` gives each row of a batch an integer from 0 to ``classes`` - 1. Columns of ``df`` called ``class``,
    ``nth`` or ``task`` are replaced. The first result reads a table that is written once.
    """
    df = df.drop("class", "nth", "task")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(classes, np.int64)
        for batch in batches:
            own = classify(batch).astype(np.int64)
            nth = order_within(own) + seen[own]
            seen += np.bincount(own, minlength=classes)
            added = [pa.array(own.astype(np.int32)), pa.array(np.full(len(own), task, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "class", "task", "nth"])

    added = [StructField("class", IntegerType()), StructField("task", IntegerType()), StructField("nth", LongType())]
    rows = saved(df.mapInArrow(count, StructType([*df.schema.fields, *added])), name)
    by_task = rows.groupBy("class", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("class", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    result = rows.join(offsets, ["class", "task"]).withColumn("nth", F.col("nth") + F.col("before"))
    return result.drop("task", "before"), by_task.groupBy("class").agg(F.sum("n").alias("n"))
