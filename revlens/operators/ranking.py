"""Exact top-k and largest-values sums without putting a whole group in one task.

A month can hold every active customer of the business. Ranking them with a
window over the month would send all of them to a single task, so both
operators here work in two bounded steps:

* :func:`top_k_per_group` ranks inside hash buckets of the group first and
  keeps ``k`` candidates per bucket; the exact top ``k`` of the group is
  always among those ``buckets * k`` candidates.
* :func:`sum_of_largest` builds a value histogram per group (logarithmic
  buckets, a few thousand per group at most), locates the bucket holding the
  k-th largest value, and resolves only that bucket value by value. The
  values inside one bucket span about 1% of its magnitude, so the final
  step is bounded too. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    spread_by: str,
    buckets: int = 512,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), with 1-based ranks."""
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    w_local = Window.partitionBy(*group, bucket).orderBy(*order)
    candidates = df.withColumn("__local", F.row_number().over(w_local)).where(F.col("__local") <= k).drop("__local")
    w = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def value_bucket(x: Column) -> Column:
    """Monotone bucket of a value: sign times about 64 steps per doubling of magnitude."""
    mag = F.floor(F.log2(F.abs(x.cast("double")) + F.lit(1.0)) * F.lit(64.0))
    return F.signum(x.cast("double")) * (mag + F.lit(1.0))


def sum_of_largest(
    df: DataFrame, group: list[str], value: str, k: DataFrame, k_cols: list[str] | tuple[str, ...] = ("k",)
) -> DataFrame:
    """Per group, the exact sum of the ``k`` largest values of ``value`` (all when fewer), for several ``k`` at once.

    ``k`` holds ``group`` and one column per entry of ``k_cols``. Returns
    ``group`` and ``top_<k_col>`` for each (decimal, like ``value``); a ``k``
    of 0 gives 0. One histogram serves every ``k``; only the boundary
    buckets are read value by value.
    """
    x = F.col(value)
    hist = df.groupBy(*group, value_bucket(x).alias("__b")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(x).alias("__s")
    )
    w = Window.partitionBy(*group).orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.join(k, group, "inner").withColumn("__through", F.sum("__n").over(w))
    hist = hist.withColumn("__before", F.col("__through") - F.col("__n"))
    full = hist.groupBy(*group).agg(
        *[F.sum(F.when(F.col("__through") <= F.col(c), F.col("__s"))).alias(f"__full_{c}") for c in k_cols]
    )
    boundary = None
    for c in k_cols:
        part = hist.where((F.col("__before") < F.col(c)) & (F.col("__through") > F.col(c))).select(
            *group, "__b", F.lit(c).alias("__k"), (F.col(c) - F.col("__before")).alias("__need")
        )
        boundary = part if boundary is None else boundary.unionByName(part)
    inside = (
        df.withColumn("__b", value_bucket(x))
        .join(boundary, [*group, "__b"], "inner")
        .groupBy(*group, "__k", "__need", x.alias("__v"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    w2 = Window.partitionBy(*group, "__k").orderBy(F.col("__v").desc()).rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("__upto", F.sum("__c").over(w2)).withColumn("__prior", F.col("__upto") - F.col("__c"))
    partial = (
        inside.where(F.col("__prior") < F.col("__need"))
        .select(*group, "__k", (F.col("__v") * F.least(F.col("__c"), F.col("__need") - F.col("__prior"))).alias("__part"))
        .groupBy(*group)
        .agg(*[F.sum(F.when(F.col("__k") == c, F.col("__part"))).alias(f"__partial_{c}") for c in k_cols])
    )
    zero = F.lit(0)
    out = k.select(*group).join(full, group, "left").join(partial, group, "left")
    return out.select(
        *group,
        *[
            (F.coalesce(F.col(f"__full_{c}"), zero) + F.coalesce(F.col(f"__partial_{c}"), zero)).alias(f"top_{c}")
            for c in k_cols
        ],
    )
