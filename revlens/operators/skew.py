"""Joins that stay balanced when one key holds a large share of the rows.

A billing export routinely has a reseller account that owns a tenth or more
of all subscriptions. A plain shuffle join sends every row of that key to one
task. :func:`hot_key_join` finds such keys with an aggregate, spreads their
rows on the large side over salt values, more for larger keys, and copies only
the matching rows of the other side to every salt value. Rows without a key
match nothing and are spread over all tasks. Keys below the threshold
join as usual. The salt is a hash of the row itself, so a recomputed task
sends every row to the same place again. The set of hot keys is at most ``rows / min_rows`` long, so
broadcasting it is bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"
_HOT = "__hot"


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys of ``df`` holding at least ``min_rows`` rows (at most ``count / min_rows`` keys)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= min_rows)
        .select(key, F.col("__n").alias(_HOT))
    )


def hot_key_join(
    big: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    min_rows: int = 1_000_000,
    rows_per_salt: int = 250_000,
) -> DataFrame:
    """``big.join(other, key, how)`` with hot keys of ``big`` salted.

    ``how`` may be ``inner``, ``left``, ``left_semi`` or ``left_anti`` (the
    forms where every row of ``big`` is handled on its own). The result has
    the same rows and columns as the plain join.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for salting: {how}")
    hot = F.broadcast(hot_keys(big, key, min_rows))
    salts = F.ceil(F.col(_HOT) / rows_per_salt)
    big_cols = big.columns
    salted_big = big.join(hot, key, "left").withColumn(
        _SALT,
        F.when(F.col(_HOT).isNotNull(), F.pmod(F.xxhash64(*big_cols), salts))
        .when(F.col(key).isNull(), F.xxhash64(*big_cols))
        .otherwise(F.lit(0).cast("long")),
    ).drop(_HOT)
    salted_other = other.join(hot, key, "left").withColumn(
        _SALT,
        F.explode(
            F.when(F.col(_HOT).isNotNull(), F.sequence(F.lit(0).cast("long"), salts - 1)).otherwise(
                F.array(F.lit(0).cast("long"))
            )
        ),
    ).drop(_HOT)
    joined = salted_big.join(salted_other, [key, _SALT], how)
    return joined.drop(_SALT)
