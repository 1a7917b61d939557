"""Previous and next rows within a key, without one task per key.

A window ``partitionBy(key).orderBy(day, tiebreak)`` puts all rows of a key
in one task; for an account that owns a large share of all periods that task
holds a large share of the table. :func:`neighbours_in_order` instead orders
rows inside (key, day) chunks, then links chunks through a window over one
summary row per (key, day). The row-level window is bounded by the rows of
one account on one day; the chunk window by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbours_in_order(
    df: DataFrame,
    key: str,
    day: str,
    tiebreak: str,
    payload: list[str],
    want_prev: bool = True,
    want_next: bool = True,
) -> DataFrame:
    """Add struct columns ``prev`` / ``next``: the neighbouring row within ``key``.

    Rows are ordered by (``day``, ``tiebreak``), which must be a total order
    within a key. Each struct holds ``day``, ``tiebreak`` and ``payload``;
    it is NULL for the first (``prev``) or last (``next``) row of a key.
    """
    fields = [day, tiebreak, *payload]
    row = F.struct(*[F.col(c) for c in fields])
    w_local = Window.partitionBy(key, day).orderBy(tiebreak)
    local = df.withColumn("__row", row)
    if want_prev:
        local = local.withColumn("__lprev", F.lag("__row").over(w_local))
    if want_next:
        local = local.withColumn("__lnext", F.lead("__row").over(w_local))

    chunks = df.groupBy(key, day).agg(F.max(row).alias("__last"), F.min(row).alias("__first"))
    w_chunk = Window.partitionBy(key).orderBy(day)
    links = chunks.select(
        key,
        day,
        *([F.lag("__last").over(w_chunk).alias("__cprev")] if want_prev else []),
        *([F.lead("__first").over(w_chunk).alias("__cnext")] if want_next else []),
    )
    joined = local.join(links, [key, day], "left")
    out = joined
    if want_prev:
        out = out.withColumn("prev", F.coalesce(F.col("__lprev"), F.col("__cprev")))
    if want_next:
        out = out.withColumn("next", F.coalesce(F.col("__lnext"), F.col("__cnext")))
    return out.drop("__row", "__lprev", "__lnext", "__cprev", "__cnext")
