"""Classification of MRR events into the four movement amounts.

An event counts only when its type matches exactly (case and surrounding
spaces matter) and its delta has the expected sign; anything else, including
a NULL delta, contributes 0. Reactivation counts as expansion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The event types of the MRR event log, as written by the billing export.
EVENT_TYPES = ("new", "upgrade", "reactivation", "downgrade", "churn")
POSITIVE_TYPES = ("new", "upgrade", "reactivation")
NEGATIVE_TYPES = ("downgrade", "churn")


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def new_amount(event_type: Column | str = "event_type", delta: Column | str = "delta_mrr") -> Column:
    t, d = _col(event_type), _col(delta)
    return F.when((t == "new") & (d > 0), d).otherwise(_zero())


def expansion_amount(event_type: Column | str = "event_type", delta: Column | str = "delta_mrr") -> Column:
    t, d = _col(event_type), _col(delta)
    return F.when(t.isin("upgrade", "reactivation") & (d > 0), d).otherwise(_zero())


def contraction_amount(event_type: Column | str = "event_type", delta: Column | str = "delta_mrr") -> Column:
    t, d = _col(event_type), _col(delta)
    return F.when((t == "downgrade") & (d < 0), -d).otherwise(_zero())


def churn_amount(event_type: Column | str = "event_type", delta: Column | str = "delta_mrr") -> Column:
    t, d = _col(event_type), _col(delta)
    return F.when((t == "churn") & (d < 0), -d).otherwise(_zero())


def net_movement(event_type: Column | str = "event_type", delta: Column | str = "delta_mrr") -> Column:
    """new + expansion - contraction - churn of one event."""
    return (
        new_amount(event_type, delta)
        + expansion_amount(event_type, delta)
        - contraction_amount(event_type, delta)
        - churn_amount(event_type, delta)
    )


def movement_sums(event_type: Column | str = "event_type", delta: Column | str = "delta_mrr") -> list[Column]:
    """The four movement sums as aggregate columns, exact decimals."""
    return [
        F.sum(new_amount(event_type, delta)).cast("decimal(38,2)").alias("new_mrr"),
        F.sum(expansion_amount(event_type, delta)).cast("decimal(38,2)").alias("expansion_mrr"),
        F.sum(contraction_amount(event_type, delta)).cast("decimal(38,2)").alias("contraction_mrr"),
        F.sum(churn_amount(event_type, delta)).cast("decimal(38,2)").alias("churn_mrr"),
    ]
