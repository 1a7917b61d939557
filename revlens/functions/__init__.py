"""Column expressions shared by the metric operators.

Everything here returns a ``Column`` built from built-in Spark functions, so
it stays inside whole-stage code generation.
"""

from revlens.functions.dates import (
    active_month_range,
    month_end,
    month_of,
    months_between_whole,
    to_date_lit,
)
from revlens.functions.money import money, ratio, MONEY, AMOUNT
from revlens.functions.movements import (
    EVENT_TYPES,
    churn_amount,
    contraction_amount,
    expansion_amount,
    new_amount,
    net_movement,
)

__all__ = [
    "active_month_range",
    "month_end",
    "month_of",
    "months_between_whole",
    "to_date_lit",
    "money",
    "ratio",
    "MONEY",
    "AMOUNT",
    "EVENT_TYPES",
    "new_amount",
    "expansion_amount",
    "contraction_amount",
    "churn_amount",
    "net_movement",
]
