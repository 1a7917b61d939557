"""Error ranges of monthly metrics by resampling customers (bootstrap).

A draw takes as many customers as there are, with replacement; one drawn twice counts as two customers. All draws are
made in one pass. Customers are dealt into blocks by a hash of their id. How many picks of a draw fall into a block
follows from halving the blocks again and again, each half with its own random seed, so every task finds its blocks'
picks by itself and the same customers always give the same draws. Within a block, the drawn customers' monthly
amounts are one matrix product. Only sums per draw and month leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import months_between_whole
from revlens.functions.money import ratio
from revlens.functions.movements import movement_sums
from revlens.operators import intervals
from revlens.operators.economics import GROSS_MARGIN, NO_CHURN_MONTHS, lifetime_value
from revlens.operators.retention import rates_from_opening

CELLS = 1 << 18  # customers are counted per cell; neighbouring cells make a block
BLOCK_CUSTOMERS = 1024
TASK_CUSTOMERS = 200_000  # more would make a task's memory grow with the table; fewer, the sums that tasks pass on
STEPS = ("mrr", "rows", "priced", "active_customers")  # changes from one month to the next
AMOUNTS = (*STEPS, "new_mrr", "expansion_mrr", "contraction_mrr", "churn_mrr")
METRICS = ("nrr", "arpu", "ltv")


def customer_amounts(weighted_steps: DataFrame, customer_spans: DataFrame, events: DataFrame) -> DataFrame:
    """What each customer adds to every month, one row per customer and month; money in whole cents.

    Rows without a customer_id make up one customer, the NULL one.
    """
    w = F.col("w")
    revenue = weighted_steps.select(
        "customer_id", "month_start", F.col("mrr") * w, *[(F.col(c) * w).alias(c) for c in ("rows", "priced")]
    ).toDF("customer_id", "month_start", "mrr", "rows", "priced")
    active = intervals.steps(customer_spans, ["customer_id"], {"active_customers": F.lit(1).cast("bigint")})
    moves = events.groupBy("customer_id", F.trunc("event_date", "month").alias("month_start")).agg(*movement_sums())
    parts = revenue.unionByName(active, allowMissingColumns=True).unionByName(moves, allowMissingColumns=True)
    scale = {c: 100 if c.endswith("mrr") else 1 for c in AMOUNTS}
    return parts.where("month_start IS NOT NULL").groupBy("customer_id", "month_start").agg(
        *[(F.coalesce(F.sum(c), F.lit(0)) * scale[c]).cast("bigint").alias(c) for c in AMOUNTS]
    )


def block_picks(sizes: np.ndarray, block: int, draws: int, seed: int) -> np.ndarray:
    """How many customers each draw picks from ``block``, where block i holds ``sizes[i]`` of all customers."""
    below = np.concatenate([[0], np.cumsum(sizes)])
    low, high = 0, len(sizes)
    picks = np.full(draws, below[-1])
    while high - low > 1:
        middle = (low + high) // 2
        share = (below[middle] - below[low]) / max(below[high] - below[low], 1)
        first = np.random.default_rng([seed, low, high]).binomial(picks, share)
        if block < middle:
            high, picks = middle, first
        else:
            low, picks = middle, picks - first
    return picks


def times_drawn(sizes: np.ndarray, block: int, present: int, draws: int, seed: int) -> np.ndarray:
    """How often each draw takes each of the ``present`` customers of a block; the block's others have no amounts."""
    size = int(sizes[block])
    shares = np.full(present, 1 / size)
    if present < size:
        shares = np.append(shares, 1 - present / size)
    picks = block_picks(sizes, block, draws, seed)
    return np.random.default_rng([seed, block]).multinomial(picks, shares)[:, :present]


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of one block at a time (first column), from batches sorted by block."""
    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        for part in np.split(rows, np.flatnonzero(np.diff(rows[:, 0])) + 1):
            if held and len(part) and held[0][0, 0] != part[0, 0]:
                yield np.concatenate(held)
                held = []
            if len(part):
                held.append(part)
    if held:
        yield np.concatenate(held)


def drawn_totals(amounts: DataFrame, ids: DataFrame, spine: DataFrame, draws: int = 1000, seed: int = 42) -> DataFrame:
    """The amounts of all drawn customers, summed per draw and spine month: draw, month_start and ``AMOUNTS``.

    ``ids`` names every customer that can be drawn (customer_id, repeats allowed). The driver receives the calendar
    and one number for each of at most ``CELLS`` cells. Sums are exact while a month's total stays below 9e13.
    """
    cell = F.pmod(F.xxhash64("customer_id"), F.lit(CELLS)).cast("bigint")
    known = ids.where("customer_id IS NOT NULL").distinct()
    counted = known.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    per_cell = np.zeros(CELLS, np.int64)
    per_cell[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    blocks = 1
    while blocks < CELLS and per_cell.sum() > blocks * BLOCK_CUSTOMERS:
        blocks *= 2
    sizes = per_cell.reshape(blocks, -1).sum(axis=1)
    calendar = sorted(r["month_start"] for r in spine.collect())
    months = len(calendar)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((months * len(AMOUNTS), draws), np.int64)
        for rows in _whole_blocks(batches):
            ids_here, customer = np.unique(rows[:, 1], return_inverse=True)
            present, block = len(ids_here), int(rows[0, 0])
            dense = np.zeros((present, months, len(AMOUNTS)))
            dense[customer, rows[:, 2]] = rows[:, 3:]
            if block < 0:
                taken = np.ones((draws, present))
            else:
                taken = times_drawn(sizes, block, present, draws, seed).astype(np.float64)
            totals += (dense.reshape(present, -1).T @ taken.T).astype(np.int64)
        for month, sums in enumerate(totals.reshape(months, len(AMOUNTS), draws)):
            keys = [pa.array(np.arange(draws)), pa.array(np.full(draws, month))]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, sums)], ["draw", "month", *AMOUNTS])

    if not calendar:
        return spine.select(F.lit(0).cast("bigint").alias("draw"), "month_start", *[F.lit(0).alias(c) for c in AMOUNTS])
    first = F.lit(calendar[0])
    width = CELLS // blocks
    numbered = amounts.where(F.col("month_start").between(first, F.lit(calendar[-1]))).select(
        F.coalesce(F.when(F.col("customer_id").isNotNull(), F.floor(cell / width)), F.lit(-1)).cast("bigint").alias("block"),
        F.coalesce("customer_id", F.lit(0)).cast("bigint").alias("customer_id"),
        months_between_whole("month_start", first).cast("bigint").alias("month"),
        *AMOUNTS,
    )
    tasks = min(blocks, max(amounts.sparkSession.sparkContext.defaultParallelism, -(-int(sizes.sum()) // TASK_CUSTOMERS)))
    dealt = numbered.repartition(tasks, "block").sortWithinPartitions("block", "customer_id")
    sums = dealt.mapInArrow(draw, ", ".join(f"{c} bigint" for c in ("draw", "month", *AMOUNTS)))
    return sums.groupBy("draw", "month").agg(*[F.sum(c).alias(c) for c in AMOUNTS]).select(
        "draw", F.add_months(first, F.col("month").cast("int")).alias("month_start"), *AMOUNTS
    )


def drawn_metrics(
    totals: DataFrame, gross_margin: float = GROSS_MARGIN, no_churn_months: int = NO_CHURN_MONTHS
) -> DataFrame:
    """NRR, ARPU and LTV of every draw and month with revenue rows, by the rules of the monthly KPIs."""
    by_month = Window.partitionBy("draw").orderBy("month_start")
    running = by_month.rowsBetween(Window.unboundedPreceding, 0)
    levels = totals.select(
        "draw", "month_start", *[F.sum(c).over(running).alias(c) for c in STEPS], *[c for c in AMOUNTS if c not in STEPS]
    )
    levels = levels.where("rows > 0").withColumn("mrr", F.when(F.col("priced") > 0, F.col("mrr")))
    opened = levels.withColumn("beg_mrr", F.coalesce(F.lag("mrr").over(by_month), F.lit(0)))
    rates = rates_from_opening(opened).withColumn("arpu", ratio("mrr", "active_customers") / 100)
    return rates.select("draw", "month_start", "nrr", "arpu", lifetime_value(gross_margin, no_churn_months).alias("ltv"))


def kpi_error_ranges(kpi: DataFrame, metrics: DataFrame, level: float = 0.95) -> DataFrame:
    """Each month's NRR, ARPU and LTV with the range that holds the middle ``level`` of the draws' values.

    Draws in which a metric has no value are left out; a metric without a value has no range.
    """
    tails = F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2))
    ranges = metrics.groupBy("month_start").agg(*[F.percentile(c, tails).alias(f"{c}_range") for c in METRICS])
    rows = kpi.select("month_start", *METRICS).join(ranges, "month_start", "left").select(
        "month_start",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).alias("estimate"), F.col(f"{c}_range").alias("range"))
            for c in METRICS
        ])),
    )
    known = F.col("estimate").isNotNull()
    low, high = (F.when(known, F.get("range", F.lit(i))) for i in (0, 1))
    return rows.select("month_start", "metric", "estimate", low.alias("low"), high.alias("high"))
