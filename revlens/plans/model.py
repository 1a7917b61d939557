"""The revenue model: one object that wires the metric operators together.

``RevenueModel`` takes the three typed inputs and an as-of date and exposes
every metric as a lazily built ``DataFrame``. Shared intermediates (the
spine, per-customer month revenue, monthly totals) are built once per model,
so asking for several metrics composes one plan per result over the same
sub-plans. Monthly metrics come from revenue steps and customer spans
(:mod:`revlens.operators.intervals`); only customer-level analytics expand
periods into subscription-months. Call :meth:`RevenueModel.persist_core` to
keep the steps when many results are computed from one model.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import breakdowns, calendar, customers as cust, economics, events as ev, forecasts
from revlens.operators import customer_sets, intervals, quality, reconciliation, reports, resampling, retention, revenue


class RevenueModel:
    """All metrics of one as-of date over customers, subscriptions and MRR events."""

    def __init__(
        self,
        spark: SparkSession,
        customers: DataFrame,
        subscriptions: DataFrame,
        events: DataFrame | None = None,
        as_of: dt.date | str | None = None,
        gross_margin: float = economics.GROSS_MARGIN,
        no_churn_months: int = economics.NO_CHURN_MONTHS,
        hot_rows: int = 1_000_000,
    ) -> None:
        self.spark = spark
        self.customers = customers
        self.subscriptions = subscriptions
        self._events = events
        if as_of is None:
            as_of = calendar.latest_activity_date(customers, subscriptions) or dt.date.today()
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        self.as_of = as_of
        self.gross_margin = gross_margin
        self.no_churn_months = no_churn_months
        self.hot_rows = hot_rows

    @property
    def events(self) -> DataFrame:
        if self._events is None:
            raise ValueError("this metric needs the MRR event log; pass events= to RevenueModel")
        return self._events

    # shared intermediates
    @cached_property
    def spine(self) -> DataFrame:
        return calendar.date_spine(self.customers, self.subscriptions, self.as_of)

    @cached_property
    def customer_runs(self) -> DataFrame:
        return cust.customer_runs(self.customer_steps, self.as_of)

    @cached_property
    def _customer_tasks(self) -> int:
        return intervals.tasks_for(self.subscriptions)

    @cached_property
    def customers_by_id(self) -> DataFrame:
        """The customers rows, those of an id in one task."""
        return self.customers.repartition(self._customer_tasks, "customer_id")

    @cached_property
    def copies(self) -> DataFrame:
        return revenue.customer_copies(self.customers_by_id)

    @cached_property
    def last_month(self):
        return calendar.as_of_month(self.as_of)

    @cached_property
    def bounds(self) -> DataFrame:
        return intervals.with_active_bounds(self.subscriptions, self.as_of)

    @cached_property
    def customer_bounds(self) -> DataFrame:
        """The active periods, those of a customer in one task."""
        bounds = self.bounds.select("customer_id", "price_mrr", intervals.FIRST, intervals.LAST)
        return bounds.repartition(self._customer_tasks, "customer_id")

    @cached_property
    def customer_steps(self) -> DataFrame:
        return intervals.steps(self.customer_bounds, ["customer_id"], intervals.revenue_measures())

    @cached_property
    def weighted_steps(self) -> DataFrame:
        return revenue.weighted_steps(self.customer_steps, self.copies)

    @property
    def _kept_steps(self) -> DataFrame:
        """:attr:`customer_steps`, taken from what :meth:`persist_core` keeps. Otherwise the join for the weights drops out."""
        return self.weighted_steps.select(self.customer_steps.columns)

    @cached_property
    def customer_spans(self) -> DataFrame:
        return intervals.merged_spans(self.customer_bounds.where("customer_id IS NOT NULL"), ["customer_id"])

    @cached_property
    def monthly(self) -> DataFrame:
        return revenue.monthly_revenue(self.weighted_steps, self.customer_spans, self.last_month)

    def persist_core(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> "RevenueModel":
        """Keep the inputs of the monthly metrics across actions.

        These are the per-customer revenue steps and spans and, with one row
        per month, the revenue totals and the movements of the event log.
        """
        for shared in self._core():
            shared.persist(level)
        return self

    def release_core(self) -> None:
        """Drop what :meth:`persist_core` kept."""
        for shared in self._core():
            shared.unpersist()

    def _core(self) -> list[DataFrame]:
        movements = [] if self._events is None else [self._mrr_change]
        return [self.weighted_steps, self.customer_spans, self.monthly, *movements]

    # the fifteen core monthly results
    def assumptions(self) -> DataFrame:
        return economics.assumptions(self.spark, self.gross_margin)

    def date_spine(self) -> DataFrame:
        return self.spine

    def mrr_extension(self) -> DataFrame:
        return revenue.mrr_extension(self.subscriptions, self.customers, self.as_of, self.hot_rows)

    @cached_property
    def _mrr(self) -> DataFrame:
        return revenue.mrr(self.monthly)

    def mrr(self) -> DataFrame:
        return self._mrr

    @cached_property
    def _arr(self) -> DataFrame:
        return revenue.arr(self._mrr)

    def arr(self) -> DataFrame:
        return self._arr

    @cached_property
    def _mrr_change(self) -> DataFrame:
        return revenue.mrr_change(self.events, self.spine)

    def mrr_change(self) -> DataFrame:
        return self._mrr_change

    @cached_property
    def _rates(self) -> DataFrame:
        return retention.month_rates(self.monthly, self._mrr_change)

    def nrr_grr(self) -> DataFrame:
        return retention.nrr_grr(self._rates)

    @cached_property
    def _economics(self) -> DataFrame:
        return economics.unit_economics(
            self.spine, self.customers, self._rates, self.gross_margin, self.no_churn_months
        )

    def cac_ltv(self) -> DataFrame:
        return economics.cac_ltv(self._economics)

    @cached_property
    def _arr_change(self) -> DataFrame:
        return revenue.arr_change(self._mrr_change)

    def arr_change(self) -> DataFrame:
        return self._arr_change

    @cached_property
    def _bridge(self) -> DataFrame:
        return revenue.arr_revenue_bridge(self.spine, self._arr, self._arr_change)

    def arr_revenue_bridge(self) -> DataFrame:
        return self._bridge

    @cached_property
    def _kpi(self) -> DataFrame:
        return reports.kpi(self._economics)

    def kpi(self) -> DataFrame:
        return self._kpi

    def retention_cohorts(self) -> DataFrame:
        return retention.retention_cohorts(self.weighted_steps, self.customers, self.last_month)

    def active_customers(self) -> DataFrame:
        return revenue.active_customers(self.monthly)

    def segment_kpi(self) -> DataFrame:
        return breakdowns.segment_kpi(
            self.spine, self._kept_steps, self.customer_spans, self.customers, self.last_month
        )

    def channel_kpi(self) -> DataFrame:
        return breakdowns.channel_kpi(
            self.spine, self._kept_steps, self.customer_spans, self.customers, self.last_month
        )

    # dashboard tables
    def arr_waterfall(self) -> DataFrame:
        return reports.arr_waterfall(self._bridge)

    def retention_trend(self) -> DataFrame:
        return reports.retention_trend(self._rates)

    def revenue_trend(self) -> DataFrame:
        return reports.revenue_trend(self._mrr)

    def kpi_health(self, nrr_threshold: float = 1.0, payback_threshold: float = 8.0) -> DataFrame:
        return reports.kpi_health(self._kpi, nrr_threshold, payback_threshold)

    def plan_kpi(self) -> DataFrame:
        return breakdowns.plan_kpi(self.bounds, self.copies, self.last_month)

    # further breakdowns and reports
    def arr_cube(self) -> DataFrame:
        return breakdowns.arr_cube(self.bounds, self.customers, self.last_month)

    def segment_arr_bridge(self) -> DataFrame:
        return breakdowns.segment_arr_bridge(self.events, self.spine, self.customers)

    def arr_growth(self) -> DataFrame:
        return reports.arr_growth(self.spine, self._arr)

    def quick_ratio(self) -> DataFrame:
        return reports.quick_ratio(self._mrr_change)

    def bridge_reconciliation(self) -> DataFrame:
        return reports.bridge_reconciliation(self._bridge)

    def bridge_gap_causes(self) -> DataFrame:
        bounds = intervals.with_active_bounds(self.subscriptions.distinct(), self.as_of)
        distinct_steps = intervals.steps(bounds, ["customer_id"], intervals.revenue_measures())
        return reconciliation.bridge_gap_causes(
            self.spine, self.weighted_steps, self.customer_steps, distinct_steps, self.events
        )

    def arpu_change_drivers(self) -> DataFrame:
        return breakdowns.arpu_change_drivers(
            self.customer_spans, self.customer_steps, self.customer_dimension(), self.last_month
        )

    def corrected(self) -> "RevenueModel":
        """The same model over tables without repeated rows, one row per customer, and event types read leniently."""
        customers = self.customer_dimension().select(self.customers.columns)
        subscriptions = self.subscriptions.dropDuplicates(["subscription_id"])
        events = self.events.dropDuplicates(["event_id"]).withColumn("event_type", F.lower(F.trim("event_type")))
        return RevenueModel(
            self.spark, customers, subscriptions, events, self.as_of, self.gross_margin, self.no_churn_months, self.hot_rows
        )

    def kpi_corrected(self) -> DataFrame:
        """:meth:`kpi` as reported and over corrected tables, told apart by ``version``."""
        versions = {"reported": self._kpi, "corrected": self.corrected()._kpi}
        reported, corrected = (
            df.select("month_start", F.lit(name).alias("version"), *df.columns[1:]) for name, df in versions.items()
        )
        return reported.unionAll(corrected)

    def kpi_error_ranges(self, draws: int = 1000) -> DataFrame:
        amounts = resampling.customer_amounts(self.weighted_steps, self.customer_spans, self.events)
        ids = [df.select("customer_id") for df in (self.customers, self.subscriptions, self.events)]
        totals = resampling.drawn_totals(amounts, ids[0].unionAll(ids[1]).unionAll(ids[2]), self.spine, draws)
        metrics = resampling.drawn_metrics(totals, self.gross_margin, self.no_churn_months)
        return resampling.kpi_error_ranges(self._kpi, metrics)

    # customer-level
    @cached_property
    def _customer_monthly(self) -> DataFrame:
        return cust.customer_monthly_mrr(self.customer_runs)

    def customer_monthly_mrr(self) -> DataFrame:
        return self._customer_monthly

    @cached_property
    def _movement_rows(self) -> DataFrame:
        return cust.movement_rows(self.customer_runs, self.as_of)

    def customer_mrr_movements(self) -> DataFrame:
        return self._movement_rows.drop("paid_before")

    def balance_bridge(self) -> DataFrame:
        return cust.balance_bridge(self.spine, self.customer_mrr_movements())

    def customer_tenure(self) -> DataFrame:
        return cust.customer_tenure(self.customer_runs, self.as_of)

    def churned_customers(self) -> DataFrame:
        return cust.churned_customers(self._movement_rows, self.customers_by_id)

    def top_customers(self, k: int = 10) -> DataFrame:
        return cust.top_customers(self.customer_runs, self.as_of, k)

    def revenue_concentration(self) -> DataFrame:
        return cust.revenue_concentration(self._customer_monthly)

    def approx_active_customers(self) -> DataFrame:
        return cust.approx_active_customers(self.bounds)

    def customer_set_summaries(self) -> DataFrame:
        return customer_sets.summaries(self.customer_spans, self.customer_dimension())

    def approx_customer_mrr_quantiles(self) -> DataFrame:
        return cust.approx_customer_mrr_quantiles(self._customer_monthly)

    def active_spells(self) -> DataFrame:
        return cust.active_spells(self.subscriptions)

    def plan_transitions(self) -> DataFrame:
        return cust.plan_transitions(self.subscriptions)

    def scheduled_churn(self) -> DataFrame:
        return cust.scheduled_churn(self.subscriptions, self.as_of)

    # retention and payback
    def logo_retention_cohorts(self) -> DataFrame:
        return retention.logo_retention_cohorts(self.customer_runs, self.customers_by_id, self.as_of)

    def segment_retention_cohorts(self) -> DataFrame:
        return retention.segment_retention_cohorts(self.weighted_steps, self.customers, self.last_month)

    def trailing_nrr(self) -> DataFrame:
        return retention.trailing_nrr(self.customer_runs, self.spine, self.as_of)

    def nrr_as_reported(self) -> DataFrame:
        return retention.nrr_as_reported(self._mrr, self.events, self.spine, self.as_of)

    def realized_payback(self) -> DataFrame:
        return economics.realized_payback(self.customer_runs, self.customers_by_id, self.as_of, self.gross_margin)

    def channel_realized_payback(self) -> DataFrame:
        return economics.channel_realized_payback(
            self.customer_runs, self.customers_by_id, self.as_of, self.gross_margin
        )

    # looking ahead
    def churn_risk(self) -> DataFrame:
        return forecasts.churn_risk(self.customer_runs, self.spine, self.as_of)

    def cohort_mrr_forecast(self) -> DataFrame:
        return forecasts.cohort_mrr_forecast(self.retention_cohorts(), self.as_of)

    def arr_forecast(self) -> DataFrame:
        return forecasts.arr_forecast(self.balance_bridge(), self.as_of)

    # event log
    def late_event_restatement(self) -> DataFrame:
        return ev.late_event_restatement(self.events, self.spine)

    def event_lateness_profile(self) -> DataFrame:
        return ev.event_lateness_profile(self.events)

    def event_subscription_orphans(self) -> DataFrame:
        return ev.event_subscription_orphans(self.events, self.subscriptions)

    def events_from_subscriptions(self) -> DataFrame:
        return ev.events_from_subscriptions(self.subscriptions)

    def mrr_events_dedup(self) -> DataFrame:
        return ev.mrr_events_dedup(self.events)

    # data quality
    def customers_quarantine(self) -> DataFrame:
        return quality.customers_quarantine(self.customers)

    def subscriptions_quarantine(self) -> DataFrame:
        return quality.subscriptions_quarantine(self.subscriptions, self.customers)

    def mrr_events_quarantine(self) -> DataFrame:
        return quality.mrr_events_quarantine(self.events, self.customers, self.subscriptions, self.as_of)

    def customer_dimension(self) -> DataFrame:
        return quality.customer_dimension(self.customers)

    def customer_conflicts(self) -> DataFrame:
        return quality.customer_conflicts(self.customers)

    PUBLISHED = (
        "assumptions",
        "date_spine",
        "mrr_extension",
        "mrr",
        "arr",
        "mrr_change",
        "nrr_grr",
        "cac_ltv",
        "arr_change",
        "arr_revenue_bridge",
        "kpi",
        "retention_cohorts",
        "active_customers",
        "segment_kpi",
        "channel_kpi",
    )

    def published(self) -> dict[str, DataFrame]:
        """The fifteen core monthly results, by name."""
        return {name: getattr(self, name)() for name in self.PUBLISHED}
