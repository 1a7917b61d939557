"""Ready-to-run jobs: each reads the source tables at ``location`` and returns one result.

``location`` is a folder of Parquet tables (``customers.parquet``,
``subscriptions.parquet``, ``mrr_events.parquet``, ``workbook_files.parquet``)
or ``catalog:<database>`` for catalog tables. ``as_of`` defaults to the
export's cut-off, the latest signup or subscription start in the data, so a
rerun on the same export gives the same numbers; pass it explicitly for a
month-end close. Every job returns a lazy ``DataFrame``; nothing is
collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import customer_sets
from revlens.operators import customers as customer_ops
from revlens.operators import economics, quality
from revlens.operators import events as event_ops
from revlens.operators import labels as label_ops
from revlens import session
from revlens.plans import publish, releases
from revlens.plans.model import RevenueModel
from revlens.sources import exports, landing, tables, workbooks
from revlens.streaming import events as event_stream
from revlens.streaming import progress
from revlens.streaming import workbooks as workbook_stream

AsOf = dt.date | str | None


def revenue_model(
    spark: SparkSession, location: str, as_of: AsOf = None, events: bool = True, gross_margin: float = 0.80
) -> RevenueModel:
    """A :class:`RevenueModel` over the typed tables at ``location``."""
    customers = tables.load_customers(spark, location)
    subscriptions = tables.load_subscriptions(spark, location)
    mrr_events = tables.load_mrr_events(spark, location) if events else None
    return RevenueModel(spark, customers, subscriptions, mrr_events, as_of=as_of, gross_margin=gross_margin)


# typed loads
def load_customers(spark: SparkSession, location: str) -> DataFrame:
    return tables.load_customers(spark, location)


def load_subscriptions(spark: SparkSession, location: str) -> DataFrame:
    return tables.load_subscriptions(spark, location)


def load_mrr_events(spark: SparkSession, location: str) -> DataFrame:
    return tables.load_mrr_events(spark, location)


# the fifteen core monthly results
def assumptions(spark: SparkSession, location: str, gross_margin: float = 0.80) -> DataFrame:
    return economics.assumptions(spark, gross_margin)


def date_spine(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).date_spine()


def mrr_extension(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).mrr_extension()


def mrr(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).mrr()


def arr(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).arr()


def mrr_change(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of).mrr_change()


def arr_change(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of).arr_change()


def arr_revenue_bridge(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of).arr_revenue_bridge()


def active_customers(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).active_customers()


def nrr_grr(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of).nrr_grr()


def cac_ltv(spark: SparkSession, location: str, as_of: AsOf = None, gross_margin: float = 0.80) -> DataFrame:
    return revenue_model(spark, location, as_of, gross_margin=gross_margin).cac_ltv()


def kpi(spark: SparkSession, location: str, as_of: AsOf = None, gross_margin: float = 0.80) -> DataFrame:
    return revenue_model(spark, location, as_of, gross_margin=gross_margin).kpi()


def retention_cohorts(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).retention_cohorts()


def segment_kpi(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).segment_kpi()


def channel_kpi(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).channel_kpi()


# dashboard tables
def arr_waterfall(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of).arr_waterfall()


def retention_trend(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of).retention_trend()


def revenue_trend(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).revenue_trend()


def kpi_health(
    spark: SparkSession,
    location: str,
    as_of: AsOf = None,
    gross_margin: float = 0.80,
    nrr_threshold: float = 1.0,
    payback_threshold: float = 8.0,
) -> DataFrame:
    return revenue_model(spark, location, as_of, gross_margin=gross_margin).kpi_health(
        nrr_threshold, payback_threshold
    )


def plan_kpi(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).plan_kpi()


# breakdowns and growth
def arr_cube(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).arr_cube()


def segment_arr_bridge(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of).segment_arr_bridge()


def arr_growth(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).arr_growth()


def quick_ratio(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of).quick_ratio()


def bridge_reconciliation(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of).bridge_reconciliation()


def bridge_gap_causes(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of).bridge_gap_causes()


def arpu_change_drivers(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).arpu_change_drivers()


def kpi_corrected(spark: SparkSession, location: str, as_of: AsOf = None, gross_margin: float = 0.80) -> DataFrame:
    return revenue_model(spark, location, as_of, gross_margin=gross_margin).kpi_corrected()


def kpi_error_ranges(spark: SparkSession, location: str, as_of: AsOf = None, gross_margin: float = 0.80) -> DataFrame:
    return revenue_model(spark, location, as_of, gross_margin=gross_margin).kpi_error_ranges()


# customer-level analytics
def customer_monthly_mrr(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).customer_monthly_mrr()


def customer_mrr_movements(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).customer_mrr_movements()


def balance_bridge(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).balance_bridge()


def customer_tenure(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).customer_tenure()


def churned_customers(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).churned_customers()


def top_customers(spark: SparkSession, location: str, as_of: AsOf = None, k: int = 10) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).top_customers(k)


def revenue_concentration(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).revenue_concentration()


def approx_active_customers(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).approx_active_customers()


def approx_customer_mrr_quantiles(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).approx_customer_mrr_quantiles()


def active_spells(spark: SparkSession, location: str) -> DataFrame:
    return customer_ops.active_spells(tables.load_subscriptions(spark, location))


def plan_transitions(spark: SparkSession, location: str) -> DataFrame:
    return customer_ops.plan_transitions(tables.load_subscriptions(spark, location))


def scheduled_churn(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).scheduled_churn()


def logo_retention_cohorts(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).logo_retention_cohorts()


def segment_retention_cohorts(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).segment_retention_cohorts()


def trailing_nrr(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).trailing_nrr()


def nrr_as_reported(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of).nrr_as_reported()


def realized_payback(spark: SparkSession, location: str, as_of: AsOf = None, gross_margin: float = 0.80) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False, gross_margin=gross_margin).realized_payback()


def channel_realized_payback(
    spark: SparkSession, location: str, as_of: AsOf = None, gross_margin: float = 0.80
) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False, gross_margin=gross_margin).channel_realized_payback()


# looking ahead
def churn_risk(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).churn_risk()


def cohort_mrr_forecast(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).cohort_mrr_forecast()


def arr_forecast(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of, events=False).arr_forecast()


# event log
def late_event_restatement(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    return revenue_model(spark, location, as_of).late_event_restatement()


def event_lateness_profile(spark: SparkSession, location: str) -> DataFrame:
    return event_ops.event_lateness_profile(tables.load_mrr_events(spark, location))


def event_subscription_orphans(spark: SparkSession, location: str) -> DataFrame:
    return event_ops.event_subscription_orphans(tables.load_mrr_events(spark, location), tables.load_subscriptions(spark, location))


def events_from_subscriptions(spark: SparkSession, location: str) -> DataFrame:
    return event_ops.events_from_subscriptions(tables.load_subscriptions(spark, location))


def mrr_events_dedup(spark: SparkSession, location: str) -> DataFrame:
    return event_ops.mrr_events_dedup(tables.load_mrr_events(spark, location))


# data quality
def customers_quarantine(
    spark: SparkSession, location: str, clean_table: str | None = "clean.customers"
) -> DataFrame:
    """Customer rows set aside with reasons; also replaces ``clean_table`` with the rows that pass."""
    customers = tables.load_customers(spark, location)
    if clean_table:
        publish.write_table(spark, quality.clean_customers(customers), clean_table)
    return quality.customers_quarantine(customers)


def subscriptions_quarantine(
    spark: SparkSession, location: str, clean_table: str | None = "clean.subscriptions"
) -> DataFrame:
    """Subscription rows set aside with reasons; also replaces ``clean_table`` with the rows that pass."""
    subscriptions = tables.load_subscriptions(spark, location)
    customers = tables.load_customers(spark, location)
    if clean_table:
        publish.write_table(spark, quality.clean_subscriptions(subscriptions, customers), clean_table)
    return quality.subscriptions_quarantine(subscriptions, customers)


def mrr_events_quarantine(
    spark: SparkSession, location: str, as_of: AsOf = None, clean_table: str | None = "clean.mrr_events"
) -> DataFrame:
    """MRR events set aside with reasons; also replaces ``clean_table`` with one row per passing event."""
    model = revenue_model(spark, location, as_of)
    if clean_table:
        clean = quality.clean_mrr_events(model.events, model.customers, model.subscriptions, model.as_of)
        publish.write_table(spark, clean, clean_table)
    return model.mrr_events_quarantine()


def customer_dimension(spark: SparkSession, location: str) -> DataFrame:
    return quality.customer_dimension(tables.load_customers(spark, location))


def customer_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return quality.customer_conflicts(tables.load_customers(spark, location))


def standard_labels(spark: SparkSession, location: str, schema: str = "clean") -> DataFrame:
    """The standard label of every spelling of segment, channel and plan.

    Also replaces ``<schema>.customers_standard`` and ``<schema>.subscriptions_standard`` with both tables under these
    labels, and ``<schema>.standard_labels``, from which the result is read.
    """
    customers, subscriptions = tables.load_customers(spark, location), tables.load_subscriptions(spark, location)
    values = label_ops.spellings(customers, "segment")
    values = values.unionAll(label_ops.spellings(customers, "acquisition_channel"))
    values = values.unionAll(label_ops.spellings(subscriptions, "plan"))
    publish.write_table(spark, label_ops.standard_labels(values), f"{schema}.standard_labels")
    labels = spark.table(f"{schema}.standard_labels")
    for name, df, columns in (
        ("customers", customers, ["segment", "acquisition_channel"]), ("subscriptions", subscriptions, ["plan"])
    ):
        publish.write_table(spark, label_ops.with_standard_labels(df, labels, columns), f"{schema}.{name}_standard")
    return labels


# workbook ingest
def workbook_files(spark: SparkSession, location: str) -> DataFrame:
    """The exported workbook files (path, content, ...), spread over tasks by path.

    Workbooks are decoded in Python, one per row; hashing them over the
    cluster's default parallelism keeps one large input split from
    serialising the decode.
    """
    files = tables.read_table(spark, location, "workbook_files")
    return files.repartition(spark.sparkContext.defaultParallelism, "path")


def read_workbooks(spark: SparkSession, location: str) -> DataFrame:
    return workbooks.read_workbooks(workbook_files(spark, location))


def drop_empty_sheets(spark: SparkSession, location: str) -> DataFrame:
    return workbooks.drop_empty_sheets(workbooks.decode_workbooks(workbook_files(spark, location)))


def normalize_columns(spark: SparkSession, location: str) -> DataFrame:
    return workbooks.normalize_columns(workbooks.decode_workbooks(workbook_files(spark, location)))


def table_names(spark: SparkSession, location: str, rename: dict[str, str] | None = None) -> DataFrame:
    return workbooks.table_names(workbooks.decode_workbooks(workbook_files(spark, location)), rename)


def coerce_dates(spark: SparkSession, location: str, rename: dict[str, str] | None = None) -> DataFrame:
    return workbooks.coerce_dates(workbooks.decode_workbooks(workbook_files(spark, location)), rename)


def narrow_types(spark: SparkSession, location: str, rename: dict[str, str] | None = None) -> DataFrame:
    return workbooks.narrow_types(workbooks.decode_workbooks(workbook_files(spark, location)), rename)


def workbook_landing(
    spark: SparkSession,
    location: str,
    schema: str = "raw",
    rename: dict[str, str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Land every non-empty sheet as catalog table ``<schema>.<table>``; returns the per-table report."""
    return landing.land_tables(spark, workbook_files(spark, location), schema, rename, mode)


def workbook_kpi(
    spark: SparkSession, location: str, as_of: AsOf = None, gross_margin: float = 0.80, schema: str = "raw"
) -> DataFrame:
    """Land all workbooks as raw tables, replacing earlier ones, and compute the monthly KPI summary from them."""
    report = landing.land_tables(spark, workbook_files(spark, location), schema)
    customers, subscriptions, events = (
        exports.landed_export(spark, report, schema, table, columns)
        for table, columns in (
            ("customers", tables.CUSTOMERS), ("subscriptions", tables.SUBSCRIPTIONS), ("events", tables.MRR_EVENTS)
        )
    )
    return RevenueModel(spark, customers, subscriptions, events, as_of=as_of, gross_margin=gross_margin).kpi()


# An in-process Derby database: it needs no server and lives as long as the JVM.
IN_PROCESS_DATABASE = "jdbc:derby:memory:revlens;create=true"


def jdbc_landing(
    spark: SparkSession,
    location: str,
    url: str = IN_PROCESS_DATABASE,
    properties: dict[str, str] | None = None,
    schema: str = "raw",
    rename: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> DataFrame:
    """Write the landed workbook tables to a database over JDBC; returns the per-table report."""
    return landing.write_jdbc(
        spark, workbook_files(spark, location), url, properties, schema, rename, "overwrite", batch_size
    )


# publishing
def metric_publish(
    spark: SparkSession,
    location: str,
    as_of: AsOf = None,
    gross_margin: float = 0.80,
    materialize: bool = False,
    schema: str = "stg",
) -> DataFrame:
    """Publish the fifteen metric results by name (views, or tables in ``schema``); returns (name, rows)."""
    model = revenue_model(spark, location, as_of, gross_margin=gross_margin).persist_core()
    try:
        return publish.publish_metrics(model, materialize=materialize, schema=schema)
    finally:
        model.release_core()


def dashboard_refresh(
    spark: SparkSession,
    location: str,
    as_of: AsOf = None,
    gross_margin: float = 0.80,
    nrr_threshold: float = 1.0,
    payback_threshold: float = 8.0,
    schema: str = "reports",
) -> DataFrame:
    """Write the four dashboard tables into ``schema``; returns (name, rows)."""
    model = revenue_model(spark, location, as_of, gross_margin=gross_margin).persist_core()
    try:
        return publish.refresh_dashboard(model, schema, nrr_threshold, payback_threshold)
    finally:
        model.release_core()


def customer_set_overlap(
    spark: SparkSession, location: str, as_of: AsOf = None, table: str = "stg.customer_sets"
) -> DataFrame:
    """Store each month's customers by segment as summaries in ``table``; returns what any two months share, from these."""
    publish.write_table(spark, revenue_model(spark, location, as_of, events=False).customer_set_summaries(), table)
    return customer_sets.overlaps(spark.table(table))


def snapshot_month_append(
    spark: SparkSession,
    location: str,
    as_of: AsOf = None,
    close_month: dt.date | str | None = None,
    table: str = "stg.mrr_extension_snapshot",
) -> DataFrame:
    """Add or replace one month (default: the as-of month) of the subscription-month snapshot table."""
    model = revenue_model(spark, location, as_of, events=False)
    return publish.append_snapshot_month(model, close_month or model.as_of, table)


def subscription_month_snapshot_history(
    spark: SparkSession, location: str, as_of: AsOf = None, table: str = "stg.mrr_extension_history"
) -> DataFrame:
    """Build the subscription-month snapshot by closing every month in turn; returns the whole table."""
    return publish.close_every_month(revenue_model(spark, location, as_of, events=False), table)


def metric_releases(
    spark: SparkSession, location: str, as_of: AsOf = None, gross_margin: float = 0.80, schema: str = "releases"
) -> DataFrame:
    """Release all metric results for the end of the month before ``as_of``, then for ``as_of``; returns their row counts."""
    latest = revenue_model(spark, location, as_of, gross_margin=gross_margin)
    before = latest.as_of.replace(day=1) - dt.timedelta(days=1)
    for model in (revenue_model(spark, location, before, gross_margin=gross_margin), latest):
        model.persist_core()
        try:
            releases.publish_release(model, schema)
        finally:
            model.release_core()
    report = releases.release_report(spark, list(latest.PUBLISHED), schema)
    return report.where(F.col("release_date").isin(before, latest.as_of))


# streaming
def stream_source(location: str, name: str) -> str:
    """A pattern for table ``name`` that file streams read whether it is one file or a folder of part files."""
    return f"{location.rstrip('/')}/{name}[.]parquet"


def mrr_event_stream_landing(spark: SparkSession, location: str, run_dir: str | None = None) -> DataFrame:
    """Land the MRR event feed as a stream (available data, then stop) and return the landed events.

    Progress is kept per location, so a later run reads new files only. If a file was rewritten, all are landed anew.
    """
    source = stream_source(location, "mrr_events")
    base = progress.current_dir(spark, source, run_dir or session.state_dir(spark, "mrr_event_stream_landing", location))
    event_stream.land_event_stream(spark, source, f"{base}/events", f"{base}/checkpoint").awaitTermination()
    return event_stream.landed_events(spark, f"{base}/events")


def stream_mrr_change(spark: SparkSession, location: str, run_dir: str | None = None) -> DataFrame:
    """Keep monthly movement totals from the event feed as a stream (available data, then stop).

    Runs resume, or start anew if a file was rewritten.
    """
    source = stream_source(location, "mrr_events")
    base = progress.current_dir(spark, source, run_dir or session.state_dir(spark, "stream_mrr_change", location))
    event_stream.stream_movement_totals(spark, source, base, f"{base}/checkpoint").awaitTermination()
    return event_stream.movement_totals(spark, base)


def workbook_stream_landing(spark: SparkSession, location: str, run_dir: str | None = None) -> DataFrame:
    """Land the sheet rows of exported workbooks as their files arrive (available data, then stop).

    Runs resume, or start anew if a file was rewritten.
    """
    source = stream_source(location, "workbook_files")
    base = progress.current_dir(spark, source, run_dir or session.state_dir(spark, "workbook_stream_landing", location))
    workbook_stream.land_workbook_table_stream(
        spark, source, f"{base}/sheets", f"{base}/checkpoint"
    ).awaitTermination()
    return workbook_stream.landed_sheet_rows(spark, f"{base}/sheets")
