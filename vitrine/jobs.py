"""Runnable jobs: each takes a Spark session and the folder holding the shop tables
(``<folder>/<table>.parquet``) and returns the report as a DataFrame.

These are the entry points for schedulers and the command line (``python -m vitrine``); the
functions they call take :class:`~vitrine.tables.ShopTables` and can be reused on any DataFrames.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import (
    advertising,
    approx,
    commerce,
    content,
    customer_value,
    diagnosis,
    experiments,
    forecast,
    funnels,
    loyalty,
    paths,
    seasonality,
    traffic,
    visits,
)
from vitrine.tables import ShopTables

Job = Callable[[SparkSession, str], DataFrame]


def shop_job(job: Job) -> Job:
    """Mark a function of (spark, path) as a runnable job, listed by :func:`all_jobs`."""
    job.is_shop_job = True
    return job


def _on_tables(report: Callable[[ShopTables], DataFrame]) -> Job:
    @functools.wraps(report)
    def job(spark: SparkSession, path: str) -> DataFrame:
        return report(ShopTables.from_path(spark, path))

    return shop_job(job)


def all_jobs() -> dict[str, Job]:
    """Every job of this module by name."""
    return {n: f for n, f in globals().items() if not n.startswith("_") and getattr(f, "is_shop_job", False)}


# Traffic sources and channels
top_traffic_sources = _on_tables(traffic.top_traffic_sources)
channel_sessions_by_year = _on_tables(traffic.channel_sessions_by_year)
channel_sessions_by_month = _on_tables(traffic.channel_sessions_by_month)
gsearch_campaign_conversion_by_year = _on_tables(traffic.gsearch_campaign_conversion_by_year)
source_conversion = _on_tables(traffic.source_conversion)
device_conversion_by_year = _on_tables(traffic.device_conversion_by_year)
search_campaign_device_share = _on_tables(traffic.search_campaign_device_share)
nonbrand_device_source_conversion = _on_tables(traffic.nonbrand_device_source_conversion)
direct_vs_organic = _on_tables(traffic.direct_vs_organic)
free_vs_paid_by_year = _on_tables(traffic.free_vs_paid_by_year)
session_channel_labels = _on_tables(traffic.session_channel_labels)

# What to mend and where to spend
orders_lost_by_page = _on_tables(diagnosis.orders_lost_by_page)
page_exit_alerts = _on_tables(diagnosis.page_exit_alerts)
conversion_change_drivers = _on_tables(diagnosis.conversion_change_drivers)
acquisition_payback = _on_tables(advertising.acquisition_payback)
ad_budget_plan = _on_tables(advertising.ad_budget_plan)
customer_value_forecast = _on_tables(customer_value.customer_value_forecast)

# Website content
session_first_touch = _on_tables(content.session_first_touch)
top_pages = _on_tables(content.top_pages)
entry_pages = _on_tables(content.entry_pages)
exit_pages = _on_tables(content.exit_pages)
landing_bounce_rates = _on_tables(content.landing_bounce_rates)
landing_bounce_by_week = _on_tables(content.landing_bounce_by_week)
session_depth_histogram = _on_tables(content.session_depth_histogram)
landing_page_conversion = _on_tables(content.landing_page_conversion)
page_transition_counts = _on_tables(content.page_transition_counts)
landing_page_test_results = _on_tables(content.landing_page_test_results)
sessionize_hits_by_gap = _on_tables(visits.sessionize_hits_by_gap)
session_duration_profile = _on_tables(visits.session_duration_profile)
landing_page_test_by_device = _on_tables(content.landing_page_test_by_device)
landing_page_test_certainty = _on_tables(experiments.landing_page_test_certainty)

# Funnels
session_funnel_flags = _on_tables(funnels.session_funnel_flags)
funnel_by_landing_page = _on_tables(funnels.funnel_by_landing_page)
gsearch_nonbrand_step_ratios = _on_tables(funnels.gsearch_nonbrand_step_ratios)
product_page_funnels = _on_tables(funnels.product_page_funnels)
product_page_visit_funnels = _on_tables(funnels.product_page_visit_funnels)
billing_page_test = _on_tables(funnels.billing_page_test)
segment_visit_funnel = _on_tables(paths.segment_visit_funnel)
purchase_paths = _on_tables(paths.purchase_paths)

# Seasonality
quarterly_seasonality = _on_tables(seasonality.quarterly_seasonality)
monthly_trend = _on_tables(seasonality.monthly_trend)
daily_visit_forecast = _on_tables(forecast.daily_visit_forecast)
daypart_session_profile = _on_tables(seasonality.daypart_session_profile)
hourly_order_profile = _on_tables(seasonality.hourly_order_profile)

# Orders, products and refunds
session_order_rollup = _on_tables(commerce.session_order_rollup)
quarterly_unit_economics = _on_tables(commerce.quarterly_unit_economics)
quarterly_refund_rates = _on_tables(commerce.quarterly_refund_rates)
refund_amounts_by_product_quarter = _on_tables(commerce.refund_amounts_by_product_quarter)
monthly_product_sales = _on_tables(commerce.monthly_product_sales)
product_cross_sell = _on_tables(commerce.product_cross_sell)
order_facts = _on_tables(commerce.order_facts)
top_customers_by_revenue = _on_tables(commerce.top_customers_by_revenue)
revenue_by_channel_quarter = _on_tables(commerce.revenue_by_channel_quarter)
refund_lag_days = _on_tables(commerce.refund_lag_days)
order_basket_size_by_channel = _on_tables(commerce.order_basket_size_by_channel)
product_launch_months = _on_tables(commerce.product_launch_months)
launch_cross_sell_matrix = _on_tables(commerce.launch_cross_sell_matrix)
monthly_contribution_statement = _on_tables(commerce.monthly_contribution_statement)

# Repeat visitors and lifetime value
user_next_visit = _on_tables(loyalty.user_next_visit)
first_return_gap = _on_tables(loyalty.first_return_gap)
return_gap_histogram = _on_tables(loyalty.return_gap_histogram)
return_visit_curve = _on_tables(loyalty.return_visit_curve)
second_visit_channel = _on_tables(loyalty.second_visit_channel)
repeat_visit_histogram = _on_tables(loyalty.repeat_visit_histogram)
channel_new_vs_repeat = _on_tables(loyalty.channel_new_vs_repeat)
new_vs_repeat_value = _on_tables(loyalty.new_vs_repeat_value)
repeat_channel_conversion = _on_tables(loyalty.repeat_channel_conversion)
customer_lifetime_value = _on_tables(loyalty.customer_lifetime_value)
customer_lifetime_value_total_spend = _on_tables(loyalty.customer_lifetime_value_total_spend)
user_visit_summary = _on_tables(loyalty.user_visit_summary)
monthly_return_cohorts = _on_tables(loyalty.monthly_return_cohorts)

# Paid traffic
bid_change_weekly_trend = _on_tables(traffic.bid_change_weekly_trend)
return_on_ad_spend = _on_tables(advertising.return_on_ad_spend)
order_channel_attribution = _on_tables(advertising.order_channel_attribution)

# Approximate counts
approx_daily_unique_visitors = _on_tables(approx.approx_daily_unique_visitors)
approx_distinct_users_by_channel_month = _on_tables(approx.approx_distinct_users_by_channel_month)
approx_return_gap_quantiles = _on_tables(approx.approx_return_gap_quantiles)


def shop_reports() -> dict[str, Callable[..., DataFrame]]:
    """The report on :class:`~vitrine.tables.ShopTables` behind each job that runs one."""
    return {name: job.__wrapped__ for name, job in all_jobs().items() if hasattr(job, "__wrapped__")}


# Loaders: each run writes below a new folder of the shared work folder and returns the clean table.
def _run_folder(spark: SparkSession, job: str) -> str:
    from vitrine.session import work_dir
    from vitrine.sources.raw import new_run_folder

    return new_run_folder(work_dir(spark), job)


@shop_job
def abandoned_cart_audience(spark: SparkSession, path: str) -> DataFrame:
    """Users who left a cart and have not ordered since, written as a table for ads and e-mail."""
    audience = advertising.abandoned_carts(ShopTables.from_path(spark, path))
    out = f"{_run_folder(spark, 'abandoned_cart_audience')}/audience"
    audience.write.mode("errorifexists").parquet(out)
    return spark.read.schema(audience.schema).parquet(out)


@shop_job
def rolling_unique_visitors(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """Different visitors of the last 7 and 28 days, from a sketch per day kept in the ``state`` folder. A run with a
    state folder reads only the visits since the last day in it."""
    from vitrine.plans import unique_visitors

    folder = state or _run_folder(spark, "rolling_unique_visitors")
    store = f"{folder.rstrip('/')}/days"
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(store)
    last = None
    if hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop):
        last = unique_visitors.stored_days(spark, store).agg({"visit_date": "max"}).first()[0]
    unique_visitors.update_store(ShopTables.from_path(spark, path).sessions, store, last)
    return unique_visitors.rolling_unique_visitors(unique_visitors.stored_days(spark, store))


@shop_job
def load_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Validate raw visit files into one clean row per visit (see :func:`vitrine.sources.loaders.load_sessions`)."""
    from vitrine.sources import loaders
    from vitrine.sources.raw import read_raw
    from vitrine.tables import SESSIONS, table_path

    raw = read_raw(spark, table_path(path, SESSIONS), SESSIONS)
    return loaders.load_sessions(raw, _run_folder(spark, "load_sessions")).clean


@shop_job
def load_pageviews(spark: SparkSession, path: str) -> DataFrame:
    """Validate raw hit files into one clean row per hit, reporting hits of unknown visits."""
    from vitrine.sources import loaders
    from vitrine.sources.raw import read_raw
    from vitrine.tables import PAGEVIEWS, SESSIONS, table_path

    raw = read_raw(spark, table_path(path, PAGEVIEWS), PAGEVIEWS)
    sessions = read_raw(spark, table_path(path, SESSIONS), SESSIONS)
    return loaders.load_pageviews(raw, sessions, _run_folder(spark, "load_pageviews")).clean


@shop_job
def load_orders(spark: SparkSession, path: str) -> DataFrame:
    """Validate raw order files against their items into one clean row per order."""
    from vitrine.sources import loaders
    from vitrine.sources.raw import read_raw
    from vitrine.tables import ITEMS, ORDERS, table_path

    raw = read_raw(spark, table_path(path, ORDERS), ORDERS)
    items = read_raw(spark, table_path(path, ITEMS), ITEMS)
    return loaders.load_orders(raw, items, _run_folder(spark, "load_orders")).clean


@shop_job
def load_refunds(spark: SparkSession, path: str) -> DataFrame:
    """Validate refund payments against sold items into one clean row per refund."""
    from vitrine.sources import loaders
    from vitrine.sources.raw import read_raw
    from vitrine.tables import ITEMS, REFUNDS, table_path

    raw = read_raw(spark, table_path(path, REFUNDS), REFUNDS)
    items = read_raw(spark, table_path(path, ITEMS), ITEMS)
    return loaders.load_refunds(raw, items, _run_folder(spark, "load_refunds")).clean


@shop_job
def data_quality_report(spark: SparkSession, path: str, limits: dict[str, int] | None = None) -> DataFrame:
    """Count each kind of dirt in the shop tables, write the report as a table, and fail the run
    when a check exceeds its limit in ``limits`` (no limits by default)."""
    from vitrine.plans import quality

    report = quality.data_quality_report(ShopTables.from_path(spark, path))
    out = f"{_run_folder(spark, 'data_quality_report')}/report"
    report.write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    quality.enforce_limits(written, limits or {})
    return written


@shop_job
def backfill_quarterly_reports(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """Backfill quarterly unit economics quarter by quarter into a partitioned table. Given the
    ``state`` folder of an earlier run, go on from there."""
    from vitrine.plans import reports

    table = state or _run_folder(spark, "backfill_quarterly_reports")
    return reports.backfill_quarterly_reports(spark, ShopTables.from_path(spark, path), table)


@shop_job
def analysis_report_suite(spark: SparkSession, path: str) -> DataFrame:
    """Run every report for the analysis period, each written to its own folder; returns the index."""
    from vitrine.plans import reports

    out = _run_folder(spark, "analysis_report_suite")
    return reports.analysis_report_suite(spark, ShopTables.from_path(spark, path), out, shop_reports())


# Streaming jobs: read the table as a file stream, process all that is available, then return the
# result table. Checkpoints and logs live in the ``state`` folder, from which the next run goes on, or else
# in a new folder of the shared work folder.

# Files that a micro-batch reads at most, so that a backlog does not arrive as one batch.
FILES_PER_BATCH = 1000


def _stream_result(spark: SparkSession, result: DataFrame, folder: str) -> DataFrame:
    from vitrine.sources.raw import new_run_folder

    out = new_run_folder(folder, "result")
    result.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


@shop_job
def stream_entry_page_counts(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """Visits per landing page kept current from the page-hit stream."""
    from vitrine.streaming import common, entry_pages
    from vitrine.tables import PAGEVIEWS

    out = state or _run_folder(spark, "stream_entry_page_counts")
    common.run_to_end(entry_pages.start_entry_page_stream(spark, common.stream_path(path, PAGEVIEWS), out, max_files_per_trigger=FILES_PER_BATCH))
    return _stream_result(spark, entry_pages.entry_page_counts(spark, out), out)


@shop_job
def stream_hourly_channel_sessions(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """Visits per hour and channel kept current from the visit stream."""
    from vitrine.streaming import common, hourly_channels
    from vitrine.tables import SESSIONS

    out = state or _run_folder(spark, "stream_hourly_channel_sessions")
    common.run_to_end(*hourly_channels.start_hourly_channel_stream(spark, common.stream_path(path, SESSIONS), out, max_files_per_trigger=FILES_PER_BATCH))
    return _stream_result(spark, hourly_channels.hourly_channel_sessions(spark, out), out)


@shop_job
def stream_session_revenue_upsert(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """Per-visit order totals upserted from the order stream."""
    from vitrine.streaming import common, session_revenue
    from vitrine.tables import ORDERS

    out = state or _run_folder(spark, "stream_session_revenue_upsert")
    common.run_to_end(session_revenue.start_session_revenue_stream(spark, common.stream_path(path, ORDERS), out, max_files_per_trigger=FILES_PER_BATCH))
    return session_revenue.session_revenue_table(spark, out)


@shop_job
def stream_checkout_step_counts(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """Daily visits and hits per checkout page kept current from the page-hit stream."""
    from vitrine.streaming import checkout_steps, common
    from vitrine.tables import PAGEVIEWS

    out = state or _run_folder(spark, "stream_checkout_step_counts")
    common.run_to_end(checkout_steps.start_checkout_stream(spark, common.stream_path(path, PAGEVIEWS), out, max_files_per_trigger=FILES_PER_BATCH))
    return _stream_result(spark, checkout_steps.checkout_step_counts(spark, out), out)


@shop_job
def order_propensity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score 2015 visits by their chance to order, learnt from 2012-2014 visits."""
    from vitrine.plans import propensity

    return propensity.order_propensity_scores(ShopTables.from_path(spark, path))
