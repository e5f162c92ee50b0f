"""Ready-to-run reports: each function reads the raw tables under ``folder`` and
returns the report as a lazy DataFrame.

These are the entry points a scheduler calls. Each one composes operators from
``cohortlab.operators``; nothing is collected, so Spark plans the whole report at once
(shared sub-plans such as the order fact are computed once per report through
exchange reuse).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import (
    approx,
    baskets,
    cohorts,
    cube,
    customers,
    first_orders,
    forecast,
    intervals,
    levels,
    master,
    models,
    occasions,
    offers,
    returning,
    review_words,
    reviews,
    revenue,
    rfm,
    seller_records,
    sellers,
)
from cohortlab.plans.storage import materialize
from cohortlab.sources.tables import read_order_tables, read_table


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return master.valid_orders(master.orders_master(read_order_tables(spark, folder)))


# -- consolidation ---------------------------------------------------------------


def item_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return master.item_rollup(read_table(spark, folder, "order_items"))


def payment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return master.payment_rollup(read_table(spark, folder, "order_payments"))


def review_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return master.review_rollup(read_table(spark, folder, "order_reviews"))


def parse_purchase_times(spark: SparkSession, folder: str) -> DataFrame:
    return master.parse_purchase_times(read_table(spark, folder, "shop_orders"))


def orders_master(spark: SparkSession, folder: str) -> DataFrame:
    return master.orders_master(read_order_tables(spark, folder))


def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder)


def orders_master_preview(spark: SparkSession, folder: str) -> DataFrame:
    return master.orders_master_preview(orders_master(spark, folder))


# -- revenue ---------------------------------------------------------------------


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue(_valid(spark, folder))


def monthly_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue_by_state(_valid(spark, folder))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_trend(revenue.monthly_revenue(_valid(spark, folder)))


def monthly_new_vs_repeat_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_new_vs_repeat_revenue(_valid(spark, folder))


# -- customers -------------------------------------------------------------------


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_orders(_valid(spark, folder))


def repeat_split(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_split(_valid(spark, folder))


def repeat_share(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_split(spark, folder).select("customer_type", "pct_of_customers")


def analysis_anchor(spark: SparkSession, folder: str) -> DataFrame:
    return customers.analysis_anchor(_valid(spark, folder))


def mature_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.mature_customers(_valid(spark, folder))


def mature_repeat_split(spark: SparkSession, folder: str) -> DataFrame:
    return customers.mature_repeat_split(_valid(spark, folder))


def customer_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_order_sequence(_valid(spark, folder))


def time_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    return customers.time_to_second_order(customers.customer_order_sequence(_valid(spark, folder)))


def repeat_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_rate_by_state(_valid(spark, folder))


# -- RFM -------------------------------------------------------------------------


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_metrics(_valid(spark, folder))


def rfm_quantile_edges(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_quantile_edges(_valid(spark, folder))


def quantile_scores(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.quantile_scores(rfm.person_metrics(_valid(spark, folder)))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segments(_valid(spark, folder))


def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_summary(rfm_segments(spark, folder))


def segment_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_ranking(rfm_summary(spark, folder))


def rfm_segments_by_state(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid(spark, folder)
    return rfm.rfm_segments_by_state(valid, rfm.rfm_segments(valid))


def _months_before_anchor(valid: DataFrame, days: int) -> Column:
    """A point ``days`` before the latest valid purchase, as a scalar."""
    return (customers.anchor_value(valid) - F.make_interval(days=F.lit(days))).cast(
        "timestamp_ntz"
    )


# Default look-back of the point-in-time RFM reports: segments as they stood half a
# year before the latest purchase, the same horizon as the mature-customer rule.
AS_OF_LOOKBACK_DAYS = 180


def rfm_segments_as_of(
    spark: SparkSession, folder: str, as_of: dt.datetime | None = None
) -> DataFrame:
    valid = _valid(spark, folder)
    point = (
        F.lit(as_of).cast("timestamp_ntz")
        if as_of is not None
        else _months_before_anchor(valid, AS_OF_LOOKBACK_DAYS)
    )
    return rfm.rfm_segments_as_of(valid, point)


def segment_migration(
    spark: SparkSession,
    folder: str,
    from_ts: dt.datetime | None = None,
    to_ts: dt.datetime | None = None,
) -> DataFrame:
    # The anchor and the persons' figures read the valid orders: store them once so
    # the order fact is not rebuilt from the raw tables for each of them.
    valid = materialize(_valid(spark, folder))
    start = (
        F.lit(from_ts).cast("timestamp_ntz")
        if from_ts is not None
        else _months_before_anchor(valid, AS_OF_LOOKBACK_DAYS)
    )
    end = F.lit(to_ts).cast("timestamp_ntz") if to_ts is not None else customers.anchor_value(valid)
    return rfm.segment_migration(valid, start, end)


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_revenue(rfm_segments(spark, folder))


def win_back_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.win_back_candidates(rfm_segments(spark, folder))


# -- cohorts ---------------------------------------------------------------------


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_counts(cohorts.cohort_activity(_valid(spark, folder)))


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_activity(_valid(spark, folder))


def cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _counts(spark, folder)


def cohort_count_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_count_matrix(_counts(spark, folder), cohorts.DEFAULT_OFFSETS)


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_sizes(_counts(spark, folder))


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.retention_matrix(_counts(spark, folder), cohorts.DEFAULT_OFFSETS)


def overall_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.overall_retention(_counts(spark, folder))


def retention_long(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.unpivot_matrix(retention_matrix(spark, folder), cohorts.DEFAULT_OFFSETS)


def retention_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.retention_heatmap(retention_long(spark, folder))


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_revenue(_valid(spark, folder))


def cohort_retention_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention_by_state(_valid(spark, folder))


def new_vs_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.new_vs_returning_monthly(cohorts.cohort_activity(_valid(spark, folder)))


# -- reviews ---------------------------------------------------------------------


def first_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.first_order_reviews(_valid(spark, folder))


def repeat_rate_by_review(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.repeat_rate_by_review(first_order_reviews(spark, folder))


def review_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_by_customer_type(first_order_reviews(spark, folder))


def review_repeat_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_repeat_rates(repeat_rate_by_review(spark, folder))


# -- first-order products and delivery ------------------------------------------


def category_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    categories = first_orders.first_order_categories(
        _valid(spark, folder),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "products"),
        read_table(spark, folder, "category_translation"),
    )
    return first_orders.category_repeat_rate(categories)


def seller_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    first_sellers = first_orders.first_order_sellers(
        _valid(spark, folder), read_table(spark, folder, "order_items")
    )
    return first_orders.seller_repeat_rate(first_sellers, read_table(spark, folder, "sellers"))


def installments_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    installments = first_orders.first_order_installments(_valid(spark, folder))
    return first_orders.installments_repeat_rate(installments)


def payment_type_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    payments = first_orders.first_order_payment_types(_valid(spark, folder))
    return first_orders.payment_type_repeat_rate(payments)


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.category_monthly_revenue(
        _valid(spark, folder),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "products"),
        read_table(spark, folder, "category_translation"),
    )


def seller_late_delivery_share(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_late_delivery_share(
        _valid(spark, folder),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "shop_orders"),
        read_table(spark, folder, "sellers"),
    )


def seller_late_handover_share(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_late_handover_share(
        _valid(spark, folder),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "shop_orders"),
        read_table(spark, folder, "sellers"),
    )


def seller_state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.seller_state_revenue(
        _valid(spark, folder),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "sellers"),
    )


def review_text_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    texts = first_orders.first_order_review_text(
        _valid(spark, folder), read_table(spark, folder, "order_reviews")
    )
    return first_orders.review_text_repeat_rate(texts)


def freight_share_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    shares = first_orders.first_order_freight_share(
        _valid(spark, folder), read_table(spark, folder, "order_items")
    )
    return first_orders.freight_share_repeat_rate(shares)


def delivery_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    deliveries = first_orders.first_order_delivery(
        _valid(spark, folder), read_table(spark, folder, "shop_orders")
    )
    return first_orders.delivery_repeat_rate(deliveries)


# -- approximate reports ---------------------------------------------------------


def approx_monthly_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_monthly_unique_customers(_valid(spark, folder))


def approx_cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_cohort_sizes(_valid(spark, folder))


def approx_rfm_edges(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_rfm_edges(_valid(spark, folder))


def approx_rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_rfm_summary(_valid(spark, folder))


def approx_monthly_median_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_monthly_median_order_value(_valid(spark, folder))


# -- models ----------------------------------------------------------------------


def rfm_kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.rfm_kmeans_clusters(_valid(spark, folder))


def repeat_purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.repeat_purchase_propensity(_valid(spark, folder))


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.customer_value_forecast(_valid(spark, folder))


# -- why buyers leave, and winning them back ---------------------------------------


def return_curve(spark: SparkSession, folder: str) -> DataFrame:
    return returning.return_curve(_valid(spark, folder))


def churn_driver_tests(spark: SparkSession, folder: str) -> DataFrame:
    return returning.churn_driver_tests(_valid(spark, folder), read_table(spark, folder, "shop_orders"))


def review_word_scores(spark: SparkSession, folder: str) -> DataFrame:
    return review_words.review_word_scores(read_table(spark, folder, "order_reviews"))


def seller_response_time(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_response_time(
        _valid(spark, folder), read_table(spark, folder, "order_items"), read_table(spark, folder, "shop_orders")
    )


def win_back_offers(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    valid = materialize(_valid(spark, folder))
    candidates = rfm.win_back_candidates(rfm.rfm_segments(valid))
    items, products = (read_table(spark, folder, name) for name in ("order_items", "products"))
    return offers.win_back_offers(candidates, valid, items, products, k)


def late_delivery_effect(spark: SparkSession, folder: str) -> DataFrame:
    return returning.late_delivery_effect(_valid(spark, folder), read_table(spark, folder, "shop_orders"))


def repeat_rate_intervals(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    return intervals.repeat_rate_intervals(_valid(spark, folder), seed=seed)


def purchase_occasions(spark: SparkSession, folder: str, max_gap_hours: int = 24) -> DataFrame:
    return occasions.purchase_occasions(_valid(spark, folder), max_gap_hours)


# -- what is bought, by whom, and from whom ------------------------------------------


def bought_together(spark: SparkSession, folder: str, min_orders: int = 3) -> DataFrame:
    items, products = (read_table(spark, folder, name) for name in ("order_items", "products"))
    return baskets.bought_together(materialize(_valid(spark, folder)), items, products, min_orders)


def category_paths(spark: SparkSession, folder: str, one_in: int = 200) -> DataFrame:
    items, products = (read_table(spark, folder, name) for name in ("order_items", "products"))
    return baskets.category_paths(materialize(_valid(spark, folder)), items, products, one_in)


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    items, products = (read_table(spark, folder, name) for name in ("order_items", "products"))
    return cube.revenue_cube(materialize(_valid(spark, folder)), items, products)


def revenue_levels(spark: SparkSession, folder: str, num_levels: int = 4) -> DataFrame:
    return levels.revenue_levels(materialize(monthly_revenue(spark, folder)), num_levels)


def seller_record_at_order(spark: SparkSession, folder: str) -> DataFrame:
    tables = (read_table(spark, folder, name) for name in ("order_items", "order_reviews", "shop_orders"))
    return seller_records.seller_record_at_order(_valid(spark, folder), *tables)
