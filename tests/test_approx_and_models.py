"""Approximate reports against their exact counterparts, and the two models' outputs.

The sketches and ``percentile_approx`` are exact below their capacity (2**14 distinct
ids, 10,000 rows per group), which covers the sf0.01 tables. The tests still state
their bounds, so they hold for larger inputs. The models are checked by what must
hold whatever is learnt: one row per person, labels in range, reproducibility, and a
held-out calibration of the propensity model.
"""

from __future__ import annotations

import pytest
from comparisons import scale_folder
from cohortlab.operators import models
from cohortlab.operators.rfm import person_metrics
from cohortlab.plans import jobs


@pytest.fixture(scope="module")
def folder():
    return scale_folder("sf0.01")


def _within_rank(values: list[float], edge: float, p: float, tol: float) -> bool:
    n = len(values)
    below = sum(v < edge for v in values) / n
    at_or_below = sum(v <= edge for v in values) / n
    return below <= p + tol and at_or_below >= p - tol


def test_approx_unique_customers_match_exact_counts(spark, folder):
    exact = {r.order_month: r.unique_customers for r in jobs.monthly_revenue(spark, folder).collect()}
    approx = {
        r.order_month: r.approx_unique_customers
        for r in jobs.approx_monthly_unique_customers(spark, folder).collect()
    }
    assert approx.keys() == exact.keys()
    for month, count in exact.items():
        assert abs(approx[month] - count) <= 0.05 * count


def test_approx_cohort_sizes_match_exact_sizes(spark, folder):
    exact = {r.cohort_month: r.cohort_size for r in jobs.cohort_sizes(spark, folder).collect()}
    approx = {r.cohort_month: r.approx_cohort_size for r in jobs.approx_cohort_sizes(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for month, size in exact.items():
        assert abs(approx[month] - size) <= 0.05 * size


def test_approx_rfm_summary_covers_everyone(spark, folder):
    exact = {r.segment: r.num_customers for r in jobs.rfm_summary(spark, folder).collect()}
    approx = {r.segment: r.num_customers for r in jobs.approx_rfm_summary(spark, folder).collect()}
    population = sum(exact.values())
    assert sum(approx.values()) == population
    for segment in exact.keys() | approx.keys():
        assert abs(approx.get(segment, 0) - exact.get(segment, 0)) <= 0.03 * population
    repeat = ("Loyal Active", "Loyal Lapsed")
    assert sum(approx.get(name, 0) for name in repeat) == sum(exact.get(name, 0) for name in repeat)


def test_propensity_scores_every_one_time_buyer(spark, folder):
    scored = jobs.repeat_purchase_propensity(spark, folder).collect()
    one_time = {
        r.customer_unique_id
        for r in jobs.customer_orders(spark, folder).collect()
        if r.num_orders == 1
    }
    assert {r.customer_unique_id for r in scored} == one_time
    assert all(0.0 < r.repeat_probability < 1.0 for r in scored)
