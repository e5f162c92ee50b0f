"""Reports that slice the same quantity must add up to each other over the whole tables."""

from __future__ import annotations

import pytest
from comparisons import scale_folder

from cohortlab.plans import jobs


@pytest.fixture(scope="module")
def folder():
    return scale_folder("sf0.01")


def _by_month(rows, value: str) -> dict[str, float]:
    out: dict[str, float] = {}
    for r in rows:
        if r.order_month is not None and r[value] is not None:
            out[r.order_month] = out.get(r.order_month, 0.0) + r[value]
    return out


def test_revenue_slices_add_up_to_monthly_revenue(spark, folder):
    monthly = {
        r.order_month: r.total_revenue
        for r in jobs.monthly_revenue(spark, folder).collect()
        if r.order_month is not None and r.total_revenue is not None
    }
    for report in (jobs.seller_state_revenue, jobs.category_monthly_revenue):
        sliced = _by_month(report(spark, folder).collect(), "total_revenue")
        assert sliced.keys() == monthly.keys()
        for month, total in monthly.items():
            assert sliced[month] == pytest.approx(total, abs=0.005)


def test_buyer_split_covers_every_person(spark, folder):
    persons = jobs.customer_orders(spark, folder).count()
    split = jobs.repeat_split(spark, folder).collect()
    assert sum(r.num_customers for r in split) == persons
    assert sum(r.pct_of_customers for r in split) == pytest.approx(100.0, abs=0.01)


def test_first_order_reports_cover_every_person(spark, folder):
    persons = jobs.customer_orders(spark, folder).count()
    for report in (
        jobs.delivery_repeat_rate,
        jobs.payment_type_repeat_rate,
        jobs.installments_repeat_rate,
        jobs.freight_share_repeat_rate,
        jobs.review_text_repeat_rate,
    ):
        assert sum(r.num_customers for r in report(spark, folder).collect()) == persons
