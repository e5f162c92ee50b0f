"""The order fact and its roll-ups, against plain Python over the rows of each table."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from comparisons import normalized, scale_folder

from cohortlab.plans import jobs
from cohortlab.sources.tables import table_path


def table_rows(folder: str, name: str, *columns: str) -> set[tuple]:
    """Distinct rows of a stored table."""
    return {tuple(row[c] for c in columns) for row in pq.read_table(table_path(folder, name)).to_pylist()}


def by_order(rows: set[tuple]) -> dict[str, list[tuple]]:
    """Rows grouped by their first value."""
    groups = defaultdict(list)
    for order_id, *rest in rows:
        groups[order_id].append(rest)
    return groups


def total(values):
    """Sum without NULLs; NULL if nothing is left."""
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def purchase_time(text: str | None) -> dt.datetime | None:
    """Day, month, year, hour and minute at their fixed places."""
    if text is None or (len(text) != 10 and len(text) < 16):
        return None
    places = [(6, 10), (3, 5), (0, 2)] + ([(11, 13), (14, 16)] if len(text) > 10 else [])
    parts = [text[start:end] for start, end in places]
    if not all(part.isascii() and part.isdigit() for part in parts):
        return None
    try:
        return dt.datetime(*map(int, parts))
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return scale_folder(request.param)


@pytest.fixture(scope="module")
def items(folder):
    groups = by_order(table_rows(folder, "order_items", "order_id", "order_item_id", "price", "freight_value"))
    return {
        order_id: (
            len(rows),
            total(price for _, price, _ in rows),
            total(freight for _, _, freight in rows),
            total(None if None in (price, freight) else price + freight for _, price, freight in rows),
        )
        for order_id, rows in groups.items()
    }


@pytest.fixture(scope="module")
def payments(folder):
    columns = ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
    return {
        order_id: (
            total(row[3] for row in rows),
            max((row[2] for row in rows if row[2] is not None), default=None),
            ",".join(sorted({row[1] for row in rows if row[1] is not None})) or None,
        )
        for order_id, rows in by_order(table_rows(folder, "order_payments", *columns)).items()
    }


@pytest.fixture(scope="module")
def reviews(folder):
    averages = {}
    groups = by_order(table_rows(folder, "order_reviews", "order_id", "review_id", "review_score"))
    for order_id, rows in groups.items():
        scores = [score for _, score in rows if score is not None]
        averages[order_id] = (sum(scores) / len(scores) if scores else None, len(rows))
    return averages


def flat(groups: dict[str, tuple]) -> list[tuple]:
    return normalized((order_id, *values) for order_id, values in groups.items())


def test_rollups(spark, folder, items, payments, reviews):
    assert normalized(jobs.item_rollup(spark, folder).collect()) == flat(items)
    assert normalized(jobs.payment_rollup(spark, folder).collect()) == flat(payments)
    assert normalized(jobs.review_rollup(spark, folder).collect()) == flat(reviews)


def test_purchase_times(spark, folder):
    texts = table_rows(folder, "shop_orders", "order_id", "order_purchase_timestamp")
    want = normalized((order_id, text, purchase_time(text)) for order_id, text in texts)
    assert normalized(jobs.parse_purchase_times(spark, folder).collect()) == want


def test_orders_master(spark, folder, items, payments, reviews):
    people = {
        row[0]: row[1:]
        for row in table_rows(
            folder, "customers", "customer_id", "customer_unique_id", "customer_city", "customer_state"
        )
    }
    orders = table_rows(
        folder, "shop_orders", "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )
    want = []
    for order_id, customer_id, status, text in orders:
        if customer_id in people:
            count, _, _, revenue = items.get(order_id, (None,) * 4)
            paid = payments.get(order_id, (None,) * 3)
            score, _ = reviews.get(order_id, (None, None))
            want.append(
                (order_id, *people[customer_id], status, purchase_time(text), count, revenue, *paid, score)
            )
    assert normalized(jobs.orders_master(spark, folder).collect()) == normalized(want)
    valid = [row for row in want if row[4] not in (None, "canceled", "unavailable")]
    assert normalized(jobs.valid_orders(spark, folder).collect()) == normalized(valid)
    preview = sorted((row[0], row[1], row[4], row[5], row[7], len(want)) for row in want)[:3]
    assert normalized(jobs.orders_master_preview(spark, folder).collect()) == normalized(preview)
