"""Return curve, churn tests, review words, seller response and offers, against plain Python."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import median

import pytest
from comparisons import normalized, scale_folder
from test_order_fact import purchase_time, table_rows
from cohortlab.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return scale_folder(request.param)


@pytest.fixture(scope="module")
def valid(spark, folder):
    return jobs.valid_orders(spark, folder).collect()


@pytest.fixture(scope="module")
def histories(valid):
    """Each person's orders from first to last, unknown times first."""
    orders = defaultdict(list)
    for order in valid:
        orders[order.customer_unique_id].append(order)
    for history in orders.values():
        history.sort(key=lambda o: (o.order_purchase_ts or dt.datetime.min, o.order_id))
    return orders


def test_return_curve(spark, folder, histories):
    times = [[o.order_purchase_ts for o in h if o.order_purchase_ts] for h in histories.values()]
    anchor = max(max(t) for t in times if t)
    waits = [(((t[1] if len(t) > 1 else anchor) - t[0]).days, len(t) > 1) for t in times if t]
    away, want = 1.0, []
    for day in sorted({days for days, back in waits if back}):
        at_risk = sum(days >= day for days, _ in waits)
        returned = waits.count((day, True))
        away *= 1 - returned / at_risk
        want.append((day, at_risk, returned, 100 * (1 - away)))
    assert normalized(jobs.return_curve(spark, folder).collect()) == normalized(want)


def test_churn_driver_tests(spark, folder, valid, histories):
    anchor = max(o.order_purchase_ts for o in valid if o.order_purchase_ts)
    dates = {
        order_id: (purchase_time(delivered), purchase_time(promised))
        for order_id, delivered, promised in table_rows(
            folder, "shop_orders", "order_id", "order_delivered_customer_date", "order_estimated_delivery_date"
        )
    }
    tables = defaultdict(Counter)
    for history in histories.values():
        times = [o.order_purchase_ts for o in history if o.order_purchase_ts]
        if not times or anchor - min(times) < dt.timedelta(days=180):
            continue
        first, repeat = history[0], len(history) > 1
        delivered, promised = dates[first.order_id]
        values = {
            name: first[name] for name in ("customer_state", "payment_types", "max_installments", "total_items")
        }
        values["review_score"] = None if first.review_score is None else round(first.review_score)
        late = delivered.date() > promised.date() if delivered and promised else None
        for name, value in (values | {"late_delivery": late}).items():
            tables[name][value, repeat] += value is not None
    want = []
    for name, cells in tables.items():
        rows, columns = Counter(), Counter()
        for (value, repeat), n in cells.items():
            if value is not None:
                rows[value] += n
                columns[repeat] += n
        n = sum(rows.values())
        chi = effect = None
        if len(rows) > 1 and len(columns) > 1:
            expected = {(v, r): rows[v] * columns[r] / n for v in rows for r in columns}
            chi = sum((cells[cell] - e) ** 2 / e for cell, e in expected.items())
            effect = (chi / n) ** 0.5
        want.append((name, n, len(rows), chi, effect))
    assert normalized(jobs.churn_driver_tests(spark, folder).collect()) == normalized(want)


def words(text: str | None) -> set[str]:
    found, word = set(), ""
    for char in unicodedata.normalize("NFC", (text or "").lower()) + " ":
        kind = unicodedata.category(char)[0]
        if kind == "L" or (word and kind == "M"):
            word += char
        elif word:
            found.add(word)
            word = ""
    return found


def test_review_word_scores(spark, folder):
    scores = defaultdict(list)
    columns = ("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message")
    for _, _, score, title, message in table_rows(folder, "order_reviews", *columns):
        for word in words(title) | words(message):
            scores[word].append(score)
    want = []
    for word, given in scores.items():
        known = [score for score in given if score is not None]
        mean = float(round(Fraction(sum(known), len(known)), 2)) if known else None
        want.append((word, len(given), mean))
    assert normalized(jobs.review_word_scores(spark, folder).collect()) == normalized(want)


def test_seller_response_time(spark, folder, valid):
    handed = dict(table_rows(folder, "shop_orders", "order_id", "order_delivered_carrier_date"))
    bought = {o.order_id: o.order_purchase_ts for o in valid}
    waits = defaultdict(list)
    for order_id, seller in table_rows(folder, "order_items", "order_id", "seller_id"):
        start, end = bought.get(order_id), purchase_time(handed.get(order_id))
        if start and end:
            waits[seller].append(Fraction(int((end - start).total_seconds()), 86400))
    want = [
        (seller, len(days), float(round(sum(days) / len(days), 1)), float(round(median(days), 1)))
        for seller, days in waits.items()
    ]
    assert normalized(jobs.seller_response_time(spark, folder).collect()) == normalized(want)


def test_win_back_offers(spark, folder, valid):
    categories = dict(table_rows(folder, "products", "product_id", "product_category_name"))
    persons = {o.order_id: o.customer_unique_id for o in valid}
    own, buyers = defaultdict(set), defaultdict(set)
    for order_id, product in table_rows(folder, "order_items", "order_id", "product_id"):
        if order_id in persons and categories.get(product) is not None:
            own[persons[order_id]].add(product)
            buyers[product].add(persons[order_id])
    best = sorted(buyers, key=lambda product: (-len(buyers[product]), product))
    want = []
    for row in jobs.win_back_candidates(spark, folder).collect():
        mine = own[row.customer_unique_id]
        liked = {categories[product] for product in mine}
        offers = [product for product in best if categories[product] in liked and product not in mine]
        want += [
            (row.customer_unique_id, rank, product, categories[product], len(buyers[product]))
            for rank, product in enumerate(offers[:3], start=1)
        ]
    assert normalized(jobs.win_back_offers(spark, folder).collect()) == normalized(want)


FACT = "customer_unique_id string, order_purchase_ts timestamp_ntz, order_revenue decimal(28,2)"


def test_forecasts_add_up_to_a_likely_total(spark):
    valid = [o for o in jobs.valid_orders(spark, scale_folder("sf0.01")).collect() if o.order_purchase_ts]
    since = max(o.order_purchase_ts for o in valid) - dt.timedelta(days=180)
    known = {o.customer_unique_id for o in valid if o.order_purchase_ts <= since}
    again = [o for o in valid if o.order_purchase_ts > since and o.customer_unique_id in known]
    spent = sum(float(o.order_revenue or 0) for o in again) / len(known)
    forecasts = dict(map(tuple, jobs.customer_value_forecast(spark, scale_folder("sf0.01")).collect()))
    assert set(forecasts) == {o.customer_unique_id for o in valid}
    assert spent / 2 < sum(forecasts.values()) / len(forecasts) < spent * 2
