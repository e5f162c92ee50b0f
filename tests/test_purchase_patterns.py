"""Reports on what buyers combine, how they return and what was known when, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product
from math import prod
from statistics import mean

import numpy as np
import pytest
from comparisons import normalized
from test_buyer_analyses import folder, histories, valid
from test_order_fact import purchase_time, table_rows

from cohortlab.operators.baskets import category_paths, frequent_sets
from cohortlab.operators.intervals import resampled_means
from cohortlab.operators.levels import best_cuts
from cohortlab.operators.reconciliation import reconcile_payments
from cohortlab.operators.trials import win_back_trial
from cohortlab.plans import batch, jobs


@pytest.fixture(scope="module")
def categories(folder):
    return dict(table_rows(folder, "products", "product_id", "product_category_name"))


@pytest.fixture(scope="module")
def baskets(folder, valid, categories):
    """Product and category sets of the valid orders."""
    known = {o.order_id for o in valid}
    found = {"product": defaultdict(set), "category": defaultdict(set)}
    for order_id, item in table_rows(folder, "order_items", "order_id", "product_id"):
        if order_id in known:
            found["product"][order_id].add(item)
            if categories.get(item):
                found["category"][order_id].add(categories[item])
    return found


def shared_sets(orders: dict[str, set[str]], least: int) -> list[tuple]:
    """All sets of two or more values in at least ``least`` orders, grown value by value."""
    holders = defaultdict(set)
    for order_id, values in orders.items():
        for value in values:
            holders[value].add(order_id)
    level = {(value,): held for value, held in holders.items() if len(held) >= least}
    found = []
    while level:
        level = {
            (*names, value): both
            for names, held in level.items()
            for value in {v for order_id in held for v in orders[order_id]}
            if value > names[-1] and len(both := held & holders[value]) >= least
        }
        for names, held in level.items():
            chance = prod(len(holders[name]) / len(orders) for name in names)
            found.append((names, len(held), len(held) / len(orders) / chance))
    return found


def test_bought_together(spark, folder, baskets):
    want = [(kind, *row) for kind, orders in baskets.items() for row in shared_sets(orders, 3)]
    got = [(r.kind, tuple(r["items"]), r.num_orders, r.lift) for r in jobs.bought_together(spark, folder).collect()]
    assert len(got) == len(want) > 0 and normalized(got) == normalized(want)


def test_large_sets_are_found_whole(spark):
    orders = {k: set("abcdef"[: 2 + k % 5]) | {f"own{k}"} for k in range(40)}
    rows = spark.createDataFrame([(str(k), v) for k, values in orders.items() for v in values], "order_id string, v string")
    for least in (1, 8, 40, 41):
        got = [(tuple(r["items"]), r.num_orders, r.lift) for r in frequent_sets(rows, least).collect()]
        assert normalized(got) == normalized(shared_sets(orders, least))
    assert frequent_sets(rows.limit(0), 3).count() == 0


def follows(path: tuple, history: list[set]) -> bool:
    steps = iter(history)
    return all(any(step in order for order in steps) for step in path)


def test_category_paths(spark, folder, baskets, histories):
    walks = [[baskets["category"][o.order_id] for o in h if o.order_id in baskets["category"]] for h in histories.values()]
    walks = [walk for walk in walks if len(walk) > 1]
    least = max(2, -(-len(walks) // 200))
    names = sorted({name for walk in walks for order in walk for name in order})
    level, want = {(): walks}, []
    while level:
        level = {
            path: held
            for before, walked in level.items() for name in names
            if len(held := [walk for walk in walked if follows(path := (*before, name), walk)]) >= least
        }
        want += [(path, len(held), 100 * len(held) / len(walks)) for path, held in level.items() if len(path) > 1]
    got = [(tuple(r.path), r.num_customers, r.pct_of_customers) for r in jobs.category_paths(spark, folder).collect()]
    assert len(got) == len(want) > 0 and normalized(got) == normalized(want)


def test_no_paths_without_returning_buyers(spark, folder):
    orders = jobs.valid_orders(spark, folder).limit(0)
    items, products = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("order_items", "products"))
    assert category_paths(orders, items, products).count() == 0


def test_repeat_rate_intervals(spark, folder, histories):
    anchor = max(o.order_purchase_ts for h in histories.values() for o in h if o.order_purchase_ts)
    groups = defaultdict(list)
    for history in histories.values():
        times = [o.order_purchase_ts for o in history if o.order_purchase_ts]
        groups["all"].append(len(history) > 1)
        if times and anchor - min(times) >= dt.timedelta(days=180):
            groups["mature"].append(len(history) > 1)
        if history[0].review_score is not None:
            groups[str(round(history[0].review_score))].append(len(history) > 1)
    got = {row.group_name: row for row in jobs.repeat_rate_intervals(spark, folder).collect()}
    assert got.keys() == groups.keys()
    rng = np.random.default_rng(5)
    for name, returned in groups.items():
        row, n = got[name], len(returned)
        drawn = rng.binomial(n, mean(returned), 200_000) * 100 / n  # as many as return in a new draw
        low, high = np.quantile(drawn, [0.025, 0.975])
        allowed = 0.1 * (high - low) + 100 / n
        assert row.num_customers == n and row.repeat_rate_pct == pytest.approx(100 * mean(returned))
        assert abs(row.low_pct - low) <= allowed and abs(row.high_pct - high) <= allowed
    again = {row.group_name: row for row in jobs.repeat_rate_intervals(spark, folder).collect()}
    assert again == got


def test_intervals_of_means(spark):
    """Values of any kind; a group of equal values has no spread."""
    rows = [("a", float(k % 7)) for k in range(700)] + [("b", 4.0)] * 3 + [("b", None), ("c", None)]
    table = spark.createDataFrame(rows, "name string, v double")
    got = {row.name: row for row in resampled_means(table.repartition(3), "name", "v").collect()}
    assert got.keys() == {"a", "b"} and tuple(got["b"])[1:] == (3, 4.0, 4.0, 4.0)
    assert got["a"].high - got["a"].low == pytest.approx(2 * 1.96 * 2 / 700**0.5, rel=0.05)


def test_purchase_occasions(spark, folder, histories):
    want = []
    for person, history in histories.items():
        occasions = []
        for order in history:
            if order.order_purchase_ts is None:
                continue
            if not occasions or order.order_purchase_ts - occasions[-1][-1].order_purchase_ts >= dt.timedelta(hours=24):
                occasions.append([])
            occasions[-1].append(order)
        for number, held in enumerate(occasions, start=1):
            revenue = [o.order_revenue for o in held if o.order_revenue is not None]
            ends = held[0].order_purchase_ts, held[-1].order_purchase_ts
            want.append((person, number, *ends, len(held), sum(revenue) if revenue else None))
    assert normalized(jobs.purchase_occasions(spark, folder).collect()) == normalized(want)


def test_late_delivery_effect(spark, folder, histories):
    anchor = max(o.order_purchase_ts for h in histories.values() for o in h if o.order_purchase_ts)
    columns = "order_id", "order_delivered_customer_date", "order_estimated_delivery_date"
    days = {order_id: (purchase_time(a), purchase_time(b)) for order_id, a, b in table_rows(folder, "shop_orders", *columns)}
    persons = []
    for history in histories.values():
        first, times = history[0], [o.order_purchase_ts for o in history if o.order_purchase_ts]
        delivered, promised = days[first.order_id]
        if times and anchor - min(times) >= dt.timedelta(days=180) and delivered and promised:
            at = first.order_purchase_ts
            values = {"repeat": int(len(history) > 1)} | {n: first[n] for n in ("order_revenue", "total_items", "max_installments")}
            persons.append((delivered.date() > promised.date(), (first.customer_state, at and (at.year, at.month)), values))
    want = []
    for measure in ("repeat", "order_revenue", "total_items", "max_installments"):
        held = [(late, place, float(v[measure])) for late, place, v in persons if v[measure] is not None]
        peers = defaultdict(list)
        for late, place, value in held:
            if not late:
                peers[place].append(value)
        matched = [(value, mean(peers[place])) for late, place, value in held if late and place in peers]
        means = [mean(v) if v else None for v in ([x for late, _, x in held if late], [x for late, _, x in held if not late])]
        want.append((measure, *means, len(matched), *(mean(v) if matched else None for v in (zip(*matched) if matched else ((), ())))))
    assert normalized(jobs.late_delivery_effect(spark, folder).collect()) == normalized(want)


def test_seller_record_at_order(spark, folder, valid):
    times = {o.order_id: o.order_purchase_ts for o in valid if o.order_purchase_ts}
    columns = "order_id", "order_delivered_customer_date", "order_estimated_delivery_date"
    days = {order_id: (purchase_time(a), purchase_time(b)) for order_id, a, b in table_rows(folder, "shop_orders", *columns)}
    scores = defaultdict(list)
    for _, order_id, score, answered in table_rows(
        folder, "order_reviews", "review_id", "order_id", "review_score", "review_answer_timestamp"
    ):
        if purchase_time(answered):
            scores[order_id].append((purchase_time(answered), score))
    sellers = defaultdict(list)
    for order_id, seller in table_rows(folder, "order_items", "order_id", "seller_id"):
        if order_id in times:
            sellers[seller].append(order_id)
    want = []
    for seller, orders in sellers.items():
        for order_id in orders:
            now = times[order_id]
            earlier = [o for o in orders if times[o] < now]
            stars = [score for o in earlier for at, score in scores[o] if at < now]
            arrived = [days[o] for o in earlier if all(days[o]) and days[o][0] < now]
            late = sum(delivered.date() > promised.date() for delivered, promised in arrived)
            want.append((order_id, seller, len(earlier), len(stars), mean(stars) if stars else None, len(arrived), late))
    assert normalized(jobs.seller_record_at_order(spark, folder).collect()) == normalized(want)


def test_revenue_cube(spark, folder, valid, categories):
    items = defaultdict(lambda: defaultdict(list))
    for order_id, _, item, price, freight in table_rows(
        folder, "order_items", "order_id", "order_item_id", "product_id", "price", "freight_value"
    ):
        items[order_id][categories.get(item)].append(None if price is None or freight is None else price + freight)
    cells = defaultdict(lambda: (set(), set(), []))
    for order in valid:
        month = order.order_purchase_ts and f"{order.order_purchase_ts:%Y-%m}"
        for category, revenue in (items.get(order.order_id) or {None: []}).items():
            for split in product((True, False), repeat=3):
                name = ",".join(n for n, kept in zip(("month", "state", "category"), split) if kept) or "all"
                key = (name, *(v if kept else None for v, kept in zip((month, order.customer_state, category), split)))
                for held, value in zip(cells[key], (order.order_id, order.customer_unique_id)):
                    held.add(value)
                cells[key][2].extend(v for v in revenue if v is not None)
    want = [(*key, len(orders), len(persons), sum(revenue) if revenue else None) for key, (orders, persons, revenue) in cells.items()]
    got = jobs.revenue_cube(spark, folder).collect()
    assert normalized(got) == normalized(want)
    monthly = {(r.order_month, r.total_orders, r.unique_customers) for r in jobs.monthly_revenue(spark, folder).collect()}
    assert {(r.order_month, r.total_orders, r.unique_customers) for r in got if r.split_by == "month"} == monthly


def test_shared_buyers(spark, folder, scratch_dir, valid, baskets):
    """The sketches are exact for groups as small as these."""
    groups = defaultdict(set)
    for order in valid:
        if order.order_purchase_ts:
            groups["month", f"{order.order_purchase_ts:%Y-%m}"].add(order.customer_unique_id)
        for category in baskets["category"].get(order.order_id, ()):
            groups["category", category].add(order.customer_unique_id)
    want = [
        (a[0], a[1], b[1], float(len(groups[a])), float(len(groups[b])), float(len(groups[a] & groups[b])))
        for a, b in combinations(sorted(groups), 2) if a[0] == b[0]
    ]
    assert normalized(batch.shared_buyers(spark, folder, f"{scratch_dir}/sketches").collect()) == normalized(want)


def test_sketches_of_large_groups_stay_close(spark):
    from pyspark.sql import functions as F

    from cohortlab.operators.overlaps import SKETCH_BITS, shared_buyers

    ids = spark.range(600_000).select(F.col("id").cast("string").alias("p"), (F.col("id") < 400_000).alias("a"), (F.col("id") >= 300_000).alias("b"))
    named = ids.select("p", F.explode(F.array_compact(F.array(F.when(F.col("a"), "a"), F.when(F.col("b"), "b")))).alias("name"))
    sketches = named.groupBy(F.lit("month").alias("dimension"), "name").agg(F.theta_sketch_agg("p", SKETCH_BITS).alias("buyers"))
    row = shared_buyers(sketches).first()
    assert row.buyers_a == pytest.approx(400_000, rel=0.02) and row.buyers_b == pytest.approx(300_000, rel=0.02)
    assert abs(row.shared_buyers - 100_000) <= 0.02 * 600_000


def test_reconcile_payments(spark, folder, scratch_dir):
    lacking = {o for o, price, freight in table_rows(folder, "order_items", "order_id", "price", "freight_value") if price is None or freight is None}
    want = []
    for o in jobs.orders_master(spark, folder).collect():
        paid, revenue = o.total_paid, o.order_revenue
        if o.total_items is None:
            reason = "paid_without_items" if paid else None
        elif paid is None:
            reason = "not_paid"
        else:
            reason = "price_missing" if o.order_id in lacking else "amount_differs" if paid != revenue else None
        if reason:
            want.append((o.order_id, o.order_status, reason, revenue, paid, (paid or Decimal(0)) - (revenue or Decimal(0))))
    assert len({row[2] for row in want}) > 1
    for _ in range(2):  # the second list replaces the first
        got = batch.reconcile_payments(spark, folder, f"{scratch_dir}/list")
        assert normalized(got.collect()) == normalized(want)


def test_every_reason_of_a_payment_that_does_not_match(spark):
    schema = "order_id string, order_status string, total_items bigint, order_revenue decimal(28,2), total_paid decimal(28,2)"
    rows = [("a", None, 1, 5, None), ("b", "x", None, None, 3), ("c", "x", 2, 5, 5), ("d", "x", 1, 5, 4), ("e", "x", 1, 5, 5)]
    rows += [("f", "x", None, None, None), ("g", "x", None, None, 0), ("h", "x", 1, 0, 0), ("i", "x", 1, None, None)]
    master = spark.createDataFrame([(*row[:3], *(None if v is None else Decimal(v) for v in row[3:])) for row in rows], schema)
    items = spark.createDataFrame([("c", 1, None), ("c", 1, None), ("i", None, 2), ("d", 1, 1)], "order_id string, price int, freight_value int")
    got = {row.order_id: (row.reason, row.difference) for row in reconcile_payments(master, items).collect()}
    want = {"a": ("not_paid", -5), "b": ("paid_without_items", 3), "c": ("price_missing", 0), "d": ("amount_differs", -1), "i": ("not_paid", 0)}
    assert got == want


def test_revenue_levels(spark, folder):
    known = {r.order_month: r.total_revenue or 0.0 for r in jobs.monthly_revenue(spark, folder).collect() if r.order_month}
    first, last = (int(m[:4]) * 12 + int(m[5:]) - 1 for m in (min(known), max(known)))
    months = [f"{k // 12}-{k % 12 + 1:02d}" for k in range(first, last + 1)]
    values = [known.get(month, 0.0) for month in months]
    starts = [*cheapest([round(100 * v) for v in values], 4), len(values)]
    want = [
        (months[k], values[k], number, mean(values[start:end]))
        for number, (start, end) in enumerate(zip(starts, starts[1:]), start=1) for k in range(start, end)
    ]
    assert normalized(jobs.revenue_levels(spark, folder).collect()) == normalized(want)


def cheapest(values: list[int], parts: int) -> list[int]:
    """Every way to cut, the first of the best."""
    def cost(cuts):
        ends = [0, *cuts, len(values)]
        runs = [values[a:b] for a, b in zip(ends, ends[1:])]
        return sum(sum(v * v for v in run) - Fraction(sum(run) ** 2, len(run)) for run in runs)

    return [0, *min(combinations(range(1, len(values)), min(parts, len(values)) - 1), key=lambda cuts: (cost(cuts), cuts))]


def test_best_cuts_with_ties():
    for values in ([5], [1, 1, 1, 1, 1], [0, 9, 0, 9, 0, 9], [3, 3, 8, 8, 3, 3, 8], [1, 2, 3, 4, 5, 6, 7, 8], [0, 0]):
        for parts in (1, 2, 3, 4):
            assert best_cuts(values, parts) == cheapest(values, parts)


def test_win_back_trial(spark, folder, scratch_dir):
    ranks = {r.customer_unique_id: r.value_rank for r in jobs.win_back_candidates(spark, folder).collect()}
    got = batch.win_back_trial(spark, folder, f"{scratch_dir}/trial").collect()
    assert {r.customer_unique_id: r.value_rank for r in got} == ranks
    people = spark.createDataFrame([(f"p{k}", k) for k in range(1, 2002)], "customer_unique_id string, value_rank int")
    groups = [{r.value_rank: r.trial_group for r in win_back_trial(people.repartition(3), seed).collect()} for seed in (1, 1, 2)]
    assert groups[0] == groups[1] != groups[2]
    for drawn in groups:
        assert all({drawn[k], drawn[k + 1]} == {"offer", "control"} for k in range(1, 2001, 2))
        assert 430 < Counter(drawn[k] for k in range(1, 2001, 2))["offer"] < 570
        assert 420 < sum(drawn[k] == drawn[k + 2] for k in range(1, 1999, 2)) < 580  # pairs know nothing of each other
