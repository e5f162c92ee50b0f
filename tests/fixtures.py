"""A hand-made marketplace with known answers.

Each order has its own customer_id; persons are A..M. Rows are made up for the
tests; every one exercises a rule (fan-out, the 180-day boundary, ties, NULLs).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from cohortlab.sources.tables import SCHEMAS, OrderTables

# order, person, status, purchase time, items (price, freight), review scores
ORDERS = [
    ("o01", "A", "delivered", "01-01-2021 12:00", [(10, 1), (20, 2)], [2, 3]),
    ("o02", "A", "delivered", "30-06-2021 12:00", [(40, 4)], [5]),
    ("o03", "B", "delivered", "01-01-2021 12:01", [(500, 10)], [3, 4]),
    ("o04", "C", "delivered", "31-12-2020 23:59", [(15, 5)], []),
    ("o05", "C", "delivered", "01-01-2021 00:00", [(25, 5)], [5]),
    ("o06", "D", "shipped", "15-06-2021 09:00", [(600, 20)], [5]),
    ("o07", "E", "delivered", "10-06-2021 10:00", [(8, 2)], [1]),
    ("o08", "F", "delivered", "05-10-2020 08:00", [(18, 2)], [4]),
    ("o09", "F", "canceled", "15-08-2021 08:00", [(99, 1)], [1]),
    ("o10", "G", "delivered", "20-03-2021 14:00", [(30, 0)], [1]),
    ("o11", "G", "delivered", "20-03-2021 14:00", [(30, 0)], [5]),
    ("o12", "H", "invoiced", "02-04-2021 07:30", [], [3]),
    ("o13", "I", "unavailable", "03-02-2021 11:00", [], []),
    ("o14", None, "delivered", "04-02-2021 11:00", [(5, 1)], [5]),
    ("o15", "J", "delivered", "10-02-2021 16:00", [(70, 7)], [4]),
    ("o16", "K", "delivered", "05-05-2021 18:00", [(30, 5)], [5]),
    ("o17", "L", None, "06-05-2021 18:00", [(9, 1)], [2]),
    ("o18", "M", "created", "07-05-2021 18:00", [], []),
]

# Only o01 has payments: (type, instalments, value).
PAYMENTS = [("o01", 1, "voucher", 1, 10), ("o01", 2, "card", 3, 20), ("o01", 3, "voucher", 1, 3)]


def edge_tables(spark: SparkSession) -> OrderTables:
    orders, customers, items, reviews = [], [], [], []
    for order_id, person, status, ts, order_items, scores in ORDERS:
        customer_id = "c" + order_id[1:]
        orders.append((order_id, customer_id, status, ts, None, None, None, "01-01-2022 00:00"))
        if person is not None:
            customers.append((customer_id, person, 1000, "city", "ST"))
        for n, (price, freight) in enumerate(order_items, start=1):
            items.append(
                (order_id, n, "p1", "s1", "01-01-2021 00:00", Decimal(price), Decimal(freight))
            )
        for n, score in enumerate(scores, start=1):
            reviews.append((f"r{order_id}{n}", order_id, score, None, None, "x", "y"))
    payments = [(o, seq, t, inst, Decimal(v)) for o, seq, t, inst, v in PAYMENTS]
    return OrderTables(
        spark.createDataFrame(orders, SCHEMAS["shop_orders"]),
        spark.createDataFrame(customers, SCHEMAS["customers"]),
        spark.createDataFrame(items, SCHEMAS["order_items"]),
        spark.createDataFrame(payments, SCHEMAS["order_payments"]),
        spark.createDataFrame(reviews, SCHEMAS["order_reviews"]),
    )
