"""Reports kept current while orders arrive, and merges into the stored master."""

from __future__ import annotations

import datetime as dt
import os

from comparisons import normalized
from fixtures import edge_tables
from pyspark.sql import functions as F

from cohortlab.operators import cohorts, customers
from cohortlab.plans import incremental
from cohortlab.plans.storage import output_root
from cohortlab.sources.tables import OrderTables
from cohortlab.streaming import orders as streams


def land(orders, landing: str) -> None:
    orders.coalesce(1).write.mode("append").parquet(landing)


def test_monthly_revenue_stores_only_the_revenue_of_orders(spark, scratch_dir):
    tables, stored = edge_tables(spark), f"{output_root(spark)}/stored"
    land(tables.shop_orders, f"{scratch_dir}/landing")
    before = set(os.listdir(stored)) if os.path.isdir(stored) else set()
    streams.stream_monthly_revenue(
        spark, f"{scratch_dir}/landing", tables.customers, tables.order_items, f"{scratch_dir}/months", f"{scratch_dir}/c"
    )
    added = [spark.read.parquet(f"{stored}/{name}").columns for name in set(os.listdir(stored)) - before]
    assert added == [["order_id", "order_revenue"]]


def test_clean_orders_leave_the_quarantine_empty(spark, scratch_dir):
    tables = edge_tables(spark)
    land(tables.shop_orders.where("order_id = 'o01'"), f"{scratch_dir}/landing")
    clean, bad = f"{scratch_dir}/clean", f"{scratch_dir}/bad"
    streams.stream_quarantine_orders(
        spark, f"{scratch_dir}/landing", tables.customers, clean, bad, f"{scratch_dir}/checkpoint"
    )
    quarantined = streams.read_quarantine(spark, bad)
    assert quarantined.columns == ["order_id", "reason"] and quarantined.collect() == []
    assert spark.read.parquet(clean).count() == 1


def test_merge_rewrites_only_touched_buckets_and_can_be_repeated(spark, scratch_dir):
    tables, path = edge_tables(spark), f"{scratch_dir}/master"
    incremental.store_bucketed_master(tables, path, orders_per_bucket=2)

    def files() -> set[str]:
        return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    before, rows = files(), incremental.read_master(spark, path).collect()
    late = tables.shop_orders.where("order_id = 'o01'").withColumn("order_status", F.lit("canceled"))
    batch = OrderTables(late, tables.customers, tables.order_items, tables.order_payments, tables.order_reviews)
    want = [tuple("canceled" if row.order_id == "o01" and v == "delivered" else v for v in row) for row in rows]
    for _ in range(2):
        merged = incremental.upsert_orders_master(batch, path)
        assert normalized(merged.collect()) == normalized(want)
    kept = {os.path.dirname(f) for f in before & files()}
    assert len({os.path.dirname(f) for f in before} - kept) == 1


def test_revenue_per_cohort_member(spark):
    day = dt.datetime(2021, 1, 31)
    rows = [("a", "o1", day, 10), ("a", "o2", day, None), ("a", "o3", dt.datetime(2021, 2, 1), 5), ("b", "o4", day, 3)]
    orders = spark.createDataFrame(
        rows, "customer_unique_id string, order_id string, order_purchase_ts timestamp_ntz, order_revenue int"
    ).withColumn("order_revenue", F.col("order_revenue").cast("decimal(28,2)"))
    got = {row[1]: tuple(row)[2:] for row in cohorts.cohort_revenue(orders).collect()}
    assert got == {0: (3, 13, 6.5), 1: (1, 5, 2.5)}
