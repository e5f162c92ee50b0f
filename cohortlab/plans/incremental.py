"""Incremental maintenance: merge order batches into a stored master, restate reports.

The stored master is partitioned into hash buckets of ``order_id``, as many as its size
asks for when it is first stored, so a bucket has about the same size in a small and in a
large table. Merging a batch builds master rows for the batch's orders only (their
rollups come from the batch's own items, payments and reviews) and compares them with the
stored ones. Only buckets with new or changed orders are rewritten: each is read, stripped of
the replaced orders, extended with the new rows, materialised and written back with a
dynamic partition overwrite. Merging the same batch twice changes nothing.

The months that a merge affects are stored before it, and removed from that list when the
report has been restated. So a run that stops in between is made good by the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.timestamps import month_label
from cohortlab.operators import master, revenue
from cohortlab.operators.customers import TS
from cohortlab.plans.storage import materialize
from cohortlab.sources.tables import OrderTables

# Columns that say in which bucket, of how many, a row is stored.
LAYOUT = ("buckets", "bucket")
STORED_SCHEMA = f"{master.MASTER_SCHEMA}, buckets int, bucket int"
REPORT_SCHEMA = (
    "order_month string, total_orders bigint, unique_customers bigint, total_revenue double, avg_order_value double"
)


def _in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
    return rows.withColumns({"buckets": F.lit(buckets), "bucket": bucket})


def store_bucketed_master(
    tables: OrderTables, path: str, orders_per_bucket: int = 500_000
) -> DataFrame:
    """Build the master from ``tables`` and store it at ``path`` in order-id buckets.

    Store it anew when merges have made it many times larger.
    """
    rows = materialize(master.orders_master(tables))
    buckets = 1 + rows.count() // orders_per_bucket
    _in_buckets(rows, buckets).write.mode("overwrite").partitionBy(*LAYOUT).parquet(path)
    return read_master(tables.shop_orders.sparkSession, path)


def _read_buckets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """The stored master in its consolidated columns."""
    return _read_buckets(spark, path).select(*master.MASTER_COLUMNS)


def batch_changes(batch: OrderTables, path: str) -> DataFrame:
    """(new, old) for each order of ``batch`` that the master at ``path`` lacks or has otherwise.

    Both are whole master rows; ``old`` is NULL for a new order.
    """
    stored = _read_buckets(batch.shop_orders.sparkSession, path)
    layout = stored.select("buckets").first()  # a master without orders has one bucket
    rows = materialize(_in_buckets(master.orders_master(batch), layout[0] if layout else 1))
    touched = [row[0] for row in rows.select("bucket").distinct().collect()]
    old = stored.where(F.col("bucket").isin(touched)).select(
        F.col("order_id").alias("old_id"), F.struct(*master.MASTER_COLUMNS, *LAYOUT).alias("old")
    )
    return materialize(
        rows.select("order_id", F.struct(*master.MASTER_COLUMNS, *LAYOUT).alias("new"))
        .join(old, F.col("order_id") == F.col("old_id"), "left")
        .where(~F.col("new").eqNullSafe(F.col("old")))
        .select("new", "old")
    )


def apply_changes(changes: DataFrame, path: str) -> None:
    """Rewrite the buckets of the master at ``path`` that ``changes`` falls in.

    An order in ``changes`` replaces its stored row; new orders are added; others stay.
    """
    new = changes.select("new.*")
    touched = [row[0] for row in new.select("bucket").distinct().collect()]
    if not touched:
        return
    stored = _read_buckets(changes.sparkSession, path).where(F.col("bucket").isin(touched))
    merged = materialize(stored.join(new.select("order_id"), "order_id", "left_anti").unionByName(new))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LAYOUT)
        .parquet(path)
    )


def upsert_orders_master(batch: OrderTables, path: str) -> DataFrame:
    """Merge ``batch`` into the stored master and return the stored master."""
    apply_changes(batch_changes(batch, path), path)
    return read_master(batch.shop_orders.sparkSession, path)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _months_to_restate(spark: SparkSession, path: str) -> DataFrame:
    """Months of merges that no restated report has taken up yet."""
    try:
        return spark.read.schema("order_month string").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "order_month string")


def restate_monthly_revenue(
    batch: OrderTables, master_path: str, report_path: str
) -> DataFrame:
    """Merge ``batch``, recompute only the months it affects, keep the report whole.

    Affected months are those of every new or changed order, before and after the merge,
    those that a stopped run left behind, and those that the report lacks.
    Returns the recomputed rows whose values were added or changed (``changed`` =
    true) and rewrites the stored report (one row per month, a small table) so that
    it equals a full recomputation. The list of affected months is kept beside the report.
    """
    spark = batch.shop_orders.sparkSession
    list_path = f"{report_path.rstrip('/')}_months_to_restate"
    changes = batch_changes(batch, master_path)
    times = F.explode(F.array(f"new.{TS}", F.when(F.col("old").isNotNull(), F.col(f"old.{TS}")).otherwise(F.col(f"new.{TS}"))))
    months = changes.select(times.alias("at")).select(month_label(F.col("at")).alias("order_month"))
    waiting = materialize(months.union(_months_to_restate(spark, list_path)).distinct())
    waiting.write.mode("overwrite").parquet(list_path)
    apply_changes(changes, master_path)

    valid = master.valid_orders(read_master(spark, master_path))
    month_of = month_label(F.col(TS))
    stored = spark.read.schema(REPORT_SCHEMA).parquet(report_path)
    held = valid.select(month_of.alias("order_month")).distinct()
    lacking = held.join(
        stored.select(F.col("order_month").alias("_month")), _same(F.col("order_month"), F.col("_month")), "left_anti"
    )
    affected = materialize(waiting.union(lacking).distinct().withColumnRenamed("order_month", "affected_month"))
    in_affected = valid.join(affected, _same(month_of, F.col("affected_month")), "left_semi")
    fresh = materialize(revenue.monthly_revenue(in_affected))

    previous = stored.select(*[F.col(c).alias(f"old_{c}") for c in revenue.MONTHLY_COLUMNS])
    differs = fresh.join(
        previous,
        [_same(F.col(c), F.col(f"old_{c}")) for c in revenue.MONTHLY_COLUMNS],
        "left_anti",
    )
    changed = materialize(differs.withColumn("changed", F.lit(True)))

    untouched = stored.join(
        affected, _same(F.col("order_month"), F.col("affected_month")), "left_anti"
    )
    report = materialize(untouched.unionByName(fresh))
    report.coalesce(1).write.mode("overwrite").parquet(report_path)
    waiting.limit(0).write.mode("overwrite").parquet(list_path)
    return changed


def store_monthly_revenue(valid: DataFrame, report_path: str) -> DataFrame:
    """Store the monthly revenue report of ``valid`` (replacing it)."""
    revenue.monthly_revenue(valid).coalesce(1).write.mode("overwrite").parquet(report_path)
    return valid.sparkSession.read.parquet(report_path)
