"""Batch runs that store their results: the order fact, checks, exports, dashboards.

The order fact is the one large intermediate every report reads. ``store_master``
writes it once, and every later report reads only the columns it needs from there.
Reports are written as Parquet tables (small ones as single files) and, for the
dashboard, as CSV folders that are read back with declared types.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.functions.ordering import purchase_order_key
from cohortlab.functions.timestamps import month_start
from cohortlab.operators import (
    cohorts,
    customers,
    master,
    overlaps,
    quality,
    reconciliation,
    revenue,
    reviews,
    rfm,
    trials,
)
from cohortlab.operators.customers import PERSON
from cohortlab.operators.master import MONEY_SUM
from cohortlab.plans.storage import default_destination, materialize, write_table
from cohortlab.sources.files import (
    default_manifest,
    load_raw_tables,
    read_report_csv,
    write_report_csv,
)
from cohortlab.sources.tables import RAW_TABLES, SCHEMAS, OrderTables, read_order_tables, read_table

# -- the stored order fact -------------------------------------------------------


def store_master(tables: OrderTables, path: str) -> DataFrame:
    """Write the order fact to ``path`` (replacing it) and return the stored table.

    Rows stay where the last join left them, by ``order_id``, so a person with very many
    orders does not end in one task or file.
    """
    return write_table(master.orders_master(tables), path)


def build_orders_master(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Consolidate the raw tables under ``folder`` into a stored order fact."""
    path = dest or default_destination(spark, folder, "orders_master")
    return store_master(read_order_tables(spark, folder), path)


# -- checks ----------------------------------------------------------------------


def raw_data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Known defects of the raw tables under ``folder``, one count per table and check."""
    names = [
        "shop_orders",
        "customers",
        "order_items",
        "order_payments",
        "order_reviews",
        "products",
        "category_translation",
    ]
    return quality.raw_data_quality_report(*(read_table(spark, folder, n) for n in names))


def quarantine_bad_orders(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Store clean orders and quarantined orders (with reason) as two tables.

    Returns the stored quarantine table.
    """
    base = dest or default_destination(spark, folder, "quarantine")
    split = materialize(
        quality.split_orders(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "customers"))
    )
    write_table(split.where(F.col("reason").isNull()).drop("reason"), f"{base}/clean_orders")
    return write_table(
        split.where(F.col("reason").isNotNull()).select("order_id", "reason"),
        f"{base}/quarantined_orders",
    )


def reconcile_payments(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Store the orders whose payments do not match their items, replacing the earlier list."""
    found = reconciliation.reconcile_payments(
        master.orders_master(read_order_tables(spark, folder)), read_table(spark, folder, "order_items")
    )
    return write_table(found, dest or default_destination(spark, folder, "unreconciled_orders"))


def win_back_trial(
    spark: SparkSession, folder: str, dest: str | None = None, seed: int = 1
) -> DataFrame:
    """Draw and store the groups of a win-back campaign, for comparison once it has run."""
    valid = master.valid_orders(master.orders_master(read_order_tables(spark, folder)))
    candidates = rfm.win_back_candidates(rfm.rfm_segments(valid))
    return write_table(
        trials.win_back_trial(candidates, seed), dest or default_destination(spark, folder, "win_back_trial")
    )


def shared_buyers(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Store a summary of the buyers of each month and category, and compare them pair by pair."""
    valid = materialize(master.valid_orders(master.orders_master(read_order_tables(spark, folder))))
    items, products = (read_table(spark, folder, name) for name in ("order_items", "products"))
    sketches = write_table(
        overlaps.buyer_sketches(valid, items, products), dest or default_destination(spark, folder, "buyer_sketches")
    )
    return overlaps.shared_buyers(sketches)


def load_tables(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Load the eight raw tables under ``folder`` into stored tables at ``dest``."""
    target = dest or default_destination(spark, folder, "raw")
    return load_raw_tables(spark, default_manifest(folder), target)


def load_and_profile(spark: SparkSession, manifest: Mapping[str, str], dest: str) -> DataFrame:
    """Load the files a manifest lists into stored tables; one row per stored column.

    Tables without declared schema are loaded as text. A missing file gives no rows.
    """
    report = load_raw_tables(spark, manifest, dest)
    loaded = [row.table_name for row in report.where("status = 'loaded'").collect()]
    profiles = [
        quality.column_profile(spark.read.parquet(f"{dest.rstrip('/')}/{name}"), name) for name in loaded
    ]
    return reduce(DataFrame.union, profiles, spark.createDataFrame([], quality.PROFILE_COLUMNS))


# -- reports ---------------------------------------------------------------------

# Declared column types of the exported CSV reports, used to read them back.
REPORT_SCHEMAS: dict[str, str] = {
    "monthly_revenue": "order_month string, total_orders bigint, unique_customers bigint, "
    "total_revenue double, avg_order_value double",
    "repeat_split": "customer_type string, num_customers bigint, pct_of_customers double",
    "rfm_segments": "customer_unique_id string, recency_days double, frequency bigint, "
    "monetary decimal(28,2), R_score int, M_score int, is_repeat boolean, segment string",
    "rfm_summary": "segment string, num_customers bigint, avg_monetary double, "
    "avg_recency_days double, pct double",
    "cohort_sizes": "cohort_month date, cohort_size bigint",
    "retention_matrix": "cohort_month date, "
    + ", ".join(f"`{k}` double" for k in cohorts.DEFAULT_OFFSETS),
    "repeat_rate_by_review": "first_review_score int, num_customers bigint, "
    "repeat_customers bigint, repeat_rate_pct double",
}

# Reports written by many tasks in parallel; the others are single files.
PARALLEL_REPORTS = frozenset({"rfm_segments"})


def export_report_frames(valid: DataFrame) -> dict[str, DataFrame]:
    """The seven dashboard reports computed from the valid orders."""
    segments = materialize(rfm.rfm_segments(valid))
    counts = materialize(cohorts.cohort_counts(cohorts.cohort_activity(valid)))
    return {
        "monthly_revenue": revenue.monthly_revenue(valid),
        "repeat_split": customers.repeat_split(valid),
        "rfm_segments": segments,
        "rfm_summary": rfm.rfm_summary(segments),
        "cohort_sizes": cohorts.cohort_sizes(counts),
        "retention_matrix": cohorts.retention_matrix(counts, cohorts.DEFAULT_OFFSETS),
        "repeat_rate_by_review": reviews.repeat_rate_by_review(reviews.first_order_reviews(valid)),
    }


def write_exports(reports: Mapping[str, DataFrame], dest: str) -> DataFrame:
    """Write the seven reports as CSV folders under ``dest``; report their row counts.

    Counts are taken by reading each written folder back, so they describe what a
    consumer of the export sees.
    """
    spark = next(iter(reports.values())).sparkSession
    sizes = []
    for name, frame in reports.items():
        path = f"{dest.rstrip('/')}/{name}"
        write_report_csv(frame, path, single_file=name not in PARALLEL_REPORTS)
        back = read_report_csv(spark, path, StructType.fromDDL(REPORT_SCHEMAS[name]))
        sizes.append((name, back.count()))
    return spark.createDataFrame(sizes, "report string, num_rows bigint")


def _stored_valid(spark: SparkSession, folder: str, dest: str) -> DataFrame:
    stored = store_master(read_order_tables(spark, folder), f"{dest}/orders_master")
    return master.valid_orders(stored)


def export_reports(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Export the seven reports of the tables under ``folder`` as CSV folders."""
    base = dest or default_destination(spark, folder, "export")
    return write_exports(export_report_frames(_stored_valid(spark, folder, base)), f"{base}/reports")


def read_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read every exported report folder under ``folder`` with its declared types."""
    return {
        name: read_report_csv(spark, f"{folder.rstrip('/')}/{name}", StructType.fromDDL(ddl))
        for name, ddl in REPORT_SCHEMAS.items()
    }


def dashboard_charts(reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The data behind the five dashboard charts, from the exported reports alone."""
    long = cohorts.unpivot_matrix(reports["retention_matrix"], cohorts.DEFAULT_OFFSETS)
    return {
        "retention_heatmap": cohorts.retention_heatmap(long),
        "segment_ranking": rfm.segment_ranking(reports["rfm_summary"]),
        "revenue_trend": revenue.revenue_trend(reports["monthly_revenue"]),
        "repeat_share": reports["repeat_split"].select("customer_type", "pct_of_customers"),
        "review_repeat_rates": reviews.review_repeat_rates(reports["repeat_rate_by_review"]),
    }


def refresh_dashboard(spark: SparkSession, export_folder: str, dest: str) -> DataFrame:
    """Read an export back, store each chart's data as a table, report row counts."""
    sizes = []
    for name, frame in dashboard_charts(read_reports(spark, export_folder)).items():
        stored = write_table(frame, f"{dest.rstrip('/')}/{name}", single_file=True)
        sizes.append((name, stored.count()))
    return spark.createDataFrame(sizes, "chart string, num_rows bigint")


def dashboard_refresh(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Export the reports of ``folder``, then rebuild the five charts from the export."""
    base = dest or default_destination(spark, folder, "dashboard")
    write_exports(export_report_frames(_stored_valid(spark, folder, base)), f"{base}/reports")
    return refresh_dashboard(spark, f"{base}/reports", f"{base}/charts")


def customer_profile(valid: DataFrame) -> DataFrame:
    """One row per person: first purchase, orders, spend, cohort, segment, first review
    and the state of the latest order."""
    key = purchase_order_key(F.col("order_purchase_ts"), F.col("order_id"))
    persons = valid.groupBy(PERSON).agg(
        F.min("order_purchase_ts").alias("first_order_date"),
        F.count("order_id").alias("num_orders"),
        F.sum("order_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.min_by("review_score", key).alias("first_score"),
        F.max_by("customer_state", key).alias("customer_state"),
    )
    segments = rfm.rfm_segments(valid).select(PERSON, "segment")
    return persons.join(segments, PERSON, "left").select(
        PERSON,
        "first_order_date",
        "num_orders",
        "total_revenue",
        month_start(F.col("first_order_date")).alias("cohort_month"),
        "segment",
        F.rint("first_score").cast("int").alias("first_review_score"),
        "customer_state",
    )


def store_customer_profile(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Build the customer profile of ``folder`` and store it, replacing an earlier one."""
    base = dest or default_destination(spark, folder, "customer_profile")
    valid = _stored_valid(spark, folder, base)
    return write_table(customer_profile(valid), f"{base}/customer_profile")


# -- the whole run ---------------------------------------------------------------

REFRESH_OUTPUTS: tuple[str, ...] = (
    "monthly_revenue",
    "repeat_split",
    "mature_repeat_split",
    "rfm_segments",
    "rfm_summary",
    "cohort_counts",
    "cohort_sizes",
    "retention_matrix",
    "overall_retention",
    "first_order_reviews",
    "repeat_rate_by_review",
    "review_by_customer_type",
)

LARGE_OUTPUTS = frozenset({"rfm_segments", "first_order_reviews"})


def _store_reports(valid: DataFrame, dest: str) -> dict[str, DataFrame]:
    """Write every report as a table under ``dest``; return the stored tables.

    Reports that sum up another report read it as it is stored, so nothing is computed or written twice.
    """

    def store(name: str, frame: DataFrame) -> DataFrame:
        return write_table(frame, f"{dest}/{name}", single_file=name not in LARGE_OUTPUTS)

    segments = store("rfm_segments", rfm.rfm_segments(valid))
    counts = store("cohort_counts", cohorts.cohort_counts(cohorts.cohort_activity(valid)))
    firsts = store("first_order_reviews", reviews.first_order_reviews(valid))
    others = {
        "monthly_revenue": revenue.monthly_revenue(valid),
        "repeat_split": customers.repeat_split(valid),
        "mature_repeat_split": customers.mature_repeat_split(valid),
        "rfm_summary": rfm.rfm_summary(segments),
        "cohort_sizes": cohorts.cohort_sizes(counts),
        "retention_matrix": cohorts.retention_matrix(counts, cohorts.DEFAULT_OFFSETS),
        "overall_retention": cohorts.overall_retention(counts),
        "repeat_rate_by_review": reviews.repeat_rate_by_review(firsts),
        "review_by_customer_type": reviews.review_by_customer_type(firsts),
    }
    stored = {"rfm_segments": segments, "cohort_counts": counts, "first_order_reviews": firsts}
    return stored | {name: store(name, frame) for name, frame in others.items()}


def refresh_all(spark: SparkSession, manifest: Mapping[str, str], dest: str) -> DataFrame:
    """Raw files to stored tables, checks, stored master, every report, CSV export.

    Every output is replaced in full, so a rerun (or a restart after a stop) ends
    with identical tables. Returns one row per stored output with its row count.
    """
    base = dest.rstrip("/")
    load_raw_tables(spark, manifest, f"{base}/raw")
    raw = f"{base}/raw"
    checks = quality.raw_data_quality_report(
        *(
            spark.read.parquet(f"{raw}/{name}")
            for name in (
                "shop_orders",
                "customers",
                "order_items",
                "order_payments",
                "order_reviews",
                "products",
                "category_translation",
            )
        )
    )
    write_table(checks, f"{base}/raw_data_quality_report", single_file=True)
    tables = OrderTables(
        *(
            spark.read.parquet(f"{raw}/{name}")
            for name in ("shop_orders", "customers", "order_items", "order_payments", "order_reviews")
        )
    )
    stored = store_master(tables, f"{base}/orders_master")
    stored_reports = _store_reports(master.valid_orders(stored), f"{base}/reports")
    sizes = [("orders_master", stored.count()), *((name, stored_reports[name].count()) for name in REFRESH_OUTPUTS)]
    write_exports({name: stored_reports[name] for name in REPORT_SCHEMAS}, f"{base}/export")
    return spark.createDataFrame(sizes, "output string, num_rows bigint")


def refresh_all_reports(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """The whole batch run over the raw tables stored under ``folder``."""
    return refresh_all(
        spark, default_manifest(folder), dest or default_destination(spark, folder, "refresh")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

CUSTOMER_PROFILE_SQL = f"""WITH {rfm.SEGMENTS_CTES_SQL},
ranked AS (
    SELECT customer_unique_id, customer_state, review_score,
        row_number() OVER (PARTITION BY customer_unique_id
                           ORDER BY order_purchase_ts ASC NULLS FIRST, order_id) AS first_rn,
        row_number() OVER (PARTITION BY customer_unique_id
                           ORDER BY order_purchase_ts DESC NULLS LAST, order_id DESC) AS last_rn
    FROM valid
),
persons AS (
    SELECT customer_unique_id, min(order_purchase_ts) AS first_order_date,
        count(DISTINCT order_id) AS num_orders, sum(order_revenue) AS total_revenue
    FROM valid GROUP BY customer_unique_id
)
SELECT p.customer_unique_id, p.first_order_date, p.num_orders, p.total_revenue,
    date_trunc('month', p.first_order_date)::DATE AS cohort_month, s.segment,
    round_even(f.review_score, 0)::INTEGER AS first_review_score, l.customer_state
FROM persons p
LEFT JOIN segments s USING (customer_unique_id)
LEFT JOIN (SELECT * FROM ranked WHERE first_rn = 1) f USING (customer_unique_id)
LEFT JOIN (SELECT * FROM ranked WHERE last_rn = 1) l USING (customer_unique_id)"""


def _count_sql(label_column: str, queries: dict[str, str]) -> str:
    parts = [
        f"SELECT '{name}' AS {label_column}, (SELECT count(*) FROM ({sql})) AS num_rows"
        for name, sql in queries.items()
    ]
    return "\nUNION ALL\n".join(parts)


EXPORT_REPORTS_SQL = _count_sql(
    "report",
    {
        "monthly_revenue": revenue.MONTHLY_REVENUE_SQL,
        "repeat_split": customers.REPEAT_SPLIT_SQL,
        "rfm_segments": rfm.RFM_SEGMENTS_SQL,
        "rfm_summary": rfm.RFM_SUMMARY_SQL,
        "cohort_sizes": cohorts.COHORT_SIZES_SQL,
        "retention_matrix": cohorts.RETENTION_MATRIX_SQL,
        "repeat_rate_by_review": reviews.REPEAT_RATE_BY_REVIEW_SQL,
    },
)

DASHBOARD_REFRESH_SQL = _count_sql(
    "chart",
    {
        "retention_heatmap": cohorts.RETENTION_HEATMAP_SQL,
        "segment_ranking": rfm.SEGMENT_RANKING_SQL,
        "revenue_trend": revenue.REVENUE_TREND_SQL,
        "repeat_share": customers.REPEAT_SPLIT_SQL,
        "review_repeat_rates": reviews.REVIEW_REPEAT_RATES_SQL,
    },
)

REFRESH_ALL_REPORTS_SQL = _count_sql(
    "output",
    {
        "orders_master": "SELECT * FROM orders_master",
        "monthly_revenue": revenue.MONTHLY_REVENUE_SQL,
        "repeat_split": customers.REPEAT_SPLIT_SQL,
        "mature_repeat_split": customers.MATURE_REPEAT_SPLIT_SQL,
        "rfm_segments": rfm.RFM_SEGMENTS_SQL,
        "rfm_summary": rfm.RFM_SUMMARY_SQL,
        "cohort_counts": cohorts.COHORT_COUNTS_SQL,
        "cohort_sizes": cohorts.COHORT_SIZES_SQL,
        "retention_matrix": cohorts.RETENTION_MATRIX_SQL,
        "overall_retention": cohorts.OVERALL_RETENTION_SQL,
        "first_order_reviews": reviews.FIRST_ORDER_REVIEWS_SQL,
        "repeat_rate_by_review": reviews.REPEAT_RATE_BY_REVIEW_SQL,
        "review_by_customer_type": reviews.REVIEW_BY_CUSTOMER_TYPE_SQL,
    },
)

LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, 'loaded' AS status, count(*) AS num_rows, "
    f"{len(SCHEMAS[name])} AS num_columns FROM {name}"
    for name in RAW_TABLES
)
