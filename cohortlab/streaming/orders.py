"""Structured Streaming jobs that keep order reports current as orders arrive.

Orders arrive as Parquet files in a landing folder and are read in file order. The
same order may be delivered more than once and late orders can belong to any past
month, so no event-time watermark is used to drop rows. Repeated deliveries are removed
with ``dropDuplicates`` and reports are streaming aggregates; the state of both is
partitioned by key across the cluster and checkpointed. A batch therefore costs what
its own orders cost: no job reads earlier orders again, and each writes only what the
batch changed. Writes replace whole partitions, so a replay after a failure gives the
same files.

Item rollups are computed once when the query starts; every batch reads the figures it
needs of them. The reports that static inputs feed equal the batch reports over the whole
tables once the stream has consumed every file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlab.functions.arithmetic import cents
from cohortlab.functions.timestamps import parse_day_month_year
from cohortlab.operators import revenue
from cohortlab.operators.customers import PERSON, TS
from cohortlab.operators.master import EXCLUDED_STATUSES, item_rollup
from cohortlab.operators.quality import quarantine_reason
from cohortlab.plans.storage import materialize
from cohortlab.sources.tables import SCHEMAS

QUARANTINE = "batch_id bigint, order_id string, reason string"
SALES = "month_key int, total_orders bigint, cents bigint, with_revenue bigint"
BUYERS = "month_key int, unique_customers bigint"
PERSON_FIGURES = f"batch_id bigint, {PERSON} string, first_order_date timestamp_ntz, num_orders bigint"
COHORT_CELLS = "batch_id bigint, cohort_index int, month_number int, num_customers bigint"


def order_stream(spark: SparkSession, landing: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the order files of ``landing`` in arrival order; a backlog is taken in parts."""
    return (
        spark.readStream.schema(SCHEMAS["shop_orders"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _replace_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Overwrite only the partitions present in ``df`` (idempotent on replay)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; empty before a batch has written any row."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _valid(status: F.Column) -> F.Column:
    return status.isNotNull() & ~status.isin(*EXCLUDED_STATUSES)


def _month_number(ts: F.Column) -> F.Column:
    """``year * 12 + month - 1`` of a time, -1 when unparsed: an integer partition key."""
    return F.coalesce(F.year(ts) * 12 + F.month(ts) - 1, F.lit(-1)).cast("int")


# -- de-duplicated orders ----------------------------------------------------------


def stream_dedup_orders(
    spark: SparkSession, landing: str, sink: str, checkpoint: str
) -> StreamingQuery:
    """Append each distinct order once to the Parquet table at ``sink``."""
    distinct = order_stream(spark, landing).dropDuplicates(["order_id"])
    writer = distinct.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint)


# -- validation --------------------------------------------------------------------


def stream_quarantine_orders(
    spark: SparkSession,
    landing: str,
    customers: DataFrame,
    clean_sink: str,
    quarantine_sink: str,
    checkpoint: str,
) -> StreamingQuery:
    """Route each distinct order to the clean table or, with a reason, to quarantine."""
    known = customers.select("customer_id").distinct().withColumn("has_customer", F.lit(True))
    checked = (
        order_stream(spark, landing)
        .dropDuplicates(["order_id"])
        .join(known, "customer_id", "left")
        .withColumn("order_purchase_ts", parse_day_month_year(F.col("order_purchase_timestamp")))
        .withColumn("reason", quarantine_reason())
        .drop("has_customer", "order_purchase_ts")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        _replace_partitions(
            rows.where(F.col("reason").isNull()).drop("reason"), clean_sink, "batch_id"
        )
        _replace_partitions(
            rows.where(F.col("reason").isNotNull()).select("order_id", "reason", "batch_id"),
            quarantine_sink,
            "batch_id",
        )
        rows.unpersist()

    return _run(checked.writeStream.foreachBatch(write_batch), checkpoint)


def read_quarantine(spark: SparkSession, quarantine_sink: str) -> DataFrame:
    """The quarantined orders and their reasons; none if every order was clean."""
    return _read_stored(spark, quarantine_sink, QUARANTINE).select("order_id", "reason")


# -- monthly revenue -----------------------------------------------------------------


def _valid_orders(orders: DataFrame, people: DataFrame, *columns: str) -> DataFrame:
    """Streamed orders that count, with their person, parsed time and further ``columns``."""
    parsed = parse_day_month_year(F.col("order_purchase_timestamp"))
    return (
        orders.where(_valid(F.col("order_status")))
        .join(people, "customer_id")
        .select("order_id", PERSON, parsed.alias(TS), *columns)
    )


def stream_monthly_revenue(
    spark: SparkSession,
    landing: str,
    customers: DataFrame,
    order_items: DataFrame,
    result: str,
    checkpoint: str,
) -> list[StreamingQuery]:
    """Keep the monthly revenue figures below ``result`` current as orders stream in.

    One query totals the distinct orders of each month, another counts the distinct
    buyers; each batch replaces the months it changed. The second runs after the first,
    so after a stop between them a month's buyers catch up with the next run. Both read
    ``customers`` in each batch, so it should be a stored table.
    """
    items = materialize(item_rollup(order_items).select("order_id", "order_revenue"))
    people = customers.select("customer_id", PERSON)
    month = _month_number(F.col(TS)).alias("month_key")
    revenue_cents = cents(F.col("order_revenue"))
    # Distinct orders already lie by order_id, so they meet their items before their customers.
    priced = order_stream(spark, landing).dropDuplicates(["order_id"]).join(items, "order_id", "left")
    sales = (
        _valid_orders(priced, people, "order_revenue")
        .groupBy(month)
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum(revenue_cents).alias("cents"),
            F.count(revenue_cents).alias("with_revenue"),
        )
    )
    buyers = (
        _valid_orders(order_stream(spark, landing), people)
        .select(month, PERSON)
        .dropDuplicates()
        .groupBy("month_key")
        .agg(F.count(PERSON).alias("unique_customers"))
    )

    def keep(totals: DataFrame, name: str) -> StreamingQuery:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            _replace_partitions(batch, f"{result}/{name}", "month_key")

        writer = totals.writeStream.outputMode("update").foreachBatch(write_batch)
        return _run(writer, f"{checkpoint}/{name}")

    return [keep(sales, "sales"), keep(buyers, "buyers")]


def read_monthly_result(spark: SparkSession, result: str) -> DataFrame:
    """The streamed monthly revenue report in the batch report's columns."""
    sales = _read_stored(spark, f"{result}/sales", SALES)
    buyers = _read_stored(spark, f"{result}/buyers", BUYERS)
    key = F.col("month_key")
    label = F.format_string("%04d-%02d", F.floor(key / 12), key % 12 + 1)
    months = sales.join(buyers, "month_key", "left").withColumns(
        {
            "order_month": F.when(key >= 0, label),
            "unique_customers": F.coalesce("unique_customers", F.lit(0)),
        }
    )
    return revenue.monthly_figures(months)


# -- per-person first purchase and order count -----------------------------------------


def stream_customer_orders(
    spark: SparkSession, landing: str, customers: DataFrame, result: str, checkpoint: str
) -> StreamingQuery:
    """Maintain each person's first purchase time and valid order count at ``result``.

    The figures are a streaming aggregation with one state per person. Each batch adds
    the new figures of the persons it changed, in a partition of its own; the newest
    ones count. The table never has more rows than orders have arrived.
    """
    people = materialize(customers.select("customer_id", PERSON))
    per_person = (
        _valid_orders(order_stream(spark, landing).dropDuplicates(["order_id"]), people)
        .groupBy(PERSON)
        .agg(F.min(TS).alias("first_order_date"), F.count("order_id").alias("num_orders"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _replace_partitions(batch.withColumn("batch_id", F.lit(batch_id)), result, "batch_id")

    writer = per_person.writeStream.outputMode("update").foreachBatch(write_batch)
    return _run(writer, checkpoint)


def read_customer_orders_result(spark: SparkSession, result: str) -> DataFrame:
    """The newest figures of each person: first times only fall and counts only grow."""
    return (
        _read_stored(spark, result, PERSON_FIGURES)
        .groupBy(PERSON)
        .agg(F.min("first_order_date").alias("first_order_date"), F.max("num_orders").alias("num_orders"))
    )


# -- cohort counts ------------------------------------------------------------------


def _contributions(months: F.Column, sign: int) -> F.Column:
    """(cohort, offset, +-1) entries of one person's active-month set."""
    first = F.array_min(months)
    return F.transform(
        months,
        lambda m: F.struct(
            first.alias("cohort_index"), (m - first).alias("month_number"), F.lit(sign).alias("n")
        ),
    )


def stream_cohort_counts(
    spark: SparkSession, landing: str, customers: DataFrame, history: str, checkpoint: str
) -> StreamingQuery:
    """Maintain cohort counts as orders stream in; version ``N`` is written per batch.

    Active (person, month) pairs are de-duplicated in state and gathered per person, each
    with the time of the batch that brought it (a set bounded by the months of history).
    The pairs of other batches are the person's months before it, so a late order
    that moves a person to an earlier cohort retracts all their old cells. Batch ``N``
    writes the counts before it plus its changes under ``history/batch_id=N``; a replay
    keeps the batch's time and rewrites the same version.
    """
    people = materialize(customers.select("customer_id", PERSON))
    now = F.current_timestamp()  # one time for the whole batch
    pairs = (
        _valid_orders(order_stream(spark, landing), people)
        .where(F.col(TS).isNotNull())
        .select(PERSON, _month_number(F.col(TS)).alias("month"))
        .dropDuplicates()
        .withColumn("since", now)
    )
    changes = (
        pairs.groupBy(PERSON)
        .agg(F.collect_set(F.struct("month", "since")).alias("active"))
        .withColumn("now", now)
        .select(
            F.filter("active", lambda pair: pair["since"] != F.col("now"))["month"].alias("old_months"),
            F.col("active.month").alias("new_months"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        entries = batch.select(
            F.explode(
                F.concat(
                    _contributions(F.col("old_months"), -1),
                    _contributions(F.col("new_months"), 1),
                )
            ).alias("e")
        ).select("e.*")
        delta = entries.groupBy("cohort_index", "month_number").agg(F.sum("n").alias("n"))
        earlier = _read_stored(spark, history, COHORT_CELLS).where(F.col("batch_id") < batch_id)
        latest = earlier.agg(F.max("batch_id")).first()[0]
        previous = earlier.where(F.col("batch_id") == F.lit(latest)).select(
            "cohort_index", "month_number", F.col("num_customers").alias("n")
        )
        counts = (
            previous.unionByName(delta)
            .groupBy("cohort_index", "month_number")
            .agg(F.sum("n").alias("num_customers"))
            .where(F.col("num_customers") != 0)
            .withColumn("batch_id", F.lit(batch_id))
        )
        _replace_partitions(materialize(counts), history, "batch_id")

    return _run(changes.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_cohort_counts_result(spark: SparkSession, history: str) -> DataFrame:
    """The latest version of the streamed cohort counts, as ``cohort_counts`` rows."""
    versions = _read_stored(spark, history, COHORT_CELLS)
    latest = versions.agg(F.max("batch_id")).scalar()
    current = versions.where(F.col("batch_id") == latest)
    cohort = F.make_date(
        (F.col("cohort_index") / 12).cast("int"), F.pmod("cohort_index", F.lit(12)) + 1, F.lit(1)
    )
    return current.select(
        cohort.alias("cohort_month"),
        F.col("month_number").cast("int"),
        F.col("num_customers").cast("long"),
    )
