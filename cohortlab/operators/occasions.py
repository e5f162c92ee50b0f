"""Orders that a person placed shortly after each other, joined into one purchase occasion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.ordering import purchase_order_key
from cohortlab.functions.timestamps import seconds_between
from cohortlab.operators.customers import PERSON, TS
from cohortlab.operators.master import MONEY_SUM
from cohortlab.operators.sequence import running_sums, sequence_numbers


def purchase_occasions(valid: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """One row per person and occasion, numbered from 1.

    An order placed less than ``max_gap_hours`` after the person's previous one belongs to the same
    occasion, however long that has lasted. Orders without a readable time are left out. A
    person who truly came back has a second occasion; split orders alone do not make one.
    """
    orders = valid.where(F.col(TS).isNotNull()).select(PERSON, "order_id", TS, "order_revenue")
    key = purchase_order_key(F.col(TS), F.col("order_id"))
    numbered = sequence_numbers(orders, key, group=PERSON, carry=[TS], seq_col="nth")
    waited = seconds_between(F.col(f"prev_{TS}"), F.col(TS))
    begins = (F.col("nth") == 1) | (waited >= max_gap_hours * 3600)
    placed = running_sums(numbered.withColumn("occasion_no", begins.cast("int")), key, PERSON, ["occasion_no"])
    return placed.groupBy(PERSON, F.col("occasion_no").cast("int").alias("occasion_no")).agg(
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("order_revenue").cast(MONEY_SUM).alias("revenue"),
    )
