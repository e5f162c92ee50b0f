"""Alerts for orders that a seller has not handed to the carrier by the shipping limit.

Orders and hand-overs arrive as events in time order. Each seller of an order is watched by an
event-time timer: when the stream's time passes the limit, the alert goes out, without waiting for
another event of that order. Only orders that still wait for their hand-over are kept. Orders that
fall due on the same day share timers, so that Python is called per group and not per order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortlab.functions.timestamps import parse_day_month_year
from cohortlab.operators.first_orders import TIMESTAMP_SQL

PLACED = "placed"
HANDED_OVER = "handed over"
EVENTS = "order_id string, kind string, event_ts timestamp_ntz"
ALERTS = "order_id string, seller_id string, due_ts timestamp_ntz"

#: Times are whole minutes. The stream's time lags behind the latest event by less than that, so
#: that events of the same minute are never late.
LAG = "1 second"

#: Groups that share the orders due on one day. Stored state depends on it.
GROUPS_PER_DAY = 4

_ORDER = ["order_id", "seller_id", "due"]
_STATE = (
    "order_id array<string>, seller_id array<string>, due array<bigint>, placed array<boolean>, in_time array<boolean>"
)


def shipping_limits(valid: DataFrame, order_items: DataFrame) -> DataFrame:
    """(order_id, seller_id, due_ts): the earliest readable limit of each seller in a valid order."""
    due = parse_day_month_year(F.col("shipping_limit_date"))
    limits = order_items.groupBy("order_id", "seller_id").agg(F.min(due).alias("due_ts"))
    return limits.where(F.col("due_ts").isNotNull()).join(valid.select("order_id"), "order_id")


def _watch(
    _: tuple[int, int], events: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Take up events of orders that fall due on the same day, or the passing of a limit among them.

    Kept are orders that wait for their hand-over, with a timer for the earliest limit, and the odd one
    that was handed over in time before it was placed. A hand-over after the limit changes nothing, so
    it is not kept. Groups are many and small, so sets of orders cost a fraction of data frame operations.
    """
    now = state.getCurrentWatermarkMs()
    placed, in_time, passed = set(), set(), set()
    if state.exists:
        *kept, were_placed, were_in_time = state.get
        orders = list(zip(*kept))
        placed.update(compress(orders, were_placed))
        in_time.update(compress(orders, were_in_time))
    for batch in () if state.hasTimedOut else events:
        orders = list(zip(*(batch[name].tolist() for name in _ORDER)))
        for found, name in ((placed, "placed"), (in_time, "in_time"), (passed, "passed")):
            found.update(compress(orders, batch[name].tolist()))
    unmet = placed - in_time
    overdue = [order for order in unmet if order in passed or order[2] < now]
    waiting, early = unmet.difference(overdue), in_time - placed
    if waiting or early:
        rows = [*((*order, True, False) for order in waiting), *((*order, False, True) for order in early)]
        state.update(tuple(map(list, zip(*rows))))
        if waiting:
            state.setTimeoutTimestamp(max(min(due for _, _, due in waiting), now))
    elif state.exists:
        state.remove()
    if overdue:
        yield pd.DataFrame(overdue, columns=_ORDER)


def stream_overdue_handovers(
    spark: SparkSession, landing: str, limits: DataFrame, sink: str, checkpoint: str
) -> StreamingQuery:
    """Append an alert to the Parquet table at ``sink`` for each limit that passes unmet.

    ``landing`` receives files of events (see ``EVENTS``), later ones never with earlier times, and
    ``limits`` is from ``shipping_limits``. A hand-over after the limit does not withdraw the alert, and repeated
    events raise no second one. All available files are taken up, then the query stops; the next run
    resumes from ``checkpoint``.
    """
    at, due = F.unix_millis("event_time"), F.unix_millis(F.col("due_ts").cast("timestamp"))
    placed, handed_over = (F.col("kind").eqNullSafe(kind) for kind in (PLACED, HANDED_OVER))
    by_limit, passed = (F.coalesce(test, F.lit(False)) for test in (at <= F.col("due"), at > F.col("due")))
    events = (
        spark.readStream.schema(EVENTS).parquet(landing)
        .select("order_id", "kind", F.col("event_ts").cast("timestamp").alias("event_time"))
        .withWatermark("event_time", LAG)
        .dropDuplicatesWithinWatermark(["order_id", "kind"])
        .join(limits.where(F.col("seller_id").isNotNull()).withColumn("due", due), "order_id")
        .select(
            *_ORDER, "event_time", placed.alias("placed"), (handed_over & by_limit).alias("in_time"),
            passed.alias("passed"), F.unix_date(F.col("due_ts").cast("date")).alias("day"),
            F.pmod(F.xxhash64("order_id"), F.lit(GROUPS_PER_DAY)).alias("part"),
        )
    )
    alerts = events.groupBy("day", "part").applyInPandasWithState(
        _watch, "order_id string, seller_id string, due bigint", _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    query = (
        alerts.select("order_id", "seller_id", F.timestamp_millis("due").cast("timestamp_ntz").alias("due_ts"))
        .writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


def order_events(shop_orders: DataFrame) -> DataFrame:
    """The events of ``shop_orders``: each order placed and handed over, where the time is readable."""
    times = {PLACED: "order_purchase_timestamp", HANDED_OVER: "order_delivered_carrier_date"}
    events = [
        F.struct(F.lit(kind).alias("kind"), parse_day_month_year(F.col(name)).alias("event_ts"))
        for kind, name in times.items()
    ]
    return shop_orders.select("order_id", F.inline(F.array(*events))).where(F.col("event_ts").isNotNull())


# Reference SQL (DuckDB) over the raw tables and ``valid``, the valid orders.
OVERDUE_HANDOVERS_SQL = f"""WITH times AS (
    SELECT DISTINCT order_id, {TIMESTAMP_SQL.replace("@T@", "order_purchase_timestamp")} AS placed,
        {TIMESTAMP_SQL.replace("@T@", "order_delivered_carrier_date")} AS handed_over
    FROM shop_orders
),
limits AS (
    SELECT order_id, seller_id, min({TIMESTAMP_SQL.replace("@T@", "shipping_limit_date")}) AS due_ts
    FROM order_items GROUP BY order_id, seller_id
)
SELECT order_id, seller_id, due_ts
FROM limits JOIN times USING (order_id) JOIN valid USING (order_id)
WHERE placed IS NOT NULL AND (handed_over IS NULL OR handed_over > due_ts)
    AND due_ts < (SELECT greatest(max(placed), max(handed_over)) FROM times)"""
