"""Sort keys for "first" and "latest" order of a person.

A person's orders are ranked by purchase time with unparsed (NULL) times counting
earliest, and ties broken by ``order_id``. Packing that rule into one struct lets an
aggregate such as ``min_by``/``max_by`` pick the first or latest order: aggregates
combine partially on the map side, so a person with a huge number of orders never
gathers them in one task, unlike a window ranking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands in for a NULL time inside sort keys; every parsed time sorts after it.
EARLIEST_TIME = "0001-01-01 00:00:00"


def purchase_order_key(ts: Column, order_id: Column) -> Column:
    """Struct that sorts orders by time (NULL first), then by ``order_id``."""
    return F.struct(
        ts.isNotNull().alias("has_time"),
        F.coalesce(ts, F.lit(EARLIEST_TIME).cast("timestamp_ntz")).alias("time"),
        order_id.alias("order_id"),
    )
