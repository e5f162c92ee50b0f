"""Overdue hand-overs: made-up events in time order, cut into batches in several ways."""

from __future__ import annotations

import datetime as dt
import random
from unittest.mock import Mock

import pandas as pd
import pytest

from cohortlab.streaming.handovers import EVENTS, _watch, stream_overdue_handovers

START = dt.datetime(2023, 1, 1)


def minute(n: int) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


@pytest.fixture(scope="module")
def cases():
    """Orders placed, handed over and due in any order of time; some events come twice."""
    picks = random.Random(3)
    events, limits = [], []
    for k in range(60):
        placed, handed, due = (picks.randrange(40) for _ in range(3))
        for seller in range(1 + k % 2):
            limits.append((f"o{k}", f"s{seller}", minute(due + 3 * seller)))
        if k % 10:
            events.append((f"o{k}", "placed", minute(placed)))
        if k % 4:
            events.append((f"o{k}", "handed over", minute(handed)))
    events += [(f"unknown{k}", "placed", minute(k)) for k in range(3)]
    return sorted([*events, *events[::3]], key=lambda event: event[2]), limits


@pytest.mark.parametrize("cuts", [[], [10, 11, 12, 50], [60]])
def test_each_missed_limit_gives_one_alert(spark, scratch_dir, cases, cuts):
    events, limits = cases
    at = {(order_id, kind): when for order_id, kind, when in events}
    last = max(when for _, _, when in events)
    want = sorted(
        (order_id, seller, due) for order_id, seller, due in limits
        if (order_id, "placed") in at and due < last and not at.get((order_id, "handed over"), last + dt.timedelta(1)) <= due
    )
    table = spark.createDataFrame(limits, "order_id string, seller_id string, due_ts timestamp_ntz")
    paths = [f"{scratch_dir}/{name}" for name in ("landing", "alerts", "checkpoint")]
    for start, end in zip([0, *cuts], [*cuts, len(events)]):  # ties are cut apart as well
        spark.createDataFrame(events[start:end], EVENTS).coalesce(1).write.mode("append").parquet(paths[0])
        stream_overdue_handovers(spark, paths[0], table, *paths[1:])
    assert sorted(map(tuple, spark.read.parquet(paths[1]).collect())) == want


def test_orders_due_on_one_day_share_their_timers(spark, scratch_dir):
    """Made-up orders that all wait for their hand-over when the run ends."""
    count = 500
    limits = [(f"o{k}", "s", minute(600 + k)) for k in range(count)]
    nobody = ("o1", None, minute(600))  # an unknown seller gets no alert
    table = spark.createDataFrame([*limits, nobody], "order_id string, seller_id string, due_ts timestamp_ntz")
    paths = [f"{scratch_dir}/{name}" for name in ("landing", "alerts", "checkpoint")]

    def run(events):
        spark.createDataFrame(events, EVENTS).write.mode("append").parquet(paths[0])
        return stream_overdue_handovers(spark, paths[0], table, *paths[1:])

    state = run([(f"o{k}", "placed", minute(k)) for k in range(count)]).lastProgress["stateOperators"]
    waiting = [part["numRowsTotal"] for part in state if part["operatorName"] == "applyInPandasWithState"]
    assert 0 < waiting[0] < 20
    run([("o7", "handed over", minute(2000))])
    assert sorted(map(tuple, spark.read.parquet(paths[1]).collect())) == sorted(limits)


def test_a_group_without_alerts_returns_no_frame():
    order = {"order_id": ["o1"], "seller_id": ["s"], "due": [9], "placed": [True], "in_time": [False], "passed": [False]}
    state = Mock(exists=False, hasTimedOut=False, getCurrentWatermarkMs=lambda: 5)
    assert list(_watch((0, 0), iter([pd.DataFrame(order)]), state)) == []
    state.update.assert_called_once_with((["o1"], ["s"], [9], [True], [False]))
    state.setTimeoutTimestamp.assert_called_once_with(9)
