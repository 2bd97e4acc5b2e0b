"""Stored batches of a stream: every event is handled once, and a replayed batch sees the same past."""

from __future__ import annotations

import datetime as dt
import tempfile

from shopframe.streaming.common import each_once

T0 = dt.datetime(2025, 3, 1, 8, 0)


def test_events_are_handled_once_in_any_order_of_files(spark):
    # Ids and times are made up: batch 1 is older than batch 0 and repeats one of its events.
    batches = [[(3, T0), (4, T0 + dt.timedelta(days=9)), (4, T0 + dt.timedelta(days=9))],
               [(1, T0 - dt.timedelta(days=90)), (3, T0)], [(4, T0 + dt.timedelta(days=9)), (5, T0)]]
    handled = {}
    sink = each_once(spark, tempfile.mkdtemp(prefix="shopframe-seen-"), "id", "at",
                     lambda fresh, n: handled.update({n: sorted(r.id for r in fresh.collect())}))
    for n in (0, 1, 2, 1):  # the last one replays batch 1
        sink(spark.createDataFrame(batches[n], "id long, at timestamp"), n)
    assert handled == {0: [3, 4], 1: [1], 2: [5]}
