"""Listener summaries and recommendations on made-up plays."""

import datetime as dt
from random import Random

from lakestar.operators.loads import TableStore
from lakestar.plans.listening import activity, listeners

DAY_MS = 86_400_000


def log_of(spark, rows):
    """Plays from (user, ts, artist)."""
    plays = [("NextSong", i // 7, i % 7, str(u), ts, a, 60.0) for i, (u, ts, a) in enumerate(rows)]
    return spark.createDataFrame(plays, "page string, sessionId long, itemInSession int, userId string, ts long, artist string, length double")


def test_any_span_is_counted_from_daily_summaries(spark, tmp_out):
    rng = Random(2)
    seen = {d: {rng.randrange(30_000) for _ in range(6000)} for d in range(5)}
    log = log_of(spark, [(u, d * DAY_MS + u, "a") for d, users in seen.items() for u in users])
    store = TableStore(spark, tmp_out)
    listeners.store_days(store, log)
    # one day comes again with other users, and only that day changes
    seen[2] = set(range(40_000, 41_000))
    days = listeners.store_days(store, log_of(spark, [(u, 2 * DAY_MS, "a") for u in seen[2]]))
    assert days.count() == 5
    for first, last in ((0, 0), (2, 2), (1, 3), (0, 4)):
        start = dt.date(1970, 1, 1)
        found = listeners.listeners_between(days, start + dt.timedelta(first), start + dt.timedelta(last)).first()[0]
        exact = len(set().union(*(seen[d] for d in range(first, last + 1))))
        assert abs(found - exact) <= 0.02 * exact
    assert listeners.listeners_between(days, dt.date(2000, 1, 1), dt.date(2001, 1, 1)).first()[0] == 0


def test_a_pause_of_exactly_half_an_hour_does_not_end_a_visit(spark):
    half, hour = 1_800_000, 3_600_000
    times = [hour - 1000, hour - 1000 + half, hour - 1000 + 2 * half + 1]
    found = activity.visits(log_of(spark, [(1, t, "a") for t in times]))
    assert sorted(r.events for r in found.collect()) == [1, 2]
