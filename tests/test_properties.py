"""Properties on random small inputs: folding a step day by day, in any
order and with repeats, equals the one-pass backfill; an SCD history
expands back to its snapshots."""

import datetime as dt
import random

import pytest

from chronofold.operators import activity, scd

D0 = dt.date(2023, 1, 27)


def _events(spark, seed):
    # Random made-up (user, day) events over ten days crossing a month end,
    # with repeats and one user far more active than the rest.
    rng = random.Random(seed)
    rows = []
    for _ in range(120):
        user = 1 if rng.random() < 0.4 else rng.randint(2, 9)
        rows.append((user, D0 + dt.timedelta(days=rng.randint(0, 9))))
    return spark.createDataFrame(rows, "user_id long, event_date date")


@pytest.mark.parametrize("seed", [1, 2])
def test_datelist_steps_equal_backfill(spark, seed):
    events = _events(spark, seed)
    days = [D0 + dt.timedelta(days=i) for i in range(10)]
    state = spark.createDataFrame([], "user_id string, dates_active array<date>")
    for day in days + [days[4]]:
        today = activity.daily_active(events, "user_id", "event_date", day).select("user_id")
        state = activity.datelist_step(state, today, day).select("user_id", "dates_active").checkpoint()
    folded = {r.user_id: tuple(r.dates_active) for r in state.collect()}
    back = activity.datelist_backfill(events, "user_id", "event_date", days[0], days[-1])
    last = {r.user_id: tuple(r.dates_active) for r in back.where(back.date == days[-1]).collect()}
    assert folded == last


def test_scd_history_expands_back(spark):
    rng = random.Random(7)
    rows = []
    for key in "abcdef":
        for period in range(1, 13):
            if rng.random() < 0.85:
                rows.append((key, period, rng.choice(["x", "y", None])))
    snaps = spark.createDataFrame(rows, "k string, p int, v string")
    hist = scd.scd2_backfill(snaps, ["k"], "p", ["v"], 12, "s", "e", "asof")
    issues = scd.expand_check(hist, snaps, ["k"], "p", ["v"], "s", "e")
    assert issues.count() == 0
