"""Reports for analysts against plain Python folds.  All purchases and messages are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from streamtables.plans import reports

FIRST = dt.date(2026, 3, 2)  # a Monday


def bought(spark, seed=1, n=400):
    rng = random.Random(seed)
    rows = [(f"c{int(rng.random() ** 2 * 40)}", FIRST + dt.timedelta(days=rng.randrange(28)), rng.choice(["tea", "Tea", "ä", "cup", "z", None])) for _ in range(n)]
    return rows, spark.createDataFrame(rows, "customerId string, day date, itemPurchased string")


def test_retention(spark):
    rows, df = bought(spark)
    weeks = defaultdict(set)
    for customer, day, _ in rows:
        weeks[customer].add(day - dt.timedelta(days=day.weekday()))
    want = defaultdict(int)
    for found in weeks.values():
        for week in found:
            want[min(found), week] += 1
    got = {(r.cohort, r.week): (r.customers, r.cohortSize, r.retention) for r in reports.customer_retention(df).collect()}
    assert got == {(c, w): (n, want[c, c], n / want[c, c]) for (c, w), n in want.items()}


def test_items_bought_together(spark):
    rows, df = bought(spark)
    baskets = defaultdict(set)
    for customer, day, item in rows:
        if item is not None:
            baskets[customer, day].add(item)
    single, pairs = defaultdict(int), defaultdict(int)
    for items in baskets.values():
        for item in items:
            single[item] += 1
        for pair in combinations(sorted(items), 2):
            pairs[pair] += 1
    got = {(r.itemA, r.itemB): (r.baskets, round(r.lift, 9)) for r in reports.items_bought_together(df).collect()}
    assert got == {(a, b): (n, round(n * len(baskets) / (single[a] * single[b]), 9)) for (a, b), n in pairs.items()}


def test_forecast_follows_weekdays_and_not_the_week_it_is_held_against(spark):
    units = lambda i: 40 if i % 7 == 5 else 10
    rows = [(FIRST + dt.timedelta(days=i), "tea", units(i)) for i in range(35)] + [(FIRST + dt.timedelta(days=34), None, 7)]
    schema = "day date, department string, units long"
    got = {(r.day, r.department): r for r in reports.demand_forecast(spark.createDataFrame(rows, schema)).collect()}
    days = [FIRST + dt.timedelta(days=i) for i in range(28, 42)]
    assert set(got) == {(d, p) for d in days for p in ("tea", None)}
    assert [got[d, "tea"].units for d in days] == [units(i) for i in range(28, 35)] + [None] * 7
    assert [got[d, None].units for d in days[:7]] == [0] * 6 + [7] and got[days[6], None].forecast == 0
    error = sum(abs(got[d, "tea"].forecast - got[d, "tea"].units) for d in days[:7])
    assert error < 0.8 * sum(abs(units(i) - 100 / 7) for i in range(7))
    changed = [(d, p, n * 9 if d >= days[0] else n) for d, p, n in rows]
    again = {(r.day, r.department): r.forecast for r in reports.demand_forecast(spark.createDataFrame(changed, schema)).collect()}
    assert all(again[d, p] == got[d, p].forecast for d in days[:7] for p in ("tea", None))


def test_conversations(spark):
    at = lambda hours: dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)
    sent = [("b", "a", 0), ("b", "a", 1), ("a", "b", 25), ("a", "b", 49.01), ("c", "c", 3), ("c", "c", 4), ("a", None, 5), ("a", "c", None)]
    rows = [(None, s, r, None if h is None else at(h), 0, i) for i, (s, r, h) in enumerate(sent)]
    df = spark.createDataFrame(rows, "reason string, sender string, recipient string, sentAt timestamp, partition int, offset long")
    got = reports.message_conversations(df).select("personA", "personB", F.unix_seconds("startedAt"), F.unix_seconds("endedAt"), "messages", "startedBy",
                                                   F.unix_seconds("firstReplyAt")).collect()
    sec = lambda h: int(at(h).timestamp())
    assert sorted(map(tuple, got), key=str) == sorted([("a", "b", sec(0), sec(25), 3, "b", sec(25)), ("a", "b", sec(49.01), sec(49.01), 1, "a", None),
                                                       ("c", "c", sec(3), sec(4), 2, "c", None)], key=str)
