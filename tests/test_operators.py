"""Operators on small inputs built here, including odd rows, against plain folds."""

import datetime as dt
import random

from pyspark.sql import functions as F

from streamtables.operators import changelog as C
from streamtables.operators import joins as JN
from streamtables.operators import records as R
from streamtables.operators.running import running_count, running_sum
from streamtables.plans import sales as SL
from streamtables.sources import topics as S

T0 = dt.datetime(2026, 3, 1)


def test_branch_first_match_and_merge(spark):
    df = spark.createDataFrame([(1, "apache kafka"), (2, "kafka streams"), (3, "streams"), (4, "other"), (5, None)],
                               "id int, value string")
    parts = R.branch(df, [(w, F.col("value").contains(w)) for w in ["apache", "kafka", "streams"]])
    parts = R.branch_transform(parts, "streams", lambda b: b.withColumn("value", F.upper("value")))
    assert [r.id for r in parts["apache"].collect()] == [1]
    assert [r.id for r in parts["kafka"].collect()] == [2]
    assert [r.value for r in parts["streams"].collect()] == ["STREAMS"]
    assert sorted(r.id for r in parts["default"].collect()) == [4, 5]
    merged = R.merge(parts["apache"], parts["default"])
    assert sorted(r.id for r in merged.collect()) == [1, 4, 5]


def test_filter_and_complement_partition_input(spark):
    df = spark.createDataFrame([("kafka",), ("Kafka",), (None,), ("kafkas",)], "value string")
    pred = F.col("value").contains("kafka")
    kept = R.filter_records(df, pred).count()
    rest = R.filter_not(df, pred).count()
    assert (kept, rest) == (2, 2)


def test_running_count_matches_fold(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        word = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c", None])
        rows.append((T0 + dt.timedelta(seconds=rng.randint(0, 3 * 3600)), rng.randint(0, 2), i, word))
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset bigint, word string")
    got = {(r.partition, r.offset): r.n for r in
           running_count(df, ["word"], ["timestamp", "partition", "offset"], "timestamp", "n", 600).collect()}
    seen: dict = {}
    for ts, p, o, w in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        seen[w] = seen.get(w, 0) + 1
        assert got[(p, o)] == seen[w]


def test_running_points_truncate_before_summing(spark):
    rows = [(T0, 0, 0, "c1", 1), (T0 + dt.timedelta(hours=2), 0, 1, "c1", 1)]
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset bigint, customerId string, points int")
    out = running_sum(df, ["customerId"], ["timestamp", "partition", "offset"], "timestamp",
                      F.col("points").cast("bigint"), "total", 3600)
    assert [r.total for r in out.orderBy("offset").collect()] == [1, 2]


def _side(spark, rows):
    return spark.createDataFrame(
        [(k, p, o, T0 + dt.timedelta(seconds=s), v) for k, p, o, s, v in rows],
        "key string, partition int, offset bigint, timestamp timestamp, value string")


def test_window_join_kinds(spark):
    left = _side(spark, [("1", 0, 0, 10, "l1"), ("3", 0, 1, 10, "l3"), ("4", 0, 2, 10, "l4")])
    right = _side(spark, [("2", 0, 0, 10, "r2"), ("3", 0, 1, 15, "r3"), ("4", 0, 2, 16, "r4")])
    assert JN.window_join(left, right, 5000, "inner").count() == 1
    assert JN.window_join(left, right, 5000, "left").count() == 3
    full = JN.window_join(left, right, 5000, "full").withColumn("v", JN.joined_value())
    assert sorted(r.v for r in full.collect()) == sorted(
        ["l3-----r3", "l1-----null", "l4-----null", "null-----r2", "null-----r4"])


def test_window_join_matches_brute_force(spark):
    rng = random.Random(3)
    lrows = [(rng.choice(["7", "7", "7", "8", ""]), 0, i, rng.randint(0, 40), f"l{i}") for i in range(120)]
    rrows = [(rng.choice(["7", "8", "9"]), 1, i, rng.randint(0, 40), f"r{i}") for i in range(120)]
    got = sorted((r.leftOffset, r.rightOffset) for r in
                 JN.window_join(_side(spark, lrows), _side(spark, rrows), 1000, "inner").collect())
    want = sorted((lo, ro) for lk, _, lo, ls, _ in lrows for rk, _, ro, rs, _ in rrows
                  if lk == rk and abs(ls - rs) <= 1)
    assert got == want


def test_changelog_table(spark):
    df = spark.createDataFrame([(b"a", b"1", 0, 0), (b"b", b"2", 0, 1), (b"a", None, 0, 2), (None, b"3", 0, 3)],
                               "key binary, value binary, partition int, offset bigint")
    out = C.changelog_table(df).collect()
    assert [(r.key, r.value) for r in out] == [(b"b", b"2")]


def test_offsets_for_times_and_replay(spark):
    df = spark.createDataFrame(
        [("t", 0, o, T0 + dt.timedelta(seconds=s)) for o, s in [(0, 10), (1, 30), (2, 20), (3, 40)]],
        "topic string, partition int, offset bigint, timestamp timestamp")
    at = T0 + dt.timedelta(seconds=25)
    assert [r.offset for r in S.offsets_for_times(df, at).collect()] == [1]
    assert sorted(r.offset for r in S.scan_from_time(df, at).collect()) == [1, 2, 3]


def _sales(spark, rows):
    return spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=i), 0, i, u, d, float(a)) for i, (u, d, a) in enumerate(rows)],
        "timestamp timestamp, partition int, offset bigint, userName string, department string, saleAmount double"
    ).withColumn("exactAmount", F.col("saleAmount").cast("decimal(38,10)"))


def test_sales_champion_cases(spark):
    def champ(rows):
        return {r.department: (r.userName, r.totalSalesAmount)
                for r in SL.sales_champion(_sales(spark, rows)).collect()}
    assert champ([("u1", "d", 10), ("u2", "d", 10)]) == {"d": ("u1", 10.0)}
    assert champ([("u1", "d1", 10), ("u2", "d2", 12), ("u1", "d2", 5)]) == {"d1": ("u1", 10.0), "d2": ("u1", 15.0)}
    assert champ([("u1", "d", 10), ("u1", "d", -8), ("u2", "d", 5)]) == {"d": ("u1", 10.0)}


def test_department_stats(spark):
    out = SL.department_stats(_sales(spark, [("u", "d", 10), ("u", "d", 20), ("v", "d", 60), ("w", None, 5)]))
    assert [(r.department, r["count"], r.totalAmount, r.averageAmount) for r in out.collect()] == [("d", 3, 90.0, 30.0)]
