"""Column functions against the string, number and byte rules they reproduce."""

import datetime as dt

from pyspark.sql import functions as F

from streamtables.functions import binary as B
from streamtables.functions import text as T
from streamtables.functions.numbers import saturating_int
from streamtables.functions import json as J
from streamtables.functions.times import parse_json_time
from streamtables.plans.retail import mask_card


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_java_split_rules(spark):
    got = _one(spark, [" a b. ", "", "...", "café x", None], "string",
               lambda c: T.java_split(c, T.ASCII_NON_WORD))
    assert got == [["", "a", "b"], [""], [], ["caf", "x"], None]
    assert _one(spark, ["café x"], "string", lambda c: T.java_split(c, T.UNICODE_NON_WORD)) == [["café", "x"]]
    assert _one(spark, ["a  b "], "string", lambda c: T.java_split(c, T.ONE_SPACE)) == [["a", "", "b"]]
    # a trailing line break is a separator too, not an end-of-input marker
    assert _one(spark, ["a b\n"], "string", lambda c: T.java_split(c, T.WHITESPACE)) == [["a", "b"]]


def test_case_and_length(spark):
    assert _one(spark, ["straße"], "string", F.upper) == ["STRASSE"]
    assert _one(spark, ["a😀", "", None], "string", T.utf16_length) == [3, 0, None]
    prefixes = _one(spark, ["a😀b", "😀b", "Xy", "x", "", None], "string", T.two_char_prefix)
    assert prefixes == ["a\ufffd", "😀", "xy", "x", "", ""]


def test_concat_writes_null(spark):
    df = spark.createDataFrame([(None, "a")], "k string, v string")
    assert df.select(F.upper(T.java_concat(F.col("k"), "----", F.col("v")))).first()[0] == "NULL----A"


def _murmur2(data: bytes) -> int:
    m, h = 0x5BD1E995, (0x9747B28C ^ len(data)) & 0xFFFFFFFF
    for i in range(len(data) // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> 24
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    rest, base = len(data) % 4, len(data) & ~3
    if rest >= 3:
        h ^= data[base + 2] << 16
    if rest >= 2:
        h ^= data[base + 1] << 8
    if rest >= 1:
        h ^= data[base]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h - (1 << 32) if h >= 1 << 31 else h


def test_murmur2_matches_plain_python(spark):
    keys = [b"", b"a", b"ab", b"abc", b"abcd", b"C0000000000", "café€😀".encode(), bytes(range(256))]
    got = _one(spark, keys, "binary", B.murmur2)
    assert got == [_murmur2(k) for k in keys]
    parts = _one(spark, keys, "binary", lambda c: B.positive_mod(B.murmur2(c), 6))
    assert parts == [(_murmur2(k) & 0x7FFFFFFF) % 6 for k in keys]


def test_int32_round_trip(spark):
    vals = [b"\x00\x00\x00\x01", b"\xff\xff\xff\xff", b"\x80\x00\x00\x00", b"\x01\x02", None]
    assert _one(spark, vals, "binary", B.be_int32) == [1, -1, -2147483648, None, None]
    back = _one(spark, vals, "binary", lambda c: B.int32_be(B.be_int32(c)))
    assert back[:3] == vals[:3] and back[3:] == [None, None]


def test_mask_card(spark):
    # made-up card numbers, invented for this test
    cards = ["1-2-3-4-5", "1-2-3-", "1234", "1234-5678-9012-3456", "1234 5678 9012 3456", "-a-b-c", None]
    assert _one(spark, cards, "string", mask_card) == [
        "xxx-xxxx-xxxx-4", "xxx", "xxx", "xxx-xxxx-xxxx-3456", "xxx", "xxx-xxxx-xxxx-c", None]


def test_saturating_int(spark):
    assert _one(spark, [1.99 * 3, -1.99, 3e10, -3e10, float("nan"), None], "double", saturating_int) == [
        5, -1, 2147483647, -2147483648, 0, None]


def test_json_time_forms(spark):
    forms = ["2023-11-14T22:13:20.000+00:00", "1700000000000", "[2023,11,14,22,13,20]",
             "2023-11-14T22:13:20", "2023-11-14T22:13:20.000Z", "[2023,11,14,22,13,20,5999]", "nope", None]
    got = _one(spark, forms, "string", parse_json_time)
    t = dt.datetime(2023, 11, 14, 22, 13, 20)
    assert got[:5] == [t] * 5
    assert got[5] == t + dt.timedelta(microseconds=5)
    assert got[6:] == [None, None]


def test_only_whole_json_objects_decode(spark):
    # deliberately broken values, made up for the test
    bad = ['{"a":1}] x}', '{"a":1}]}', '{"a":1}],{"a":2}', '{"a":1},{"a":2}', '{"a":1} {"a":2}', '{"a":1} x}', '[{"a":1}]', '{"a":1', "",
           '{"a":1},"x"]}', "{'a':1}", '{"a":NaN}', "1", "null"]
    good = {'{"a":1}': "1", ' {"a":"]}"}\n': "]}", '{"b":[1,{"a":2}]}': None, "{}": None, '{"a":{"c":1}}': '{"c":1}', '{"a":null}': None}
    rows = [(t.encode(),) for t in [*bad, *good]] + [(None,), (b'{"a":"\xff"}',)]
    df = J.decode_values(spark.createDataFrame(rows, "value binary"), "a STRING")
    got = [(r.reason, r.json and r.json.a) for r in df.collect()]
    assert got == [("json", None)] * len(bad) + [(None, v) for v in good.values()] + [("null", None), ("utf8", None)]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
