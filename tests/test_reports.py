"""Reports over landed topics, against values worked out by hand.  All records are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from streamtables.functions import json as J
from streamtables.plans.connect import device_daily_readings
from streamtables.plans.population import population_history
from streamtables.plans.profiles import profile_records, user_profiles
from streamtables.plans.retail import dedupe_redelivered, masked_transactions, retail_daily_report
from streamtables.schemas import ENVELOPE

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def topic(spark, rows):
    """Envelope records from (key, value, topic, partition, offset, hours after the start)."""
    return spark.createDataFrame([(*r[:5], START + dt.timedelta(hours=r[5])) for r in rows], ENVELOPE)


def hours(t):
    return None if t is None else (t.astimezone(dt.timezone.utc) - START).total_seconds() / 3600


def test_only_one_whole_object_decodes(spark):
    texts = {'{"a":1}': True, ' {"a":{"b":[1,2]}}\n': True, '{"a":1} x}': False, '{"a":1} {"a":2}': False,
             '{"a":1},{"a":2}': False, "{'a':1}": False, '[{"a":1}]': False, "{bad": False, "": False}
    df = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    found = J.decode_values(df, "a STRING").select("value", F.col("reason").isNull().alias("good")).collect()
    assert {bytes(r.value).decode(): r.good for r in found} == texts


def test_population_periods(spark):
    n = lambda x: x.to_bytes(4, "big", signed=True)
    rows = [(b"A", n(5), 0, 0), (b"A", n(5), 1, 30), (b"A", n(6), 2, 60), (b"A", n(7), 3, 60), (b"A", None, 4, 100),
            (b"A", n(7), 5, 130), (b"A", b"xx", 6, 140), (b"B", None, 7, 0), (b"B", n(-1), 8, 1), (None, n(1), 9, 2)]
    df = topic(spark, [(k, v, "country-population", 0, o, h) for k, v, o, h in rows + rows[:3]])
    found = {(r.country, hours(r.validFrom), hours(r.validTo), r.population) for r in population_history(df).collect()}
    assert found == {("A", 0, 60, 5), ("A", 60, 100, 7), ("A", 130, None, 7), ("B", 1, None, -1)}


def test_latest_profile_of_each_user(spark):
    rows = [("user-info", "7,Ann,30", 0, 5), ("user-info", "7,Old,29", 1, 4), ("user-address", "7,1 Road,Town", 0, 90),
            ("user-info", " 7,Bo,4", 2, 1), ("user-info", "8,Cy,4x", 3, 1), ("user-info", "8,Cy,99999999999", 4, 1),
            ("user-address", "9,,", 1, 2), ("user-address", ",a,b", 2, 2), ("user-address", "9;a;b", 3, 3)]
    df = topic(spark, [(None, v.encode(), t, 0, o, h) for t, v, o, h in rows] + [(None, None, "user-info", 0, 9, 9)])
    records = profile_records(df)
    assert records.where(~F.col("good")).count() == 5
    found = {(r.userId, r.name, r.age, r.street, r.city, hours(r.updatedAt)) for r in user_profiles(records).collect()}
    assert found == {("7", "Ann", 30, "1 Road", "Town", 90), (" 7", "Bo", 4, None, None, 1), ("9", None, None, "", "", 2)}


def test_device_days(spark):
    rows = [("s/d1/t", b'{"temp": 20.5}', 1, 5, 1), ("s/d1/t", b'{"temp": 20.5}', 1, 5, 30), ("s/d1/t", b'{"temp": 10}', 0, 0, 2),
            ("s/d1/t", b'{"temp": 10}', 0, 0, 2), ("s/d1/t", b'{"temp": "3"}', 0, 0, 2), ("s/d1/t", b'{"temp": null}', 0, 0, 2),
            ("s/d1/t", b"3", 0, 0, 2), ("d1/t", b'{"temp": 1}', 0, 0, 2), ("s/d2/t/x", b'{"temp": -1, "u": [1]}', 2, 1, 25)]
    df = spark.createDataFrame([(*r[:4], START + dt.timedelta(hours=r[4])) for r in rows],
                               "mqtt_topic string, payload binary, qos int, message_id int, received_at timestamp")
    found = {tuple(r) for r in device_daily_readings(df).collect()}
    assert found == {("d1", dt.date(2026, 3, 1), 3, 10.0, 20.5, 40.5 / 3), ("d2", dt.date(2026, 3, 2), 1, -1.0, -1.0, -1.0)}


def test_daily_retail_report(spark):
    def sale(department, customer, quantity, price, date="2026-03-01T23:30:00+00:00", card="1-2-3-4"):
        return json.dumps({"department": department, "customerId": customer, "quantity": quantity, "price": price,
                           "purchaseDate": date, "creditCardNumber": card}).encode()
    values = [sale("Coffee", "a", 2, 1.5), sale("COFFEE", "a", 1, -1.0), sale("coffee", "b", "3", 2), sale(" coffee", None, 1, 1),
              sale(None, "a", 1, 4, None), sale("coffee", "c", 9, 9, card=None), b"{bad"]
    rows = [(None, v, "transactions", 0, i, i) for i, v in enumerate(values)]
    again = [rows[0], (None, values[0], "transactions", 0, 50, 0)]  # landed twice, and sent twice
    report = retail_daily_report(masked_transactions(dedupe_redelivered(topic(spark, rows + again))))
    day = dt.date(2026, 3, 1)
    assert {tuple(r) for r in report.collect()} == {(day, "coffee", 3, 2, 6, 8.0), (day, " coffee", 1, 0, 1, 1.0), (None, None, 1, 1, 1, 4.0)}
