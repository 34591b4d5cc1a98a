"""Silent devices, told by a stream that stops and starts."""

import datetime as dt

from streamtables.session import new_output_dir
from streamtables.streaming import outages

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return START + dt.timedelta(hours=hours)


def payload(device, hours, qos=0, message=1, text=b"{}"):
    return (f"site/{device}/state", text, qos, message, at(hours))


# made up for the test
ARRIVALS = [
    [payload("a", 0), payload("b", 0, qos=1), payload("c", 1), payload("a", 10), ("no-device", b"x", 0, 1, at(11))],
    [payload("a", 34), payload("b", 20, qos=1), payload("c", 25.5)],  # exactly 24 hours for a; b's message is delivered again
    [payload("b", 40, qos=1, message=2), payload("b", 41, qos=1), payload("a", 60)],
    [("no-device", b"x", 1, 2, at(70)), ("no-device", b"x", 1, 2, at(90))],  # moves the clock only
]


def test_outages_are_reported_while_they_last(spark):
    out = new_output_dir(spark, "test")
    seen = []
    for part in ARRIVALS:
        spark.createDataFrame(part, outages.PAYLOAD).coalesce(1).write.mode("append").parquet(f"{out}/landing")
        found = outages.stream_outages(spark, f"{out}/landing", out)
        hours = found.selectExpr("device", *(f"(unix_millis({c}) - {int(START.timestamp() * 1000)}) / 3600000" for c in ("silentFrom", "silentTo")))
        seen.append(sorted(map(tuple, hours.collect()), key=str))
    assert seen == [
        [],
        [("b", 0.0, None), ("c", 1.0, 25.5)],
        [("a", 34.0, 60.0), ("b", 0.0, 40.0), ("c", 1.0, 25.5), ("c", 25.5, None)],
        [("a", 34.0, 60.0), ("a", 60.0, None), ("b", 0.0, 40.0), ("b", 40.0, None), ("c", 1.0, 25.5), ("c", 25.5, None)],
    ]


def test_batches_of_any_size_give_the_same_outages(spark, data_dir):
    found = [sorted(map(str, outages.device_outages_job(spark, f"{data_dir}/sf0.001", records_per_file=n, files_per_batch=1).collect()))
             for n in (60, 100_000)]
    assert found[0] == found[1] != []


def test_no_payloads_give_no_outages(spark):
    out = new_output_dir(spark, "test")
    spark.createDataFrame([], outages.PAYLOAD).write.parquet(f"{out}/landing")
    assert outages.stream_outages(spark, f"{out}/landing", out).count() == 0
