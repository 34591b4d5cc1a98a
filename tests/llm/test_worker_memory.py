"""Python workers get few megabytes at a time."""

import pyarrow as pa
from pyspark.sql import functions as F

from streamtables.llm.common import workers_ready


def test_batches_are_bounded_by_bytes(spark):
    docs = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("a b "), 25_000).alias("text"))
    workers_ready(docs)

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    got = [r.size for r in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(got) >= 30_000_000 and max(got) <= 9 << 20
