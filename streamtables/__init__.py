"""streamtables: keyed record streams and the tables derived from them, on Spark.

Topics are landed as Parquet tables in the record envelope
``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP``.
The package decodes, filters, re-keys, branches and routes such records, joins
streams within a time bound, keeps running and latest-value aggregates, collects
event-time windows, replays from an offset or a point in time and writes
restart-safe output.  Every operator is a plain ``DataFrame -> DataFrame``
function, so it composes with ``df.transform``; the ready-made jobs live in
:mod:`streamtables.plans`, those over streams in :mod:`streamtables.streaming`.
"""

__version__ = "0.1.0"
