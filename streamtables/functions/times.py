"""Time fields as they appear in JSON record values.

A time may arrive as ISO text (with an offset, with ``Z`` or without a zone),
as epoch milliseconds, or as a ``[y, M, d, H, m, s, nanos]`` array.  JSON
fields are read as text (an array keeps its JSON text), classified, and turned
into one UTC ``TIMESTAMP``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"
_ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"
_ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}$"
_EPOCH = r"^-?\d+$"
_ARRAY = r"^\s*\[.*\]\s*$"


def time_form(raw: Column) -> Column:
    """Which form a JSON time field has: local, utc, offset, epoch_ms, array or null."""
    return (F.when(raw.isNull(), F.lit("null"))
            .when(raw.rlike(_ISO_LOCAL), F.lit("local"))
            .when(raw.rlike(_ISO_UTC), F.lit("utc"))
            .when(raw.rlike(_ISO_OFFSET), F.lit("offset"))
            .when(raw.rlike(_EPOCH), F.lit("epoch_ms"))
            .when(raw.rlike(_ARRAY), F.lit("array"))
            .otherwise(F.lit("null")))


def _from_array(raw: Column, parts: Column | None = None) -> Column:
    parts = F.from_json(raw, "array<bigint>") if parts is None else parts
    n = F.size(parts)

    def at(i: int) -> Column:
        return F.coalesce(F.get(parts, i), F.lit(0))

    minute = F.try_make_timestamp(at(0).cast("int"), at(1).cast("int"), at(2).cast("int"),
                                  at(3).cast("int"), at(4).cast("int"), F.lit(0), F.lit("UTC"))
    # whole seconds and nanoseconds are added as exact integer microseconds
    micros = F.unix_micros(minute) + at(5) * 1_000_000 + F.floor(at(6) / 1000).cast("bigint")
    return F.when((n >= 5) & (n <= 7) & minute.isNotNull(), F.timestamp_micros(micros))


def parse_json_time(raw: Column, form: Column | None = None) -> Column:
    """The UTC instant of a JSON time field given as text; null when unparseable.

    Zone-less text is read as UTC, whatever the session time zone; nanoseconds
    are truncated to microseconds.
    """
    form = time_form(raw) if form is None else form
    text_ts = F.try_to_timestamp(
        F.when(form == "local", F.concat(raw, F.lit("Z"))).otherwise(raw))
    return (F.when(form.isin("local", "utc", "offset"), text_ts)
            .when(form == "epoch_ms", F.timestamp_millis(raw.try_cast("bigint")))
            .when(form == "array", _from_array(raw)))


def iso_millis_text(ts: Column, suffix: str = "+00:00") -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSS`` in UTC plus a suffix."""
    utc = F.to_utc_timestamp(ts, F.current_timezone()).cast("timestamp_ntz")
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit(suffix))


def with_json_time(df, raw_col: str, out: str, form_out: str | None = None,
                   forms: tuple[str, ...] = ("local", "utc", "offset", "epoch_ms", "array")):
    """Add the parsed instant of a JSON time field (and optionally its form).

    The form and the array parse are staged as columns, so each is computed
    once per record; forms outside ``forms`` give null.
    """
    raw = F.col(raw_col)
    staged = df.withColumn("_form", time_form(raw))
    staged = staged.withColumn("_parts", F.when(F.col("_form") == "array", F.from_json(raw, "array<bigint>")))
    form = F.col("_form")
    text_ts = F.try_to_timestamp(F.when(form == "local", F.concat(raw, F.lit("Z"))).otherwise(raw))
    ts = (F.when(form.isin("local", "utc", "offset"), text_ts)
          .when(form == "epoch_ms", F.timestamp_millis(raw.try_cast("bigint")))
          .when(form == "array", _from_array(raw, F.col("_parts"))))
    staged = staged.withColumn(out, F.when(form.isin(*forms), ts))
    if form_out:
        staged = staged.withColumn(form_out, form)
    return staged.drop("_form", "_parts")
