"""Decoding JSON record values into typed columns.

Values are bytes.  A value decodes when it is valid UTF-8 holding one JSON
object; everything else is rejected with a reason, never with its payload.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_OBJECT_TEXT = r"(?s)^\s*\{.*\}\s*$"
END = "_end"


def value_text(value: Column) -> Column:
    """The value as text when it is valid UTF-8, else null."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def _parse_to_end(text: Column, ddl: str) -> tuple[Column, Callable[[Column], Column]]:
    """Parse a text as the first element of an array, and a function that picks it out if the text is one object.

    The parser stops where the outermost value ends, so brackets in a text could end the array early
    and hide what follows.  The second element is a marker that no text can know: found in its place, it
    shows that the text was a single value.
    """
    marker = uuid.uuid4().hex
    array = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":"{marker}"}}]')), f"array<struct<{_fields(ddl)}, {END}: string>>",
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return array, lambda found: F.when((F.size(found) == 2) & (F.get(found, 1)[END] == marker) & text.rlike(_OBJECT_TEXT), F.get(found, 0))


def _fields(ddl: str) -> str:
    return StructType.fromDDL(ddl).simpleString()[len("struct<") : -1]


def parse_object(text: Column, ddl: str) -> Column:
    """The text as a struct if it is exactly one well-formed JSON object, else null."""
    array, pick = _parse_to_end(text, ddl)
    return pick(array)


def decode_values(df: DataFrame, ddl: str, value_col: str = "value", out: str = "json") -> DataFrame:
    """Add ``out`` (the parsed struct, null unless the value decodes) and ``reason``.

    The reason is 'null', 'utf8' or 'json' for a value that does not decode, in that precedence.
    """
    value = F.col(value_col)
    # the text and its parse are columns of their own, so each is computed once
    # per record and only referenced by the expressions that follow
    staged = df.withColumn("_text", value_text(value))
    array, pick = _parse_to_end(F.col("_text"), ddl)
    staged = staged.withColumn("_array", array).withColumn(out, pick(F.col("_array")))
    reason = F.when(value.isNull(), "null").when(F.col("_text").isNull(), "utf8").when(F.col(out).isNull(), "json")
    return staged.withColumn("reason", reason).drop("_text", "_array")


def number(text: Column, default: float | int | None = 0, to: str = "double") -> Column:
    """A JSON number read as text (quoted or not); missing or null gives ``default``."""
    n = text.try_cast(to)
    return n if default is None else F.coalesce(n, F.lit(default).cast(to))
