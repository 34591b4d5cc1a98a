"""Text column expressions with the string rules of the JVM programs they replace.

Every function takes and returns :class:`~pyspark.sql.Column` objects built
from Spark built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator patterns used by the word jobs.
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"      # runs of characters outside [A-Za-z0-9_]
UNICODE_NON_WORD = r"(?U)\W+"           # runs of non-word characters of any script
WHITESPACE = r"\s+"                      # space, tab, line breaks, form feed, vertical tab
ONE_SPACE = " "                          # exactly one space character
DASH = "-"


def utf8(b: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences by U+FFFD (null kept)."""
    return F.make_valid_utf8(b.cast("string"))


def java_split(s: Column, pattern: str) -> Column:
    """Split like ``String.split(regex)`` on the JVM.

    An empty string gives ``[""]``; trailing empty tokens are dropped, so a
    string made only of separators gives ``[]``; a leading separator gives an
    empty first token.  Spark's ``split`` keeps trailing empties, so they are
    cut off the array, which takes time in proportion to the text.
    """
    parts = F.split(s, pattern, -1)
    # place of the last token that is not empty, counted from the end; 0 if all are empty
    behind = F.array_position(F.transform(F.reverse(parts), lambda x: x != ""), True)
    kept = F.when(behind == 0, 0).otherwise(F.size(parts) - behind + 1).cast("int")
    return F.when(s == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, kept))


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def utf16_prefix2(s: Column) -> Column:
    """The first two UTF-16 code units of ``s`` (the whole string if shorter).

    When the second unit would be half of a surrogate pair, that half cannot be
    held in a UTF-8 string and is written as U+FFFD.
    """
    c1, c2 = F.substring(s, 1, 1), F.substring(s, 2, 1)
    return (F.when(utf16_length(c1) == 2, c1)
            .when(utf16_length(c2) == 2, F.concat(c1, F.lit("\ufffd")))
            .otherwise(F.concat(c1, c2)))


def java_concat(*parts: Column | str) -> Column:
    """String concatenation where a null operand is written as the text ``null``."""
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit("null"))
            for p in parts]
    return F.concat(*cols)


def first_field(s: Column, sep: str = ",") -> Column:
    """Text before the first separator; the whole text if there is none."""
    return F.substring_index(s, sep, 1)


def equals_ignore_case(a: Column, word: str) -> Column:
    """Case-insensitive equality with a fixed word, no trimming."""
    return F.lower(a) == F.lit(word.lower())


def two_char_prefix(s: Column) -> Column:
    """First two UTF-16 code units, lower-cased; ``""`` for an empty string."""
    return F.coalesce(F.lower(utf16_prefix2(s)), F.lit(""))
