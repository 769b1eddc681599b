"""Column expressions that clean and type raw feed text.

Every function returns a ``Column`` built from Spark built-ins, so cleaning
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted by the typed casts. Anything else becomes NULL even where a
# plain cast would guess a value: '12,50', '$8.00', '36.0' as an int,
# '2025' or '03/04/2025' as a date, padded numbers.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
TIMESTAMP_FRACTION_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_TEXT = r"^-?[0-9]+\z"

_INTEGER_TYPES = ("int", "integer", "bigint", "long", "smallint", "short", "tinyint", "byte")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """NULL for empty or space-only text (U+0020 only); other text unchanged."""
    c = col_of(c)
    return F.when(F.trim(c) != F.lit(""), c)


def guarded(c: Column, pattern: str, target: str) -> Column:
    """Cast ``c`` to ``target`` only when the text matches ``pattern``; NULL otherwise."""
    return F.when(c.rlike(pattern), c.try_cast(target))


def strict_cast(c: str | Column, type_name: str) -> Column:
    """Convert raw text to ``type_name``; text that is not plainly of that type becomes NULL.

    Dates need ``YYYY-MM-DD`` naming a real day. Timestamps need
    ``YYYY-MM-DD HH:MM:SS`` or a bare date, read without a zone; as
    ``timestamp(6)`` they may also have a fraction of a second. Decimals need
    plain digits with an optional leading minus and fraction; they round half
    up to the declared scale and overflow to NULL. Integers need whole-number
    text. Other types fall back to Spark's ``try_cast``.
    """
    c = col_of(c)
    t = type_name.strip().lower()
    if t in ("string", "varchar"):
        return c
    if t == "date":
        return guarded(c, DATE_TEXT, "date")
    if t == "timestamp_ntz":
        return guarded(c, TIMESTAMP_TEXT, "timestamp_ntz")
    if t == "timestamp":
        # Parse the wall-clock text without a zone, then give it the session zone.
        return guarded(c, TIMESTAMP_TEXT, "timestamp_ntz").cast("timestamp")
    if t == "timestamp(6)":
        return guarded(c, TIMESTAMP_FRACTION_TEXT, "timestamp_ntz").cast("timestamp")
    if t.startswith("decimal") or t.startswith("numeric"):
        return guarded(c, DECIMAL_TEXT, t)
    if t in _INTEGER_TYPES:
        return guarded(c, INTEGER_TEXT, t)
    return c.try_cast(t)
