"""Strict parsing of landed CSV text.

Spark's casts are lenient (they accept padded text and one-digit months), so
each parser first checks the declared text shape and only then casts:

* integers: optional sign and digits;
* doubles: decimal numbers, with no exponent, currency sign or NaN;
* timestamps: ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes of the declared field types.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_PATTERNS = {
    "int": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "float": DECIMAL_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}


def parse_as(text: Column, kind: str) -> Column:
    """Parse text of a declared type; null when empty or not well formed."""
    if kind == "string":
        return text
    return F.when(text.rlike(_PATTERNS[kind]), text.try_cast(kind))


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def field_text(raw: Column) -> Column:
    """A field trimmed of spaces; empty means null."""
    t = F.trim(raw)
    return F.when(t != F.lit(""), t)


def header_name(raw: Column) -> Column:
    """A header name trimmed and stripped of a leading byte-order mark."""
    return F.trim(F.regexp_replace(F.trim(raw), "^\ufeff", ""))


def line_bytes(line: Column) -> Column:
    """UTF-8 size of a landed line plus its line terminator."""
    return F.octet_length(line).cast("bigint") + F.lit(1)
