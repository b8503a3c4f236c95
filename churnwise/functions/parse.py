"""Typed reading of feed text, as the loader converts CSV fields.

Every converter returns NULL for text it cannot read, and the numeric ones also
report whether a readable value fell outside its column's range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.config import NULL_MARKERS
from churnwise.functions.text import col_

# A plain or scientific number with optional sign and surrounding spaces.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
# A wall-clock time, HH:mm:ss with an optional 1-6 digit fraction.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?$"
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def null_marker(c) -> Column:
    """The field text, or NULL when it is NULL or exactly a reader null marker."""
    c = col_(c)
    return F.when(~c.isin(*NULL_MARKERS), c)


def is_number(text) -> Column:
    return col_(text).rlike(NUMBER_PATTERN)


def parse_decimal(text, precision: int = 10, scale: int = 2) -> tuple[Column, Column]:
    """(value, overflowed) for a decimal(precision, scale) column."""
    text = col_(text)
    ok = is_number(text)
    raw = F.trim(text).try_cast("decimal(38,18)")
    rounded = F.round(raw, scale).cast(f"decimal(38,{scale})")
    limit = F.lit(10 ** (precision - scale)).cast(f"decimal(38,{scale})")
    fits = raw.isNotNull() & (F.abs(rounded) < limit)
    value = F.when(ok & fits, rounded.cast(f"decimal({precision},{scale})"))
    return value, F.coalesce(ok & ~fits, F.lit(False))


def parse_int(text) -> tuple[Column, Column]:
    """(value, overflowed) for an int column; fractions round half away from zero."""
    text = col_(text)
    ok = is_number(text)
    raw = F.trim(text).try_cast("decimal(38,18)")
    rounded = F.round(raw, 0)
    fits = raw.isNotNull() & (rounded >= INT_MIN) & (rounded <= INT_MAX)
    value = F.when(ok & fits, rounded.cast("int"))
    return value, F.coalesce(ok & ~fits, F.lit(False))


def parse_whole_text(text) -> Column:
    """A number kept as the text of its rounded whole value ('3479' for '3479.0')."""
    text = col_(text)
    return F.when(is_number(text), F.trim(text).try_cast("decimal(38,0)").cast("string"))


def parse_date(text) -> Column:
    """A real calendar day written as yyyy-MM-dd, optionally followed by HH:mm:ss."""
    text = col_(text)
    return F.coalesce(
        F.try_to_date(text, DATE_FORMATS[0]),
        F.to_date(F.try_to_timestamp(text, F.lit(DATE_FORMATS[1]))),
    )


def parse_bool(text) -> Column:
    """Exactly True/true or False/false; anything else is NULL."""
    text = col_(text)
    return F.when(text.isin("True", "true"), F.lit(True)).when(text.isin("False", "false"), F.lit(False))


def is_bad_time(text) -> Column:
    """A present value that is not a valid HH:mm:ss[.ffffff] time."""
    text = col_(text)
    return F.coalesce(text.isNotNull() & ~text.rlike(TIME_PATTERN), F.lit(False))
