"""Cast string fields to numbers, booleans and timestamps.

Each function accepts exactly the formats that the source is known to send and returns null for
anything else. None depends on the session's time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    find_in_set,
    lit,
    regexp_replace,
    substring_index,
    when,
)

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"^ *{_MANTISSA}(?:[eE][+-]?0*\d{{1,3}})? *\z"
# Zero with any exponent, or a value so small that expanding its exponent would stall a task.
_UNDERFLOW_NUMBER = (
    rf"^ *(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?|{_MANTISSA}[eE]-0*+\d{{3}})\d++ *\z"
)

# Accepted boolean literals, matched case-insensitively.
TRUE_LITERALS = ("true", "t", "yes", "y", "on", "1")
FALSE_LITERALS = ("false", "f", "no", "n", "off", "0")

# English month names, as in "March 5, 2026".
MONTHS = (
    "January February March April May June July August September October November December"
).split()

_DATE = r"\d{4}-\d\d-\d\d"
_DATE_TIME = rf"{_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_COMPACT_DATE = r"^(\d{4})(\d\d)(\d\d)\z"
_LONG_FORM_DATE = rf"^({'|'.join(MONTHS)}) (\d\d?), (\d{{4}})\z"
_MIDNIGHT = "T00:00:00Z"


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def number(text: Column, sql_type: str) -> Column:
    """Cast a numeric string with optional sign, exponent and surrounding spaces to `sql_type`.

    Decimal types round half away from zero and return null on overflow.
    """
    return coalesce(
        when(text.rlike(_NUMBER), text).try_cast(sql_type),
        when(text.rlike(_UNDERFLOW_NUMBER), lit(0).cast(sql_type)),
    )


def amount(text: Column, sql_type: str) -> Column:
    """Cast like `number`, but return 0 for a null or empty string."""
    return when(text != "", number(text, sql_type)).otherwise(lit(0).cast(sql_type))


def flag(text: Column) -> Column:
    """Parse a boolean. Null input returns false; an empty string is invalid and returns null."""
    return (
        when(text == "true", True)
        .when(text.isNull() | (text == "false"), False)
        .when(text.rlike(rf"(?i)^ *(?:{'|'.join(TRUE_LITERALS)}) *\z"), True)
        .when(text.rlike(rf"(?i)^ *(?:{'|'.join(FALSE_LITERALS)}) *\z"), False)
    )


def instant(text: Column) -> Column:
    """Parse a timestamp from ISO 8601, `20260305` or `March 5, 2026`. The default zone is UTC."""
    month = find_in_set(substring_index(text, " ", 1), lit(",".join(MONTHS)))
    normalized_long_form = concat(
        regexp_replace(text, _LONG_FORM_DATE, "$3-"),
        month.cast("string"),
        regexp_replace(text, _LONG_FORM_DATE, f"-$2{_MIDNIGHT}"),
    )
    normalized_compact = regexp_replace(text, _COMPACT_DATE, f"$1-$2-$3{_MIDNIGHT}")
    return (
        when(text.rlike(rf"^{_DATE_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"^{_DATE_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"^{_DATE}\z"), concat(text, lit(_MIDNIGHT)))
        .when(text.rlike(_COMPACT_DATE), normalized_compact)
        .when(text.rlike(_LONG_FORM_DATE), normalized_long_form)
        .try_cast("timestamp")
    )
