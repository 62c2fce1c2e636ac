"""Parsing of delivered text lines into 32-bit integer keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def trim_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs (and nothing else)."""
    return F.btrim(text, F.lit(" \t"))


def _is_integer(trimmed: Column) -> Column:
    return trimmed.rlike(r"\A[+-]?[0-9]+\z")


def _in_range(trimmed: Column) -> Column:
    """Of digits with or without a sign; those that fit no long are null at first."""
    return F.coalesce(trimmed.try_cast("bigint").between(INT32_MIN, INT32_MAX), F.lit(False))


def key_reject_reason(raw: Column) -> Column:
    """'missing', 'not_integer', 'out_of_range' or null for a valid key line."""
    t = trim_blanks(raw)
    return (
        F.when(raw.isNull() | (t == "") | (t == "NA"), F.lit("missing"))
        .when(~_is_integer(t), F.lit("not_integer"))
        .when(~_in_range(t), F.lit("out_of_range"))
    )


def parse_key(raw: Column) -> Column:
    """The key value of a line, or null when the line is not a key."""
    t = trim_blanks(raw)
    return F.when(_is_integer(t) & _in_range(t), t.try_cast("bigint"))
