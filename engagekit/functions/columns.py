"""Column expressions: epoch-second calendars, text normalisers, JSON checks.

Calendar helpers work on integer arithmetic over epoch seconds, so they give
UTC dates whatever the session time zone is, and stay inside whole-stage
code generation. Only the two text checks that Spark cannot express exactly
(strict JSON validity and Unicode full case folding) are vectorised Python
helpers; both are applied per value, never per group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(c: str | Column) -> Column:
    """UTC calendar date of epoch seconds, as DATE."""
    days = F.floor(col(c) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_week_start(c: str | Column) -> Column:
    """Monday (UTC) of the ISO week holding epoch seconds, as DATE.

    Day 0 of the epoch, 1970-01-01, was a Thursday: three days after Monday.
    """
    days = F.floor(col(c) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def epoch_window_start(c: str | Column, seconds: int) -> Column:
    """Start of the fixed-width UTC window holding epoch seconds, as TIMESTAMP."""
    t = col(c)
    return F.timestamp_seconds(t - F.pmod(t, F.lit(seconds)))


def timestamp_hour(c: str | Column) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    secs = F.unix_seconds(col(c))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def arrival_delay_micros(loaded_at: str | Column = "loaded_at", time: str | Column = "time") -> Column:
    """Microseconds from the event time (epoch seconds) to its arrival."""
    return F.unix_micros(col(loaded_at)) - col(time) * F.lit(MICROS_PER_SECOND)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def normal_platform(c: str | Column = "platform") -> Column:
    """Platform spelling folded to one value: trimmed and lower-cased."""
    return F.lower(strip_space(c))


def normal_currency(c: str | Column = "currency") -> Column:
    """Currency code trimmed and upper-cased: ' usd' and 'USD' agree."""
    return F.upper(strip_space(c))


def _json_object_check():
    # Built as a closure so the vectorised function ships to Python workers
    # by value, without needing this package installed there.
    import json
    import re

    # White space, then a string, another scalar, or a structural character.
    token = re.compile(
        r"""[ \t\n\r]*(?:("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")"""
        r"""|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)|([][{},:]))"""
    )

    def reject_constant(name):
        raise ValueError(f"not JSON: {name}")

    def deep(text):
        """The same check with a stack of its own, for nesting beyond the parser's recursion."""
        at, stack, expect = 0, [], "value"
        while match := token.match(text, at):
            at = match.end()
            string, scalar, mark = match.groups()
            if string and expect in ("key", "first key"):
                expect = "colon"
            elif mark == ":" and expect == "colon":
                expect = "value"
            elif mark == "," and expect == "end" and stack:
                expect = "key" if stack[-1] == "}" else "value"
            elif mark and mark in "[{" and expect in ("value", "first value"):
                stack.append("]" if mark == "[" else "}")
                expect = "first value" if mark == "[" else "first key"
            elif mark and stack and mark == stack[-1] and expect in ("end", "first value", "first key"):
                stack.pop()
                expect = "end"
            elif (string or scalar) and expect in ("value", "first value"):
                expect = "end"
            else:
                return False
        return expect == "end" and not stack and not text[at:].strip(" \t\n\r") and text.lstrip(" \t\n\r").startswith("{")

    def one(text):
        if text is None:
            return False
        try:
            # Numbers are only read, never converted: they may have any length.
            value = json.loads(text, parse_constant=reject_constant, parse_int=str, parse_float=str)
        except RecursionError:
            return deep(text)
        except ValueError:
            return False
        return isinstance(value, dict)

    def check(texts: pd.Series) -> pd.Series:
        return texts.map(one).astype(bool)

    return one, check, deep


is_json_object_text, _check_json_objects, is_deep_json_object = _json_object_check()

is_json_object = F.pandas_udf(_check_json_objects, BooleanType())
is_json_object.__doc__ = """True when the text is valid JSON (RFC 8259) whose top level is an object.

Truncated text, trailing garbage, NaN/Infinity literals and raw control
characters inside strings are invalid; NULL gives false.
"""


def _folder():
    def strip_fold(texts: pd.Series) -> pd.Series:
        return texts.map(lambda s: s.strip().casefold() if isinstance(s, str) else None)

    return strip_fold


# Unicode white space (any character with the White_Space property) removed
# from both ends, then full case folding ('Größe' and 'GRÖSSE' agree).
normal_name = F.pandas_udf(_folder(), StringType())
