"""String expressions with the exact semantics the log and record formats need."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a classic "trim": every code point from U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(text, sep: str) -> Column:
    """Split ``text`` on the literal ``sep``, dropping trailing empty parts only.

    Leading and inner empty parts stay; an empty text gives one empty part and a text made
    only of separators gives no parts.  NULL gives NULL.
    """
    text = _col(text)
    pattern = re.escape(sep)
    # Only a text that ends with the separator is searched for the start of its trailing ones.
    stripped = F.when(text.endswith(sep), F.regexp_replace(text, F.lit(f"(?:{pattern})+\\z"), F.lit(""))).otherwise(text)
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def brace_wrapped(text) -> Column:
    """True when the text, stripped of U+0000..U+0020 at both ends, starts with '{' and ends with '}'."""
    core = F.btrim(_col(text), F.lit(CONTROL_AND_SPACE))
    return (F.length(core) >= 2) & core.startswith("{") & core.endswith("}")


def ascii_digits(text, min_len: int = 1, max_len: int | None = None) -> Column:
    """True when the text is only ASCII digits, with a length in [min_len, max_len]."""
    upper = "" if max_len is None else str(max_len)
    return _col(text).rlike(f"\\A[0-9]{{{min_len},{upper}}}\\z")


def int_or_null(text) -> Column:
    """INT from an optional '-' and ASCII digits within INT range, otherwise NULL."""
    text = _col(text)
    as_long = F.when(text.rlike(r"\A-?0*[0-9]{1,10}\z"), text.try_cast("bigint"))
    return F.when(as_long.between(-(2**31), 2**31 - 1), as_long.cast("int"))


# Epoch milliseconds of 0001-01-01T00:00:00Z and of the last millisecond of 9999-12-31 (UTC).
MIN_DATE_MS = -62_135_596_800_000
MAX_DATE_MS = 253_402_300_799_999


def utc_date_of_millis(ms) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone;
    NULL outside the years 1-9999."""
    ms = _col(ms)
    days = F.floor(ms / F.lit(86_400_000)).cast("int")
    return F.when(ms.between(MIN_DATE_MS, MAX_DATE_MS), F.date_from_unix_date(days))


def utc_date_of_timestamp(ts) -> Column:
    """UTC calendar date of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
