"""Column expressions shared by the jobs.

Everything here builds a Spark Column from built-in functions, so it stays
inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole or decimal number text, after blanks are trimmed: '34', '00', '34.5', '.5'.
NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL for a zero or NULL denominator."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def trim_blanks(c: str | Column) -> Column:
    """Strip leading and trailing whitespace of any kind."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a whole or decimal number."""
    return trim_blanks(c).rlike(NUMBER_TEXT)


CLOCK_TEXT = r"^([0-9]+):([0-5][0-9])$"


def minutes_played(c: str | Column, clock: bool = False) -> Column:
    """Minutes text as an int: whole numbers as is, decimals truncated, else NULL.

    Clock-style text such as '34:12' and empty text give NULL rather than an
    error, so one odd value never aborts a load. With ``clock`` the minutes
    part of 'MM:SS' text is read instead (seconds truncated).
    """
    text = trim_blanks(c)
    whole = F.substring_index(text, ".", 1)  # cut, not rounded; nothing before the point counts as 0
    number = F.when(text.rlike(NUMBER_TEXT), F.when(whole.isin("", "+", "-"), 0).otherwise(whole.try_cast("int")))
    if not clock:
        return number
    minutes = F.regexp_extract(text, CLOCK_TEXT, 1).try_cast("int")
    return F.coalesce(number, F.when(text.rlike(CLOCK_TEXT), minutes))


def id_text(c: str | Column) -> Column:
    """An integer id rendered as its decimal text; NULL stays NULL."""
    return col(c).try_cast("string")


def composite_key(*parts: str | Column, sep: str = "|") -> Column:
    """Join key parts with a separator, skipping NULL parts."""
    return F.concat_ws(sep, *[col(p) for p in parts])


UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Z", "+00:00", "Etc/GMT", "Universal", "Zulu"}


def ntz_as_utc(c: str | Column, session_zone: str | None = None) -> Column:
    """Read a wall-clock timestamp without zone as a UTC instant.

    The landed tables store UTC times without a zone. In a UTC session a cast
    is exact; otherwise the instant is built from its fields in UTC, so the
    result never depends on the session time zone.
    """
    ts = col(c)
    if session_zone in UTC_ZONES:
        return ts.cast("timestamp")
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.date_part(F.lit("SECOND"), ts), F.lit("UTC"),
    )


def wall_date_text(c: str | Column, fmt: str = "yyyyMMdd") -> Column:
    """Format the calendar date of a zone-less timestamp; independent of the session zone."""
    return F.date_format(col(c).cast("timestamp_ntz"), fmt)
