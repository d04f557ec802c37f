"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first second of year 1 and the last of year 9999; others become NULL.
_FIRST_SECOND, _LAST_SECOND = -62135596800, 253402300799


def epoch_to_ntz(seconds: Column, tz: str = "UTC") -> Column:
    """Epoch seconds as wall-clock TIMESTAMP_NTZ in time zone ``tz``.

    Arithmetic on a zone-less timestamp keeps the session zone out of it;
    ``convert_timezone`` applies the target zone's daylight-saving rules.
    """
    safe = F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    utc = F.timestamp_add("SECOND", safe, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def ntz_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text of a timestamp, fractions dropped."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


# 'YYYY-MM-DD HH:MM:SS' with its six parts as groups.
_TEXT_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def text_to_ntz(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' wall-clock text; NULL when it does not read.

    The timestamp is built from the text's parts, so no session time zone is
    involved: a wall-clock time inside a daylight-saving gap reads unchanged.
    """
    part = lambda i: F.regexp_extract(text, _TEXT_TIME, i).try_cast("int")
    return F.when(
        text.rlike(_TEXT_TIME),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )
