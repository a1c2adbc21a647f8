"""Turning log time text into TIMESTAMP_NTZ values.

Times are assembled from their parts with ``try_make_timestamp_ntz``, which
yields NULL for impossible dates (31 Feb, 29 Feb 2026, hour 25) and never
depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, matched without regard to case.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


# dd/Mon/yyyy:HH:mm:ss +hhmm, the access-log time with its UTC offset.
WEB_TIME = r"^([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-5][0-9])$"


def month_number(name: Column) -> Column:
    """1..12 for an English month abbreviation in any case, else NULL."""
    months = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(months, F.lower(name))


def _int(c: Column) -> Column:
    return c.try_cast("int")


def make_time(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ from parts, NULL unless it names a real instant.

    A second of 60 is refused rather than rolled into the next minute.
    """
    sec = _int(second)
    ts = F.try_make_timestamp_ntz(year, month, _int(day), _int(hour), _int(minute), sec)
    return F.when(sec <= 59, ts)


def syslog_time(year: int, month: Column, day: Column, hms: Column) -> Column:
    """Time of a classic syslog header (``Mon d HH:MM:SS``) in the given year."""
    day_ok = F.length(day) <= 2
    return F.when(
        day_ok,
        make_time(
            F.lit(year),
            month_number(month),
            day,
            F.substring(hms, 1, 2),
            F.substring(hms, 4, 2),
            F.substring(hms, 7, 2),
        ),
    )


def web_time(text: Column, to_utc: bool = False) -> Column:
    """Access-log time ``dd/Mon/yyyy:HH:mm:ss ±hhmm``.

    By default the wall clock is kept and the offset ignored; with ``to_utc``
    the offset is subtracted, giving the UTC instant.  Any other form gives NULL.
    A valid text has fixed width, so after one pattern test the parts are cut
    out by position instead of re-running the pattern per part.
    """

    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n)

    ok = text.rlike(WEB_TIME)
    off_h = _int(part(23, 2))
    local = make_time(
        _int(part(8, 4)), month_number(part(4, 3)), part(1, 2), part(13, 2), part(16, 2), part(19, 2)
    )
    local = F.when(ok & (off_h <= 23), local)
    if not to_utc:
        return local
    sign = F.when(part(22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_s = sign * (off_h * 3600 + _int(part(25, 2)) * 60)
    return F.timestamp_add("SECOND", -offset_s, local)


def hour_start(ts: Column) -> Column:
    """Start of the clock hour holding a TIMESTAMP_NTZ, with no zone shift."""
    return F.window(ts, "1 hour").start
