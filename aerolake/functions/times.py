"""Time rules: wall-clock parsing, bucket rounding and labels.

Document times are ISO texts such as ``2021-05-22T10:00:29.999Z``.  They are
read as wall clocks: the date before the first ``T`` and the first eight
characters after it, so fractions are cut and zone offsets are dropped rather
than applied.  All timestamps are interpreted in the (UTC) session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"
# Groups: date, time, zone, sign, hours and minutes of the offset.
_ZONED = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?"
          r"(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?\z")


def wall_clock_text(iso: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an ISO time: the date before the first ``T``
    and the first eight characters after it (fraction cut, offset dropped)."""
    date_part = F.substring_index(iso, "T", 1)
    time_part = F.substring(F.substring(iso, F.instr(iso, "T") + 1, 1 << 30), 1, 8)
    return F.when(F.instr(iso, "T") > 0, F.concat(date_part, F.lit(" "), time_part))


def parse_time(text: Column) -> Column:
    """Wall-clock text to TIMESTAMP; an impossible date or time gives null."""
    return F.try_to_timestamp(text, F.lit(WALL_CLOCK))


def wall_clock_time(iso: Column) -> Column:
    """ISO text to TIMESTAMP by the wall-clock rule; null when unreadable.

    No ``T``, an impossible date or time, or a null gives null.
    """
    return parse_time(wall_clock_text(iso))


def zoned_time(text: Column) -> Column:
    """Text to TIMESTAMP with its zone offset applied, so that the result is true UTC.

    Reads ``yyyy-MM-dd``, a ``T`` or one space, ``HH:mm:ss``, an optional
    fraction (cut off) and an optional zone: ``Z``, ``+hh:mm`` or ``-hh:mm``.
    Without a zone the time is taken for UTC.  Other text and impossible dates
    give null.
    """
    def part(group: int) -> Column:
        return F.regexp_extract(text, _ZONED, group)

    offset = F.when(part(4) == "", 0).otherwise(
        F.concat(part(4), F.lit("1")).try_cast("int") * (part(5).try_cast("int") * 3600 + part(6).try_cast("int") * 60))
    local = F.try_to_timestamp(F.concat(part(1), F.lit(" "), part(2)), F.lit(WALL_CLOCK))
    return F.when(text.rlike(_ZONED), F.timestamp_seconds(F.unix_seconds(local) - offset))


def exact_time(text: Column) -> Column:
    """Text in exactly ``yyyy-MM-dd HH:mm:ss`` form to TIMESTAMP, else null."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(text, F.lit(WALL_CLOCK)),
    )


def round_time(ts: Column, seconds: int = 60) -> Column:
    """Round to the nearest multiple of ``seconds`` since the epoch.

    Exact halves go to the even multiple.  ``seconds=1`` leaves whole-second
    times unchanged.
    """
    epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(F.bround(epoch / F.lit(seconds), 0).cast("long") * F.lit(seconds))


def floor_time(ts: Column, seconds: int = 86400) -> Column:
    """Floor to a multiple of ``seconds`` since the epoch (a day by default)."""
    epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(F.floor(epoch / F.lit(seconds)) * F.lit(seconds))


def time_label(ts: Column) -> Column:
    """Minute text label used on report axes: ``yyyy-MM-dd HH:mm``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm")
