"""Log time formats read as wall-clock ``timestamp_ntz`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Game server time: year年month月day日,weekday,hour:minute:second, numbers other
# than the year written with one or two digits; the weekday text is ignored.
_GAME_TIME = r"^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日,[^,]*,([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# Access log time: yyyyMMddHHmmss.
_COMPACT_TIME = r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})\z"


def parse_game_time(text: Column | str) -> Column:
    """``2024年02月03日,星期六,13:05:22`` as 2024-02-03 13:05:22, else null.

    Once the shape check has passed, the date is the text before the first
    comma and the time the text after the last one; their numbers are plain
    digits, so the casts cannot fail. ``try_make_timestamp_ntz`` gives null for
    dates and times that do not exist (30 February, hour 24).
    """
    col = F.col(text) if isinstance(text, str) else text
    date = F.split(F.substring_index(col, ",", 1), "[年月日]", -1)
    clock = F.split(F.substring_index(col, ",", -1), ":", -1)
    parts = [F.get(date, i).cast("int") for i in range(3)] + [F.get(clock, i).cast("int") for i in range(3)]
    return F.when(col.rlike(_GAME_TIME), F.try_make_timestamp_ntz(*parts))


def parse_compact_time(text: Column | str) -> Column:
    """``20240203130522`` as 2024-02-03 13:05:22, else null."""
    col = F.col(text) if isinstance(text, str) else text
    starts = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2)]
    parts = [F.substring(col, pos, length).cast("int") for pos, length in starts]
    return F.when(col.rlike(_COMPACT_TIME), F.try_make_timestamp_ntz(*parts))


def truncate_wall_clock(ts: Column | str, unit: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the ``hour`` or ``minute``, staying wall-clock.

    Built from the value's own fields, so the session time zone (and its
    daylight-saving gaps) never enters, unlike ``date_trunc``.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    minute = F.minute(col) if unit == "minute" else F.lit(0)
    if unit not in ("hour", "minute"):
        raise ValueError(f"unsupported unit {unit!r}")
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), minute, F.lit(0))
