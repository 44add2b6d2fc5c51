"""Date helpers.

Order feeds carry dates as text that is meant to be ``yyyy-MM-dd``; anything
else (other layouts, padding, a time of day, impossible days) becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column | str) -> Column:
    """Text to date only when it is exactly ``yyyy-MM-dd`` and a real calendar day."""
    c = F.col(text) if isinstance(text, str) else text
    # The pattern fixes the layout; the cast then rejects impossible days.
    return F.when(c.rlike(ISO_DAY_PATTERN), c.try_cast("date"))


def month_start(day: Column | str) -> Column:
    """First day of the month, as a date."""
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")


def month_label(day: Column | str) -> Column:
    """``yyyy-MM`` label of a date; NULL for a NULL date."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_format(c, "yyyy-MM")


def week_start(day: Column | str) -> Column:
    """The Monday on or before the date."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_trunc("week", c).cast("date")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to that of ``later``."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def day_number(day: Column) -> Column:
    """Days since 1970-01-01; orders calendar days without any time zone."""
    return F.unix_date(day)


def sql_strict_date(expr: str) -> str:
    """SQL text of :func:`strict_date`, for check queries in DuckDB."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
        f" THEN TRY_CAST({expr} AS DATE) END"
    )


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_to_instant(ts_ntz: Column | str) -> Column:
    """A wall-clock timestamp (no time zone) as the instant with that UTC wall clock.

    Exact and independent of the session time zone; streaming watermarks
    and time windows need instants.
    """
    c = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), c))


def instant_to_wall_clock(ts: Column | str) -> Column:
    """Inverse of :func:`wall_clock_to_instant`."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch_ntz())


def hour_start(ts_ntz: Column | str) -> Column:
    """Start of the hour of a wall-clock timestamp, still without time zone."""
    c = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), c)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(3_600_000_000)), _epoch_ntz())
