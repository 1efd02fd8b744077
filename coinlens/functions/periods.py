"""Calendar months in UTC, independent of the session time zone.

A timestamp is first turned into its UTC wall-clock time (``timestamp_ntz``);
formatting and field extraction on that value do not depend on the session zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label layout of a calendar month.
PERIOD_FORMAT = "yyyy_MM"

#: Label layouts for the supported grouping units.
UNIT_FORMATS = {"year": "yyyy", "month": "yyyy_MM", "day": "yyyy_MM_dd"}


def _col(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def period_of(ts: Column | str, unit: str = "month") -> Column:
    """Label of the UTC calendar unit holding ``ts`` (``yyyy_MM`` for months)."""
    if unit not in UNIT_FORMATS:
        raise ValueError(f"unknown period unit {unit!r}; use one of {sorted(UNIT_FORMATS)}")
    # Whole days since 1970 give the date, which has no zone.
    micros, day = F.unix_micros(_col(ts)), F.lit(86_400_000_000)
    days = ((micros - F.pmod(micros, day)) / day).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), UNIT_FORMATS[unit])


def utc_instant(year: Column, month: Column) -> Column:
    """The instant at which a UTC calendar month begins."""
    zero = F.lit(0)
    return F.make_timestamp(year, month, F.lit(1), zero, zero, zero, F.lit("UTC"))


def month_start(ts: Column | str) -> Column:
    """First instant of the UTC month holding ``ts``."""
    wall = utc_wall_clock(ts)
    return utc_instant(F.year(wall), F.month(wall))


def next_month_start(ts: Column | str) -> Column:
    """First instant of the UTC month after the one holding ``ts``; December rolls over."""
    wall = utc_wall_clock(ts)
    month = F.month(wall)
    return utc_instant(F.year(wall) + (month == 12).cast("int"), month % 12 + 1)


def period_start(period: str) -> str:
    """``'2017_03'`` to ``'2017-03-01 00:00:00'`` (UTC) for use in range predicates."""
    year, month = _split_period(period)
    return f"{year:04d}-{month:02d}-01 00:00:00"


def period_after(period: str) -> str:
    """The label of the month after ``period``."""
    year, month = _split_period(period)
    return f"{year + (month == 12):04d}_{month % 12 + 1:02d}"


def _split_period(period: str) -> tuple[int, int]:
    try:
        year_text, month_text = period.split("_")
        year, month = int(year_text), int(month_text)
    except ValueError as exc:
        raise ValueError(f"period must look like 2017_03, got {period!r}") from exc
    if not 1 <= month <= 12:
        raise ValueError(f"month out of range in {period!r}")
    return year, month
