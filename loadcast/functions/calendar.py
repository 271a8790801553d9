"""Calendar, seasonal and astronomical features as native column expressions.

Everything here is a pure expression of a timestamp or date column, so it stays
inside whole-stage code generation and applies unchanged to streaming frames.
Weekdays count Monday as 0 throughout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Public holidays as month-day text, the same days every year: New Year, Epiphany,
# the Easter days of the calendar the models were built on, May Day, Midsummer
# Eve and Day, Independence Day, Christmas Eve, Christmas Day and Boxing Day.
DEFAULT_HOLIDAYS = [
    "01-01", "01-06", "04-07", "04-09", "04-10", "05-01",
    "06-23", "06-24", "12-06", "12-24", "12-25", "12-26",
]

# Latitude used for daylight when no location is given (degrees north).
DEFAULT_LATITUDE = 60.1695


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday0(col: Column | str) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(col))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Date, hour, day, month, year, quarter, day of year, ISO week and weekday."""
    t = _c(ts)
    return {
        "date": F.to_date(t),
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "month": F.month(t),
        "year": F.year(t),
        "quarter": F.quarter(t),
        "day_of_year": F.dayofyear(t),
        "week_of_year": F.weekofyear(t),
        "day_of_week": weekday0(t),
    }


def calendar_flags(d: Column | str) -> dict[str, Column]:
    """0/1 flags for weekend, Monday, Friday, first and last day of the month."""
    d = _c(d)
    dow = weekday0(d)
    return {
        "is_weekend": (dow >= 5).cast("int"),
        "is_monday": (dow == 0).cast("int"),
        "is_friday": (dow == 4).cast("int"),
        "is_month_start": (F.dayofmonth(d) == 1).cast("int"),
        "is_month_end": (F.to_date(d) == F.last_day(d)).cast("int"),
    }


def cyclical(x: Column, period: float, name: str) -> dict[str, Column]:
    """``name_sin`` and ``name_cos`` of ``2*pi*x/period``."""
    angle = F.lit(2 * math.pi) * x / F.lit(period)
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def cyclical_encoding(ts: Column | str) -> dict[str, Column]:
    """Hour over 24, weekday over 7, day of year over 365.25 and month over 12."""
    t = _c(ts)
    out: dict[str, Column] = {}
    out.update(cyclical(F.hour(t), 24, "hour"))
    out.update(cyclical(weekday0(t), 7, "dow"))
    out.update(cyclical(F.dayofyear(t), 365.25, "doy"))
    out.update(cyclical(F.month(t), 12, "month"))
    return out


def fourier_terms(d: Column | str, annual_orders=(1, 2), weekly_orders=(1,)) -> dict[str, Column]:
    """Annual harmonics of the day of year and weekly harmonics of the weekday."""
    d = _c(d)
    out: dict[str, Column] = {}
    for k in annual_orders:
        angle = F.lit(2 * math.pi * k) * F.dayofyear(d) / F.lit(365.25)
        out[f"annual_sin_{k}"] = F.sin(angle)
        out[f"annual_cos_{k}"] = F.cos(angle)
    for k in weekly_orders:
        angle = F.lit(2 * math.pi * k) * weekday0(d) / F.lit(7.0)
        out[f"weekly_sin_{k}"] = F.sin(angle)
        out[f"weekly_cos_{k}"] = F.cos(angle)
    return out


def season(d: Column | str) -> Column:
    """December-February 0, March-May 1, June-August 2, September-November 3."""
    return F.floor((F.month(_c(d)) % 12) / 3).cast("int")


def special_periods(d: Column | str) -> dict[str, Column]:
    """Summer vacation, Christmas season, midsummer week and heating season flags."""
    d = _c(d)
    m, day = F.month(d), F.dayofmonth(d)
    return {
        "is_summer_vacation": m.between(6, 8).cast("int"),
        "is_christmas_season": (m == 12).cast("int"),
        "is_midsummer_week": ((m == 6) & day.between(20, 27)).cast("int"),
        "is_heating_season": ((m >= 10) | (m <= 4)).cast("int"),
    }


def holiday_flag(d: Column | str, days: list[str] | None = None) -> Column:
    """1 when the date's month-day is in ``days`` (``MM-dd`` text), else 0."""
    days = DEFAULT_HOLIDAYS if days is None else days
    return F.date_format(_c(d), "MM-dd").isin(days).cast("int")


def week_of_season(d: Column | str, start_month: int = 10) -> Column:
    """Whole weeks since the latest first day of ``start_month``, plus one."""
    d = F.to_date(_c(d))
    y = F.year(d) - F.when(F.month(d) < start_month, 1).otherwise(0)
    start = F.make_date(y, F.lit(start_month), F.lit(1))
    return (F.floor(F.datediff(d, start) / 7) + 1).cast("int")


def daylight_hours(d: Column | str, latitude: Column | float = DEFAULT_LATITUDE) -> Column:
    """Astronomical day length in hours from the day of year and latitude in degrees."""
    lat = latitude if isinstance(latitude, Column) else F.lit(float(latitude))
    doy = F.dayofyear(_c(d))
    decl = F.radians(F.lit(23.44) * F.sin(F.lit(2 * math.pi) * (F.lit(284) + doy) / F.lit(365.0)))
    c = -F.tan(F.radians(lat)) * F.tan(decl)
    return (
        F.when(c > 1, F.lit(0.0))
        .when(c < -1, F.lit(24.0))
        .otherwise(F.lit(24.0 / math.pi) * F.acos(c))
    )


def degree_days(temp: Column | str, heat_base: float = 18.0, cool_base: float = 22.0) -> dict[str, Column]:
    """Heating ``max(0, base - T)`` and cooling ``max(0, T - base)``; NULL stays NULL."""
    t = _c(temp)
    return {
        "heating_degree": F.when(t.isNotNull(), F.greatest(F.lit(0.0), F.lit(heat_base) - t)),
        "cooling_degree": F.when(t.isNotNull(), F.greatest(F.lit(0.0), t - F.lit(cool_base))),
    }


def iso_utc_text(ts: Column | str) -> Column:
    """Timestamp as ISO text with a literal millisecond and ``Z`` suffix."""
    return F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss'.000Z'")
