"""Calendar feature jobs over the metered hours and dates.

The distinct hours are taken from the raw readings' ``measured_at`` column
alone: the scan reads one column and partial aggregation collapses the rows
to the calendar before the shuffle. Outputs are bounded by the history span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.functions import calendar as cal
from loadcast.operators.weather import daylight_by_location
from loadcast.plans import inputs


def metered_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.readings(spark, source_dir).select("measured_at").distinct()


def metered_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.readings(spark, source_dir).select(F.to_date("measured_at").alias("date")).distinct()


def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date, hour, day, month, year, quarter, day of year, ISO week and weekday of each metered hour."""
    return metered_hours(spark, source_dir).withColumns(cal.calendar_parts("measured_at"))


def calendar_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend, Monday, Friday, month-start and month-end flags per metered date."""
    return metered_dates(spark, source_dir).withColumns(cal.calendar_flags("date"))


def cyclical_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sine and cosine of hour, weekday, day of year and month per metered hour."""
    return metered_hours(spark, source_dir).withColumns(cal.cyclical_encoding("measured_at"))


def fourier_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual harmonics 1 and 2 and the weekly harmonic per metered date."""
    return metered_dates(spark, source_dir).withColumns(cal.fourier_terms("date"))


def season_and_special_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season code and special-period flags per metered date."""
    d = metered_dates(spark, source_dir)
    return d.withColumns({"season": cal.season("date"), **cal.special_periods("date")})


def holiday_flags(spark: SparkSession, source_dir: str, days: list[str] | None = None) -> DataFrame:
    """Public-holiday flag per metered date from a month-day list."""
    return metered_dates(spark, source_dir).withColumn("is_holiday", cal.holiday_flag("date", days))


def days_to_next_event(dates: DataFrame, flag: str, default: int = 365) -> DataFrame:
    """Forward as-of lookup: days to the first flagged date strictly after each date.

    Over distinct dates in descending order the running minimum of the flagged
    dates before the current row is the next event; one row per date, so the
    unpartitioned window holds one row per day of history.
    """
    w = Window.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    nxt = F.min(F.when(F.col(flag) == 1, F.col("date"))).over(w)
    return dates.select("date", F.coalesce(F.datediff(nxt, "date"), F.lit(default)).cast("int").alias("days_to_next_holiday"))


def days_to_next_holiday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from each metered date to the next holiday among the metered dates."""
    return days_to_next_event(holiday_flags(spark, source_dir), "is_holiday")


def week_of_heating_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week within the heating season that starts each 1 October."""
    return metered_dates(spark, source_dir).withColumn("week_of_heating_season", cal.week_of_season("date"))


def daylight_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daylight hours per weather location and metered date, with flags and day-to-day change."""
    places = inputs.read_table(spark, source_dir, "locations").filter(F.col("kind") == "weather").select(
        F.col("name").alias("location"), "lat"
    )
    return daylight_by_location(metered_dates(spark, source_dir), places)


# Reference SQL (DuckDB) of the calendar queries.
_HOURS = "hours AS (SELECT DISTINCT timezone('UTC', measured_at) AS measured_at FROM meter_readings)"
_DATES = "dates AS (SELECT DISTINCT CAST(timezone('UTC', measured_at) AS DATE) AS date FROM meter_readings)"

CALENDAR_PARTS_SQL = f"""
WITH {_HOURS}
SELECT measured_at, CAST(measured_at AS DATE) AS date, hour(measured_at) AS hour, day(measured_at) AS day,
       month(measured_at) AS month, year(measured_at) AS year, quarter(measured_at) AS quarter,
       dayofyear(measured_at) AS day_of_year, weekofyear(measured_at) AS week_of_year,
       isodow(measured_at) - 1 AS day_of_week
FROM hours
"""

CALENDAR_FLAGS_SQL = f"""
WITH {_DATES}
SELECT date, CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend, CAST(isodow(date) = 1 AS INTEGER) AS is_monday,
       CAST(isodow(date) = 5 AS INTEGER) AS is_friday, CAST(day(date) = 1 AS INTEGER) AS is_month_start,
       CAST(date = last_day(date) AS INTEGER) AS is_month_end
FROM dates
"""

CYCLICAL_ENCODING_SQL = f"""
WITH {_HOURS}
SELECT measured_at,
       sin(2 * pi() * hour(measured_at) / 24) AS hour_sin, cos(2 * pi() * hour(measured_at) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(measured_at) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(measured_at) - 1) / 7) AS dow_cos,
       sin(2 * pi() * dayofyear(measured_at) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(measured_at) / 365.25) AS doy_cos,
       sin(2 * pi() * month(measured_at) / 12) AS month_sin, cos(2 * pi() * month(measured_at) / 12) AS month_cos
FROM hours
"""

FOURIER_TERMS_SQL = f"""
WITH {_DATES}
SELECT date,
       sin(2 * pi() * dayofyear(date) / 365.25) AS annual_sin_1, cos(2 * pi() * dayofyear(date) / 365.25) AS annual_cos_1,
       sin(4 * pi() * dayofyear(date) / 365.25) AS annual_sin_2, cos(4 * pi() * dayofyear(date) / 365.25) AS annual_cos_2,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS weekly_sin_1, cos(2 * pi() * (isodow(date) - 1) / 7) AS weekly_cos_1
FROM dates
"""

SEASON_AND_SPECIAL_PERIODS_SQL = f"""
WITH {_DATES}
SELECT date, CAST(floor((month(date) % 12) / 3) AS INTEGER) AS season,
       CAST(month(date) BETWEEN 6 AND 8 AS INTEGER) AS is_summer_vacation,
       CAST(month(date) = 12 AS INTEGER) AS is_christmas_season,
       CAST(month(date) = 6 AND day(date) BETWEEN 20 AND 27 AS INTEGER) AS is_midsummer_week,
       CAST(month(date) >= 10 OR month(date) <= 4 AS INTEGER) AS is_heating_season
FROM dates
"""

_HOLIDAY_LIST = ", ".join(f"'{d}'" for d in cal.DEFAULT_HOLIDAYS)

HOLIDAY_FLAGS_SQL = f"""
WITH {_DATES}
SELECT date, CAST(strftime(date, '%m-%d') IN ({_HOLIDAY_LIST}) AS INTEGER) AS is_holiday FROM dates
"""

DAYS_TO_NEXT_HOLIDAY_SQL = f"""
WITH {_DATES},
flagged AS (SELECT date, strftime(date, '%m-%d') IN ({_HOLIDAY_LIST}) AS h FROM dates)
SELECT a.date, CAST(coalesce(min(CASE WHEN b.h THEN b.date - a.date END), 365) AS INTEGER) AS days_to_next_holiday
FROM flagged a LEFT JOIN flagged b ON b.date > a.date
GROUP BY a.date
"""

WEEK_OF_HEATING_SEASON_SQL = f"""
WITH {_DATES}
SELECT date, CAST(floor((date - make_date(year(date) - CASE WHEN month(date) < 10 THEN 1 ELSE 0 END, 10, 1)) / 7) + 1
            AS INTEGER) AS week_of_heating_season
FROM dates
"""

DAYLIGHT_HOURS_SQL = f"""
WITH {_DATES},
c AS (
  SELECT l.name AS location, d.date,
         -tan(radians(l.lat)) * tan(radians(23.44 * sin(2 * pi() * (284 + dayofyear(d.date)) / 365.0))) AS c
  FROM locations l CROSS JOIN dates d WHERE l.kind = 'weather'
),
h AS (
  SELECT location, date, CASE WHEN c > 1 THEN 0.0 WHEN c < -1 THEN 24.0 ELSE 24 / pi() * acos(c) END AS daylight_hours
  FROM c
)
SELECT location, date, daylight_hours, CAST(daylight_hours < 3 AS INTEGER) AS is_polar_night,
       CAST(daylight_hours > 20 AS INTEGER) AS is_midnight_sun,
       daylight_hours - lag(daylight_hours) OVER (PARTITION BY location ORDER BY date) AS daylight_change
FROM h
"""
