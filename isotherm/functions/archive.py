"""Fixed-width observation lines: field positions, well-formedness and validity rules.

Positions are 1-based and inclusive, as in Spark's ``substring``. A line is *well-formed* when it
has at least 93 characters and its temperature field (88-92) is an optional sign followed only
by digits. A well-formed reading is *valid* when it is not the missing sentinel and its quality
code is an accepted one. Everything here is a Catalyst expression, so it stays inside
whole-stage codegen and column pruning removes the fields a job does not use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field layout of an observation line: (first position, width).
STATION_FIELD = (5, 11)      # 6-digit USAF + 5-digit WBAN, leading zeros kept
YEAR_FIELD = (16, 4)
MONTH_FIELD = (20, 2)
DAY_FIELD = (22, 2)
DATE_FIELD = (16, 8)         # YYYYMMDD
STAMP_FIELD = (16, 12)       # YYYYMMDDHHMM (UTC)
HOUR_FIELD = (24, 2)
TEMPERATURE_FIELD = (88, 5)  # signed tenths of a degree Celsius
QUALITY_FIELD = (93, 1)

MIN_LINE_LENGTH = 93
# Temperature text must be an optional sign followed only by digits.
TEMPERATURE_PATTERN = r"^[+-]?[0-9]+\z"
# The sentinel that marks a missing reading; -9999 is a real value.
MISSING_TEMPERATURE = 9999
# Quality codes that mark a usable reading.
ACCEPTED_QUALITY_CODES = ("0", "1", "4", "5", "9")


def field(line: Column, spec: tuple[int, int]) -> Column:
    start, width = spec
    return F.substring(line, start, width)


def temperature_text(line: Column) -> Column:
    return field(line, TEMPERATURE_FIELD)


def is_short(line: Column) -> Column:
    """A missing line counts as short."""
    return F.coalesce(F.length(line), F.lit(0)) < MIN_LINE_LENGTH


def has_numeric_temperature(line: Column) -> Column:
    return temperature_text(line).rlike(TEMPERATURE_PATTERN)


def is_well_formed(line: Column) -> Column:
    return (~is_short(line)) & has_numeric_temperature(line)


def malformed_reason(line: Column) -> Column:
    """'short', 'bad_temperature', or null for a well-formed line."""
    return (F.when(is_short(line), F.lit("short"))
            .when(~has_numeric_temperature(line), F.lit("bad_temperature")))


def temperature(line: Column) -> Column:
    """Integer temperature of a well-formed line ('-0000' is 0); null, never an error, when
    the field is not numeric."""
    return temperature_text(line).try_cast("int")


def is_missing(temp: Column) -> Column:
    return temp == F.lit(MISSING_TEMPERATURE)


def is_accepted_quality(quality: Column) -> Column:
    return quality.isin(*ACCEPTED_QUALITY_CODES)


def is_valid_reading(temp: Column, quality: Column) -> Column:
    """Usable reading: not the missing sentinel and an accepted quality code (nulls fail)."""
    return F.coalesce((~is_missing(temp)) & is_accepted_quality(quality), F.lit(False))


def observation_date(line: Column) -> Column:
    """The date in positions 16-23, or null when it is not a real calendar date."""
    return F.try_to_date(field(line, DATE_FIELD), "yyyyMMdd")


def observation_time(line: Column) -> Column:
    """The UTC instant in positions 16-27 (YYYYMMDDHHMM), or null when not a real date and time.

    Built from the date and the clock fields by epoch arithmetic, so the result does not
    depend on the session time zone.
    """
    clock = field(line, (24, 4))
    hours = F.substring(clock, 1, 2).cast("int")
    minutes = F.substring(clock, 3, 2).cast("int")
    ok = clock.rlike(r"^[0-9]{4}\z") & (hours <= 23) & (minutes <= 59) & observation_date(line).isNotNull()
    seconds = F.unix_date(observation_date(line)).cast("long") * 86400 + hours * 3600 + minutes * 60
    return F.when(ok, F.timestamp_seconds(seconds))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def parsed_columns(line: Column) -> dict[str, Column]:
    """Every typed field of an observation line, by output column name."""
    return {
        "station_id": field(line, STATION_FIELD),
        "year": field(line, YEAR_FIELD),
        "month": field(line, MONTH_FIELD),
        "day": field(line, DAY_FIELD),
        "temperature": temperature(line),
        "quality": field(line, QUALITY_FIELD),
    }
