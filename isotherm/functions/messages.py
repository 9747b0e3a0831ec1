"""Observation messages: the JSON value schema and the validity rules applied to it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.functions.archive import ACCEPTED_QUALITY_CODES, MISSING_TEMPERATURE

# JSON field names of an observation message, as published.
OBSERVATION_FIELDS = ("stationID", "year", "month", "day", "temperature", "qualityRecord")

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("stationID", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("qualityRecord", T.StringType()),
])

CORRUPT_FIELD = "_corrupt_record"
# The decode keeps text that is not a JSON object in a corrupt-record field, so one parse
# answers both "is this an object?" and "what are its fields?". A non-empty option map also
# keeps the optimizer from splitting the decode into one parse per accessed field.
DECODE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}
_DECODE_SCHEMA = T.StructType(OBSERVATION_SCHEMA.fields + [T.StructField(CORRUPT_FIELD, T.StringType())])


def is_json_object(value: Column) -> Column:
    """True when the text is one JSON object ('{}' included); false for anything else."""
    return F.json_object_keys(value).isNotNull() & is_single_value(value)


def is_single_value(value: Column) -> Column:
    """Whether text that starts like an object has double-quoted names and nothing behind the object.

    Spark's parser accepts single quotes and ignores what follows the first value. Only text with
    something after a closing brace is parsed again, as an array that must have one element.
    """
    quoted = value.rlike(r'^\s*\{\s*["}]')
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return quoted & F.when(value.rlike(r"\}\s*\S"), F.coalesce(alone, F.lit(False))).otherwise(True)


def decode_observation(value: Column) -> Column:
    """Struct of the six observation fields plus the corrupt-record field.

    A non-integer temperature decodes as null; text that is not a JSON object decodes to a
    struct whose corrupt-record field holds the text (or to null for empty text).
    """
    return F.from_json(value, _DECODE_SCHEMA, DECODE_OPTIONS)


def decoded_is_object(decoded: Column, value: Column) -> Column:
    """Whether a ``decode_observation`` struct came from a JSON object.

    A clean decode proves it; only when the corrupt-record field is set (broken JSON, or an
    object with a field of the wrong type) is the text checked again.
    """
    return decoded.isNotNull() & (decoded[CORRUPT_FIELD].isNull() | F.json_object_keys(value).isNotNull()) & is_single_value(value)


def is_valid_message(temp: Column, quality: Column) -> Column:
    """Integer temperature that is not the sentinel, with an exactly accepted quality code."""
    return F.coalesce(
        temp.isNotNull() & (temp != F.lit(MISSING_TEMPERATURE)) & quality.isin(*ACCEPTED_QUALITY_CODES),
        F.lit(False))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date named by numeric year/month/day strings, or null when it does not exist."""
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")


def midnight_utc(date: Column) -> Column:
    """Event time of a reading: midnight UTC of its date, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * F.lit(86400))
