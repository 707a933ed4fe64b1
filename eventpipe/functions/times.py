"""Event-time conversion of JSON values into TIMESTAMP instants.

Accepted shapes:

* epoch seconds, as a JSON number or string: an optional minus, 1 to 12
  digits and up to 6 fraction digits;
* a date ``YYYY-M-D`` alone (midnight), or followed by a space or ``T`` and a
  time ``H:M[:S[.fraction]]`` (fraction of 1 to 9 digits, kept to the
  microsecond) with an optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset.  Text
  without an offset is UTC.

Everything else is rejected: time-only text, impossible dates, instants
outside the years 1 to 9999, empty text, booleans, arrays and objects.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpipe.functions.json import as_text, json_kind

# Epoch seconds with an optional fraction of up to microseconds.
EPOCH_TEXT = r"^-?[0-9]{1,12}(?:\.[0-9]{1,6})?\z"
# Calendar date, optional time and optional UTC offset.
CIVIL_TEXT = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


# Datetime pattern for text that matched CIVIL_TEXT, once a 'T' separator is
# read as a space: date, optional time with optional seconds, fraction and offset.
CIVIL_PATTERN = "yyyy-M-d[ H:m[:s[.SSSSSSSSS]][XXX]]"


def _civil_instant(text: Column) -> Column:
    """Instant of text already known to match CIVIL_TEXT (null when impossible).

    Spark's strict datetime parser rejects impossible dates, hours over 23,
    minutes and seconds over 59 and offsets of 24 hours or more; text without
    an offset is read in the session time zone, which ``configure`` sets to UTC.
    """
    return F.try_to_timestamp(F.translate(text, "T", " "), F.lit(CIVIL_PATTERN))


def _epoch_seconds(text: Column) -> Column:
    return F.timestamp_seconds(text.try_cast("decimal(18,6)"))


def parse_instant(kind: Column, text: Column) -> Column:
    """The instant a JSON value of ``kind`` with text ``text`` denotes, before the range check.

    Null when the value has no accepted shape or names an impossible date.
    """
    return (
        F.when(kind.isin("number", "string") & text.rlike(EPOCH_TEXT), _epoch_seconds(text))
        .when((kind == "string") & text.rlike(CIVIL_TEXT), _civil_instant(text))
    )


def event_time_of(kind: Column, instant: Column) -> Column:
    """``struct(event_time, failed)`` from a value's kind and :func:`parse_instant`."""
    year = F.year(instant)
    in_range = instant.isNotNull() & (year >= 1) & (year <= 9999)
    event_time = F.when(in_range, instant)
    failed = F.when(kind == "absent", F.lit(None).cast("boolean")).otherwise(
        (kind != "null") & ~F.coalesce(in_range, F.lit(False))
    )
    return F.struct(event_time.alias("event_time"), failed.alias("failed"))


def to_event_time(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """Convert a JSON value to ``struct(event_time TIMESTAMP, failed BOOLEAN)``.

    ``event_time`` is null for a JSON null or a rejected value; ``failed`` is
    true only when the value was present and rejected.  An absent value gives
    null for both.  ``kind`` and ``text`` (the value as text) may be passed
    when already computed.  Jobs that convert many rows should project
    :func:`parse_instant` into a column first and call :func:`event_time_of`
    on it, so the parse is generated and run once.
    """
    kind = json_kind(value) if kind is None else kind
    text = as_text(value) if text is None else text
    return event_time_of(kind, parse_instant(kind, text))
