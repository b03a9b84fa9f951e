"""Date and time expressions over UTC wall-clock timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the session
time zone, which shifts values that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from headrace.functions.text import null_unless_matches

EPOCH_PATTERN = r"[0-9]{1,10}(?:\.[0-9]{1,6})?"

# Matches 'Tue, 5 Mar 2024 10:11:12 GMT', capturing the date and the time of day.
HTTP_DATE_PATTERN = r"\A[A-Za-z]{3}, ([0-9]{1,2} [A-Z][a-z]{2} [0-9]{4}) ((?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2}) GMT\z"

# Regex for each supported date format field.
DATE_FIELDS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``. A cast would use the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def resolve_now(now: datetime | None = None) -> Column:
    """Return ``now`` as a column, defaulting to the current UTC time. Naive datetimes are treated as UTC."""
    if now is None:
        return to_utc_ntz(F.current_timestamp())
    if now.tzinfo is not None:
        now = now.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat()).cast("timestamp_ntz")


def parse_epoch(text: Column) -> Column:
    """Parse exact epoch seconds with up to ten integer digits and six decimal places. Other input returns null."""
    return null_unless_matches(text, EPOCH_PATTERN).cast("decimal(16,6)")


def from_epoch(seconds: Column) -> Column:
    """Convert decimal epoch seconds to a timestamp with microsecond precision."""
    return _epoch() + F.make_dt_interval(secs=seconds)


def to_epoch(moment: Column) -> Column:
    """Convert a timestamp to exact decimal epoch seconds."""
    return elapsed_seconds(_epoch(), moment)


def epoch_millis(moment: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return F.floor(to_epoch(moment) * 1000).cast("bigint")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed from ``start`` to ``end``. For example, 0.9 s to 1.1 s returns 1."""
    return (F.floor(to_epoch(end)) - F.floor(to_epoch(start))).cast("bigint")


def millis_between(start: Column, end: Column) -> Column:
    """Count the millisecond boundaries crossed from ``start`` to ``end``."""
    return epoch_millis(end) - epoch_millis(start)


def add_hours(moment: Column, hours: int) -> Column:
    """Add a fixed number of hours to a timestamp, ignoring daylight saving."""
    return F.timestamp_add("HOUR", F.lit(hours), moment)


def seconds_before(now: Column, seconds: int) -> Column:
    """Subtract ``seconds`` from ``now``."""
    return F.timestamp_add("SECOND", F.lit(-seconds), now)


def minute_start(moment: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return moment - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), moment))


def date_pattern(date_format: str) -> str:
    """Build a regex that matches strings in ``date_format``."""
    tokens = re.split("([A-Za-z]+)", date_format)
    unknown_fields = set(tokens[1::2]) - set(DATE_FIELDS)
    if unknown_fields:
        raise ValueError(
            f"Date format {date_format!r} has unknown fields: {sorted(unknown_fields)}"
        )
    return "".join(DATE_FIELDS.get(token) or re.escape(token) for token in tokens)


def parse_date(text: Column, *date_formats: str) -> Column:
    """Parse a valid date that fully matches one of the formats, or return null. Month names must be English."""
    return F.coalesce(
        *[
            F.try_to_date(null_unless_matches(text, date_pattern(fmt)), fmt)
            for fmt in date_formats
        ]
    )


def parse_http_date(text: Column) -> Column:
    """Parse an HTTP date like ``Tue, 5 Mar 2024 10:11:12 GMT``, or return null. The weekday is not validated."""
    day = parse_date(F.regexp_extract(text, HTTP_DATE_PATTERN, 1), "d MMM yyyy")
    time_of_day = F.regexp_extract(text, HTTP_DATE_PATTERN, 2)
    return F.concat(day.cast("string"), F.lit(" "), time_of_day).try_cast(
        "timestamp_ntz"
    )


def format_http_date(moment: Column) -> Column:
    """Format a timestamp as an HTTP date like ``Tue, 5 Mar 2024 09:01:02 GMT``, truncated to seconds."""
    day = F.date_format(moment.cast("date"), "EEE, d MMM yyyy")
    time_of_day = F.format_string(
        " %02d:%02d:%02d GMT", F.hour(moment), F.minute(moment), F.second(moment)
    )
    return F.concat(day, time_of_day)
