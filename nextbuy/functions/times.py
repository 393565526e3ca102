"""Column expressions that read hour-grain time text such as ``2014-12-18 09``.

Times are wall-clock values without zone, so they become ``TIMESTAMP_NTZ`` and no session time
zone ever shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a readable time: a date and a two-digit hour.
HOUR_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}$"

# Shape accepted by the strict reader, which also takes a one-digit hour.
STRICT_HOUR_TEXT = r"^\d{4}-\d{2}-\d{2} \d{1,2}$"

# Texts that mean "no time recorded" to the strict reader.
MISSING_TIME_MARKERS = ("", "null", "NULL", "NaN", "nan", "None", "NA", "N/A", "n/a")


def _to_hour(text: Column) -> Column:
    # Casting validates the calendar date and the hour (2014-11-31 or hour 24 give null).
    return F.concat(text, F.lit(":00:00")).try_cast("timestamp_ntz")


def readable_hour(text: Column) -> Column:
    """The parsed hour, or null when the text is not a valid ``yyyy-MM-dd HH``."""
    return F.when(text.rlike(HOUR_TEXT), _to_hour(text))


def is_missing_time(text: Column) -> Column:
    """True for a null time or one of the placeholder texts."""
    return text.isNull() | text.isin(*MISSING_TIME_MARKERS)


def strict_hour(text: Column) -> Column:
    """Parse strictly: missing stays null, anything malformed fails the query with an error."""
    parsed = F.when(text.rlike(STRICT_HOUR_TEXT), _to_hour(text))
    return (
        F.when(is_missing_time(text), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(F.concat(F.lit("malformed time value: '"), text, F.lit("'"))).cast(
                "timestamp_ntz"
            )
        )
    )


def hours_until(start: Column, day: Column) -> Column:
    """Fractional hours from a timestamp to 00:00 of a date."""
    return F.timestamp_diff("SECOND", start, day.cast("timestamp_ntz")) / F.lit(3600.0)
