"""Column expressions for local wall-clock times.

Every time in the data is a site's wall-clock time without a zone, so parsed
values are ``TIMESTAMP_NTZ`` and calendar parts are taken with no zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: date, 'T' or one space, HH:MM, optional :SS and optional
# fraction of 1 to 6 digits. Nothing else, not even surrounding blanks.
ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def is_local_time_text(text: Column) -> Column:
    """True when ``text`` has the accepted form and names a real date and time."""
    return F.coalesce(
        text.rlike(ISO_LOCAL_PATTERN) & text.try_cast("timestamp_ntz").isNotNull(),
        F.lit(False),
    )


def is_slot_text(text: Column) -> Column:
    """True for a valid time written with a ``T``, as hourly responses list them; seconds are optional."""
    return is_local_time_text(text) & (F.substring(text, 11, 1) == "T")


def parse_local_time(text: Column) -> Column:
    """Parsed wall-clock time, exact to the microsecond; NULL when not valid."""
    return F.when(is_local_time_text(text), text.try_cast("timestamp_ntz"))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Hour, day of month, month and weekday (Monday 0 to Sunday 6)."""
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "day_of_week": F.weekday(ts),
    }


def iso_micros_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff`` with all six fraction digits."""
    text = ts.cast("string")  # no zone is involved, so hours skipped by summer time stay as they are
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), fraction)


def iso_nanos_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` followed by nine fraction digits."""
    return F.concat(iso_micros_text(ts), F.lit("000"))


def iso_date_text(ts: Column) -> Column:
    """``YYYY-MM-DD``."""
    return F.date_format(ts, "yyyy-MM-dd")
