"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, substring, unix_seconds

_SECONDS_PER_DAY = 86_400


def extract_year_month(date_text: Column) -> Column:
    """Return the ``YYYY-MM`` prefix of a date string. It is not parsed, so this never fails."""
    return substring(date_text, 1, 7)


def is_iso_date(text: Column) -> Column:
    """Check whether the text is a valid calendar date in strict ``YYYY-MM-DD`` format."""
    well_formed = text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return well_formed & text.try_cast("date").isNotNull()


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
