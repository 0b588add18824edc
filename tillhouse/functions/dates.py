"""Date keys, period labels and timestamp parsing, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)"
    r"(?:Z|([+-](?:0\d|1[0-7])(?::?[0-5]\d)?))?\z"
)


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(day).cast("bigint") * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def period_label(year: Column, month: Column) -> Column:
    """Format a year and month as a label such as '2021-03'. Null parts are skipped, so the label is never null."""
    return F.concat_ws(
        "", year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")
    )


def utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC `timestamp_ntz`, or null if invalid. Assume UTC if there is no offset."""
    local_ts = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    offset = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2)
    return F.when(offset == "", local_ts).otherwise(
        F.convert_timezone(offset, F.lit("UTC"), local_ts)
    )
