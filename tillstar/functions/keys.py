"""Surrogate, date and time keys for the star schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    floor,
    length,
    lit,
    md5,
    month,
    octet_length,
    unhex,
    when,
    year,
)

#: Key of the unknown member, for facts with no matching dimension row.
UNKNOWN_KEY = "-1"
#: Key of the not-applicable member, used when a dimension does not apply, such as the customer of a walk-in sale.
NOT_APPLICABLE_KEY = "-2"
#: Date key for dates outside the range of the date dimension.
UNKNOWN_DATE_KEY = -1


def surrogate_key(*columns: Column) -> Column:
    """Hash ``columns`` into a deterministic surrogate key that is stable across rebuilds.

    Pass timestamps as ``unix_micros``, because their string form depends on the session time zone. Hashing guessable
    values provides pseudonymisation, not anonymisation.
    """
    string_cols = [col.cast("string") for col in columns]
    return md5(
        concat(
            *(
                coalesce(concat(length(col), lit(":"), col), lit("-"))
                for col in string_cols
            )
        )
    )


def pack_key(key_col: str) -> Column:
    """Decode a hex ``surrogate_key`` to halve its shuffle size. Keys in other formats are cast to binary as is."""
    return coalesce(
        when(octet_length(key_col) == 32, unhex(key_col)), F.col(key_col).cast("binary")
    )


def is_real_member(key_col: str) -> Column:
    return ~F.col(key_col).isin(UNKNOWN_KEY, NOT_APPLICABLE_KEY)


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def time_key(minute_of_day: Column) -> Column:
    """Convert a minute of the day to an integer key in HHmm format."""
    return (floor(minute_of_day / 60) * 100 + minute_of_day % 60).cast("int")
