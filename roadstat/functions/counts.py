"""Column expressions that type raw count text and derive time keys.

All are built-in expressions, so they stay inside whole-stage code generation.
Malformed text becomes null rather than failing, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by a midnight time, and nothing else.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"
# One or two digits with optional white space around them.
HOUR_PATTERN = r"^\s*[0-9]{1,2}\s*\z"
# An optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def count_date(text: Column) -> Column:
    """ISO date text (``yyyy-MM-dd``, optionally `` 00:00:00``) as a date."""
    return F.when(
        text.rlike(ISO_DATE_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def count_hour(text: Column) -> Column:
    """Hour text with outer white space removed, as 0-23; otherwise null."""
    value = F.regexp_replace(text, r"\s", "").try_cast("int")
    return F.when(text.rlike(HOUR_PATTERN) & value.between(0, 23), value)


def measure(text: Column) -> Column:
    """Integer text as bigint; decimals, words, blanks and overflow give null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def count_timestamp(date: Column, hour: Column) -> Column:
    """The date plus the hour, as a timestamp without time zone."""
    return date.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def hour_key(date: Column, hour: Column) -> Column:
    """``yyyyMMdd`` followed by the unpadded hour, as a number.

    2006-04-05 hour 7 gives 200604057 and hour 11 gives 2006040511, which is
    the warehouse's time key.
    """
    return F.concat(F.date_format(date, "yyyyMMdd"), hour.cast("string")).cast("bigint")


def hour_of_key(key: Column) -> Column:
    """The hour of day encoded in an hour key (one or two trailing digits)."""
    return F.when(F.length(key.cast("string")) == 9, key % 10).otherwise(key % 100).cast("int")


def month_key(date: Column) -> Column:
    """``year * 100 + month`` of a date."""
    return (F.year(date) * 100 + F.month(date)).cast("int")


def month_label(year: Column, month: Column) -> Column:
    """Year, '-', month without padding: ``2006-4``, ``2011-10``."""
    return F.concat(year.cast("string"), F.lit("-"), month.cast("string"))


def reject_reason(
    date: Column, hour: Column, authority: Column, category: Column, direction: Column
) -> Column:
    """The first reason a typed count row cannot enter the warehouse, or null."""
    return (
        F.when(date.isNull(), F.lit("bad_date"))
        .when(hour.isNull(), F.lit("bad_hour"))
        .when(authority.isNull(), F.lit("no_authority"))
        .when(category.isNull(), F.lit("no_category"))
        .when(direction.isNull(), F.lit("no_direction"))
    )


def utc_epoch_micros(date: Column, hour: Column) -> Column:
    """Microseconds since the epoch of a zone-free date and hour read as UTC."""
    return (F.unix_date(date).cast("bigint") * 86400 + hour.cast("bigint") * 3600) * 1_000_000
