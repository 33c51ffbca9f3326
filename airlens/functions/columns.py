"""Scalar column expressions: typing, dates, calendar, keys, colours and report text.

All are built from Spark's own functions, so they stay inside whole-stage
code generation and apply to a whole table at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.config import TIMESTAMP_FORMATS

# Surrounding white space (spaces, tabs, line breaks, and Unicode spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent. NaN, inf, 12d and 1,024 do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Trim leading and trailing white space of any kind; inner space is kept."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


# Days, months and hours have one or two digits; the formats alone would take more.
_DATE_SHAPE = r"^([0-9]{1,2}-[0-9]{1,2}-[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( [0-9]{1,2}:[0-9:]+)?$"


def parse_timestamp(c: str | Column, formats: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Type mixed day-first date and date-time text; anything else becomes null.

    Each format is tried in turn on the trimmed text. Impossible dates such as
    31-02-2026 and month-first text such as 04-13-2026 fail every format.
    """
    text = trim_space(c)
    return F.when(text.rlike(_DATE_SHAPE), F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats]))


# NUMBER_PATTERN inside optional surrounding white space, the number captured.
_SPACED_NUMBER = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def coerce_number(c: str | Column) -> Column:
    """Type reading text as a double; junk (NA, NaN, 12d, 1,024, blanks) becomes null.

    One regular-expression pass both trims and validates: text that is not a
    plain number extracts as empty, which casts to null.
    """
    return F.regexp_extract(_col(c), _SPACED_NUMBER, 1).try_cast("double")


def parse_iso_date(c: str | Column) -> Column:
    """Type strict yyyy-MM-dd text as a date; other text becomes null."""
    col = _col(c)
    return F.when(col.rlike(_ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def day_first_text(c: str | Column) -> Column:
    """A date as dd-MM-yyyy text, the form the CSV exports use."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def iso_text(c: str | Column) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def calendar_columns(date_col: str = "date") -> list[Column]:
    """Month, day of week (Monday is 0), day of year and a weekend flag."""
    d = F.col(date_col)
    dow = F.weekday(d)
    return [
        F.month(d).alias("month"),
        dow.alias("dayofweek"),
        F.dayofyear(d).alias("dayofyear"),
        (dow >= 5).cast("int").alias("is_weekend"),
    ]


def marker_colour(value: str | Column) -> Column:
    """Map colour of a reading, whatever the pollutant: upper bounds are inclusive."""
    v = _col(value)
    return (
        F.when(v.isNull(), "gray")
        .when(v <= 50, "green")
        .when(v <= 100, "yellow")
        .otherwise("red")
    )


def request_pollutant(c: str | Column) -> Column:
    """Upper-cased pollutant of a request; only a missing one defaults to PM2.5."""
    return F.coalesce(F.upper(_col(c)), F.lit("PM2.5"))


def pollutant_key_col(c: str | Column) -> Column:
    """Column-safe pollutant key: lower case with dots removed (PM2.5 gives pm25).

    Spark's lower() makes a case table of all letters at its first use on every executor, for which all tasks there
    wait many seconds. The usual ids don't need it.
    """
    text = _col(c)
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.translate(text, f"{ascii_uppercase}.", ascii_lowercase)).otherwise(
        F.replace(F.lower(text), F.lit("."), F.lit("")))


def two_decimals(c: str | Column) -> Column:
    """Fixed two-decimal text; a zero never shows a minus sign."""
    v = _col(c)
    return F.when(v == 0, F.lit("0.00")).otherwise(F.format_string("%.2f", v))


def with_typed_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each named text column by its coerced double."""
    return df.withColumns({c: coerce_number(c) for c in cols})
