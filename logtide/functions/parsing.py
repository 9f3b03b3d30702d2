"""Typed values from log text, as built-in expressions (no Python per row).

Log fields arrive as text. Numbers may be ``-``, carry leading zeros or a
fraction; dates may be malformed. Each helper returns NULL for text that is
not a value of the type instead of failing the job, which under ANSI mode a
plain cast would do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_CLOCK = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def integral(text: Column, type_name: str = "bigint") -> Column:
    """Optional sign and digits, any fraction cut off (``007`` is 7, ``1.5`` is 1), else NULL.

    Values out of range of the type are NULL too.
    """
    whole = F.regexp_extract(text, _INTEGRAL, 1)
    return F.when(text.rlike(_INTEGRAL), whole.try_cast(type_name))


def digits(text: Column, type_name: str = "bigint") -> Column:
    """Unsigned digits only, else NULL."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast(type_name))


def decimal_float(text: Column) -> Column:
    """A decimal number as a 32-bit float, else NULL."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("float"))


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` naming a real date, else NULL."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def date_and_clock(date: Column, clock: Column) -> Column:
    """A UTC timestamp from a date column and an ``HH:mm:ss`` string, else NULL."""
    return F.when(
        date.isNotNull() & clock.rlike(_CLOCK),
        F.try_to_timestamp(F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), clock),
                           F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def iso_instant(text: Column) -> Column:
    """An ISO-8601 UTC instant such as ``2024-02-03T02:50:04Z`` or with fractional seconds."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))


def access_log_time(text: Column) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss +zzzz`` with English month names, as a UTC instant."""
    return F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def percent_decode(text: Column, plus_is_space: bool = False) -> Column:
    """Percent-decode as UTF-8; text that does not decode cleanly is kept as given.

    ``+`` stays ``+`` unless ``plus_is_space``. Malformed escapes and byte
    sequences that are not UTF-8 count as failures.
    """
    source = text if plus_is_space else F.replace(text, F.lit("+"), F.lit("%2B"))
    decoded = F.try_url_decode(source)
    # Bytes that are not UTF-8 decode to U+FFFD; one that the text itself holds, plain or escaped, is no failure.
    marks = F.length(decoded) - F.length(F.replace(decoded, F.lit("\uFFFD"), F.lit("")))
    own = F.regexp_count(text, F.lit("(?i)%EF%BF%BD|\uFFFD"))
    return F.when(decoded.isNotNull() & (~decoded.contains("\uFFFD") | (marks == own)), decoded).otherwise(text)


def base_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)
