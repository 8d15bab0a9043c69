"""Rounding helpers, and date helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

# Similarities are compared at this precision so that floating-point summation order never breaks a tie.
RANKING_DECIMALS = 9

_MICROS_PER_DAY = 86_400_000_000


def round_tenth(value: Column) -> Column:
    """Round a double to one decimal place using its exact binary value, with exact ties rounded to even.

    ``round`` and ``bround`` use the shortest decimal representation instead, so they treat 99.65
    as a tie even though the double is slightly larger.
    """
    return call_function("format_number", value, lit("0.0")).cast("double")


def round_for_ranking(score: Column | str) -> Column:
    """Round a similarity score to the precision used for ranking."""
    return F.round(score, RANKING_DECIMALS)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    return date_from_unix_date(
        ((micros - pmod(micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return date_format(utc_date(instant), "yyyy-MM")
