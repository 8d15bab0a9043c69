"""Normalize JSON numbers to a canonical form, using string operations to avoid losing precision.

Spark's variant type stores a number exactly if it has no exponent and at most 38 digits, and as a
double otherwise. Numbers that fit are therefore expanded to plain decimals before parsing, and the rest
must round-trip through a double without losing digits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    btrim,
    concat,
    concat_ws,
    greatest,
    left,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rpad,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

DECIMAL_DIGITS = 38

_NUMBER = r"(-?)(\d++)\.?(\d*+)(?:[eE]([+-]?\d++))?"
_JSON_TOKEN = rf'"(?:[^"\\]++|\\.)*+"|{_NUMBER}|[^"\d-]++'
# Most texts have neither an exponent nor a long run of digits, so they can skip tokenization.
_NEEDS_NORMALIZATION = rf"\d[eE]|[\d.]{{{DECIMAL_DIGITS}}}"


def normalize_numbers(text: Column) -> Column:
    """Rewrite each number in valid JSON that fits a decimal, removing exponents and redundant zeros."""

    def to_plain_decimal(token: Column) -> Column:
        digits = token["digits"]
        point = token["point"].try_cast("int")
        unsigned = (
            when(digits == "", "0")
            .when(point >= F.length(digits), rpad(digits, point, "0"))
            .when(
                point > 0,
                concat_ws(".", left(digits, point), substr(digits, point + 1)),
            )
            .otherwise(concat(lit("0."), repeat(lit("0"), -point), digits))
        )
        return when(_fits_decimal(token), concat(token["sign"], unsigned)).otherwise(
            token["written"]
        )

    return when(
        text.rlike(_NEEDS_NORMALIZATION),
        array_join(_transform_tokens(text, to_plain_decimal), ""),
    ).otherwise(text)


def has_lossy_number(text: Column) -> Column:
    """Return whether valid JSON has a number that fits neither a decimal nor a double, e.g. 1e400 or a 40-digit one."""

    def is_lossy(token: Column) -> Column:
        return ~_fits_decimal(token) & (
            _significant_digits(token["written"].try_cast("double").cast("string"))
            != token["digits"]
        )

    return text.rlike(_NEEDS_NORMALIZATION) & array_contains(
        _transform_tokens(text, is_lossy), True
    ).eqNullSafe(True)


def _transform_tokens(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each JSON token. Only numbers have ``digits``, and ``point`` is the decimal point's position."""

    def parse_token(raw: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            regexp_extract(raw, _NUMBER, group) for group in (1, 2, 3, 4)
        )
        digits_before_point = F.length(
            ltrim(concat(integer_part, fraction), lit("0"))
        ) - F.length(fraction)
        point = digits_before_point + zeroifnull(exponent.try_cast("double"))
        digits = when(raw.rlike(r"^[\d-]"), _significant_digits(raw))
        return struct(
            raw.alias("written"),
            sign.alias("sign"),
            digits.alias("digits"),
            point.alias("point"),
        )

    return transform(
        transform(regexp_extract_all(text, lit(_JSON_TOKEN), 0), parse_token), func
    )


def _significant_digits(number: Column) -> Column:
    """Return the significant digits, or an empty string for zero and infinity."""
    return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))


def _fits_decimal(token: Column) -> Column:
    """Return whether a number token fits a decimal, or null for a non-numeric token."""
    length = F.length(token["digits"])
    point = token["point"]
    return when(length == 0, True).when(
        length > 0, greatest(point, length, length - point) <= DECIMAL_DIGITS
    )
