"""Parse numeric values from the free-text experience and salary fields of a posting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    least,
    lit,
    nullif,
    regexp_extract,
    struct,
    upper,
    when,
)

from vitaweave.functions.characters import WHITE_SPACE
from vitaweave.functions.text import strip


def _full_match_pattern(*parts: str) -> str:
    return f"{WHITE_SPACE}*+".join([r"(?i)\A", *parts, r"\z"])


_EXPERIENCE = _full_match_pattern(
    "([0-9]{1,2})", r"(?:(\+)|[-–]", "([0-9]{1,2}))?", "(?:years?|yrs)"
)
_SALARY = _full_match_pattern("([0-9]{1,9})", "(k?)", "-", "([0-9]{1,9})", "(k?)")


def experience_range(experience: Column | str) -> Column:
    """Parse ``2-5 years``, ``3 yrs`` or the open-ended ``6+ years`` into ``struct(min_years, max_years)``.

    Returns null for any other text and for a reversed range.
    """
    min_years = regexp_extract(experience, _EXPERIENCE, 1).try_cast("int")
    is_bounded = regexp_extract(experience, _EXPERIENCE, 2) == ""
    max_years = coalesce(
        regexp_extract(experience, _EXPERIENCE, 3).try_cast("int"), min_years
    )
    return when(
        max_years >= min_years,
        struct(
            min_years.alias("min_years"), when(is_bounded, max_years).alias("max_years")
        ),
    )


def salary_range(salary: Column | str) -> Column:
    """Parse ``45k-55k`` or ``45000 - 55000`` into ``struct(salary_low, salary_high)``.

    Returns null for any other text, for a reversed range and for ``0-0``, which means "not stated".
    """

    def parse_amount(group: int) -> Column:
        multiplier = when(
            regexp_extract(salary, _SALARY, group + 1) == "", 1
        ).otherwise(1000)
        return regexp_extract(salary, _SALARY, group).try_cast("bigint") * multiplier

    low, high = parse_amount(1), parse_amount(3)
    return when(
        (high > 0) & (high >= low),
        struct(low.alias("salary_low"), high.alias("salary_high")),
    )


def pay(salary: Column | str) -> Column:
    """Return the midpoint of the salary range, or null if there is no valid range."""
    bounds = salary_range(salary)
    return (bounds["salary_low"] + bounds["salary_high"]) / 2


def currency(salary_unit: Column | str) -> Column:
    """Return the trimmed, uppercase currency code, or null if it is blank."""
    return nullif(upper(strip(salary_unit)), lit(""))


def experience_factor(years: Column, min_years: Column) -> Column:
    """Return the smoothed ratio of a CV's years to a job's minimum, in (0, 1], or 1 if either is null."""
    return least(lit(1.0), (years + 1) / (min_years + 1))
