"""Derive years of experience from date ranges, for CVs that do not state a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    regexp_extract,
)

from vitaweave.functions.characters import WHITE_SPACE, WHOLE_WORD_CHAR
from vitaweave.functions.numbers import utc_date
from vitaweave.functions.text import find_all

_DATE_PATTERN = "(?:(0[1-9]|1[0-2])/)?((?:19|20)[0-9]{2})"
_DATE_RANGE_PATTERN = f"{_DATE_PATTERN}{WHITE_SPACE}*+[-–—/]{WHITE_SPACE}*+(?:{_DATE_PATTERN}|(?i:present|aujourd'hui))"
_ALPHANUMERIC_CHAR = f"[{WHOLE_WORD_CHAR}&&[^_]]"
_PERIOD_PATTERN = (
    f"(?=[0-2])(?<!{_ALPHANUMERIC_CHAR}){_DATE_RANGE_PATTERN}(?!{_ALPHANUMERIC_CHAR})"
)


def _month_number(month_group: int) -> Column:
    """Convert the ``period`` date at this capture group to months since year 0; the month defaults to January."""
    month, year = (
        regexp_extract("period", _DATE_RANGE_PATTERN, group).try_cast("int")
        for group in (month_group, month_group + 1)
    )
    return year * 12 + coalesce(month, lit(1))


def extract_work_history(sections: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``cv_id, periods, worked_years`` for every CV with sections; ``worked_years`` is null without periods.

    Periods such as "03/2018 - 2021" are read from experience sections only. The end month is exclusive,
    and overlapping months are counted once. "Present" resolves to the month of ``uploaded_at``.
    """
    date_ranges = sections.filter("section = 'experience'").select(
        "cv_id", explode(find_all("body", _PERIOD_PATTERN))
    )
    upload_date = utc_date("uploaded_at")
    end_month = coalesce(
        _month_number(3), F.year(upload_date) * 12 + F.month(upload_date)
    )
    periods = (
        date_ranges.toDF("cv_id", "period")
        .join(files, "cv_id")
        .withColumns({"start": _month_number(1), "end": end_month})
    )

    preceding_window = (
        Window.partitionBy("cv_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_overlapping_months = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    totals = (
        periods.filter("start < end")
        .withColumn("months", non_overlapping_months)
        .groupBy("cv_id")
        .agg(
            count("*").cast("int").alias("periods"),
            (F.sum("months") / 12).alias("worked_years"),
        )
    )
    return (
        sections.filter("section_no = 0")
        .select("cv_id")
        .join(totals, "cv_id", "left")
        .fillna(0, "periods")
    )
