"""The date dimension, generated from a day range."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions.columns import CALENDAR_END, CALENDAR_START, ntz_lit
from procurelake.operators.lookups import bounded_broadcast

# Distinct holiday dates a calendar build may inline into every task.
MAX_HOLIDAYS = 100_000


def date_spine(spark: SparkSession, start, end, column: str = "date_day",
               datepart: str = "day") -> DataFrame:
    """``start + i`` units for every whole unit up to, but excluding, ``end``.

    ``datepart`` is any unit Spark's ``timestamp_add`` knows (day, week,
    month, quarter, year, hour, minute, ...).  The number of rows is the
    number of whole units from ``start`` to ``end``; with a start on a unit
    boundary (midnight, the first of a month) that is also the number of
    boundaries crossed.  Day spines come back as dates, others as timestamps.
    """
    span = spark.range(1).select(
        F.timestamp_diff(datepart, ntz_lit(start).cast("timestamp_ntz"),
                         ntz_lit(end).cast("timestamp_ntz")).alias("n")).first()["n"]
    steps = spark.range(max(int(span or 0), 0))
    value = F.timestamp_add(datepart, F.col("id"), ntz_lit(start).cast("timestamp_ntz"))
    if datepart.lower() == "day":
        value = F.to_date(value)
    return steps.select(value.alias(column))


def dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START,
             end: _dt.date = CALENDAR_END, fiscal_start_month: int = 1,
             holidays: DataFrame | None = None) -> DataFrame:
    """Calendar of every day from ``start`` through ``end`` (inclusive).

    Conventions: ``day_of_week`` counts Sunday as 1, ``week_of_year`` is the
    ISO week, and the fiscal year starts in ``fiscal_start_month`` and is
    named after the calendar year in which it ends.  ``holidays`` is an
    optional (holiday_date date, holiday_name string) table.
    """
    d = F.col("full_date")
    days = date_spine(spark, start, end + _dt.timedelta(days=1), "full_date")
    month = F.month(d)
    fiscal_month = ((month - fiscal_start_month + 12) % 12) + 1
    fiscal_year = F.year(d) + F.when(F.lit(fiscal_start_month) > 1,
                                     F.when(month >= fiscal_start_month, 1).otherwise(0)).otherwise(0)
    cal = days.select(
        (F.year(d) * 10000 + month * 100 + F.dayofmonth(d)).cast("int").alias("date_sk"),
        d,
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).cast("smallint").alias("day_of_week"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.dayofyear(d).cast("smallint").alias("day_of_year"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        month.cast("smallint").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.quarter(d).cast("smallint").alias("calendar_quarter"),
        F.concat(F.lit("Q"), F.quarter(d)).alias("calendar_quarter_name"),
        F.year(d).cast("smallint").alias("calendar_year"),
        (F.year(d) * 100 + month).cast("int").alias("calendar_year_month"),
        fiscal_year.cast("smallint").alias("fiscal_year"),
        (F.floor((fiscal_month - 1) / 3) + 1).cast("smallint").alias("fiscal_quarter"),
        fiscal_month.cast("smallint").alias("fiscal_month"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
    if holidays is None:
        return cal.withColumns({"is_holiday": F.lit(False),
                                "holiday_name": F.lit(None).cast("string")})
    hol = holidays.groupBy("holiday_date").agg(F.min("holiday_name").alias("holiday_name"))
    # Holidays are a short list per year; at most one row per calendar day is shipped.
    return (cal.join(bounded_broadcast(hol, MAX_HOLIDAYS), cal.full_date == hol.holiday_date, "left")
            .withColumn("is_holiday", F.col("holiday_date").isNotNull())
            .drop("holiday_date"))
