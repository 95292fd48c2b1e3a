"""Quality reports over the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factgrid.functions.time import DayWindow
from factgrid.operators.quality import DEFAULT_RULES, fact_report
from factgrid.plans.common import daily_fact


def quality_report(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-07"
) -> DataFrame:
    """All fact rules evaluated in one aggregate; one row per rule instead of failing at the first."""
    days = DayWindow(start, end)
    return fact_report(daily_fact(spark, folder, days), days, DEFAULT_RULES)
