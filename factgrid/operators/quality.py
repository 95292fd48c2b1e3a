"""Quality rules for the daily fact, evaluated in one pass.

`fact_report` computes every rule as a column of a single aggregate over the
fact and returns a small report (rule, violations, passed). `gate` reads that
report (a handful of rows) and raises when any rule failed. Nothing larger
than the report reaches the driver.

Rules:
  null_keys         rows whose sku_id or date_id is NULL
  negative_metrics  rows with sales < 0 or revenue < 0 (NULL is not negative)
  revenue_mismatch  rows with price, sales, revenue all set and revenue != price * sales
  days_complete     requested days with no row, plus days present outside the request
  duplicate_keys    rows beyond the first per (sku_id, date_id)
  single_day        1 unless exactly one distinct date_id (NULL counts as a value)
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factgrid.functions.time import DaySet, DayWindow

DEFAULT_RULES = ("null_keys", "negative_metrics", "revenue_mismatch", "days_complete", "duplicate_keys")
DAILY_JOB_RULES = ("null_keys", "negative_metrics", "revenue_mismatch", "single_day")
WINDOW_JOB_RULES = ("null_keys", "negative_metrics", "revenue_mismatch", "days_complete")


class QualityGateError(ValueError):
    """Raised by `gate` when a quality rule has violations."""


def null_keys(key: str = "sku_id", day: str = "date_id") -> Column:
    return F.col(key).isNull() | F.col(day).isNull()


def negative_metrics(measures: Sequence[str] = ("sales", "revenue")) -> Column:
    cond = F.lit(False)
    for m in measures:
        cond = cond | (F.col(m) < 0)
    return cond


def revenue_mismatch(price: str = "price", units: str = "sales", revenue: str = "revenue") -> Column:
    """Revenue set and not exactly price x units (double arithmetic)."""
    p, u, r = F.col(price), F.col(units), F.col(revenue)
    return p.isNotNull() & u.isNotNull() & r.isNotNull() & (r != p * u.cast("double"))


def distinct_days(day: str = "date_id") -> Column:
    """Exact number of distinct days, a NULL day counting as one value."""
    return F.count_distinct(F.struct(F.col(day)))


def fact_report(
    fact: DataFrame,
    days: DayWindow | DaySet | None = None,
    rules: Sequence[str] = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate the rules in one pass; one row per rule: (rule, violations, passed).

    Repeated keys are found by grouping on the plain key columns, which reuses
    a partitioning by product instead of shuffling the fact.
    """
    aggs: dict[str, Column] = {}
    if "null_keys" in rules:
        aggs["null_keys"] = F.count_if(null_keys())
    if "negative_metrics" in rules:
        aggs["negative_metrics"] = F.count_if(negative_metrics())
    if "revenue_mismatch" in rules:
        aggs["revenue_mismatch"] = F.count_if(revenue_mismatch())
    if "days_complete" in rules or "single_day" in rules:
        # Distinct days present; bounded by the number of calendar days in the fact.
        aggs["_days"] = F.collect_set("date_id")
        aggs["_null_day"] = F.count_if(F.col("date_id").isNull())
    if "duplicate_keys" in rules:
        counts = [k for k in aggs if k != "_days"]
        per_key = fact.groupBy("sku_id", "date_id").agg(F.count(F.lit(1)).alias("_rows"), *[aggs[k].alias(k) for k in counts])
        aggs |= {k: F.coalesce(F.sum(k), F.lit(0)) for k in counts}
        aggs["_repeats"] = F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0))
        fact = per_key
    one = fact.agg(*[v.alias(k) for k, v in aggs.items()])

    out: list[tuple[str, Column]] = []
    for rule in rules:
        if rule in ("null_keys", "negative_metrics", "revenue_mismatch"):
            out.append((rule, F.col(rule)))
        elif rule == "days_complete":
            if days is None:
                raise ValueError("the days_complete rule needs the requested days")
            requested = days.days_array()
            missing = F.size(F.array_except(requested, F.col("_days")))
            unexpected = F.size(F.array_except(F.col("_days"), requested))
            out.append((rule, (missing + unexpected).cast("long")))
        elif rule == "duplicate_keys":
            out.append((rule, F.col("_repeats")))
        elif rule == "single_day":
            n = F.size(F.col("_days")) + F.when(F.col("_null_day") > 0, 1).otherwise(0)
            out.append((rule, F.abs(n - 1).cast("long")))
        else:
            raise ValueError(f"unknown rule {rule!r}")
    entries = F.array(
        *[F.struct(F.lit(name).alias("rule"), col.cast("long").alias("violations")) for name, col in out]
    )
    report = one.select(F.inline(entries))
    return report.withColumn("passed", F.col("violations") == 0)


def gate(report: DataFrame) -> None:
    """Raise QualityGateError if any rule of the report has violations."""
    raise_on_failures([(r["rule"], r["violations"]) for r in report.collect()])


def raise_on_failures(results: Sequence[tuple[str, int]]) -> None:
    failed = [(rule, n) for rule, n in results if n]
    if failed:
        detail = ", ".join(f"{rule}={n}" for rule, n in failed)
        raise QualityGateError(f"quality gate failed: {detail}")


# Rules that need no shuffle of the fact and can be observed while it is written.
OBSERVABLE_RULES = ("null_keys", "negative_metrics", "revenue_mismatch", "days_complete", "single_day")


def observed_metrics(rules: Sequence[str]) -> list[Column]:
    """Aggregate columns for `DataFrame.observe`, computed as a side effect of a write."""
    unknown = set(rules) - set(OBSERVABLE_RULES)
    if unknown:
        raise ValueError(f"rules that cannot be observed: {sorted(unknown)}")
    by_row = {"null_keys": null_keys, "negative_metrics": negative_metrics, "revenue_mismatch": revenue_mismatch}
    return [F.count_if(failed()).alias(rule) for rule, failed in by_row.items() if rule in rules] + [
        # Distinct days present; bounded by the number of calendar days in the fact.
        F.collect_set("date_id").alias("_days"),
        F.count_if(F.col("date_id").isNull()).alias("_null_day"),
    ]


def evaluate_observed(metrics: dict, days: DayWindow | DaySet | None, rules: Sequence[str]) -> list[tuple[str, int]]:
    """(rule, violations) from observed metrics."""
    present = set(metrics["_days"])
    out = []
    for rule in rules:
        if rule in ("null_keys", "negative_metrics", "revenue_mismatch"):
            out.append((rule, int(metrics[rule])))
        elif rule == "days_complete":
            requested = set(days.days())
            out.append((rule, len(requested - present) + len(present - requested)))
        elif rule == "single_day":
            n = len(present) + (1 if metrics["_null_day"] else 0)
            out.append((rule, abs(n - 1)))
    return out


def window_gaps(fact: DataFrame, days: DayWindow | DaySet, day: str = "date_id") -> DataFrame:
    """Requested days with no row ('missing') and days present outside the request ('unexpected')."""
    present = fact.where(F.col(day).isNotNull()).select(day).distinct()
    spark = fact.sparkSession
    requested = spark.range(1).select(F.explode(days.days_array()).alias(day))
    # Both sides hold at most one row per calendar day.
    both = present.withColumn("_p", F.lit(True)).join(
        requested.withColumn("_r", F.lit(True)), day, "full"
    )
    return both.where(F.col("_p").isNull() | F.col("_r").isNull()).select(
        day, F.when(F.col("_p").isNull(), "missing").otherwise("unexpected").alias("problem")
    )


def day_count_report(name: str, fact: DataFrame) -> DataFrame:
    """(input, distinct_days, passed) for the single-day rule of the daily job."""
    return fact.agg(distinct_days().alias("distinct_days")).select(
        F.lit(name).alias("input"),
        F.col("distinct_days").cast("long"),
        (F.col("distinct_days") == 1).alias("passed"),
    )


def duplicate_keys(fact: DataFrame, keys: Sequence[str] = ("sku_id", "date_id")) -> DataFrame:
    """Keys occurring more than once, with their number of copies."""
    return (
        fact.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def rule_row(rule: str, violations: Column) -> list[Column]:
    return [F.lit(rule).alias("rule"), violations.cast("long").alias("violations"), (violations == 0).alias("passed")]


def single_rule(fact: DataFrame, rule: str, predicate: Column) -> DataFrame:
    """(rule, violations, passed) for one row-level rule."""
    v = F.count_if(predicate)
    return fact.agg(v.alias("v")).select(*rule_row(rule, F.col("v")))
