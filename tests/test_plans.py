"""Physical plans: filters reach the scan, the grid is never shuffled, no Python in the hot path."""

from factgrid.plans import quality, reports, revenue


def plan_of(df) -> str:
    """The physical plan as `explain()` prints it, scan metadata untruncated."""
    import contextlib
    import io

    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_window_filter_reaches_the_parquet_scan(spark, small_dir):
    plan = plan_of(revenue.daily_revenue(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_ts" in line]
    assert scan and "GreaterThanOrEqual(order_ts" in scan[0] and "LessThan(order_ts" in scan[0]


def test_dense_grid_is_generated_after_the_last_shuffle(spark, small_dir):
    plan = plan_of(revenue.daily_revenue(spark, small_dir))
    lines = plan.splitlines()
    gen = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert not any("Exchange" in line for line in lines[:gen])


def test_no_python_evaluation_in_the_fact(spark, small_dir):
    for df in (revenue.daily_revenue(spark, small_dir), revenue.revenue_at_valid_price(spark, small_dir)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_rows_before_the_shuffle(spark, small_dir):
    plan = plan_of(revenue.top_skus_by_revenue(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_run_log_days_are_broadcast(spark, small_dir):
    plan = plan_of(reports.days_to_restate(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_monthly_rollup_reuses_the_key_partitioning(spark, small_dir):
    plan = plan_of(revenue.monthly_revenue_by_sku(spark, small_dir))
    lines = plan.splitlines()
    gen = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert not any("Exchange hashpartitioning" in line for line in lines[:gen])


def test_sales_are_summed_before_they_are_shuffled(spark, small_dir):
    """A best seller reaches the shuffle as one partial row per task and day."""
    plan = plan_of(revenue.daily_revenue(spark, small_dir))
    lines = plan.splitlines()
    scan = max(i for i, line in enumerate(lines) if "FileScan parquet" in line and "sales_bv" in line)
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and i < scan]
    nearest = max(exchanges)
    assert any("partial_sum" in line for line in lines[nearest:scan])


def test_quality_report_does_not_shuffle_the_grid(spark, small_dir):
    lines = plan_of(quality.quality_report(spark, small_dir)).splitlines()
    grid = next(i for i, line in enumerate(lines) if "Generate posexplode" in line)
    assert not any("Exchange hashpartitioning" in line for line in lines[:grid])


def test_day_totals_build_no_product_days(spark, small_dir):
    for job in (revenue.daily_revenue_totals, reports.reconcile_units):
        assert "posexplode" not in plan_of(job(spark, small_dir))
