"""Prices that change during a day, arrive late or are corrected, on hand-made rows."""

import math
from datetime import date, datetime, timedelta, timezone

from factgrid.functions.time import DayWindow
from factgrid.plans import prices
from factgrid.sinks.partitioned import read_partitioned

PRODUCTS = "sku_id string, price double, insert_timestamp_utc timestamp"
SALES = "sku_id string, order_id string, sales long, order_ts timestamp, insert_timestamp_utc timestamp"
EVENTS = "event_id long, sku_id string, price double, valid_from timestamp, insert_timestamp_utc timestamp"
CHANGES = "change_seq long, op string, order_id string, sku_id string, order_ts timestamp, sales long, commit_ts timestamp"
RUNS = "run_id long, process_date date, attempt int, status string, started_at timestamp, finished_at timestamp"


def at(day, hour=0, month=3, minute=0):
    return datetime(2025, month, day, hour, minute, tzinfo=timezone.utc)


def write(spark, folder, **tables):
    schemas = {"product_bv": PRODUCTS, "sales_bv": SALES, "price_events": EVENTS, "sales_changes": CHANGES, "load_runs": RUNS}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas[name]).write.parquet(f"{folder}/{name}.parquet")


def test_lines_around_a_price_change(spark, scratch):
    # Made-up orders of one product whose price changes at noon, at midnight and to NULL.
    events = [(1, "A", 10.0, at(1), at(1)), (2, "A", 20.0, at(5, 12), at(1)), (3, "A", 99.0, at(7), at(1)), (4, "A", 30.0, at(7), at(2)), (5, "A", None, at(9, 6), at(1))]
    orders = [
        ("o1", 1, at(5, 11, minute=59)), ("o2", 2, at(5, 12)), ("o3", 4, at(5, 13)), ("o4", 1, at(6)), ("o5", 1, at(7)),
        ("o6", 5, at(9, 5)), ("o7", 3, at(9, 7)), ("o8", 7, at(10)), ("o9", 1, at(28, month=2)),
    ]
    changes = [(1, "D", "o3", "A", None, None, at(20)), (2, "U", "o4", "A", at(6), 6, at(20)), (3, "I", "new", "A", at(8), 2, at(20)), (4, "U", "o5", "A", at(7), -1, at(20))]
    write(spark, scratch, product_bv=[("A", 1.0, at(1)), ("B", 1.0, at(1))], price_events=events, sales_changes=changes,
          sales_bv=[("A", o, n, t, at(11)) for o, n, t in orders] + [("unknown", "x", 5, at(5), at(11)), ("B", "y", 3, at(5), at(11))])
    out = prices.settle_month_revenue(spark, scratch, target=f"{scratch}/settled")
    found = {(r.sku_id, r.date_id.day): (r.sales, r.revenue, r.unpriced_sales) for r in out.collect()}
    assert len(found) == 62
    assert {k: v for k, v in found.items() if v[0]} == {
        ("A", 5): (3, 50.0, 0), ("A", 6): (6, 120.0, 0), ("A", 8): (2, 60.0, 0), ("A", 9): (8, 150.0, 3), ("A", 10): (7, 0.0, 7), ("B", 5): (3, 0.0, 3),
    }
    prices.settle_month_revenue(spark, scratch, "2025-02-01", f"{scratch}/settled")
    prices.settle_month_revenue(spark, scratch, "2025-02-01", f"{scratch}/settled")
    whole = read_partitioned(spark, f"{scratch}/settled", prices.SETTLED_SCHEMA)
    assert {r.month: r["count"] for r in whole.groupBy("month").count().collect()} == {date(2025, 2, 1): 56, date(2025, 3, 1): 62}
    assert whole.where("month = '2025-02-01'").groupBy().sum("sales", "unpriced_sales").first()[:] == (1, 1)


def test_late_and_corrected_prices_trigger_their_days(spark, scratch):
    # Each day is published at 02:00 of the next day; 12 March never ran, 13 March failed, 11 March was rerun on the 20th.
    runs = [(d, date(2025, 3, d), 1, "failed" if d == 13 else "success", at(d + 1, 2), None) for d in range(10, 17) if d != 12]
    runs.append((99, date(2025, 3, 11), 2, "success", at(20), None))
    events = [
        (1, "A", 1.0, at(1), at(1)),
        (2, "A", 2.0, at(11), at(15, 5)),    # recorded late: 10 is before it, 11 was rerun later, 14 ran at 02:00 of the 15th
        (3, "A", 3.0, at(16), at(30)),       # recorded after all runs
        (4, "B", 5.0, at(1), at(1)), (5, "B", 6.0, at(1), at(18)),  # corrected: seen only by the rerun of the 11th
        (6, "C", 7.0, at(1), at(25)), (7, "C", 7.0, at(1), at(1)),  # sent again unchanged
        (8, "D", None, at(1), at(25)),       # NULL and no price are the same
        (9, "E", 4.0, at(10, 5), at(10)),    # on time, valid from the next midnight
    ]
    write(spark, scratch, product_bv=[(s, 1.0, at(1)) for s in "ABCDE"], price_events=events, load_runs=runs,
          sales_bv=[("A", "o1", 3, at(14, 9), at(14)), ("A", "o2", -3, at(14, 9), at(14)), ("B", "o3", 2, at(11, 9), at(14))])
    out = prices.restate_repriced_days(spark, scratch, target=f"{scratch}/fact")
    found = {(r.sku_id, r.date_id.day): tuple(r)[2:] for r in out.collect()}
    assert found == {
        ("A", 14): (1.0, 2.0, 3, 6.0), ("A", 16): (2.0, 3.0, 0, 0.0),
        **{("B", d): (5.0, 6.0, 0, 0.0) for d in (10, 14, 15, 16)},
    }
    fact = read_partitioned(spark, f"{scratch}/fact")
    assert {(r.date_id.day, r["count"]) for r in fact.groupBy("date_id").count().collect()} == {(d, 5) for d in (10, 14, 15, 16)}
    assert {r.sku_id: r.revenue for r in fact.where("date_id = '2025-03-14'").collect()} == {"A": 6.0, "B": 0.0, "C": 0.0, "D": None, "E": 0.0}


def test_no_runs_and_no_repriced_days(spark, scratch):
    write(spark, scratch, product_bv=[("A", 1.0, at(1))], price_events=[(1, "A", 1.0, at(1), at(1))], load_runs=[], sales_bv=[])
    assert prices.restate_repriced_days(spark, scratch).collect() == []


def test_periods_are_cut_by_the_window(spark, scratch):
    events = [
        (1, "A", 1.0, at(1, month=1), at(1)), (2, "A", 2.0, at(2, 12), at(1)), (3, "A", None, at(4), at(1)), (4, "A", 4.0, at(20), at(1)),
        (5, "B", 1.0, at(1, month=1), at(1)), (6, "B", 2.0, at(1), at(1)),
    ]
    sales = [(5, at(28, month=2)), (1, at(1)), (2, at(2, 11)), (4, at(2, 12)), (8, at(3)), (16, at(4)), (32, at(5, 23)), (64, at(6)), (-9, at(3)), (None, at(3))]
    write(spark, scratch, price_events=events, sales_bv=[("A", f"o{i}", n, t, at(9)) for i, (n, t) in enumerate(sales)])
    out = prices.price_change_effect(spark, scratch, start="2025-03-01", end="2025-03-05").orderBy("sku_id", "valid_from")
    assert [tuple(r)[:1] + (r.valid_from.day, *tuple(r)[2:]) for r in out.collect()] == [
        ("A", 1, 1.0, 3, 2.0, None, None), ("A", 2, 2.0, 12, 8.0, 1.0, 2.0), ("A", 4, None, 48, 24.0, 2.0, 8.0), ("B", 1, 2.0, 0, 0.0, None, None),
    ]


def solved(points):
    """The exponent for (price, days, units) by plain bisection in wide bounds; None where none or many fit."""
    units, ends = sum(u for *_, u in points), {min(points)[0], max(points)[0]}
    sold = {p for p, _, u in points if u}
    if len(points) < 2 or not units or (len(sold) == 1 and sold <= ends):
        return None
    mean = sum(u * math.log(p) for p, _, u in points) / units
    low, high = -1e6, 1e6
    for _ in range(200):
        e = (low + high) / 2
        top = max(e * math.log(p) for p, *_ in points)
        pull = sum(n * math.exp(e * math.log(p) - top) * (math.log(p) - mean) for p, n, _ in points)
        low, high = (low, e) if pull > 0 else (e, high)
    return (low + high) / 2


def test_elasticity_fits_the_units(spark, scratch):
    # Made-up products: each price holds for some days, on the first of which all its units are sold.
    cases = {
        "falls": [(1.0, 10, 100), (2.0, 10, 25)], "rises": [(5.0, 3, 1), (7.0, 4, 30), (6.0, 2, 9)], "steep": [(10.0, 20, 5000), (10.01, 5, 1)],
        "one price": [(3.0, 9, 9)], "no units": [(1.0, 2, 0), (2.0, 2, 0)], "lowest only": [(1.0, 2, 5), (2.0, 2, 0), (3.0, 1, 0)],
        "highest only": [(1.0, 2, 0), (2.0, 2, 7)], "middle only": [(1.0, 2, 0), (2.0, 2, 7), (9.0, 3, 0)], "cheap": [(0.01, 5, 900), (400.0, 5, 1)],
    }
    events, sales = [(999, "falls", None, at(30), at(1)), (998, "free", 0.0, at(1), at(1))], []
    for sku, periods in cases.items():
        day = at(1)
        for price, days, units in periods:
            events.append((len(events), sku, price, day, at(1)))
            sales += [(sku, f"o{len(sales)}", units, day + timedelta(hours=5), at(1))] if units else []
            day += timedelta(days=days)
        events.append((len(events), sku, None, day, at(1)))
    write(spark, scratch, price_events=events, sales_bv=sales)
    found = {r.sku_id: r for r in prices.price_elasticity(spark, scratch, start="2025-03-01", end="2025-03-31").collect()}
    assert found.keys() == cases.keys()
    for sku, periods in cases.items():
        r, e = found[sku], solved(periods)
        assert (r.days, r.prices, r.units) == (sum(n for _, n, _ in periods), len(periods), sum(u for *_, u in periods))
        assert (r.elasticity is None) == (e is None), sku
        assert e is None or abs(r.elasticity - e) <= 1e-4 * max(1, abs(e)), (sku, r.elasticity, e)


def test_a_window_of_months(spark):
    assert DayWindow("2025-02-01").whole_months() == DayWindow("2025-02-01", "2025-02-28")
