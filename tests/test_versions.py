"""Latest-version picks and their tie-breaking, on hand-made rows with NULLs and repeats."""

import random
from datetime import datetime, timedelta, timezone

from factgrid.operators.conform import conform_products
from factgrid.operators.versions import as_of, latest_sales_lines, with_previous

T1 = datetime(2025, 1, 1, tzinfo=timezone.utc)
T2 = datetime(2025, 1, 2, tzinfo=timezone.utc)


def test_current_price_rules(spark):
    rows = [
        ("A", 10.0, T1), ("A", None, T2),  # latest load has no price: NULL is kept
        ("B", 3.0, T2), ("B", 5.0, T2), ("B", None, T2),  # tie at one instant: highest price
        ("C", None, T1), ("C", None, T1),  # every tied load NULL: NULL
        ("D", 7.0, T1), ("D", 7.0, T1),  # repeated identical rows
    ]
    products = spark.createDataFrame(rows, "sku_id string, price double, insert_timestamp_utc timestamp")
    got = {r["sku_id"]: r["price"] for r in conform_products(products).collect()}
    assert got == {"A": None, "B": 5.0, "C": None, "D": 7.0}


def test_latest_load_of_each_order_line(spark):
    rows = [
        ("1", "o1", 2, T1, T1), ("1", "o1", 3, T1, T2),  # later load wins
        ("1", "o2", None, T1, T2), ("1", "o2", 1, T1, T2),  # tie: larger units, NULL lowest
        ("1", "o3", 1, None, T2), ("1", "o3", 1, T2, T2),  # tie on units: later order time
        (None, "o4", 4, T1, T1), (None, "o4", 5, T1, T2),  # a NULL SKU is a key of its own
        ("1", "o4", 9, T1, T1),
    ]
    sales = spark.createDataFrame(
        rows, "sku_id string, order_id string, sales bigint, order_ts timestamp, insert_timestamp_utc timestamp"
    )
    got = {(r["order_id"], r["sku_id"]): (r["sales"], r["order_ts"]) for r in latest_sales_lines(sales).collect()}
    assert {k: v[0] for k, v in got.items()} == {("o1", "1"): 3, ("o2", "1"): 1, ("o3", "1"): 1, ("o4", None): 5, ("o4", "1"): 9}
    assert got[("o3", "1")][1] is not None


def test_as_of_and_previous_rows_equal_a_plain_search(spark):
    pick = random.Random(8)
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    time = lambda: start + timedelta(hours=6 * pick.randrange(60))
    history = {(pick.choice("AB"), time()): pick.choice([None, 1, 2, 3]) for _ in range(60)}
    points = [(i, pick.choice("ABC"), time()) for i in range(200)]
    frame = spark.createDataFrame([(k, t, v) for (k, t), v in history.items()], "sku string, since timestamp, price int")
    found = as_of(spark.createDataFrame(points, "id int, sku string, at timestamp"), "at", frame, "since", "sku", ["price", "since"], "then")
    assert found.columns == ["id", "sku", "at", "then"]
    then = {r.id: r.then and (r.then.price, r.then.since.astimezone(timezone.utc)) for r in found.collect()}
    for i, sku, at in points:
        last = max((t for k, t in history if k == sku and t <= at), default=None)
        assert then[i] == (last and (history[sku, last], last))
    for r in with_previous(frame, "sku", "since", ["price"]).collect():
        last = max((t for k, t in history if k == r.sku and t < r.since.astimezone(timezone.utc)), default=None)
        assert (r.previous and r.previous[:]) == (last and (history[r.sku, last],))
