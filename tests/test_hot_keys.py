"""A key holding a third of all rows: results equal brute-force versions computed in pandas."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd

from factgrid.functions.time import DayWindow
from factgrid.operators.conform import conform_products
from factgrid.operators.versions import validity_ranges
from factgrid.plans.common import build_daily_revenue

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def hot_events(n=3000, seed=11):
    rng = np.random.default_rng(seed)
    keys = np.where(rng.random(n) < 1 / 3, "HOT", np.char.add("K", rng.integers(0, 200, n).astype(str)))
    minutes = rng.choice(np.arange(0, 60 * 24 * 20), size=n, replace=False)
    starts = [T0 + timedelta(minutes=int(m)) for m in minutes]
    prices = np.round(rng.random(n) * 100, 2)
    return pd.DataFrame({"sku_id": keys, "valid_from": starts, "price": prices})


def test_validity_ranges_equal_sorted_shift(spark):
    pdf = hot_events()
    got = validity_ranges(spark.createDataFrame(pdf), "sku_id", "valid_from", ["price"]).toPandas()
    exp = pdf.sort_values(["sku_id", "valid_from"]).copy()
    exp["valid_to"] = exp.groupby("sku_id")["valid_from"].shift(-1)

    def key(df):
        out = df[["sku_id", "valid_from", "price", "valid_to"]].copy()
        for c in ("valid_from", "valid_to"):
            out[c] = pd.to_datetime(out[c], utc=True)
        return out.sort_values(["sku_id", "valid_from"]).reset_index(drop=True)

    pd.testing.assert_frame_equal(key(got), key(exp), check_dtype=False)


def test_daily_fact_with_a_hot_sku_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    n = 6000
    skus = np.where(rng.random(n) < 1 / 3, "1", rng.integers(2, 60, n).astype(str))
    ts = [T0 + timedelta(seconds=int(s)) for s in rng.integers(-86400, 86400 * 8, n)]
    units = rng.integers(-2, 6, n)
    sales = pd.DataFrame({"sku_id": skus, "order_ts": ts, "sales": units})
    products = pd.DataFrame(
        {"sku_id": [str(i) for i in range(1, 61)], "price": [float(i) for i in range(1, 61)],
         "insert_timestamp_utc": [T0 - timedelta(days=1)] * 60}
    )
    days = DayWindow("2025-03-01", "2025-03-07")
    fact = build_daily_revenue(
        conform_products(spark.createDataFrame(products)),
        spark.createDataFrame(sales, "sku_id string, order_ts timestamp, sales bigint"),
        days,
    ).toPandas()

    valid = sales[sales.sales > 0].copy()
    valid["date_id"] = pd.to_datetime(valid.order_ts, utc=True).dt.date
    sums = valid.groupby(["sku_id", "date_id"]).sales.sum()
    rows = []
    for _, p in products.iterrows():
        for d in days.days():
            u = int(sums.get((p.sku_id, d), 0))
            rows.append((p.sku_id, d, p.price, u, p.price * u))
    expected = sorted(rows)
    got = sorted(tuple(r) for r in fact[["sku_id", "date_id", "price", "sales", "revenue"]].itertuples(index=False))
    assert got == expected
