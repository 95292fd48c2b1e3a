"""Properties of densification and daily sums on random small inputs, against brute force."""

from datetime import date, datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from factgrid.functions.time import DaySet, DayWindow
from factgrid.operators.timegrid import daily_units, densify

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)
SKUS = ["a", "b", "c", " a", None]

sale = st.tuples(
    st.sampled_from(SKUS),
    st.one_of(st.none(), st.integers(-2 * 86400, 6 * 86400).map(lambda s: T0 + timedelta(seconds=s))),
    st.one_of(st.none(), st.integers(-3, 5)),
)


def brute_units(rows, days):
    out = {}
    for sku, ts, u in rows:
        if sku is None or ts is None or u is None or u <= 0:
            continue
        d = ts.astimezone(timezone.utc).date()
        if d in days:
            out[(sku, d)] = out.get((sku, d), 0) + u
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(sale, max_size=40), n_days=st.integers(1, 5), use_set=st.booleans())
def test_densify_equals_brute_force(spark, rows, n_days, use_set):
    window = DayWindow(date(2025, 3, 1), date(2025, 3, n_days))
    days = DaySet(window.days()[::2]) if use_set else window
    sales = spark.createDataFrame(rows, "sku_id string, order_ts timestamp, sales bigint")
    keys = spark.createDataFrame([("a",), ("b",), ("z",)], "sku_id string")
    units = daily_units(sales.where("sku_id IS NOT NULL"), days)
    got = {(r["sku_id"], r["date_id"]): r["sales"] for r in densify(keys, days, units=units).collect()}
    expected_units = brute_units(rows, set(days.days()))
    expected = {(k, d): expected_units.get((k, d)) for k in ("a", "b", "z") for d in days.days()}
    assert got == expected
