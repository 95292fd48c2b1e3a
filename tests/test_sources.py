"""Scans by view name and CSV, and strict versus lenient conforming casts."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from factgrid.operators.conform import conform, conform_products, conform_sales
from factgrid.plans.revenue import daily_revenue, daily_revenue_of_files
from factgrid.sinks.partitioned import write_csv
from factgrid.sources import PRODUCT_SCHEMA, SALES_SCHEMA, read_csv, read_table, read_view, register_view
from tests.frames import sorted_rows

# Made-up product rows with the awkward text a product file carries.
PRODUCT_CSV = '''sku_id,sku_description,price,insert_timestamp_utc
1001,"Café-Set, 4 Stück",17.04,2025-01-01 00:00:00
1002,"Vorhang ""weiß""
zweizeilig",25.5,2025-01-01 00:00:00
1001,"Café-Set, 4 Stück ",18.00,2025-01-02 00:00:00
'''


def test_csv_with_explicit_schema_and_with_inference(spark, scratch):
    path = os.path.join(scratch, "products.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(PRODUCT_CSV)
    schema = "sku_id string, sku_description string, price double, insert_timestamp_utc timestamp"
    from pyspark.sql.types import _parse_datatype_string

    typed = read_csv(spark, path, _parse_datatype_string(schema))
    assert typed.count() == 3
    assert {r["sku_id"]: r["price"] for r in conform_products(typed).collect()} == {"1001": 18.0, "1002": 25.5}
    inferred = read_csv(spark, path, infer=True)
    assert dict(inferred.dtypes)["sku_id"] == "int"
    assert dict(conform(inferred, PRODUCT_SCHEMA).dtypes) == {"sku_id": "string", "price": "double"}


def test_every_value_survives_csv_files(spark, scratch):
    pick = random.Random(5)
    # Made-up texts of the characters that CSV treats specially, and some that only look special.
    texts = [None, "", '"', '""', "null", " ", "\t a ", "\\", "a\\", "a\r\nb", "\r", "\n", "#x", "\ufeffx", "\u2028", "é😀"]
    texts += ["".join(pick.choices('ab",\n\r \\#\'\t', k=pick.randint(1, 8))) for _ in range(500)]
    start = datetime(1970, 1, 1, tzinfo=timezone.utc)
    rows = [
        (t, texts[(i * 7) % len(texts)], start + timedelta(microseconds=pick.randrange(2 * 10**15)), pick.random() * 10 ** pick.randint(-8, 9), pick.randrange(-2**63, 2**63))
        for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame([*rows, (None,) * 5], "a string, b string, at timestamp, price double, n long")
    write_csv(df, f"{scratch}/csv", rows_per_file=50)
    assert len([f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]) > 8
    assert sorted_rows(read_csv(spark, f"{scratch}/csv", df.schema)) == sorted_rows(df)
    assert sorted_rows(conform(read_csv(spark, f"{scratch}/csv"), df.schema)) == sorted_rows(df)


def test_fact_from_files_equals_fact_from_tables(spark, odd_dir, scratch):
    for name in ("product_bv", "sales_bv"):
        table = read_table(spark, odd_dir, name)
        write_csv(table.select(*reversed(table.columns)), f"{scratch}/{name}", rows_per_file=5000)
    window = {"start": "2025-02-27", "end": "2025-03-02"}
    files = daily_revenue_of_files(spark, f"{scratch}/product_bv", f"{scratch}/sales_bv", **window)
    assert sorted_rows(files) == sorted_rows(daily_revenue(spark, odd_dir, **window))


def test_read_by_view_name(spark, small_dir):
    register_view(read_table(spark, small_dir, "sales_bv"), "sales_view_test")
    sales = conform_sales(read_view(spark, "sales_view_test"))
    assert sales.where(F.col("sales") <= 0).count() == 0
    assert [f.name for f in sales.schema.fields] == SALES_SCHEMA.names


def test_strict_cast_fails_and_lenient_cast_gives_null(spark):
    raw = spark.createDataFrame([("A", "2025-03-01 10:00:00", "n/a")], "sku_id string, order_ts string, sales string")
    with pytest.raises(PySparkException):
        conform(raw, SALES_SCHEMA).collect()
    row = conform(raw, SALES_SCHEMA, lenient=True).collect()[0]
    assert row["sales"] is None and row["sku_id"] == "A"


def test_rename_map(spark):
    raw = spark.createDataFrame([(7, 1.5)], "p_partkey bigint, p_retailprice double")
    out = conform(raw, PRODUCT_SCHEMA, rename={"sku_id": "p_partkey", "price": "p_retailprice"})
    assert out.collect()[0].asDict() == {"sku_id": "7", "price": 1.5}


def test_schema_violations(spark):
    from factgrid.operators.conform import schema_violations

    # made-up raw rows: one unparsable unit count, one unparsable time, an extra column
    raw = spark.createDataFrame(
        [("A", "2025-03-01 10:00:00", "3", "x"), ("B", "yesterday", "n/a", "y"), (None, None, None, "z")],
        "sku_id string, order_ts string, sales string, note string",
    )
    got = {(r["column"], r["problem"]): r["rows"] for r in schema_violations(raw, SALES_SCHEMA).collect()}
    assert got == {
        ("sku_id", "bad_type"): 0,
        ("order_ts", "bad_type"): 1,
        ("sales", "bad_type"): 1,
        ("note", "unexpected"): 0,
    }
    missing = schema_violations(raw.drop("sales"), SALES_SCHEMA).where("problem = 'missing'").collect()
    assert [(r["column"], r["rows"]) for r in missing] == [("sales", 3)]
