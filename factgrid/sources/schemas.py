"""Declared schemas of the conformed relations and the published fact."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRODUCT_SCHEMA = StructType(
    [StructField("sku_id", StringType()), StructField("price", DoubleType())]
)

PRODUCT_LOADS_SCHEMA = StructType(PRODUCT_SCHEMA.fields + [StructField("insert_timestamp_utc", TimestampType())])

SALES_SCHEMA = StructType(
    [
        StructField("sku_id", StringType()),
        StructField("order_ts", TimestampType()),
        StructField("sales", LongType()),
    ]
)

FACT_SCHEMA = StructType(
    [
        StructField("sku_id", StringType()),
        StructField("date_id", DateType()),
        StructField("price", DoubleType()),
        StructField("sales", LongType()),
        StructField("revenue", DoubleType()),
    ]
)

# Raw partner sales file rows: every value as written.
LANDING_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("sku_id", StringType()),
        StructField("order_id", StringType()),
        StructField("sales", StringType()),
        StructField("orderdate_utc", StringType()),
        StructField("insert_timestamp_utc", StringType()),
    ]
)

TYPED_LANDING_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("sku_id", StringType()),
        StructField("order_id", StringType()),
        StructField("sales", LongType()),
        StructField("order_ts", TimestampType()),
        StructField("insert_timestamp_utc", TimestampType()),
    ]
)
