"""Declared schemas of the raw retail extracts.

Reading with a declared schema (rather than inferring it) keeps every job's
types stable across loads and lets a malformed file fail at the scan.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(14, 6)
RATE = DecimalType(12, 6)
# Converted amounts and their sums.
USD = DecimalType(38, 6)

ORDER_LINES = StructType([
    StructField("orderkey", LongType()),
    StructField("linenumber", IntegerType()),
    StructField("orderdate", DateType()),
    StructField("deliverydate", DateType()),
    StructField("customerkey", LongType()),
    StructField("storekey", LongType()),
    StructField("productkey", LongType()),
    StructField("quantity", IntegerType()),
    StructField("unitprice", MONEY),
    StructField("netprice", MONEY),
    StructField("unitcost", MONEY),
    StructField("currencycode", StringType()),
    StructField("exchangerate", RATE),
    StructField("loaded_at", TimestampType()),
    StructField("order_note", StringType()),
])

SHOPPERS = StructType([
    StructField("customerkey", LongType()),
    StructField("givenname", StringType()),
    StructField("surname", StringType()),
    StructField("gender", StringType()),
    StructField("birthday", DateType()),
    StructField("age", IntegerType()),
    StructField("email", StringType()),
    StructField("city", StringType()),
    StructField("countryfull", StringType()),
    StructField("country", StringType()),
    StructField("continent", StringType()),
    StructField("startdt", DateType()),
    StructField("updated_at", TimestampType()),
])

PRODUCTS = StructType([
    StructField("productkey", LongType()),
    StructField("productcode", StringType()),
    StructField("productname", StringType()),
    StructField("brand", StringType()),
    StructField("color", StringType()),
    StructField("weight", DoubleType()),
    StructField("unitcost", MONEY),
    StructField("unitprice", MONEY),
    StructField("subcategorykey", IntegerType()),
    StructField("subcategoryname", StringType()),
    StructField("categorykey", IntegerType()),
    StructField("categoryname", StringType()),
])

STORES = StructType([
    StructField("storekey", LongType()),
    StructField("storecode", StringType()),
    StructField("countryname", StringType()),
    StructField("state", StringType()),
    StructField("squaremeters", IntegerType()),
    StructField("opendate", DateType()),
    StructField("closedate", DateType()),
    StructField("status", StringType()),
])

FX_RATES = StructType([
    StructField("ratedate", DateType()),
    StructField("fromcurrency", StringType()),
    StructField("tocurrency", StringType()),
    StructField("exchange", RATE),
])

RETURNS = StructType([
    StructField("returnkey", LongType()),
    StructField("orderkey", LongType()),
    StructField("linenumber", IntegerType()),
    StructField("returndate", DateType()),
    StructField("quantity", IntegerType()),
    StructField("refundamount", MONEY),
    StructField("reason", StringType()),
    StructField("loaded_at", TimestampType()),
])

SCHEMAS = {
    "order_lines": ORDER_LINES,
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "stores": STORES,
    "fx_rates": FX_RATES,
    "returns": RETURNS,
}
