"""Declared schemas of the six raw tables and the value sets the rules check.

Every raw column is nullable so that bad rows reach the validators instead of
failing the read.  Staged tables carry the raw columns unchanged plus
``etl_load_date`` and ``etl_status``; rejected rows carry ``issues``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
FRACTION = DecimalType(5, 2)
# Result type of exact money sums, averages and percentages.
TOTAL = DecimalType(20, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORES = _schema(
    ("store_id", StringType()),
    ("store_name", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("zip_code", StringType()),
    ("region", StringType()),
    ("store_type", StringType()),
    ("opened_date", DateType()),
    ("manager_id", StringType()),
)

PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("unit_price", MONEY),
    ("cost_price", MONEY),
    ("upc_code", StringType()),
    ("supplier_id", StringType()),
)

CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("loyalty_member", StringType()),
    ("date_of_birth", DateType()),
    ("gender", StringType()),
    ("state", StringType()),
    ("preferred_store", StringType()),
    ("member_since", DateType()),
    ("insurance_provider", StringType()),
)

SALES = _schema(
    ("transaction_id", StringType()),
    ("store_id", StringType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("transaction_date", TimestampNTZType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("discount_pct", FRACTION),
    ("total_amount", MONEY),
    ("payment_method", StringType()),
    ("cashier_id", StringType()),
    ("return_flag", StringType()),
)

PRESCRIPTIONS = _schema(
    ("rx_id", StringType()),
    ("store_id", StringType()),
    ("customer_id", StringType()),
    ("drug_name", StringType()),
    ("condition", StringType()),
    ("fill_date", TimestampNTZType()),
    ("days_supply", IntegerType()),
    ("quantity_dispensed", IntegerType()),
    ("prescriber_id", StringType()),
    ("insurance_provider", StringType()),
    ("copay_amount", MONEY),
    ("retail_price", MONEY),
    ("insurance_paid", MONEY),
    ("refill_number", IntegerType()),
    ("generic_flag", StringType()),
    ("status", StringType()),
)

INVENTORY = _schema(
    ("inventory_id", StringType()),
    ("store_id", StringType()),
    ("product_id", StringType()),
    ("snapshot_date", DateType()),
    ("quantity_on_hand", LongType()),
    ("reorder_point", LongType()),
    ("reorder_quantity", LongType()),
    ("units_sold_30d", LongType()),
    ("units_received_30d", LongType()),
    ("stockout_flag", StringType()),
    ("low_stock_flag", StringType()),
    ("last_restocked", TimestampNTZType()),
)

# The log of when each sale reached the chain; it has no validator of its own.
ARRIVALS = _schema(
    ("transaction_id", StringType()),
    ("received_at", TimestampNTZType()),
)

# Raw table name -> declared schema, in the order the staging run visits them.
RAW_SCHEMAS: dict[str, StructType] = {
    "store_locations": STORES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sales_transactions": SALES,
    "prescription_fills": PRESCRIPTIONS,
    "inventory_levels": INVENTORY,
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Columns added to staged and rejected rows.
STAGING_EXTRA = [
    StructField("etl_load_date", TimestampNTZType(), True),
    StructField("etl_status", StringType(), True),
]
ISSUES_FIELD = StructField("issues", ArrayType(StringType(), True), True)


def staged_schema(table: str) -> StructType:
    """Schema of ``stg_<table>``: the raw columns plus the two load columns."""
    return StructType(list(RAW_SCHEMAS[table].fields) + STAGING_EXTRA)


def rejected_schema(table: str) -> StructType:
    """Schema of a rejected-rows table: the raw columns plus ``issues``."""
    return StructType(list(RAW_SCHEMAS[table].fields) + [ISSUES_FIELD])


# Value sets checked by the rules.  All comparisons are exact: case and
# white space matter.
# US states a store may be in.
STATES = ("FL", "NY", "TX", "CA", "IL", "OH", "PA", "GA", "NC", "AZ")
# Sales regions of a store.
REGIONS = ("Northeast", "Southeast", "Midwest", "West", "South")
# Customer genders.
GENDERS = ("M", "F", "Other")
# Customer insurers.
INSURERS = (
    "Aetna",
    "BlueCross",
    "Cigna",
    "UnitedHealth",
    "Humana",
    "Medicare",
    "Medicaid",
    "Self-Pay",
)
# Payment methods of a sale.
PAYMENTS = ("Credit Card", "Debit Card", "Cash", "Store Rewards", "Insurance")
# Fill statuses.
STATUSES = ("Filled", "Pending", "Cancelled")
# Allowed days of supply of a fill.
DAYS_SUPPLY = (30, 60, 90)

# Sentinel customer id of a sale to a walk-in shopper.
GUEST = "GUEST"
