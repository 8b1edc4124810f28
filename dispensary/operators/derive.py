"""Business derivations: catalog price lookup, sale totals, insurer shares, stock flags, keys.

These are the formulas the chain's data is built with, as operators over any
table that has the columns: a sale's total is quantity × unit price ×
(1 − discount) rounded half-up to the cent, the insurer pays retail minus
copay, and the stock flags follow the quantity on hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.keys import format_business_key, inventory_key
from dispensary.plans.inventory import store_product_grid, with_stock_flags
from dispensary.plans.quality import expected_sale_total

__all__ = [
    "attach_unit_price",
    "format_business_key",
    "inventory_key",
    "store_product_grid",
    "with_insurance_paid",
    "with_stock_flags",
    "with_total_amount",
]


def attach_unit_price(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale with the catalog's ``unit_price`` for its product (sales without one are dropped).

    The catalog side is one row per product; adaptive execution broadcasts it
    when its runtime size is small.
    """
    return sales.drop("unit_price").join(products.select("product_id", "unit_price"), "product_id", "inner")


def with_total_amount(sales: DataFrame) -> DataFrame:
    """``total_amount`` = quantity × unit price × (1 − discount), half-up to the cent."""
    total = expected_sale_total(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))
    return sales.withColumn("total_amount", total.cast("decimal(10,2)"))


def with_insurance_paid(prescriptions: DataFrame) -> DataFrame:
    """``insurance_paid`` = retail price − copay."""
    return prescriptions.withColumn(
        "insurance_paid", (F.col("retail_price") - F.col("copay_amount")).cast("decimal(10,2)"))
