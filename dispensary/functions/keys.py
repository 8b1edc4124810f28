"""Business keys of the pharmacy tables.

Ids are a fixed prefix and a zero-padded number (``STR0001``, ``PRD0001``,
``CUST00001``, ``TXN0000001``, ``RX0000001``); an inventory row is keyed by its
store and product (``INVSTR0001_PRD0001``).  Numbers wider than the padding
keep all their digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix and zero-padded digit count of each business key.
KEY_FORMATS = {
    "store": ("STR", 4),
    "product": ("PRD", 4),
    "customer": ("CUST", 5),
    "transaction": ("TXN", 7),
    "prescription": ("RX", 7),
}


def format_business_key(n: Column, prefix: str, width: int) -> Column:
    """``prefix`` followed by ``n`` zero-padded to ``width`` digits, never cut."""
    return F.format_string(f"{prefix}%0{width}d", n.cast("long"))


def inventory_key(store_id: Column, product_id: Column) -> Column:
    """``INV`` + store id + ``_`` + product id."""
    return F.concat(F.lit("INV"), store_id, F.lit("_"), product_id)
