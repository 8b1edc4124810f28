"""Purchase orders from low and empty stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.numeric import TOTAL
from dispensary.operators.validation_sql import STAGED_VIEWS_SQL
from dispensary.plans.inventory import CURRENT_INVENTORY_SQL


def supplier_purchase_orders(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Units and cost to order per supplier and product, from one current row per inventory id.

    A stock row at or below its reorder point orders its reorder quantity.
    Products without a supplier keep a NULL one.  Stock of products outside the
    staged catalog is left out.
    """
    low = inventory.where("quantity_on_hand <= reorder_point and reorder_quantity > 0")
    # One row per store and product first, so that counting rows counts stores.
    per_store = low.groupBy("product_id", "store_id").agg(F.sum("reorder_quantity").alias("units"))
    needs = per_store.groupBy("product_id").agg(F.count(F.lit(1)).alias("stores"), F.sum("units").cast("long").alias("units"))
    cost = (F.col("units").cast("decimal(20,0)") * F.col("cost_price")).cast(TOTAL)
    return needs.join(products.select("product_id", "product_name", "supplier_id", "cost_price"), "product_id").select(
        "supplier_id", "product_id", "product_name", "stores", "units", cost.alias("order_cost"))


# Reference SQL (DuckDB, over the raw tables registered under their names).
SUPPLIER_PURCHASE_ORDERS_SQL = f"""WITH {STAGED_VIEWS_SQL}
SELECT p.supplier_id, p.product_id, p.product_name, count(DISTINCT i.store_id) AS stores,
       CAST(sum(i.reorder_quantity) AS BIGINT) AS units,
       CAST(sum(i.reorder_quantity) * p.cost_price AS DECIMAL(20,2)) AS order_cost
FROM ({CURRENT_INVENTORY_SQL}) i JOIN stg_products p ON i.product_id = p.product_id
WHERE i.quantity_on_hand <= i.reorder_point AND i.reorder_quantity > 0
GROUP BY p.supplier_id, p.product_id, p.product_name, p.cost_price
"""
