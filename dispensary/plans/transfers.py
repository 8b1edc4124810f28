"""Moving spare stock to stores that have run out, before anything is reordered.

Within a region, the needs for a product laid end to end cover a stretch of
units, and so do the spares.  Each unit of a need is served by the unit of a
spare at the same place.  So the plan follows from running totals: it cuts
both stretches at every end and reads off which store needs and which store
gives each piece.  No store is compared with every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.operators.validation_sql import STAGED_VIEWS_SQL
from dispensary.plans.inventory import CURRENT_INVENTORY_SQL


def stock_per_store_and_product(inventory: DataFrame, *columns: str) -> DataFrame:
    """``store_id``, ``product_id`` and ``columns`` of one row each: that with the least inventory id."""
    first = F.min(F.struct("inventory_id", *columns)).alias("first")
    return inventory.groupBy("store_id", "product_id").agg(first).select(
        "store_id", "product_id", *[F.col(f"first.{c}").alias(c) for c in columns])


def stock_transfer_plan(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Units to send from one store to another of its region, per product.

    ``inventory`` holds one current row per inventory id, ``stores`` the staged
    stores.  A store without stock needs one unit more than its reorder point;
    a store that holds more than that can spare the rest.  Stores that sold
    most in 30 days are served first, by those with most to spare.
    """
    columns = ["quantity_on_hand", "reorder_point", "units_sold_30d"]
    stock = stock_per_store_and_product(inventory, *columns).join(stores.select("store_id", "region"), "store_id")
    target = F.col("reorder_point") + 1
    needs = F.col("quantity_on_hand") == 0
    units = F.when(needs, target).otherwise(F.col("quantity_on_hand") - target)
    sides = stock.select("region", "product_id", "store_id", needs.alias("needs"), units.alias("units"), "units_sold_30d").where("units > 0")

    def turn(column: Column) -> Column:
        return F.when(F.col("needs"), F.col("units_sold_30d")).otherwise(column).desc_nulls_last()

    in_turn = (Window.partitionBy("region", "product_id", "needs").orderBy(turn(F.col("units")), "store_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = sides.withColumn("end", F.sum("units").over(in_turn))
    # From the highest end down, the last store seen of each side is the one whose stretch covers the piece below.
    down = Window.partitionBy("region", "product_id").orderBy(F.col("end").desc())
    covering = down.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        "region", "product_id",
        F.last(F.when(~F.col("needs"), F.col("store_id")), ignorenulls=True).over(covering).alias("from_store_id"),
        F.last(F.when(F.col("needs"), F.col("store_id")), ignorenulls=True).over(covering).alias("to_store_id"),
        (F.col("end") - F.lead("end", 1, 0).over(down)).cast("long").alias("units"))
    return pieces.where("units > 0 and from_store_id is not null and to_store_id is not null")


# Reference SQL (DuckDB): both sides as ranges of units, matched where they overlap.
STOCK_TRANSFER_PLAN_SQL = f"""WITH {STAGED_VIEWS_SQL}, c AS ({CURRENT_INVENTORY_SQL}),
p AS (SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY inventory_id) AS pick FROM c),
s AS (
  SELECT st.region, p.product_id, p.store_id, p.units_sold_30d AS sold, p.quantity_on_hand = 0 AS needs,
         CASE WHEN p.quantity_on_hand = 0 THEN p.reorder_point + 1
              ELSE p.quantity_on_hand - p.reorder_point - 1 END AS units
  FROM p JOIN stg_store_locations st ON st.store_id = p.store_id WHERE p.pick = 1),
r AS (SELECT *, sum(units) OVER (PARTITION BY region, product_id ORDER BY sold DESC NULLS LAST, store_id
        ROWS UNBOUNDED PRECEDING) AS upto FROM s WHERE needs),
g AS (SELECT *, sum(units) OVER (PARTITION BY region, product_id ORDER BY units DESC, store_id
        ROWS UNBOUNDED PRECEDING) AS upto FROM s WHERE NOT needs AND units > 0)
SELECT r.region, r.product_id, g.store_id AS from_store_id, r.store_id AS to_store_id,
       CAST(least(r.upto, g.upto) - greatest(r.upto - r.units, g.upto - g.units) AS BIGINT) AS units
FROM r JOIN g ON r.region = g.region AND r.product_id = g.product_id
 AND r.upto > g.upto - g.units AND g.upto > r.upto - r.units
"""
