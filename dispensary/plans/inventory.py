"""Inventory analytics: stockouts by store and region, reorder alerts and stock state.

Inputs are staged inventory rows; ``snapshot_date`` is ignored and the stored
flags are used as given, except where a plan recomputes them.  Inventory is
aggregated per store before the store dimension is joined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.keys import inventory_key
from dispensary.functions.numeric import half_up_ratio, half_up_sql, percent, percent_sql, ratio_order_key
from dispensary.operators.rules import sort_key
from dispensary.operators.validation_sql import STAGED_VIEWS_SQL, VALIDATE_INVENTORY_SQL
from dispensary.schemas import INVENTORY

# Alert labels of reorder_alerts (the low-stock label has two spaces before the dash).
OUT_OF_STOCK_LABEL = "CRITICAL - OUT OF STOCK"
LOW_STOCK_LABEL = "WARNING  - LOW STOCK"


def _n() -> Column:
    return F.count(F.lit(1))


def stock_per_store(inventory: DataFrame) -> DataFrame:
    """``store_id, total_products, stockout_count, low_stock_count`` from inventory rows."""
    return inventory.groupBy("store_id").agg(
        _n().alias("total_products"),
        F.count_if(F.col("stockout_flag") == "Y").alias("stockout_count"),
        F.count_if(F.col("low_stock_flag") == "Y").alias("low_stock_count"),
    )


def stockout_by_store(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store: products, stockouts, low stock, stockout rate and rank by stockout count."""
    joined = stock_per_store(inventory).join(stores.select("store_id", "store_name", "region"), "store_id")
    return (
        joined.select(
            "store_id", "store_name", "region", "total_products", "stockout_count", "low_stock_count",
            percent(F.col("stockout_count"), F.col("total_products")).alias("stockout_rate_pct"),
            F.rank().over(Window.orderBy(F.col("stockout_count").desc())).alias("stockout_rank"))
        .orderBy("stockout_rank", "store_id")
    )


def _per_region(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    joined = stock_per_store(inventory).join(stores.select("store_id", "region"), "store_id")
    return joined.groupBy("region").agg(
        F.sum("total_products").cast("long").alias("total_products"),
        F.sum("stockout_count").cast("long").alias("total_stockouts"),
    )


def stockout_by_region(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Per region: products, stockouts, rate, and rank by the exact unrounded rate (worst first)."""
    exact = ratio_order_key(F.col("total_stockouts"), F.col("total_products"))
    return (
        _per_region(inventory, stores).select(
            "region", "total_products", "total_stockouts",
            percent(F.col("total_stockouts"), F.col("total_products")).alias("stockout_rate_pct"),
            F.rank().over(Window.orderBy(exact.desc())).alias("worst_region_rank"))
        .orderBy("worst_region_rank", F.col("region").asc_nulls_last())
    )


def report_region_stockouts(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Console report: per region, products, stockouts and rounded stockout percentage."""
    return (
        _per_region(inventory, stores).select(
            "region", "total_products", F.col("total_stockouts").alias("stockouts"),
            percent(F.col("total_stockouts"), F.col("total_products")).alias("stockout_pct"))
        .orderBy(F.col("stockout_pct").desc(), F.col("region").asc_nulls_last())
    )


def stock_cover_periods(on_hand: Column, sold: Column) -> Column:
    """On hand / units sold in 30 days, half-up to 1 place; NULL when nothing (or NULL) was sold.

    The unit is 30-day periods of cover, not days.
    """
    return half_up_ratio(on_hand, F.when(sold != 0, sold), scale=1, out_precision=21)


def reorder_alerts(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Out-of-stock and low-stock rows with catalog names, cover and alert label.

    Sorted by the stored stockout flag descending (NULL first), then cover
    ascending (NULL last).
    """
    alerts = inventory.where((F.col("stockout_flag") == "Y") | (F.col("low_stock_flag") == "Y"))
    joined = alerts.join(products.select("product_id", "product_name", "category"), "product_id")
    cover = stock_cover_periods(F.col("quantity_on_hand"), F.col("units_sold_30d"))
    status = F.when(F.col("stockout_flag") == "Y", OUT_OF_STOCK_LABEL).otherwise(LOW_STOCK_LABEL)
    return (
        joined.select(
            "store_id", "product_id", "product_name", "category", "quantity_on_hand", "reorder_point",
            "reorder_quantity", "units_sold_30d", cover.alias("days_of_stock_remaining"),
            status.alias("stock_status"), "stockout_flag")
        .orderBy(F.col("stockout_flag").desc_nulls_first(), F.col("days_of_stock_remaining").asc_nulls_last(),
                 "store_id", "product_id")
        .drop("stockout_flag")
    )


def inventory_status(inventory: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Dashboard extract: every inventory row with store and product names and stored flags."""
    return (
        inventory.join(stores.select("store_id", "store_name", "region"), "store_id")
        .join(products.select("product_id", "product_name", "category"), "product_id")
        .select("store_id", "store_name", "region", "product_name", "category", "quantity_on_hand",
                "reorder_point", "units_sold_30d", "stockout_flag", "low_stock_flag")
    )


def with_stock_flags(df: DataFrame) -> DataFrame:
    """Recomputed flags: out of stock when nothing is on hand; low when 0 < on hand <= reorder point."""
    qoh, rp = F.col("quantity_on_hand"), F.col("reorder_point")
    return df.withColumns({
        "stockout_flag": F.when(qoh == 0, "Y").otherwise("N"),
        "low_stock_flag": F.when((qoh > 0) & (qoh <= rp), "Y").otherwise("N"),
    })


def inventory_stock_flags(inventory: DataFrame) -> DataFrame:
    """Per row: recomputed flags and whether both stored flags agree with them."""
    stored = inventory.select("inventory_id", "quantity_on_hand", "reorder_point",
                              F.col("stockout_flag").alias("stored_stockout"),
                              F.col("low_stock_flag").alias("stored_low"))
    flagged = with_stock_flags(stored)
    agree = (F.col("stored_stockout") == F.col("stockout_flag")) & (F.col("stored_low") == F.col("low_stock_flag"))
    return flagged.select("inventory_id", "quantity_on_hand", "reorder_point", "stockout_flag", "low_stock_flag",
                          F.coalesce(agree, F.lit(False)).alias("flags_match"))


def store_product_grid(stores: DataFrame, products: DataFrame,
                       snapshot_date: date | str = date(2024, 12, 31)) -> DataFrame:
    """One row per staged store and staged product, keyed ``INV<store>_<product>``.

    Every pair is the result itself (an inventory frame to fill), so this is
    the one plan that is a cartesian product; its size is stores × products.
    """
    day = F.lit(str(snapshot_date)).cast("date")
    pairs = stores.select("store_id").crossJoin(products.select("product_id"))
    return pairs.select(inventory_key(F.col("store_id"), F.col("product_id")).alias("inventory_id"),
                        "store_id", "product_id", day.alias("snapshot_date"))


def latest_snapshot_key() -> Column:
    """A struct that sorts the preferred row of an inventory id first.

    Later snapshot dates first, NULL dates last, then every column in schema
    order ascending with NULLs last, so the choice is total and deterministic.
    """
    date_first = F.struct(F.col("snapshot_date").isNull().alias("is_null"),
                          (-F.unix_date(F.col("snapshot_date"))).alias("value"))
    return F.struct(date_first.alias("latest"), sort_key(INVENTORY.fieldNames()).alias("rest"))


def latest_per_inventory_id(rows: DataFrame) -> DataFrame:
    """One row per ``inventory_id``: the latest snapshot, ties by the full row order.

    A ``min`` over a struct of (sort key, row) is partially aggregated on the
    map side, so an id with many snapshots costs one buffer per task, and the
    rule is associative: merging batches in any order gives the same rows.
    """
    columns = INVENTORY.fieldNames()
    best = rows.groupBy("inventory_id").agg(
        F.min(F.struct(latest_snapshot_key().alias("k"), F.struct(*columns).alias("row"))).alias("best"))
    return best.select(*[F.col(f"best.row.{c}").alias(c) for c in columns])


def category_stock_turnover(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per store and product category: stock on hand against units sold in the last 30 days.

    ``turnover_30d`` = units sold / units on hand and ``cover_periods`` =
    units on hand / units sold (in 30-day periods), both half-up to 2 places
    and NULL when the divisor is 0.  Rows whose product is not in the staged
    catalog are left out.
    """
    joined = inventory.select("store_id", "product_id", "quantity_on_hand", "units_sold_30d").join(
        products.select("product_id", "category"), "product_id")
    per = joined.groupBy("store_id", "category").agg(
        _n().alias("products"),
        F.sum("quantity_on_hand").cast("long").alias("units_on_hand"),
        F.coalesce(F.sum("units_sold_30d"), F.lit(0)).cast("long").alias("units_sold_30d"))
    return per.select(
        "store_id", "category", "products", "units_on_hand", "units_sold_30d",
        half_up_ratio(F.col("units_sold_30d"), F.col("units_on_hand"), scale=2).alias("turnover_30d"),
        half_up_ratio(F.col("units_on_hand"), F.col("units_sold_30d"), scale=2).alias("cover_periods"))


# Reference SQL (DuckDB, over the raw tables registered under their names).

_W = "WITH " + STAGED_VIEWS_SQL

_PER_STORE_SQL = """
  SELECT i.store_id, s.store_name, s.region, count(*) AS total_products,
         count(*) FILTER (WHERE i.stockout_flag = 'Y') AS stockout_count,
         count(*) FILTER (WHERE i.low_stock_flag = 'Y') AS low_stock_count
  FROM stg_inventory_levels i JOIN stg_store_locations s ON i.store_id = s.store_id
  GROUP BY i.store_id, s.store_name, s.region"""

STOCKOUT_BY_STORE_SQL = f"""{_W}
SELECT store_id, store_name, region, total_products, stockout_count, low_stock_count,
       {percent_sql('stockout_count', 'total_products')} AS stockout_rate_pct,
       CAST(rank() OVER (ORDER BY stockout_count DESC) AS INTEGER) AS stockout_rank
FROM ({_PER_STORE_SQL}) ORDER BY stockout_rank, store_id
"""

_PER_REGION_SQL = f"""
  SELECT region, CAST(sum(total_products) AS BIGINT) AS total_products,
         CAST(sum(stockout_count) AS BIGINT) AS total_stockouts
  FROM ({_PER_STORE_SQL}) GROUP BY region"""

STOCKOUT_BY_REGION_SQL = f"""{_W}
SELECT region, total_products, total_stockouts,
       {percent_sql('total_stockouts', 'total_products')} AS stockout_rate_pct,
       CAST(rank() OVER (ORDER BY CAST(total_stockouts AS HUGEINT) * 100000000000000000000000000
                         // total_products DESC) AS INTEGER) AS worst_region_rank
FROM ({_PER_REGION_SQL}) ORDER BY worst_region_rank, region
"""

REPORT_REGION_STOCKOUTS_SQL = f"""{_W}
SELECT region, total_products, total_stockouts AS stockouts,
       {percent_sql('total_stockouts', 'total_products')} AS stockout_pct
FROM ({_PER_REGION_SQL}) ORDER BY stockout_pct DESC, region
"""

REORDER_ALERTS_SQL = f"""{_W}
SELECT i.store_id, i.product_id, p.product_name, p.category, i.quantity_on_hand, i.reorder_point,
       i.reorder_quantity, i.units_sold_30d,
       CASE WHEN i.units_sold_30d <> 0 THEN CAST(CAST(
         (CASE WHEN (i.quantity_on_hand < 0) <> (i.units_sold_30d < 0) THEN -1 ELSE 1 END)
         * ((2 * abs(CAST(i.quantity_on_hand AS HUGEINT)) * 10 + abs(i.units_sold_30d))
            // (2 * abs(i.units_sold_30d))) AS DECIMAL(38,0)) * CAST('0.1' AS DECIMAL(2,1)) AS DECIMAL(21,1))
       END AS days_of_stock_remaining,
       CASE WHEN i.stockout_flag = 'Y' THEN '{OUT_OF_STOCK_LABEL}' ELSE '{LOW_STOCK_LABEL}' END AS stock_status
FROM stg_inventory_levels i JOIN stg_products p ON i.product_id = p.product_id
WHERE i.stockout_flag = 'Y' OR i.low_stock_flag = 'Y'
ORDER BY i.stockout_flag DESC NULLS FIRST, days_of_stock_remaining ASC NULLS LAST, i.store_id, i.product_id
"""

INVENTORY_STATUS_SQL = f"""{_W}
SELECT i.store_id, s.store_name, s.region, p.product_name, p.category, i.quantity_on_hand,
       i.reorder_point, i.units_sold_30d, i.stockout_flag, i.low_stock_flag
FROM stg_inventory_levels i JOIN stg_store_locations s ON i.store_id = s.store_id
JOIN stg_products p ON i.product_id = p.product_id
"""

INVENTORY_STOCK_FLAGS_SQL = f"""{_W}, f AS (
  SELECT inventory_id, quantity_on_hand, reorder_point, stockout_flag AS so, low_stock_flag AS lo,
         CASE WHEN quantity_on_hand = 0 THEN 'Y' ELSE 'N' END AS stockout_flag,
         CASE WHEN quantity_on_hand > 0 AND quantity_on_hand <= reorder_point THEN 'Y' ELSE 'N' END
           AS low_stock_flag
  FROM stg_inventory_levels)
SELECT inventory_id, quantity_on_hand, reorder_point, stockout_flag, low_stock_flag,
       coalesce(so = stockout_flag AND lo = low_stock_flag, false) AS flags_match
FROM f
"""

STORE_PRODUCT_GRID_SQL = f"""{_W}
SELECT 'INV' || s.store_id || '_' || p.product_id AS inventory_id, s.store_id, p.product_id,
       DATE '2024-12-31' AS snapshot_date
FROM stg_store_locations s CROSS JOIN stg_products p
"""

CURRENT_INVENTORY_SQL = f"""
WITH v AS (SELECT * FROM ({VALIDATE_INVENTORY_SQL})
           WHERE len(list_filter(issues, lambda c: c <> 'DUPLICATE_INVENTORY_ID')) = 0),
r AS (SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY snapshot_date DESC NULLS LAST,
        store_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity_on_hand ASC NULLS LAST,
        reorder_point ASC NULLS LAST, reorder_quantity ASC NULLS LAST, units_sold_30d ASC NULLS LAST,
        units_received_30d ASC NULLS LAST, stockout_flag ASC NULLS LAST, low_stock_flag ASC NULLS LAST,
        last_restocked ASC NULLS LAST) AS pick FROM v)
SELECT inventory_id, store_id, product_id, snapshot_date, quantity_on_hand, reorder_point,
       reorder_quantity, units_sold_30d, units_received_30d, stockout_flag, low_stock_flag, last_restocked
FROM r WHERE pick = 1
"""

CATEGORY_STOCK_TURNOVER_SQL = f"""{_W}, g AS (
  SELECT i.store_id, p.category, count(*) AS products, CAST(sum(i.quantity_on_hand) AS BIGINT) AS on_hand,
         CAST(coalesce(sum(i.units_sold_30d), 0) AS BIGINT) AS sold
  FROM ({CURRENT_INVENTORY_SQL}) i JOIN stg_products p ON i.product_id = p.product_id
  GROUP BY i.store_id, p.category)
SELECT store_id, category, products, on_hand AS units_on_hand, sold AS units_sold_30d,
       {half_up_sql('sold', 'on_hand', 2)} AS turnover_30d,
       {half_up_sql('on_hand', 'sold', 2)} AS cover_periods
FROM g
"""
