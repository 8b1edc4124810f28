"""The store scorecard: sales, prescriptions and stock health on one row per store.

Each fact table is aggregated to ``store_id`` on its own (partial
aggregation, one row per store out of each), and the three aggregates are
left-joined to the staged stores, so stores without activity keep a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.numeric import money_or_zero, money_sum, percent, percent_sql
from dispensary.operators.validation_sql import STAGED_VIEWS_SQL


def store_scorecard(stores: DataFrame, sales: DataFrame, prescriptions: DataFrame,
                    inventory: DataFrame) -> DataFrame:
    """One row per staged store: sales, fills (all and filled), stock rows and stockout rate."""
    sold = sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_transactions"), money_sum("total_amount").alias("total_revenue"))
    fills = prescriptions.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_prescriptions"),
        F.count_if(F.col("status") == "Filled").alias("filled_prescriptions"))
    stock = inventory.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("stockout_flag") == "Y").alias("stockout_count"))
    zero = F.lit(0).cast("long")
    return (
        stores.select("store_id", "store_name", "region")
        .join(sold, "store_id", "left").join(fills, "store_id", "left").join(stock, "store_id", "left")
        .select(
            "store_id", "store_name", "region",
            F.coalesce("total_transactions", zero).alias("total_transactions"),
            money_or_zero("total_revenue").alias("total_revenue"),
            F.coalesce("total_prescriptions", zero).alias("total_prescriptions"),
            F.coalesce("filled_prescriptions", zero).alias("filled_prescriptions"),
            F.coalesce("total_products", zero).alias("total_products"),
            F.coalesce("stockout_count", zero).alias("stockout_count"),
            percent(F.col("stockout_count"), F.col("total_products")).alias("stockout_rate_pct"))
    )


STORE_SCORECARD_SQL = f"""WITH {STAGED_VIEWS_SQL},
s AS (SELECT store_id, count(*) AS n, CAST(sum(total_amount) AS DECIMAL(20,2)) AS rev
      FROM stg_sales_transactions GROUP BY store_id),
f AS (SELECT store_id, count(*) AS fills, count(*) FILTER (WHERE status = 'Filled') AS filled
      FROM stg_prescription_fills GROUP BY store_id),
i AS (SELECT store_id, count(*) AS items, count(*) FILTER (WHERE stockout_flag = 'Y') AS outs
      FROM stg_inventory_levels GROUP BY store_id)
SELECT st.store_id, st.store_name, st.region, coalesce(s.n, 0) AS total_transactions,
       coalesce(s.rev, CAST(0 AS DECIMAL(20,2))) AS total_revenue,
       coalesce(f.fills, 0) AS total_prescriptions, coalesce(f.filled, 0) AS filled_prescriptions,
       coalesce(i.items, 0) AS total_products, coalesce(i.outs, 0) AS stockout_count,
       CASE WHEN coalesce(i.items, 0) > 0 THEN {percent_sql('i.outs', 'i.items')} END AS stockout_rate_pct
FROM stg_store_locations st LEFT JOIN s ON s.store_id = st.store_id LEFT JOIN f ON f.store_id = st.store_id
LEFT JOIN i ON i.store_id = st.store_id
"""
