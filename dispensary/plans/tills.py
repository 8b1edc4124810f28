"""Whether the tills' data is whole: unusual days, and stock figures against sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.time import as_of_date
from dispensary.operators.validation_sql import STAGED_VIEWS_SQL
from dispensary.plans.inventory import CURRENT_INVENTORY_SQL

REPORTED_DAYS = 30  # days of sales that the stock system reports


def unusual_store_days(raw_sales: DataFrame, as_of=None, factor: float = 2.0) -> DataFrame:
    """Days on which a store sent under 1 / ``factor`` or over ``factor`` times its usual number of sale rows.

    Raw rows count, as lost and doubled data shows there.  Usual is the median
    of the store's days of the same weekday, from its first sale to the day
    before ``as_of``; days without sales are among them.
    """
    end = as_of_date(as_of)
    sent = (raw_sales.where("store_id <> ''").select("store_id", F.to_date("transaction_date").alias("sale_date"))
            .where(F.col("sale_date") < end).groupBy("store_id", "sale_date").agg(F.count(F.lit(1)).alias("sales")))
    calendar = sent.groupBy("store_id").agg(F.min("sale_date").alias("first")).select(
        "store_id", F.explode(F.sequence("first", F.date_sub(end, 1))).alias("sale_date"))
    days = (calendar.join(sent, ["store_id", "sale_date"], "left")
            .select("store_id", "sale_date", F.dayofweek("sale_date").alias("weekday"), F.coalesce("sales", F.lit(0)).alias("sales")))
    usual = days.groupBy("store_id", "weekday").agg(F.median("sales").alias("usual_sales"))
    sales, wide = F.col("sales"), F.lit(float(factor))
    few = sales * wide < F.col("usual_sales")
    many = (sales > wide * F.col("usual_sales")) & (sales > wide)
    return days.join(usual, ["store_id", "weekday"]).where(few | many).select("store_id", "sale_date", "sales", "usual_sales")


def units_sold_check(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """The units a stock row says were sold in 30 days against those of the staged sales.

    ``inventory`` holds one current row per inventory id.  Sales are summed per
    day before stock dates are laid among those days, so a product that sells
    very often takes one row a day.
    """
    keys = ["store_id", "product_id"]
    stock = inventory.where("snapshot_date is not null")
    sold = (sales.where("transaction_date is not null")
            .select(*keys, F.to_date("transaction_date").alias("snapshot_date"), F.col("quantity").cast("long").alias("units"), F.lit(False).alias("asked")))
    asked = stock.select(*keys, "snapshot_date", F.lit(0).cast("long").alias("units"), F.lit(True).alias("asked"))
    days = sold.unionByName(asked).groupBy(*keys, "snapshot_date").agg(F.sum("units").alias("units"), F.max("asked").alias("asked"))
    month = Window.partitionBy(*keys).orderBy(F.unix_date("snapshot_date")).rangeBetween(1 - REPORTED_DAYS, 0)
    totals = days.withColumn("sold_units", F.sum("units").over(month)).where("asked").drop("units", "asked")
    reported = F.col("units_sold_30d").cast("long")
    return stock.join(totals, [*keys, "snapshot_date"]).select(
        "inventory_id", *keys, "snapshot_date", reported.alias("reported_units"), "sold_units",
        (reported - F.col("sold_units")).alias("difference"))


# Reference SQL (DuckDB, over the raw tables registered under their names).
UNUSUAL_STORE_DAYS_SQL = """WITH s AS (
  SELECT store_id, CAST(transaction_date AS DATE) AS sale_date, count(*) AS n FROM sales_transactions
  WHERE store_id <> '' AND transaction_date < DATE '2025-01-01' GROUP BY ALL),
d AS (
  SELECT store_id, CAST(unnest(generate_series(min(sale_date), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS sale_date
  FROM s GROUP BY store_id),
u AS (
  SELECT store_id, sale_date, coalesce(n, 0) AS sales,
         median(coalesce(n, 0)) OVER (PARTITION BY store_id, dayofweek(sale_date)) AS usual_sales
  FROM d LEFT JOIN s USING (store_id, sale_date))
SELECT * FROM u WHERE sales * 2 < usual_sales OR (sales > 2 * usual_sales AND sales > 2)
"""

UNITS_SOLD_CHECK_SQL = f"""WITH {STAGED_VIEWS_SQL}, c AS ({CURRENT_INVENTORY_SQL}),
s AS (SELECT c.inventory_id, sum(quantity) AS units FROM c JOIN stg_sales_transactions t
      ON t.store_id = c.store_id AND t.product_id = c.product_id
      AND CAST(t.transaction_date AS DATE) BETWEEN c.snapshot_date - 29 AND c.snapshot_date GROUP BY 1)
SELECT c.inventory_id, store_id, product_id, snapshot_date, CAST(units_sold_30d AS BIGINT) AS reported_units,
       CAST(coalesce(units, 0) AS BIGINT) AS sold_units, CAST(units_sold_30d - coalesce(units, 0) AS BIGINT) AS difference
FROM c LEFT JOIN s ON s.inventory_id = c.inventory_id WHERE snapshot_date IS NOT NULL
"""
