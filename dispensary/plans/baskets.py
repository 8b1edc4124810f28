"""Products that customers buy together.

A basket is what one customer bought on one day.  Pairs are counted within
baskets; the number of pairs grows with the square of a basket, so the
products of a large basket are dealt over several tasks, each of which pairs
its share with the whole basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensary.operators.validation_sql import STAGED_VIEWS_SQL

SHARE = 256  # products of a basket that one task pairs with the rest


def basket_products(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """One row for each product in the basket of a known customer and a day.

    Nearly every sale is a row of its own here, so sales are dealt over all
    shuffle partitions before repeats are dropped: a task holds a share of them
    that stays small, however many one file scan or merged partition would give it.
    Repeats go before the join, where all guests have one id.
    """
    parts = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bought = (sales.select("customer_id", F.to_date("transaction_date").alias("day"), "product_id").where("day is not null")
              .repartition(parts, "customer_id", "day").distinct())
    return bought.repartition(parts, "customer_id").join(customers.select("customer_id"), "customer_id", "left_semi")


def product_affinity(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and how much more often than by chance.

    ``lift`` is 1 where buying one product says nothing about the other.
    """
    products = F.count(F.lit(1)).over(Window.partitionBy("customer_id", "day"))
    items = basket_products(sales, customers).withColumn("products", products)
    # Baskets of one product have no pairs.
    dealt = (items.where("products > 1")
             .withColumn("shares", F.ceil(F.col("products") / SHARE).cast("int")))
    own = dealt.select("customer_id", "day", F.pmod(F.xxhash64("product_id"), "shares").cast("int").alias("share"),
                       F.col("product_id").alias("product_a"))
    whole = dealt.select("customer_id", "day", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
                         F.col("product_id").alias("product_b"))
    pairs = (own.join(whole, ["customer_id", "day", "share"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both")))
    # Counted by product and basket size once: k baskets of n products have k * n rows,
    # so the number of all baskets follows from the same counts as that of each product's.
    sized = items.groupBy("product_id", "products").agg(F.count(F.lit(1)).alias("baskets"))
    of = sized.groupBy("product_id").agg(F.sum("baskets").alias("baskets"))
    of_size = sized.groupBy("products").agg(F.expr("sum(baskets) div products").alias("baskets"))
    # A plain join would leave out missing products before they are counted, and so shuffle the sales anew.
    a, b = of.toDF("of_a", "baskets_a"), of.toDF("of_b", "baskets_b")
    both = (pairs.join(a, F.col("product_a").eqNullSafe(F.col("of_a"))).join(b, F.col("product_b").eqNullSafe(F.col("of_b")))
            .withColumn("all_baskets", of_size.agg(F.sum("baskets")).scalar()))
    lift = (F.col("baskets_both").cast("double") * F.col("all_baskets")) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return both.select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))


# Reference SQL (DuckDB, over the raw tables registered under their names).
PRODUCT_AFFINITY_SQL = f"""WITH {STAGED_VIEWS_SQL}, i AS (
  SELECT DISTINCT s.customer_id, CAST(s.transaction_date AS DATE) AS day, s.product_id
  FROM stg_sales_transactions s JOIN stg_customers c ON s.customer_id = c.customer_id
  WHERE s.transaction_date IS NOT NULL),
o AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
      FROM i a JOIN i b ON a.customer_id = b.customer_id AND a.day = b.day AND a.product_id < b.product_id
      GROUP BY 1, 2)
SELECT product_a, product_b, p.n AS baskets_both, a.n AS baskets_a, b.n AS baskets_b,
       CAST(p.n AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customer_id, day FROM i))
         / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN o a ON a.product_id = product_a JOIN o b ON b.product_id = product_b
"""
