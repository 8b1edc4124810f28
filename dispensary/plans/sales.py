"""Sales analytics: store rankings, monthly trend, categories, payment mix and extracts.

All functions take staged DataFrames (rows their validators pass) and return
lazy DataFrames.  Sales are first aggregated to the dimension key (store or
product) and only then joined to the dimension, whose staged key is unique;
the join therefore carries one row per key, and adaptive execution turns it
into a broadcast when the aggregated side is small.  Windows without a
partition (ranks, running totals, shares) run over already-grouped rows:
stores, months, categories or payment methods.  Top-k results take the
limit before ranking, since the rank of a row inside the top k equals its
rank over all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.numeric import (
    TOTAL,
    money_mean,
    money_mean_sql,
    money_or_zero,
    money_percent,
    money_sum,
    percent,
    percent_sql,
    half_up_sql,
)
from dispensary.functions.time import month_text
from dispensary.operators.validation_sql import STAGED_VIEWS_SQL


def _n() -> Column:
    return F.count(F.lit(1))


def sales_per_store(sales: DataFrame) -> DataFrame:
    """``store_id, total_transactions, total_revenue`` from staged sales."""
    return sales.groupBy("store_id").agg(
        _n().alias("total_transactions"),
        money_sum("total_amount").alias("total_revenue"),
    )


def _with_store(per_store: DataFrame, stores: DataFrame, *store_columns: str) -> DataFrame:
    return per_store.join(stores.select("store_id", *store_columns), "store_id", "inner")


def sales_by_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Dashboard extract: per store with sales, transactions, revenue and average sale."""
    joined = _with_store(sales_per_store(sales), stores, "store_name", "state", "region")
    return joined.select(
        "store_id", "store_name", "state", "region", "total_transactions", "total_revenue",
        money_mean(F.col("total_revenue"), F.col("total_transactions")).alias("avg_transaction"),
    )


def store_revenue_rank(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores ranked by revenue (ties share a rank, with gaps), sorted by rank."""
    by_store = sales_by_store(sales, stores).withColumnRenamed("avg_transaction", "avg_transaction_value")
    ranked = by_store.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.col("total_revenue").desc())))
    return ranked.orderBy("revenue_rank", "store_id")


def store_rank_in_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Each store's revenue rank inside its region, sorted by region then rank."""
    joined = _with_store(sales_per_store(sales), stores, "store_name", "region")
    w = Window.partitionBy("region").orderBy(F.col("total_revenue").desc())
    return (
        joined.select("store_id", "store_name", "region", "total_revenue",
                      F.rank().over(w).alias("rank_in_region"))
        .orderBy(F.col("region").asc_nulls_last(), "rank_in_region", "store_id")
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Dashboard extract: transactions and revenue per ``YYYY-MM``; NULL month last."""
    return (
        sales.groupBy(month_text(F.col("transaction_date")).alias("sale_month"))
        .agg(_n().alias("total_transactions"), money_sum("total_amount").alias("monthly_revenue"))
        .orderBy(F.col("sale_month").asc_nulls_last())
    )


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Monthly revenue with average sale, running total and change from the previous row.

    The previous row is the previous month that has sales; the NULL-month row
    (sales without a time) comes after every month.
    """
    monthly = sales.groupBy(month_text(F.col("transaction_date")).alias("sale_month")).agg(
        _n().alias("total_transactions"), money_sum("total_amount").alias("monthly_revenue"))
    order = Window.orderBy(F.col("sale_month").asc_nulls_last())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.select(
            "sale_month", "total_transactions", "monthly_revenue",
            money_mean(F.col("monthly_revenue"), F.col("total_transactions")).alias("avg_sale_value"),
            F.sum("monthly_revenue").over(running).cast(TOTAL).alias("running_total_revenue"),
            (F.col("monthly_revenue") - F.lag("monthly_revenue", 1).over(order)).cast(TOTAL)
            .alias("revenue_vs_last_month"),
        )
        .orderBy(F.col("sale_month").asc_nulls_last())
    )


def top_categories(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the most revenue; shares are of all categories.

    Sales are summed per product first, then joined to the catalog and summed
    per category.  Ties at the cut go to the smaller category name.
    """
    per_product = sales.groupBy("product_id").agg(
        _n().alias("n"), F.sum("quantity").alias("units"), money_sum("total_amount").alias("revenue"))
    per_category = (
        per_product.join(products.select("product_id", "category"), "product_id", "inner")
        .groupBy("category")
        .agg(F.sum("n").alias("total_transactions"), F.sum("units").cast("long").alias("total_units_sold"),
             money_sum("revenue").alias("total_revenue"))
    )
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return (
        per_category.select(
            "category", "total_transactions", "total_units_sold", "total_revenue",
            money_mean(F.col("total_revenue"), F.col("total_transactions")).alias("avg_sale_value"),
            money_percent(F.col("total_revenue"), grand).alias("revenue_pct"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("category").asc_nulls_last())
        .limit(k)
    )


def payment_mix(sales: DataFrame) -> DataFrame:
    """Per payment method: count, revenue, average and share of all transactions."""
    per_method = sales.groupBy("payment_method").agg(
        _n().alias("total_transactions"), money_sum("total_amount").alias("total_revenue"))
    grand = F.sum("total_transactions").over(Window.partitionBy())
    return (
        per_method.select(
            "payment_method", "total_transactions", "total_revenue",
            money_mean(F.col("total_revenue"), F.col("total_transactions")).alias("avg_transaction"),
            percent(F.col("total_transactions"), grand).alias("pct_of_transactions"),
        )
        .orderBy(F.col("total_transactions").desc(), F.col("payment_method").asc_nulls_last())
    )


def revenue_by_state(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per state of the selling store."""
    joined = _with_store(sales_per_store(sales), stores, "state")
    return joined.groupBy("state").agg(money_sum("total_revenue").alias("total_revenue"))


def report_top_stores(sales: DataFrame, stores: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue stores with region and rank; ties at the cut by store id."""
    joined = _with_store(sales_per_store(sales), stores, "store_name", "region")
    top = joined.orderBy(F.col("total_revenue").desc(), F.col("store_id").asc_nulls_last()).limit(k)
    return (
        top.select("store_id", "store_name", "region", "total_revenue",
                   F.rank().over(Window.orderBy(F.col("total_revenue").desc())).alias("rank"))
        .orderBy("rank", "store_id")
    )


def headline_kpis(sales: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """One row: total staged sales revenue (0.00 when none) and number of staged fills.

    Both totals come from one aggregation over the two inputs stacked, so no
    join is needed to put them side by side.
    """
    stacked = sales.select(F.col("total_amount").alias("amount"), F.lit(0).alias("fill")).unionByName(
        prescriptions.select(F.lit(None).cast("decimal(10,2)").alias("amount"), F.lit(1).alias("fill")))
    return stacked.agg(
        money_or_zero(F.sum("amount")).alias("total_revenue"),
        F.coalesce(F.sum("fill"), F.lit(0)).cast("long").alias("total_prescriptions"),
    )


def gross_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """What sales leave after the catalog cost of the goods, per store and category.

    Sales are summed per store and product before the catalog is joined.
    """
    sold = sales.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units"), money_sum("total_amount").alias("revenue"))
    cost = F.col("units").cast("decimal(18,0)") * F.col("cost_price")
    revenue, spent = F.sum("revenue"), F.sum(cost)
    return (sold.join(products.select("product_id", "category", "cost_price"), "product_id").groupBy("store_id", "category")
            .agg(F.sum("units").alias("units"), revenue.cast(TOTAL).alias("revenue"), spent.cast(TOTAL).alias("cost"))
            .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(TOTAL))
            .withColumn("margin_pct", money_percent(F.col("margin"), F.col("revenue"))))


# Reference SQL (DuckDB, over the raw tables registered under their names).

_W = "WITH " + STAGED_VIEWS_SQL

_PER_STORE_SQL = """
  SELECT s.store_id, st.store_name, st.state, st.region, count(*) AS n,
         CAST(sum(s.total_amount) AS DECIMAL(20,2)) AS rev
  FROM stg_sales_transactions s JOIN stg_store_locations st ON s.store_id = st.store_id
  GROUP BY s.store_id, st.store_name, st.state, st.region"""

SALES_BY_STORE_SQL = f"""{_W}
SELECT store_id, store_name, state, region, n AS total_transactions, rev AS total_revenue,
       {money_mean_sql('rev', 'n')} AS avg_transaction
FROM ({_PER_STORE_SQL})
"""

STORE_REVENUE_RANK_SQL = f"""{_W}
SELECT store_id, store_name, state, region, n AS total_transactions, rev AS total_revenue,
       {money_mean_sql('rev', 'n')} AS avg_transaction_value,
       CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank
FROM ({_PER_STORE_SQL})
ORDER BY revenue_rank, store_id
"""

STORE_RANK_IN_REGION_SQL = f"""{_W}
SELECT store_id, store_name, region, rev AS total_revenue,
       CAST(rank() OVER (PARTITION BY region ORDER BY rev DESC) AS INTEGER) AS rank_in_region
FROM ({_PER_STORE_SQL})
ORDER BY region NULLS LAST, rank_in_region, store_id
"""

MONTHLY_SALES_SQL = f"""{_W}
SELECT strftime(transaction_date, '%Y-%m') AS sale_month, count(*) AS total_transactions,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS monthly_revenue
FROM stg_sales_transactions GROUP BY 1 ORDER BY 1 NULLS LAST
"""

MONTHLY_SALES_TREND_SQL = f"""{_W}, m AS (
  SELECT strftime(transaction_date, '%Y-%m') AS sale_month, count(*) AS n,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS rev
  FROM stg_sales_transactions GROUP BY 1)
SELECT sale_month, n AS total_transactions, rev AS monthly_revenue,
       {money_mean_sql('rev', 'n')} AS avg_sale_value,
       CAST(sum(rev) OVER (ORDER BY sale_month NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS running_total_revenue,
       CAST(rev - lag(rev) OVER (ORDER BY sale_month NULLS LAST) AS DECIMAL(20,2)) AS revenue_vs_last_month
FROM m ORDER BY sale_month NULLS LAST
"""

TOP_CATEGORIES_SQL = f"""{_W}, c AS (
  SELECT p.category, count(*) AS n, CAST(sum(s.quantity) AS BIGINT) AS units,
         CAST(sum(s.total_amount) AS DECIMAL(20,2)) AS rev
  FROM stg_sales_transactions s JOIN stg_products p ON s.product_id = p.product_id
  GROUP BY p.category)
SELECT category, n AS total_transactions, units AS total_units_sold, rev AS total_revenue,
       {money_mean_sql('rev', 'n')} AS avg_sale_value,
       {half_up_sql('100 * rev', 'sum(rev) OVER ()', 2, num_scale=2, den_scale=2)} AS revenue_pct
FROM c ORDER BY rev DESC, category NULLS LAST LIMIT 5
"""

PAYMENT_MIX_SQL = f"""{_W}, m AS (
  SELECT payment_method, count(*) AS n, CAST(sum(total_amount) AS DECIMAL(20,2)) AS rev
  FROM stg_sales_transactions GROUP BY 1)
SELECT payment_method, n AS total_transactions, rev AS total_revenue,
       {money_mean_sql('rev', 'n')} AS avg_transaction,
       {percent_sql('n', 'sum(n) OVER ()')} AS pct_of_transactions
FROM m ORDER BY n DESC, payment_method
"""

REVENUE_BY_STATE_SQL = f"""{_W}
SELECT state, CAST(sum(rev) AS DECIMAL(20,2)) AS total_revenue FROM ({_PER_STORE_SQL}) GROUP BY state
"""

REPORT_TOP_STORES_SQL = f"""{_W}, t AS (
  SELECT store_id, store_name, region, rev FROM ({_PER_STORE_SQL})
  ORDER BY rev DESC, store_id LIMIT 5)
SELECT store_id, store_name, region, rev AS total_revenue,
       CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS rank
FROM t ORDER BY rank, store_id
"""

HEADLINE_KPIS_SQL = f"""{_W}
SELECT (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) FROM stg_sales_transactions)
         AS total_revenue,
       (SELECT count(*) FROM stg_prescription_fills) AS total_prescriptions
"""

GROSS_MARGIN_SQL = f"""WITH {STAGED_VIEWS_SQL}, g AS (
  SELECT s.store_id, p.category, CAST(sum(s.quantity) AS BIGINT) AS units,
         CAST(sum(s.total_amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(s.quantity * p.cost_price) AS DECIMAL(20,2)) AS cost
  FROM stg_sales_transactions s JOIN stg_products p ON s.product_id = p.product_id GROUP BY ALL)
SELECT *, CAST(revenue - cost AS DECIMAL(20,2)) AS margin, {half_up_sql('100 * (revenue - cost)', 'revenue', 2, 2, 2)} AS margin_pct FROM g
"""
