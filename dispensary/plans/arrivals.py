"""Sales that reached the chain late.

Stores send their sales every night.  A till that was offline, or a file that
was sent again, delivers sales after later ones of the same store have come in.
The month they belong to may be closed by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.numeric import money_sum
from dispensary.functions.time import month_text
from dispensary.operators.sequences import least_after
from dispensary.operators.validation_sql import STAGED_VIEWS_SQL


def late_sales(sales: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Staged sales that arrived after a later-dated sale of their store, with ``arrived_at``.

    A sale arrived when it was first received.  Sales that were never received
    or have no time are neither late nor make others late.
    """
    received = (arrivals.where("received_at is not null").groupBy("transaction_id")
                .agg(F.min("received_at").alias("arrived_at")))
    arrived = (sales.where("transaction_date is not null")
               .select("transaction_id", "store_id", "transaction_date", "total_amount").join(received, "transaction_id"))
    moment = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("transaction_date"))
    followed = least_after(arrived, ["store_id"], moment, F.col("arrived_at"), F.to_date("transaction_date"))
    return followed.where("least_after < arrived_at").drop("least_after")


def late_sales_report(sales: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Late sales per store and month of sale: their number, revenue, and first and last arrival."""
    return (late_sales(sales, arrivals).groupBy("store_id", month_text(F.col("transaction_date")).alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("late_sales"), money_sum("total_amount").alias("late_revenue"),
                 F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival")))


# Reference SQL (DuckDB, over the raw tables registered under their names).
LATE_SALES_REPORT_SQL = f"""WITH {STAGED_VIEWS_SQL}, r AS (
  SELECT transaction_id, min(received_at) AS arrived_at FROM sales_arrivals
  WHERE received_at IS NOT NULL GROUP BY 1),
a AS (
  SELECT s.store_id, s.transaction_date, s.total_amount, r.arrived_at,
         min(r.arrived_at) OVER (PARTITION BY s.store_id ORDER BY s.transaction_date
           RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS least_after
  FROM stg_sales_transactions s JOIN r ON s.transaction_id = r.transaction_id
  WHERE s.transaction_date IS NOT NULL)
SELECT store_id, strftime(transaction_date, '%Y-%m') AS sale_month, count(*) AS late_sales,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS late_revenue,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM a WHERE least_after < arrived_at GROUP BY 1, 2
"""
