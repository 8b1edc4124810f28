"""Patients supplied with two drugs for one condition at the same time.

Days of supply are kept as bits, one whole number for each stretch of 60
days, so that a fill takes two or three rows however many days it covers, and
fills that overlap merge before they are shuffled.  Two drugs overlap on the
days whose bit both have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.operators.validation_sql import STAGED_VIEWS_SQL

STRETCH = 60  # days in one whole number; at most 62


def supplied_days(fills: DataFrame) -> DataFrame:
    """Per customer, condition, drug and stretch of days: a bit for each day that a filled supply covers."""
    first = F.unix_date(F.to_date("fill_date"))
    used = (fills.where("status = 'Filled' and fill_date is not null and condition <> ''")
            .select("customer_id", "condition", "drug_name", first.alias("first"), (first + F.col("days_supply") - 1).alias("last")))
    stretch = F.explode(F.sequence(F.floor(F.col("first") / STRETCH), F.floor(F.col("last") / STRETCH))).alias("stretch")
    start = F.col("stretch") * STRETCH
    bits = F.expr("shiftleft(1L, int(upto)) - shiftleft(1L, int(since))")
    return (used.select("*", stretch)
            .withColumn("since", F.greatest(F.col("first") - start, F.lit(0)))
            .withColumn("upto", F.least(F.col("last") - start, F.lit(STRETCH - 1)) + 1)
            .groupBy("customer_id", "condition", "drug_name", "stretch").agg(F.bit_or(bits).alias("days")))


def _day(bit: Column) -> Column:
    return F.date_from_unix_date((F.col("stretch") * STRETCH + bit).cast("int"))


def therapy_overlap(fills: DataFrame) -> DataFrame:
    """Pairs of drugs for one condition that a customer was supplied with on the same days, from staged fills.

    Supply left over from an early refill isn't moved to later days.
    """
    days = supplied_days(fills)
    keys = ["customer_id", "condition", "stretch"]
    one, other = (days.select(*keys, F.col("drug_name").alias(drug), F.col("days").alias(f"days_{drug}")) for drug in ("drug_a", "drug_b"))
    both = F.col("days_drug_a").bitwiseAND(F.col("days_drug_b"))
    shared = one.join(other, keys).where("drug_a < drug_b").withColumn("both", both).where("both <> 0")
    lowest = F.bit_count(F.col("both").bitwiseAND(-F.col("both")) - 1)
    highest = F.length(F.bin("both")) - 1
    return shared.groupBy("customer_id", "condition", "drug_a", "drug_b").agg(
        F.sum(F.bit_count("both")).alias("overlap_days"), F.min(_day(lowest)).alias("first_day"), F.max(_day(highest)).alias("last_day"))


# Reference SQL (DuckDB): one row for each day of supply.
THERAPY_OVERLAP_SQL = f"""WITH {STAGED_VIEWS_SQL}, d AS (
  SELECT DISTINCT customer_id, condition, drug_name,
         CAST(fill_date AS DATE) + CAST(unnest(range(days_supply)) AS INTEGER) AS day
  FROM stg_prescription_fills WHERE status = 'Filled' AND fill_date IS NOT NULL AND condition <> '')
SELECT a.customer_id, a.condition, a.drug_name AS drug_a, b.drug_name AS drug_b, count(*) AS overlap_days,
       min(a.day) AS first_day, max(a.day) AS last_day
FROM d a JOIN d b ON a.customer_id = b.customer_id AND a.condition = b.condition AND a.day = b.day
 AND a.drug_name < b.drug_name
GROUP BY ALL
"""
