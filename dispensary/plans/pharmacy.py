"""Prescription analytics: drugs, generics, insurers, months, statuses and refills.

Inputs are staged fills, whose ``copay_amount`` and ``retail_price`` are never
NULL.  Every plan is a grouped aggregate with partial (map-side) aggregation;
the only windows without a partition run over grouped rows (drugs, flags,
insurers, months, statuses).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.numeric import (
    TOTAL,
    half_up_ratio,
    money_mean,
    half_up_sql,
    money_mean_sql,
    money_sum,
    percent,
    percent_sql,
)
from dispensary.functions.time import as_of_date, month_text
from dispensary.operators.sequences import previous_in_group
from dispensary.operators.validation_sql import STAGED_VIEWS_SQL


def _n() -> Column:
    return F.count(F.lit(1))


def _mean(col: str) -> Column:
    """Exact mean of the non-NULL values of a money column, half-up to the cent."""
    return money_mean(F.sum(col), F.count(col))


def drug_type(flag: Column) -> Column:
    """``Generic`` for Y, ``Brand Name`` for N, NULL for anything else."""
    return F.when(flag == "Y", "Generic").when(flag == "N", "Brand Name")


def top_drugs(prescriptions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drugs with the most fills, with units, average copay, retail and insurer share.

    ``avg_insurance_paid`` averages retail − copay, not the stored share.  Ties
    at the cut go to the smaller drug name, then condition (NULL last).
    """
    per_drug = prescriptions.groupBy("drug_name", "condition").agg(
        _n().alias("total_prescriptions"),
        F.sum("quantity_dispensed").cast("long").alias("total_units_dispensed"),
        _mean("copay_amount").alias("avg_copay"),
        _mean("retail_price").alias("avg_retail_price"),
        money_mean(F.sum(F.col("retail_price") - F.col("copay_amount")),
                   F.count(F.col("retail_price") - F.col("copay_amount"))).alias("avg_insurance_paid"),
    )
    top = per_drug.orderBy(F.col("total_prescriptions").desc(), F.col("drug_name").asc_nulls_last(),
                           F.col("condition").asc_nulls_last()).limit(k)
    return (
        top.withColumn("prescription_rank",
                       F.rank().over(Window.orderBy(F.col("total_prescriptions").desc())))
        .orderBy("prescription_rank", F.col("drug_name").asc_nulls_last(), F.col("condition").asc_nulls_last())
    )


def _per_flag(prescriptions: DataFrame) -> DataFrame:
    return prescriptions.groupBy("generic_flag").agg(
        _n().alias("total_prescriptions"),
        money_sum("retail_price").alias("total_retail_value"),
        _mean("copay_amount").alias("avg_copay"),
    )


def generic_fill_rate(prescriptions: DataFrame) -> DataFrame:
    """Fills per stored generic flag with drug type, retail value, average copay and share."""
    grand = F.sum("total_prescriptions").over(Window.partitionBy())
    return (
        _per_flag(prescriptions).select(
            "generic_flag", drug_type(F.col("generic_flag")).alias("drug_type"), "total_prescriptions",
            "total_retail_value", "avg_copay", percent(F.col("total_prescriptions"), grand).alias("fill_rate_pct"))
        .orderBy(F.col("generic_flag").asc_nulls_last())
    )


def report_generic_rate(prescriptions: DataFrame) -> DataFrame:
    """Console report: drug type, fills and share, grouped and sorted by the hidden flag."""
    return generic_fill_rate(prescriptions).select("drug_type", "total_prescriptions", "fill_rate_pct")


def _per_insurer(prescriptions: DataFrame) -> DataFrame:
    return prescriptions.groupBy("insurance_provider").agg(
        _n().alias("total_claims"),
        money_sum("retail_price").alias("total_retail_value"),
        money_sum("copay_amount").alias("total_copay"),
        money_sum("insurance_paid").alias("total_insurance_paid"),
        _mean("copay_amount").alias("avg_copay"),
    )


def insurance_analysis(prescriptions: DataFrame) -> DataFrame:
    """Dashboard extract: per insurer, claims, retail value, copays, insurer payments, average copay."""
    return _per_insurer(prescriptions).orderBy(F.col("total_claims").desc(),
                                               F.col("insurance_provider").asc_nulls_last())


def insurer_rank(prescriptions: DataFrame) -> DataFrame:
    """Insurers ranked by number of claims."""
    return (
        _per_insurer(prescriptions)
        .select("insurance_provider", "total_claims", "total_retail_value",
                F.col("total_copay").alias("total_copay_collected"), "total_insurance_paid", "avg_copay",
                F.rank().over(Window.orderBy(F.col("total_claims").desc())).alias("insurer_rank"))
        .orderBy("insurer_rank", F.col("insurance_provider").asc_nulls_last())
    )


def insurer_claim_share(prescriptions: DataFrame) -> DataFrame:
    """Each insurer's claims and percentage of all staged claims."""
    per = prescriptions.groupBy("insurance_provider").agg(_n().alias("total_claims"))
    grand = F.sum("total_claims").over(Window.partitionBy())
    return per.select("insurance_provider", "total_claims", percent(F.col("total_claims"), grand).alias("claim_pct"))


def monthly_prescriptions(prescriptions: DataFrame) -> DataFrame:
    """Monthly fills split generic / brand, with retail value, insurer payments and running retail total."""
    monthly = prescriptions.groupBy(month_text(F.col("fill_date")).alias("fill_month")).agg(
        _n().alias("total_prescriptions"),
        F.count_if(F.col("generic_flag") == "Y").alias("generic_fills"),
        F.count_if(F.col("generic_flag") == "N").alias("brand_fills"),
        money_sum("retail_price").alias("total_retail_value"),
        money_sum("insurance_paid").alias("total_insurance_paid"),
    )
    running = Window.orderBy(F.col("fill_month").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.withColumn("running_retail_total", F.sum("total_retail_value").over(running).cast(TOTAL))
        .orderBy(F.col("fill_month").asc_nulls_last())
    )


def prescription_status_mix(prescriptions: DataFrame) -> DataFrame:
    """Fills, retail value and share per status, most fills first."""
    per = prescriptions.groupBy("status").agg(
        _n().alias("total_prescriptions"), money_sum("retail_price").alias("total_retail_value"))
    grand = F.sum("total_prescriptions").over(Window.partitionBy())
    return (
        per.select("status", "total_prescriptions", "total_retail_value",
                   percent(F.col("total_prescriptions"), grand).alias("status_pct"))
        .orderBy(F.col("total_prescriptions").desc(), F.col("status").asc_nulls_last())
    )


def prescription_by_drug(prescriptions: DataFrame) -> DataFrame:
    """Dashboard extract: every drug with fills, average copay and retail, generic and brand counts."""
    return (
        prescriptions.groupBy("drug_name", "condition").agg(
            _n().alias("total_prescriptions"),
            _mean("copay_amount").alias("avg_copay"),
            _mean("retail_price").alias("avg_retail_price"),
            F.count_if(F.col("generic_flag") == "Y").alias("generic_count"),
            F.count_if(F.col("generic_flag") == "N").alias("brand_count"),
        )
        .orderBy(F.col("total_prescriptions").desc(), F.col("drug_name").asc_nulls_last(),
                 F.col("condition").asc_nulls_last())
    )


def prescription_insurance_split(prescriptions: DataFrame) -> DataFrame:
    """Per fill, the insurer's share recomputed as retail − copay and compared with the stored one."""
    computed = F.col("retail_price") - F.col("copay_amount")
    return prescriptions.select(
        "rx_id", "retail_price", "copay_amount", "insurance_paid",
        computed.alias("computed_insurance_paid"),
        F.coalesce(F.col("insurance_paid") == computed, F.lit(False)).alias("matches"),
    )


def refill_gaps(prescriptions: DataFrame) -> DataFrame:
    """Days between consecutive filled fills of one drug for one customer, against the supply.

    Only fills with status ``Filled`` and a fill time take part.  Within each
    customer and drug, fills are ordered by time then ``rx_id``; every fill
    with a predecessor gives one row.  ``late_days`` is negative for an early
    refill.
    """
    filled = prescriptions.where((F.col("status") == "Filled") & F.col("fill_date").isNotNull()).select(
        "rx_id", "customer_id", "drug_name", "fill_date", "days_supply")
    prev = previous_in_group(filled, ["customer_id", "drug_name"], ["fill_date", "rx_id"],
                             ["rx_id", "fill_date", "days_supply"], F.to_date("fill_date"))
    prev = prev.where(F.col("prev_rx_id").isNotNull())
    days = F.datediff(F.to_date("fill_date"), F.to_date("prev_fill_date"))
    return prev.select(
        "rx_id", "customer_id", "drug_name", "prev_rx_id",
        days.alias("days_since_prev"),
        F.col("prev_days_supply"),
        (days - F.col("prev_days_supply")).alias("late_days"),
    )


def refill_adherence(prescriptions: DataFrame, threshold: str = "0.80") -> DataFrame:
    """Proportion of days covered per customer and drug over their chain of filled fills.

    For each customer and drug with at least two filled fills (with a time):
    the period runs from the first fill's date to the last fill's date.  A day
    is uncovered if all supply filled before it is used up, so the uncovered
    days are the most by which any fill came after its predecessors' supply;
    supply left over counts for later days, but not for a gap before it.
    ``pdc`` is the share of covered days, rounded half-up to 2 places, and
    ``adherent`` is ``pdc >= threshold`` (0.80 is the usual mark).
    """
    filled = prescriptions.where((F.col("status") == "Filled") & F.col("fill_date").isNotNull())
    # One row a day, so that the running sum stays short however many fills a pair has.
    days = filled.groupBy("customer_id", "drug_name", F.to_date("fill_date").alias("_day")).agg(
        _n().alias("_fills"), F.sum("days_supply").alias("_supply"), F.max("days_supply").alias("_most"))
    earlier = (Window.partitionBy("customer_id", "drug_name").orderBy("_day")
               .rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("_before", F.coalesce(F.sum("_supply").over(earlier), F.lit(0)))
    # The first fill of a day is the latest, as those after it add to the supply.  Days are counted from a
    # fixed date, as the first fill is known only after the aggregation.
    late = F.unix_date("_day") - F.col("_before")
    per_pair = days.groupBy("customer_id", "drug_name").agg(
        F.sum("_fills").alias("fills"),
        F.min("_day").alias("first_fill"),
        F.max(F.struct(F.col("_day").alias("d"), F.col("_most").alias("s"))).alias("_last"),
        F.sum("_supply").cast("long").alias("_supplied"),
        F.max(late).alias("_latest"),
    ).where(F.col("fills") >= 2)
    span = F.datediff(F.col("_last.d"), F.col("first_fill"))
    covered = F.col("_supplied") - F.col("_last.s")
    uncovered = F.greatest(F.col("_latest") - F.unix_date("first_fill"), F.lit(0))
    ratio = half_up_ratio(span - uncovered, F.when(span > 0, span), scale=2)
    return per_pair.select(
        "customer_id", "drug_name", "fills", "first_fill", F.col("_last.d").alias("last_fill"),
        span.alias("days_in_period"), covered.alias("days_supplied"),
        ratio.alias("pdc"), (ratio >= F.lit(threshold).cast("decimal(3,2)")).alias("adherent"))


def insurer_copay_trend(prescriptions: DataFrame) -> DataFrame:
    """Per insurer and fill month: fills, average copay, average insurer share and retail value.

    The insurer share is retail − copay.  NULL months (fills without a time)
    form their own row, after every month.
    """
    share = F.col("retail_price") - F.col("copay_amount")
    return (
        prescriptions.groupBy("insurance_provider", month_text(F.col("fill_date")).alias("fill_month")).agg(
            _n().alias("total_fills"),
            _mean("copay_amount").alias("avg_copay"),
            money_mean(F.sum(share), F.count(share)).alias("avg_insurance_share"),
            money_sum("retail_price").alias("total_retail_value"))
        .orderBy(F.col("insurance_provider").asc_nulls_last(), F.col("fill_month").asc_nulls_last())
    )


def refill_reminders(prescriptions: DataFrame, as_of=None, horizon_days: int = 7) -> DataFrame:
    """Patients whose latest supply of a drug runs out from ``as_of`` to ``horizon_days`` days later.

    Only filled prescriptions count; supply left over from earlier fills isn't added.
    """
    latest = F.max(F.struct("fill_date", "rx_id", "store_id", "days_supply")).alias("latest")
    run_out = F.date_add(F.to_date("latest.fill_date"), F.col("latest.days_supply"))
    return (prescriptions.where((F.col("status") == "Filled") & F.col("fill_date").isNotNull())
            .groupBy("customer_id", "drug_name").agg(latest)
            .select("customer_id", "drug_name", "latest.store_id", "latest.rx_id", run_out.alias("run_out_date"),
                    F.datediff(run_out, as_of_date(as_of)).alias("days_left"))
            .where(F.col("days_left").between(0, horizon_days)))


# Reference SQL (DuckDB, over the raw tables registered under their names).

_W = "WITH " + STAGED_VIEWS_SQL
_RX = "stg_prescription_fills"


def _mean_sql(col: str) -> str:
    return money_mean_sql(f"sum({col})", f"count({col})")


TOP_DRUGS_SQL = f"""{_W}, d AS (
  SELECT drug_name, condition, count(*) AS total_prescriptions,
         CAST(sum(quantity_dispensed) AS BIGINT) AS total_units_dispensed,
         {_mean_sql('copay_amount')} AS avg_copay, {_mean_sql('retail_price')} AS avg_retail_price,
         {_mean_sql('retail_price - copay_amount')} AS avg_insurance_paid
  FROM {_RX} GROUP BY drug_name, condition
  ORDER BY total_prescriptions DESC, drug_name NULLS LAST, condition NULLS LAST LIMIT 10)
SELECT *, CAST(rank() OVER (ORDER BY total_prescriptions DESC) AS INTEGER) AS prescription_rank
FROM d ORDER BY prescription_rank, drug_name NULLS LAST, condition NULLS LAST
"""

GENERIC_FILL_RATE_SQL = f"""{_W}, g AS (
  SELECT generic_flag, count(*) AS n, CAST(sum(retail_price) AS DECIMAL(20,2)) AS retail,
         {_mean_sql('copay_amount')} AS avg_copay
  FROM {_RX} GROUP BY generic_flag)
SELECT generic_flag,
       CASE generic_flag WHEN 'Y' THEN 'Generic' WHEN 'N' THEN 'Brand Name' END AS drug_type,
       n AS total_prescriptions, retail AS total_retail_value, avg_copay,
       {percent_sql('n', 'sum(n) OVER ()')} AS fill_rate_pct
FROM g ORDER BY generic_flag NULLS LAST
"""

REPORT_GENERIC_RATE_SQL = f"""SELECT drug_type, total_prescriptions, fill_rate_pct
FROM ({GENERIC_FILL_RATE_SQL})
"""

_PER_INSURER_SQL = f"""
  SELECT insurance_provider, count(*) AS total_claims,
         CAST(sum(retail_price) AS DECIMAL(20,2)) AS total_retail_value,
         CAST(sum(copay_amount) AS DECIMAL(20,2)) AS total_copay,
         CAST(sum(insurance_paid) AS DECIMAL(20,2)) AS total_insurance_paid,
         {_mean_sql('copay_amount')} AS avg_copay
  FROM {_RX} GROUP BY insurance_provider"""

INSURANCE_ANALYSIS_SQL = f"""{_W}
SELECT * FROM ({_PER_INSURER_SQL}) ORDER BY total_claims DESC, insurance_provider NULLS LAST
"""

INSURER_RANK_SQL = f"""{_W}
SELECT insurance_provider, total_claims, total_retail_value, total_copay AS total_copay_collected,
       total_insurance_paid, avg_copay,
       CAST(rank() OVER (ORDER BY total_claims DESC) AS INTEGER) AS insurer_rank
FROM ({_PER_INSURER_SQL}) ORDER BY insurer_rank, insurance_provider NULLS LAST
"""

INSURER_CLAIM_SHARE_SQL = f"""{_W}, i AS (SELECT insurance_provider, count(*) AS n FROM {_RX} GROUP BY 1)
SELECT insurance_provider, n AS total_claims, {percent_sql('n', 'sum(n) OVER ()')} AS claim_pct FROM i
"""

MONTHLY_PRESCRIPTIONS_SQL = f"""{_W}, m AS (
  SELECT strftime(fill_date, '%Y-%m') AS fill_month, count(*) AS total_prescriptions,
         count(*) FILTER (WHERE generic_flag = 'Y') AS generic_fills,
         count(*) FILTER (WHERE generic_flag = 'N') AS brand_fills,
         CAST(sum(retail_price) AS DECIMAL(20,2)) AS total_retail_value,
         CAST(sum(insurance_paid) AS DECIMAL(20,2)) AS total_insurance_paid
  FROM {_RX} GROUP BY 1)
SELECT *, CAST(sum(total_retail_value) OVER (ORDER BY fill_month NULLS LAST
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_retail_total
FROM m ORDER BY fill_month NULLS LAST
"""

PRESCRIPTION_STATUS_MIX_SQL = f"""{_W}, s AS (
  SELECT status, count(*) AS n, CAST(sum(retail_price) AS DECIMAL(20,2)) AS retail FROM {_RX} GROUP BY 1)
SELECT status, n AS total_prescriptions, retail AS total_retail_value,
       {percent_sql('n', 'sum(n) OVER ()')} AS status_pct
FROM s ORDER BY n DESC, status
"""

PRESCRIPTION_BY_DRUG_SQL = f"""{_W}
SELECT drug_name, condition, count(*) AS total_prescriptions,
       {_mean_sql('copay_amount')} AS avg_copay, {_mean_sql('retail_price')} AS avg_retail_price,
       count(*) FILTER (WHERE generic_flag = 'Y') AS generic_count,
       count(*) FILTER (WHERE generic_flag = 'N') AS brand_count
FROM {_RX} GROUP BY drug_name, condition
ORDER BY total_prescriptions DESC, drug_name NULLS LAST, condition NULLS LAST
"""

PRESCRIPTION_INSURANCE_SPLIT_SQL = f"""{_W}
SELECT rx_id, retail_price, copay_amount, insurance_paid,
       CAST(retail_price - copay_amount AS DECIMAL(11,2)) AS computed_insurance_paid,
       coalesce(insurance_paid = retail_price - copay_amount, false) AS matches
FROM {_RX}
"""

REFILL_GAPS_SQL = f"""{_W}, f AS (
  SELECT rx_id, customer_id, drug_name, fill_date, days_supply,
         lag(rx_id) OVER w AS prev_rx_id, lag(fill_date) OVER w AS prev_fill_date,
         lag(days_supply) OVER w AS prev_days_supply
  FROM {_RX} WHERE status = 'Filled' AND fill_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id, drug_name ORDER BY fill_date, rx_id))
SELECT rx_id, customer_id, drug_name, prev_rx_id,
       CAST(CAST(fill_date AS DATE) - CAST(prev_fill_date AS DATE) AS INTEGER) AS days_since_prev,
       prev_days_supply,
       CAST(CAST(fill_date AS DATE) - CAST(prev_fill_date AS DATE) AS INTEGER) - prev_days_supply AS late_days
FROM f WHERE prev_rx_id IS NOT NULL
"""

REFILL_ADHERENCE_SQL = f"""{_W}, f AS (
  SELECT customer_id, drug_name, CAST(fill_date AS DATE) AS d, days_supply, rx_id
  FROM {_RX} WHERE status = 'Filled' AND fill_date IS NOT NULL),
e AS (
  SELECT *, d - min(d) OVER (PARTITION BY customer_id, drug_name)
            - coalesce(sum(days_supply) OVER (PARTITION BY customer_id, drug_name ORDER BY d, rx_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS late
  FROM f),
g AS (
  SELECT customer_id, drug_name, count(*) AS fills, min(d) AS first_fill,
         max({{'d': d, 's': days_supply, 'r': rx_id}}) AS last, CAST(sum(days_supply) AS BIGINT) AS supplied,
         CAST(greatest(max(late), 0) AS BIGINT) AS uncovered
  FROM e GROUP BY customer_id, drug_name HAVING count(*) >= 2)
SELECT customer_id, drug_name, fills, first_fill, last.d AS last_fill,
       CAST(last.d - first_fill AS INTEGER) AS days_in_period, supplied - last.s AS days_supplied,
       CASE WHEN last.d - first_fill > 0 THEN
         {half_up_sql('last.d - first_fill - uncovered', 'last.d - first_fill', 2)} END AS pdc,
       CASE WHEN last.d - first_fill > 0 THEN
         {half_up_sql('last.d - first_fill - uncovered', 'last.d - first_fill', 2)} >= 0.80 END AS adherent
FROM g
"""

INSURER_COPAY_TREND_SQL = f"""{_W}
SELECT insurance_provider, strftime(fill_date, '%Y-%m') AS fill_month, count(*) AS total_fills,
       {_mean_sql('copay_amount')} AS avg_copay, {_mean_sql('retail_price - copay_amount')} AS avg_insurance_share,
       CAST(sum(retail_price) AS DECIMAL(20,2)) AS total_retail_value
FROM {_RX} GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

REFILL_REMINDERS_SQL = f"""{_W}, l AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, drug_name ORDER BY fill_date DESC, rx_id DESC) AS pick
  FROM {_RX} WHERE status = 'Filled' AND fill_date IS NOT NULL),
r AS (SELECT customer_id, drug_name, store_id, rx_id, CAST(fill_date AS DATE) + days_supply AS run_out_date FROM l WHERE pick = 1)
SELECT *, CAST(run_out_date - DATE '2025-01-01' AS INTEGER) AS days_left FROM r
WHERE run_out_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-08'
"""
