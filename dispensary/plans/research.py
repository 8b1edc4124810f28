"""Prescription fills for research outside the chain, in which no patient stands out."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.time import as_of_value
from dispensary.operators.rules import age_in_years

HIDDEN = "*"
BLOCK = 64  # bytes in a block of SHA-256


def keyed_code(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text under ``secret`` (at most 64 bytes), as lower-case hex.

    Equal texts have equal codes; without the secret nobody can compute the
    code of a known text.
    """
    if not 16 <= len(secret) <= BLOCK:
        raise ValueError("the secret must have 16 to 64 bytes")
    key = secret.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def shown_groups(groups: DataFrame, k: int) -> DataFrame:
    """What each group of ``age_band``, ``gender``, ``state`` and its number of ``patients`` may show.

    Groups of fewer than ``k`` patients hide their state, then all three
    values; those still small are left out.  Works on one row per group.
    """
    shown = ["age_band", "gender", "state"]

    def patients() -> Column:
        return F.sum("patients").over(Window.partitionBy(*shown))

    small = F.col("together") < k
    first = groups.withColumns({f"own_{c}": F.col(c) for c in shown}).withColumn("together", patients())
    second = first.withColumn("state", F.when(small, HIDDEN).otherwise(F.col("state"))).withColumn("together", patients())
    third = second.withColumns({c: F.when(small, HIDDEN).otherwise(F.col(c)) for c in shown}).withColumn("together", patients())
    return third.where(~small).drop("together", "patients")


def deidentified_fills(fills: DataFrame, customers: DataFrame, as_of=None, k: int = 11, secret: bytes | None = None) -> DataFrame:
    """Staged fills of staged customers without ids and dates, one row per fill.

    Patients appear under a code, with the decade of their age, their gender and state
    as far as at least ``k`` patients share them; days count from a patient's
    first fill.  Without ``secret`` each run makes its own and forgets it, so codes of two
    runs can't be matched.  The secret is part of the query plan: keep plans and
    event logs of the run inside the chain.
    """
    years = F.expr(age_in_years("date_of_birth", as_of_value(as_of).date()))
    decade = (F.floor(years / 10) * 10).cast("int")
    band = F.when(years >= 90, "90+").otherwise(F.format_string("%d-%d", decade, decade + 9))
    firsts = fills.groupBy("customer_id").agg(F.min(F.to_date("fill_date")).alias("first_day"))
    patients = customers.select("customer_id", band.alias("own_age_band"), F.col("gender").alias("own_gender"),
                                F.col("state").alias("own_state")).join(firsts, "customer_id")
    groups = patients.groupBy(*[F.col(f"own_{c}").alias(c) for c in ("age_band", "gender", "state")]).agg(F.count(F.lit(1)).alias("patients"))
    shown = shown_groups(groups, k)
    same = [patients[c].eqNullSafe(shown[c]) for c in ("own_age_band", "own_gender", "own_state")]
    coded = patients.join(shown, same).select(
        "customer_id", keyed_code(F.col("customer_id"), secret or secrets.token_bytes(32)).alias("patient_code"),
        "age_band", "gender", "state", "first_day")
    return fills.join(coded, "customer_id").select(
        "patient_code", "age_band", "gender", "state", F.datediff(F.to_date("fill_date"), "first_day").alias("day"), "drug_name",
        "condition", "days_supply", "generic_flag", "status", "copay_amount", "retail_price")
