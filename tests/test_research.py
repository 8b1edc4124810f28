"""Fills for research against a plain computation on built patients."""

import hashlib
import hmac
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from dispensary.plans.research import deidentified_fills, keyed_code

SECRET = b"made up for this test only"
FILL = ("customer_id string, fill_date timestamp_ntz, drug_name string, condition string, days_supply int, "
        "generic_flag string, status string, copay_amount decimal(10,2), retail_price decimal(10,2)")


def test_codes_are_keyed_hashes(spark):
    ids = ["C1", "C2", "é", ""]
    got = spark.createDataFrame([(i,) for i in ids], "id string").select(keyed_code(F.col("id"), SECRET)).collect()
    assert [r[0] for r in got] == [hmac.new(SECRET, i.encode(), hashlib.sha256).hexdigest() for i in ids]


def test_small_groups_hide_what_makes_them_stand_out(spark):
    # Patients per birth year, gender and state.  With k = 3 the two pairs from TX and NY share a band and gender and
    # need only hide the state; the single patients hide everything and are enough together.
    groups = [(1980, "F", "FL", 3), (1981, "F", "TX", 2), (1981, "F", None, 2), (1930, "M", "FL", 1), (1950, "M", "FL", 1),
              (1960, "Other", "GA", 1)]
    customers = [(f"C{g}{i}", date(year, 7, 1), gender, state) for g, (year, gender, state, n) in enumerate(groups) for i in range(n)]
    start = datetime(2024, 3, 1, 23)
    fills = [(c, start + timedelta(hours=2 * day), "D", "X", 30, "Y", "Filled", Decimal(1), Decimal(2))
             for c, *_ in customers for day in (0, 1, 13)] + [("C00", None, "D", "X", 30, "Y", "Filled", Decimal(1), Decimal(2)),
                                                              ("unknown", start, "D", "X", 30, "Y", "Filled", Decimal(1), Decimal(2))]
    people = spark.createDataFrame([*customers, ("no fills", date(1960, 7, 1), "Other", "GA")],
                                   "customer_id string, date_of_birth date, gender string, state string")

    def shown(k):
        rows = deidentified_fills(spark.createDataFrame(fills, FILL), people, k=k, secret=SECRET).collect()
        seen = Counter((r.age_band, r.gender, r.state) for r in {r.patient_code: r for r in rows}.values())
        return rows, dict(seen)

    rows, seen = shown(3)
    assert seen == {("40-49", "F", "FL"): 3, ("40-49", "F", "*"): 4, ("*", "*", "*"): 3}
    assert len(rows) == 3 * len(customers) + 1
    assert Counter(r.day for r in rows) == {0: len(customers), 1: len(customers), 2: len(customers), None: 1}
    assert shown(4)[1] == {("40-49", "F", "*"): 7}
    assert shown(1)[1][("90+", "M", "FL")] == 1
    assert shown(11)[1] == {}
