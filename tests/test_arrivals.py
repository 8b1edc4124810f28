"""Late sales against a comparison of every sale with every other, on built rows with ties and one hot store."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from dispensary.plans.arrivals import late_sales_report

START = datetime(2024, 1, 30)


def built_rows():
    dice = random.Random(4)
    sales, arrivals = [], []
    for i in range(900):
        store = "S1" if i % 3 else f"S{dice.randrange(2, 5)}"
        # Whole hours, so that many sales of a store share their time.
        sold = None if i % 50 == 7 else START + timedelta(hours=dice.randrange(0, 96))
        sales.append((f"T{i}", store, sold, Decimal(i) / 100))
        for _ in range(dice.choice([0, 1, 1, 1, 2])):
            late = timedelta(days=dice.choice([0, 0, 0, 0, 1, 30]))
            arrivals.append((f"T{i}", None if dice.random() < 0.05 else (sold or START).replace(hour=23) + late))
    return sales, arrivals + [("T9999", START), (None, START)]


def test_late_sales_equal_a_plain_comparison(spark):
    sales, arrivals = built_rows()
    received = defaultdict(list)
    for id, at in arrivals:
        if at:
            received[id].append(at)
    arrived = [(store, sold, min(received[id]), amount) for id, store, sold, amount in sales if sold and received[id]]
    expected = defaultdict(list)
    for store, sold, at, amount in arrived:
        if any(s == store and t > sold and other < at for s, t, other, _ in arrived):
            expected[store, sold.strftime("%Y-%m")].append((at, amount))
    got = late_sales_report(
        spark.createDataFrame(sales, "transaction_id string, store_id string, transaction_date timestamp_ntz, total_amount decimal(10,2)"),
        spark.createDataFrame(arrivals, "transaction_id string, received_at timestamp_ntz")).collect()
    assert {tuple(r) for r in got} == {
        (*key, len(late), sum(a for _, a in late), min(late)[0], max(late)[0]) for key, late in expected.items()}
    assert len(got) >= 6


def test_equal_dates_make_no_sale_late(spark):
    day = datetime(2024, 5, 1)
    sales = spark.createDataFrame([("A", "S", day, Decimal(1)), ("B", "S", day, Decimal(1))],
                                  "transaction_id string, store_id string, transaction_date timestamp_ntz, total_amount decimal(10,2)")
    arrivals = spark.createDataFrame([("A", day), ("B", day + timedelta(days=9))], "transaction_id string, received_at timestamp_ntz")
    assert late_sales_report(sales, arrivals).count() == 0
