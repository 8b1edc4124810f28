"""Product pairs against a plain count, with a basket that is dealt over several tasks."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dispensary.plans import baskets


@pytest.mark.parametrize("share", [7, 256])
def test_pairs_equal_a_plain_count(spark, monkeypatch, share):
    monkeypatch.setattr(baskets, "SHARE", share)
    dice = random.Random(8)
    day = datetime(2024, 2, 28, 22)
    sales = [("C0", day, f"P{i}") for i in range(90)]
    sales += [(f"C{dice.randrange(9)}", dice.choice([None, day, day + timedelta(hours=1), day + timedelta(hours=3)]), f"P{dice.randrange(12)}")
              for _ in range(300)]
    bought = defaultdict(set)
    for customer, at, product in sales:
        if at and customer != "C8":
            bought[customer, at.date()].add(product)
    single, pairs = Counter(p for b in bought.values() for p in b), Counter(p for b in bought.values() for p in combinations(sorted(b), 2))
    got = baskets.product_affinity(
        spark.createDataFrame(sales, "customer_id string, transaction_date timestamp_ntz, product_id string"),
        spark.createDataFrame([(f"C{i}",) for i in range(8)], "customer_id string")).collect()
    assert {tuple(r[:5]): pytest.approx(r.lift) for r in got} == {
        (a, b, n, single[a], single[b]): n * len(bought) / (single[a] * single[b]) for (a, b), n in pairs.items()}
    assert len(got) == len(pairs)


def test_baskets_stay_dealt_over_all_partitions(spark):
    """Few or small rows aren't merged into one task, whose memory would grow with the table."""
    sales = spark.createDataFrame([(f"C{i}", datetime(2024, 2, 28), "P1") for i in range(200)],
                                  "customer_id string, transaction_date timestamp_ntz, product_id string")
    items = baskets.basket_products(sales, sales.select("customer_id"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts > 1 and len({r.part for r in items.withColumn("part", F.spark_partition_id()).collect()}) == parts


def test_sales_are_read_once(spark):
    """Pairs, the baskets of a product and all baskets come from the same shuffled sales; a missing product has a basket too."""
    day = datetime(2024, 2, 28)
    rows = [("C1", day, "P1"), ("C1", day, "P2"), ("C1", day, "P2"), ("C1", day, None), ("C2", day, "P1"), ("C3", day, None), (None, day, "P1")]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    sales = spark.createDataFrame(spark.sparkContext.parallelize(rows).map(counted),
                                  "customer_id string, transaction_date timestamp_ntz, product_id string")
    pairs = baskets.product_affinity(sales, spark.createDataFrame([("C1",), ("C2",), ("C3",)], "customer_id string"))
    assert [tuple(r) for r in pairs.collect()] == [("P1", "P2", 1, 2, 1, 1.5)]
    assert read.value == len(rows)
