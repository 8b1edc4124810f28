"""Exact half-up ratios: half-cent averages, negative values, zero denominators, large sums."""

from decimal import Decimal

from pyspark.sql import functions as F

from dispensary.functions.numeric import half_up_ratio, money_mean, money_percent, percent, ratio_order_key


def test_half_cent_averages_round_up(spark):
    # Sums and counts whose exact mean ends in half a cent.
    rows = [(Decimal("1773.87"), 14), (Decimal("5900.37"), 42), (Decimal("632.42"), 4), (Decimal("3369.04"), 16),
            (Decimal("100.00"), 20001), (Decimal("-5900.37"), 42), (Decimal("0.00"), 3), (Decimal("1.00"), 0),
            (Decimal("999999999999999999.99"), 1)]
    df = spark.createDataFrame(rows, "s decimal(20,2), n bigint")
    got = [r[0] for r in df.select(money_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("126.71"), Decimal("140.49"), Decimal("158.11"), Decimal("210.57"), Decimal("0.00"),
                   Decimal("-140.49"), Decimal("0.00"), None, Decimal("999999999999999999.99")]


def test_percentages_and_one_place(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 5), (5, 0)], "a bigint, b bigint")
    got = df.select(percent(F.col("a"), F.col("b")).alias("p"),
                    half_up_ratio(F.col("a"), F.col("b"), scale=1).alias("r")).collect()
    assert [r["p"] for r in got] == [Decimal("33.33"), Decimal("66.67"), Decimal("12.50"), Decimal("0.00"), None]
    assert [r["r"] for r in got] == [Decimal("0.3"), Decimal("0.7"), Decimal("0.1"), Decimal("0.0"), None]


def test_money_share_and_exact_ratio_order(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("3.00"), 1, 3, 2, 6)],
                               "a decimal(20,2), b decimal(20,2), x long, y long, u long, v long")
    row = df.select(money_percent(F.col("a"), F.col("b")).alias("s"),
                    (ratio_order_key(F.col("x"), F.col("y")) == ratio_order_key(F.col("u"), F.col("v"))).alias("eq"),
                    (ratio_order_key(F.lit(333333333), F.lit(1000000000)) < ratio_order_key(F.col("x"), F.col("y")))
                    .alias("lt")).first()
    assert row["s"] == Decimal("33.33") and row["eq"] and row["lt"]
