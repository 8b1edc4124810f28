"""Business derivations on built rows: sale totals, insurer shares, catalog prices, keys, stock flags."""

from decimal import Decimal

from pyspark.sql import functions as F

from dispensary.operators.derive import (
    attach_unit_price,
    format_business_key,
    inventory_key,
    with_insurance_paid,
    with_stock_flags,
    with_total_amount,
)
from dispensary.plans.quality import check_foreign_key


def test_sale_totals_round_half_up(spark):
    rows = [(2, Decimal("25.99"), Decimal("0.10")), (3, Decimal("10.00"), Decimal("0.00")),
            (1, Decimal("0.05"), Decimal("0.50")), (1, Decimal("9.99"), None)]
    df = spark.createDataFrame(rows, "quantity int, unit_price decimal(10,2), discount_pct decimal(5,2)")
    got = [r["total_amount"] for r in with_total_amount(df).collect()]
    assert got == [Decimal("46.78"), Decimal("30.00"), Decimal("0.03"), Decimal("9.99")]


def test_insurer_share_is_retail_minus_copay(spark):
    df = spark.createDataFrame([(Decimal("150.00"), Decimal("25.00"))],
                               "retail_price decimal(10,2), copay_amount decimal(10,2)")
    assert with_insurance_paid(df).first()["insurance_paid"] == Decimal("125.00")


def test_catalog_price_lookup_drops_unknown_products(spark):
    sales = spark.createDataFrame([("T1", "P1", Decimal("1.00")), ("T2", "P9", Decimal("2.00"))],
                                  "transaction_id string, product_id string, unit_price decimal(10,2)")
    products = spark.createDataFrame([("P1", Decimal("3.50"))], "product_id string, unit_price decimal(10,2)")
    assert [(r["transaction_id"], r["unit_price"]) for r in attach_unit_price(sales, products).collect()] == \
        [("T1", Decimal("3.50"))]


def test_business_keys_pad_without_truncating(spark):
    df = spark.createDataFrame([(1,), (10000,)], "n long")
    got = df.select(format_business_key(F.col("n"), "STR", 4).alias("k"),
                    inventory_key(F.lit("STR0001"), F.lit("PRD0002")).alias("i")).collect()
    assert [r["k"] for r in got] == ["STR0001", "STR10000"]
    assert got[0]["i"] == "INVSTR0001_PRD0002"


def test_stock_flags_follow_quantity(spark):
    rows = [(0, 20), (1, 20), (5, 20), (20, 20), (21, 20), (100, 20)]
    df = spark.createDataFrame(rows, "quantity_on_hand long, reorder_point long")
    got = [(r["stockout_flag"], r["low_stock_flag"]) for r in with_stock_flags(df).orderBy("quantity_on_hand").collect()]
    assert got == [("Y", "N"), ("N", "Y"), ("N", "Y"), ("N", "Y"), ("N", "N"), ("N", "N")]


def test_foreign_key_check_exempts_nulls_and_sentinels(spark):
    child = spark.createDataFrame([("C1",), ("C9",), ("C9",), (None,), ("GUEST",), ("guest",)], "customer_id string")
    parent = spark.createDataFrame([("C1",)], "customer_id string")
    got = {r["orphan_value"]: r["orphan_rows"] for r in
           check_foreign_key(child, "customer_id", parent, "customer_id", exempt=("GUEST",)).collect()}
    assert got == {"C9": 2, "guest": 1}
