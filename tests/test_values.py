"""Analytic queries over a few built rows, with results worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest
from dispensary.plans import inventory as inventory_plans
from dispensary.plans import pharmacy
from dispensary.plans import sales as sales_plans


def D(text):
    return Decimal(text)


def rows(df, *drop):
    return [tuple(r) for r in df.drop(*drop).collect()]


@pytest.fixture(scope="module")
def sales(spark):
    # Two stores tie, one sale has no time and no method, and one names an unknown store, customer and product.
    return spark.createDataFrame([
        ("S1", "C1", "P1", datetime(2024, 1, 5), 1, D("10.00"), "Cash"),
        ("S1", "GUEST", "P1", datetime(2024, 1, 31), 2, D("0.01"), "Cash"),
        ("S2", "C2", "P2", datetime(2024, 3, 1), 1, D("10.01"), "Insurance"),
        ("S3", "C1", "P3", None, 3, D("5.00"), None),
        ("S9", "C9", "P9", datetime(2024, 3, 2), 1, D("2.00"), "Cash"),
    ], "store_id string, customer_id string, product_id string, transaction_date timestamp_ntz, quantity int, "
       "total_amount decimal(10,2), payment_method string")


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame([("S1", "One", "TX", "South"), ("S2", "Two", "TX", "South"), ("S3", "Three", "CA", None)],
                                 "store_id string, store_name string, state string, region string")


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([("C1", "Y", "TX", "Aetna"), ("C2", "N", "CA", None), ("C3", "Y", "TX", "Aetna")],
                                 "customer_id string, loyalty_member string, state string, insurance_provider string")


def test_store_ranks(sales, stores):
    assert rows(sales_plans.store_revenue_rank(sales, stores)) == [
        ("S1", "One", "TX", "South", 2, D("10.01"), D("5.01"), 1),
        ("S2", "Two", "TX", "South", 1, D("10.01"), D("10.01"), 1),
        ("S3", "Three", "CA", None, 1, D("5.00"), D("5.00"), 3)]
    assert rows(sales_plans.store_rank_in_region(sales, stores)) == [
        ("S1", "One", "South", D("10.01"), 1), ("S2", "Two", "South", D("10.01"), 1), ("S3", "Three", None, D("5.00"), 1)]
    assert rows(sales_plans.report_top_stores(sales, stores, k=1)) == [("S1", "One", "South", D("10.01"), 1)]
    assert sorted(rows(sales_plans.revenue_by_state(sales, stores))) == [("CA", D("5.00")), ("TX", D("20.02"))]


def test_months_follow_each_other_and_sales_without_a_time_come_last(sales):
    assert rows(sales_plans.monthly_sales_trend(sales)) == [
        ("2024-01", 2, D("10.01"), D("5.01"), D("10.01"), None),
        ("2024-03", 2, D("12.01"), D("6.01"), D("22.02"), D("2.00")),
        (None, 1, D("5.00"), D("5.00"), D("27.02"), D("-7.01"))]


def test_category_and_payment_shares(spark, sales):
    products = spark.createDataFrame([("P1", "Snacks"), ("P2", None), ("P3", "Beauty")], "product_id string, category string")
    # Shares are of all known products' revenue, 25.02, also of categories beyond the cut.
    assert rows(sales_plans.top_categories(sales, products, k=2)) == [
        ("Snacks", 2, 3, D("10.01"), D("5.01"), D("40.01")), (None, 1, 1, D("10.01"), D("10.01"), D("40.01"))]
    assert rows(sales_plans.payment_mix(sales)) == [
        ("Cash", 3, D("12.01"), D("4.00"), D("60.00")), ("Insurance", 1, D("10.01"), D("10.01"), D("20.00")),
        (None, 1, D("5.00"), D("5.00"), D("20.00"))]


@pytest.fixture(scope="module")
def fills(spark):
    # The second fill's stored insurer share differs from retail minus copay.
    january = datetime(2024, 1, 10)
    return spark.createDataFrame([
        ("A", "X", january, 30, D("1.00"), D("10.00"), D("9.00"), "Y", "Aetna", "Filled"),
        ("A", "X", january, 30, D("1.01"), D("10.01"), D("8.00"), "Y", "Aetna", "Pending"),
        ("B", None, datetime(2024, 2, 1), 60, D("5.00"), D("5.00"), D("0.00"), "N", None, "Filled"),
        ("C", "Z", None, 90, D("2.00"), D("4.00"), D("2.00"), "?", "Cigna", None),
    ], "drug_name string, condition string, fill_date timestamp_ntz, quantity_dispensed int, copay_amount decimal(10,2), "
       "retail_price decimal(10,2), insurance_paid decimal(10,2), generic_flag string, insurance_provider string, status string")


def test_drugs_and_generic_share(fills):
    assert rows(pharmacy.top_drugs(fills, k=2)) == [
        ("A", "X", 2, 60, D("1.01"), D("10.01"), D("9.00"), 1), ("B", None, 1, 60, D("5.00"), D("5.00"), D("0.00"), 2)]
    assert rows(pharmacy.generic_fill_rate(fills)) == [
        ("?", None, 1, D("4.00"), D("2.00"), D("25.00")), ("N", "Brand Name", 1, D("5.00"), D("5.00"), D("25.00")),
        ("Y", "Generic", 2, D("20.01"), D("1.01"), D("50.00"))]


def test_insurers_months_and_statuses_of_fills(fills):
    assert rows(pharmacy.insurer_rank(fills)) == [
        ("Aetna", 2, D("20.01"), D("2.01"), D("17.00"), D("1.01"), 1),
        ("Cigna", 1, D("4.00"), D("2.00"), D("2.00"), D("2.00"), 2), (None, 1, D("5.00"), D("5.00"), D("0.00"), D("5.00"), 2)]
    assert rows(pharmacy.monthly_prescriptions(fills)) == [
        ("2024-01", 2, 2, 0, D("20.01"), D("17.00"), D("20.01")), ("2024-02", 1, 0, 1, D("5.00"), D("0.00"), D("25.01")),
        (None, 1, 0, 0, D("4.00"), D("2.00"), D("29.01"))]
    assert rows(pharmacy.prescription_status_mix(fills)) == [
        ("Filled", 2, D("15.00"), D("50.00")), ("Pending", 1, D("10.01"), D("25.00")), (None, 1, D("4.00"), D("25.00"))]


def test_stockouts_and_alerts(spark, stores):
    stock = spark.createDataFrame([
        ("S1", "P1", 0, 5, 20, 10, "Y", "N"), ("S1", "P2", 3, 5, 20, 4, "N", "Y"), ("S2", "P1", 9, 5, 20, 0, "N", "N"),
        ("S3", "P1", 0, 5, 20, None, "Y", "N"), ("S9", "P9", 0, 5, 20, 1, "Y", "N"),
    ], "store_id string, product_id string, quantity_on_hand long, reorder_point long, reorder_quantity long, "
       "units_sold_30d long, stockout_flag string, low_stock_flag string")
    products = spark.createDataFrame([("P1", "Tea", "Snacks"), ("P2", "Tape", None)],
                                     "product_id string, product_name string, category string")
    assert rows(inventory_plans.stockout_by_store(stock, stores)) == [
        ("S1", "One", "South", 2, 1, 1, D("50.00"), 1), ("S3", "Three", None, 1, 1, 0, D("100.00"), 1),
        ("S2", "Two", "South", 1, 0, 0, D("0.00"), 3)]
    assert rows(inventory_plans.stockout_by_region(stock, stores)) == [
        (None, 1, 1, D("100.00"), 1), ("South", 3, 1, D("33.33"), 2)]
    assert rows(inventory_plans.reorder_alerts(stock, products), "stock_status") == [
        ("S1", "P1", "Tea", "Snacks", 0, 5, 20, 10, D("0.0")), ("S3", "P1", "Tea", "Snacks", 0, 5, 20, None, None),
        ("S1", "P2", "Tape", None, 3, 5, 20, 4, D("0.8"))]
