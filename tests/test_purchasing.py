"""Purchase orders with values worked out by hand, and the files that suppliers get."""

from decimal import Decimal

from dispensary.plans.purchasing import supplier_purchase_orders
from dispensary.sources.files import export_csv_by, read_csv_by

STOCK = "store_id string, product_id string, quantity_on_hand long, reorder_point long, reorder_quantity long"


def test_orders_and_their_files(spark, tmp_path):
    stock = spark.createDataFrame([
        ("A", "P1", 0, 3, 10), ("A", "P1", 3, 3, 5), ("B", "P1", 1, 3, 7), ("C", "P1", 4, 3, 9), ("A", "P2", 0, 0, None),
        ("B", "P2", 0, 0, 0), ("A", "P3", 0, 1, 2), ("A", "gone", 0, 1, 2)], STOCK)
    products = spark.createDataFrame([("P1", 'Pills, "mild"\n', "S/1", Decimal("1.10")), ("P2", "Soap", "S/1", Decimal(2)), ("P3", "", None, Decimal(3))],
                                     "product_id string, product_name string, supplier_id string, cost_price decimal(10,2)")
    orders = supplier_purchase_orders(stock, products)
    expected = {("S/1", "P1", 'Pills, "mild"\n', 2, 22, Decimal("24.20")), (None, "P3", "", 1, 2, Decimal("6.00"))}
    assert {tuple(r) for r in orders.collect()} == expected
    path = str(tmp_path / "orders")
    export_csv_by(orders, path, "supplier_id")
    assert {tuple(r) for r in read_csv_by(spark, path, orders.schema).collect()} == expected
    assert len(list((tmp_path / "orders").glob("by_supplier_id=*/*.csv"))) == 2
