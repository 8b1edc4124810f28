"""Rule edge cases on rows built here: one valid base row per table, changed one way at a time."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from dispensary.operators import rules, validators
from dispensary.operators.rules import flag_repeated_keys
from dispensary.schemas import RAW_SCHEMAS

BASE = {
    "store_locations": dict(store_id="STR0001", store_name="Main Street", city="Town 1", state="TX",
                            zip_code="07001", region="South", store_type="Standalone",
                            opened_date=date(2019, 3, 1), manager_id="MGR101"),
    "products": dict(product_id="PRD0001", product_name="Vitamin C", category="Vitamins", brand="Generic",
                     unit_price=Decimal("25.99"), cost_price=Decimal("12.00"), upc_code="000000000001",
                     supplier_id="SUP010"),
    "customers": dict(customer_id="CUST00001", loyalty_member="Y", date_of_birth=date(1980, 5, 20), gender="F",
                      state="TX", preferred_store="STR0001", member_since=date(2022, 2, 1),
                      insurance_provider="Medicare"),
    "sales_transactions": dict(transaction_id="TXN0000001", store_id="STR0001", customer_id="CUST00001",
                               product_id="PRD0001", transaction_date=datetime(2024, 6, 15, 10, 30), quantity=2,
                               unit_price=Decimal("25.99"), discount_pct=Decimal("0.10"),
                               total_amount=Decimal("46.78"), payment_method="Credit Card", cashier_id="EMP1234",
                               return_flag="N"),
    "prescription_fills": dict(rx_id="RX0000001", store_id="STR0001", customer_id="CUST00001",
                               drug_name="Metformin", condition="Diabetes", fill_date=datetime(2024, 6, 15, 11),
                               days_supply=30, quantity_dispensed=60, prescriber_id="DR1001",
                               insurance_provider="Medicare", copay_amount=Decimal("25.00"),
                               retail_price=Decimal("150.00"), insurance_paid=Decimal("125.00"), refill_number=0,
                               generic_flag="Y", status="Filled"),
    "inventory_levels": dict(inventory_id="INVSTR0001_PRD0001", store_id="STR0001", product_id="PRD0001",
                             snapshot_date=date(2024, 12, 31), quantity_on_hand=5, reorder_point=20,
                             reorder_quantity=100, units_sold_30d=40, units_received_30d=30, stockout_flag="N",
                             low_stock_flag="Y", last_restocked=datetime(2024, 12, 1, 8)),
}

D = Decimal

# (table, changes, repeat the row first, expected issues)
CASES = [
    ("store_locations", dict(store_name=" "), False, []),
    ("store_locations", dict(store_id=None, store_name=""), True,
     ["DUPLICATE_STORE_ID", "NULL_STORE_ID", "NULL_STORE_NAME"]),
    ("store_locations", dict(state=None, region="south"), False, ["INVALID_STATE:None", "INVALID_REGION:south"]),
    ("products", dict(product_id="", product_name=None), True,
     ["DUPLICATE_PRODUCT_ID", "NULL_PRODUCT_ID", "NULL_PRODUCT_NAME"]),
    ("products", dict(unit_price=D("5"), cost_price=D("5")), False, ["COST_EXCEEDS_PRICE"]),
    ("products", dict(unit_price=D("0")), False, ["INVALID_UNIT_PRICE"]),
    ("products", dict(unit_price=D("-1")), False, ["INVALID_UNIT_PRICE", "COST_EXCEEDS_PRICE"]),
    ("products", dict(cost_price=None), False, ["INVALID_COST_PRICE"]),
    ("customers", dict(customer_id=None), True, ["DUPLICATE_CUSTOMER_ID", "NULL_CUSTOMER_ID"]),
    ("customers", dict(date_of_birth=date(2007, 1, 6)), False, []),
    ("customers", dict(date_of_birth=date(2007, 1, 7)), False, ["UNDERAGE_CUSTOMER"]),
    ("customers", dict(date_of_birth=date(2030, 1, 1)), False, ["UNDERAGE_CUSTOMER"]),
    ("customers", dict(date_of_birth=date(1904, 2, 2)), False, []),
    ("customers", dict(date_of_birth=date(1904, 2, 1)), False, ["INVALID_AGE"]),
    ("customers", dict(date_of_birth=None, gender="X", insurance_provider=None), False,
     ["NULL_DATE_OF_BIRTH", "INVALID_GENDER:X", "INVALID_INSURANCE:None"]),
    ("customers", dict(state="ZZ", loyalty_member="?"), False, []),
    ("sales_transactions", dict(transaction_id=None, store_id="", product_id=None), True,
     ["DUPLICATE_TRANSACTION_ID", "NULL_TRANSACTION_ID", "NULL_STORE_ID", "NULL_PRODUCT_ID"]),
    ("sales_transactions", dict(quantity=0, unit_price=None, total_amount=D("-0.01")), False,
     ["INVALID_QUANTITY", "INVALID_PRICE", "INVALID_TOTAL_AMOUNT"]),
    ("sales_transactions", dict(transaction_date=datetime(2025, 1, 1, 0, 0, 1), payment_method="Barter",
                                discount_pct=D("1.01")), False,
     ["FUTURE_TRANSACTION_DATE", "INVALID_PAYMENT:Barter", "INVALID_DISCOUNT"]),
    ("sales_transactions", dict(transaction_date=datetime(2025, 1, 1), total_amount=D("0"), discount_pct=D("1")),
     False, []),
    ("sales_transactions", dict(transaction_date=None, discount_pct=None, customer_id=None), False, []),
    ("sales_transactions", dict(payment_method=""), False, ["INVALID_PAYMENT:"]),
    ("prescription_fills", dict(rx_id=None, store_id=None, customer_id="", drug_name=None), True,
     ["DUPLICATE_RX_ID", "NULL_RX_ID", "NULL_STORE_ID", "NULL_CUSTOMER_ID", "NULL_DRUG_NAME"]),
    ("prescription_fills", dict(fill_date=datetime(2025, 1, 11), days_supply=45, status="Maybe"), False,
     ["FUTURE_FILL_DATE", "INVALID_DAYS_SUPPLY:45", "INVALID_STATUS:Maybe"]),
    ("prescription_fills", dict(days_supply=None, copay_amount=None), False,
     ["INVALID_DAYS_SUPPLY:None", "NEGATIVE_COPAY"]),
    ("prescription_fills", dict(retail_price=D("0")), False, ["INVALID_RETAIL_PRICE"]),
    ("prescription_fills", dict(retail_price=D("-1")), False, ["INVALID_RETAIL_PRICE", "COPAY_EXCEEDS_RETAIL"]),
    ("prescription_fills", dict(copay_amount=D("0"), retail_price=D("-1")), False, ["INVALID_RETAIL_PRICE"]),
    ("prescription_fills", dict(copay_amount=D("50"), retail_price=D("50")), False, []),
    ("inventory_levels", dict(inventory_id=None, store_id=None, product_id=""), True,
     ["DUPLICATE_INVENTORY_ID", "NULL_INVENTORY_ID", "NULL_STORE_ID", "NULL_PRODUCT_ID"]),
    ("inventory_levels", dict(quantity_on_hand=None, reorder_point=-1), False,
     ["NEGATIVE_QUANTITY", "INVALID_REORDER_POINT"]),
    ("inventory_levels", dict(quantity_on_hand=0, reorder_point=0), False, []),
]


def _frame(spark, table, rows):
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema)


@pytest.mark.parametrize("table,changes,repeat,expected", CASES)
def test_rule_case(spark, table, changes, repeat, expected):
    row = {**BASE[table], **changes}
    rows = [row, row] if repeat else [row]
    out = validators.validate(_frame(spark, table, rows), validators.SPECS[table]).collect()
    got = sorted((list(r["issues"]) for r in out), key=len)
    if repeat:
        first = [code for code in expected if not code.startswith("DUPLICATE_")]
        assert got == [first, expected]
    else:
        assert got == [expected]


def test_invalid_first_row_rejects_later_clean_copy(spark):
    base = BASE["sales_transactions"]
    # STR0001 sorts first among the two, and it is the invalid one.
    rows = [{**base, "store_id": "STR0002"}, {**base, "store_id": "STR0001", "quantity": 0}]
    out = validators.validate(_frame(spark, "sales_transactions", rows), validators.SALES).collect()
    issues = {r["store_id"]: list(r["issues"]) for r in out}
    assert issues["STR0001"] == ["INVALID_QUANTITY"]
    assert issues["STR0002"] == ["DUPLICATE_TRANSACTION_ID"]


def test_duplicates_follow_sort_order_with_nulls_last(spark):
    base = BASE["sales_transactions"]
    rows = [{**base, "store_id": None}, {**base, "store_id": "STR0009"}, {**base, "store_id": "STR0002"},
            {**base, "store_id": "STR0002"}]
    flagged = flag_repeated_keys(_frame(spark, "sales_transactions", rows), "transaction_id").collect()
    firsts = [r["store_id"] for r in flagged if not r["_repeated_key"]]
    assert firsts == ["STR0002"]
    assert len(flagged) == 4


def test_text_orders_by_code_point(spark):
    base = BASE["store_locations"]
    rows = [{**base, "store_name": "b"}, {**base, "store_name": "B"}, {**base, "store_name": "é"}]
    flagged = flag_repeated_keys(_frame(spark, "store_locations", rows), "store_id").collect()
    assert [r["store_name"] for r in flagged if not r["_repeated_key"]] == ["B"]


def test_many_exact_copies_keep_one_first(spark):
    row = BASE["inventory_levels"]
    other = {**row, "quantity_on_hand": 1}
    df = _frame(spark, "inventory_levels", [row] * 10 + [other] * 2)
    for parts in (df, df.coalesce(1), df.repartition(5)):
        out = flag_repeated_keys(parts, "inventory_id").collect()
        assert len(out) == 12
        assert [r["quantity_on_hand"] for r in out if not r["_repeated_key"]] == [1]


def test_building_frames_starts_no_job(spark):
    rows = [{**BASE["products"], "product_id": f"PRD{i:04d}"} for i in range(5)]
    df = _frame(spark, "products", rows)
    spark.sparkContext.setJobGroup("building", "frames only")
    staged, flagged = validators.stage(df, validators.PRODUCTS), flag_repeated_keys(df, "product_id")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    assert staged.count() == 5
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    assert not any(r["_repeated_key"] for r in flagged.collect())


def test_hot_null_key_matches_a_window_brute_force(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # A third of the rows share the NULL key; a few keys repeat with copies.
    rows = [(None, f"name {i % 97}", i % 5) for i in range(300)]
    rows += [(f"K{i % 250}", f"name {i % 3}", i % 2) for i in range(600)]
    rows += [("K7", "name 1", 1)] * 4
    df = spark.createDataFrame(rows, "k string, name string, n int")
    w = Window.partitionBy("k").orderBy(F.col("name").asc_nulls_last(), F.col("n").asc_nulls_last())
    want = sorted(map(tuple, df.select("*", (F.row_number().over(w) > 1).alias("_repeated_key")).collect()),
                  key=repr)
    assert sorted(map(tuple, flag_repeated_keys(df, "k").collect()), key=repr) == want


def test_repeats_are_always_marked(spark, monkeypatch):
    """Every repeated key is marked, also where the marks have room for few hashes; most others aren't."""
    keys = [f"K{i}" for i in range(2000)] + [f"K{i}" for i in range(0, 2000, 50)] + [None, "", None, ""]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    for bits, most in ((20, 45), (1, 1700)):
        monkeypatch.setattr(rules, "REPEAT_WORD_BITS", bits)
        rows = rules.mark_possible_repeats(df, "key").collect()
        marked = {r.key for r in rows if r[rules.REPEAT_FLAG]}
        assert len(rows) == len(keys) and {f"K{i}" for i in range(0, 2000, 50)} <= marked and len(marked) <= most


def test_few_other_keys_are_marked_where_many_repeat(spark, monkeypatch):
    """With three repeated keys to a word of marks, under 2% of the other keys are marked."""
    monkeypatch.setattr(rules, "REPEAT_WORD_BITS", 8)
    keys = [f"K{i}" for i in range(20_000)] + [f"K{i}" for i in range(768)]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    marked = {r.key for r in rules.mark_possible_repeats(df, "key").collect() if r[rules.REPEAT_FLAG]}
    repeated = {f"K{i}" for i in range(768)}
    assert repeated <= marked and len(marked - repeated) < 0.02 * 20_000


def test_rows_with_a_key_of_their_own_are_not_gathered(spark, monkeypatch):
    """Only repeated and missing keys take part in finding first rows."""
    gathered, label = [], rules._label_repeats
    monkeypatch.setattr(rules, "_label_repeats", lambda df, *rest: gathered.append(df) or label(df, *rest))
    rows = [(f"K{i}", i) for i in range(500)] + [("K7", 0), (None, 1), (None, 2), ("", 3)]
    flagged = flag_repeated_keys(spark.createDataFrame(rows, "key string, n int"), "key").collect()
    assert len(flagged) == len(rows)
    assert {(r.key, r.n) for r in flagged if r[rules.REPEAT_FLAG]} == {("K7", 7), (None, 2)}
    assert {r.key for r in gathered[0].collect()} == {"K7", None, ""}
