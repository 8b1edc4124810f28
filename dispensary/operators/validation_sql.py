"""Reference SQL for the six validators, for checking them with DuckDB.

Each constant is a standalone query over the raw table (registered under its
own name) returning every raw row plus ``issues``.  The duplicate rule uses a
row number over the key, ordered by the other columns with NULLs last; the
Spark validators compute the same flag without that window.
``STAGED_VIEWS_SQL`` turns these into ``stg_*`` common table expressions that
the analytic reference queries build on.
"""

VALIDATE_STORES_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY
    store_name ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, zip_code ASC NULLS LAST,
    region ASC NULLS LAST, store_type ASC NULLS LAST, opened_date ASC NULLS LAST,
    manager_id ASC NULLS LAST) AS occurrence
  FROM store_locations)
SELECT store_id, store_name, city, state, zip_code, region, store_type, opened_date, manager_id,
  list_filter([
    CASE WHEN occurrence > 1 THEN 'DUPLICATE_STORE_ID' END,
    CASE WHEN coalesce(store_id, '') = '' THEN 'NULL_STORE_ID' END,
    CASE WHEN coalesce(store_name, '') = '' THEN 'NULL_STORE_NAME' END,
    CASE WHEN state IS NULL OR state NOT IN ('FL','NY','TX','CA','IL','OH','PA','GA','NC','AZ')
      THEN 'INVALID_STATE:' || coalesce(state, 'None') END,
    CASE WHEN region IS NULL OR region NOT IN ('Northeast','Southeast','Midwest','West','South')
      THEN 'INVALID_REGION:' || coalesce(region, 'None') END
  ], lambda x: x IS NOT NULL) AS issues
FROM o
"""

VALIDATE_PRODUCTS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
    product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST,
    unit_price ASC NULLS LAST, cost_price ASC NULLS LAST, upc_code ASC NULLS LAST,
    supplier_id ASC NULLS LAST) AS occurrence
  FROM products)
SELECT product_id, product_name, category, brand, unit_price, cost_price, upc_code, supplier_id,
  list_filter([
    CASE WHEN occurrence > 1 THEN 'DUPLICATE_PRODUCT_ID' END,
    CASE WHEN coalesce(product_id, '') = '' THEN 'NULL_PRODUCT_ID' END,
    CASE WHEN coalesce(product_name, '') = '' THEN 'NULL_PRODUCT_NAME' END,
    CASE WHEN unit_price IS NULL OR unit_price <= 0 THEN 'INVALID_UNIT_PRICE' END,
    CASE WHEN cost_price IS NULL OR cost_price <= 0 THEN 'INVALID_COST_PRICE' END,
    CASE WHEN unit_price <> 0 AND cost_price <> 0 AND cost_price >= unit_price THEN 'COST_EXCEEDS_PRICE' END
  ], lambda x: x IS NOT NULL) AS issues
FROM o
"""

VALIDATE_CUSTOMERS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
    loyalty_member ASC NULLS LAST, date_of_birth ASC NULLS LAST, gender ASC NULLS LAST,
    state ASC NULLS LAST, preferred_store ASC NULLS LAST, member_since ASC NULLS LAST,
    insurance_provider ASC NULLS LAST) AS occurrence,
    floor((DATE '2025-01-01' - date_of_birth) / 365) AS age
  FROM customers)
SELECT customer_id, loyalty_member, date_of_birth, gender, state, preferred_store, member_since,
  insurance_provider,
  list_filter([
    CASE WHEN occurrence > 1 THEN 'DUPLICATE_CUSTOMER_ID' END,
    CASE WHEN coalesce(customer_id, '') = '' THEN 'NULL_CUSTOMER_ID' END,
    CASE WHEN age < 18 THEN 'UNDERAGE_CUSTOMER' END,
    CASE WHEN age > 120 THEN 'INVALID_AGE' END,
    CASE WHEN date_of_birth IS NULL THEN 'NULL_DATE_OF_BIRTH' END,
    CASE WHEN gender IS NULL OR gender NOT IN ('M','F','Other')
      THEN 'INVALID_GENDER:' || coalesce(gender, 'None') END,
    CASE WHEN insurance_provider IS NULL OR insurance_provider NOT IN
      ('Aetna','BlueCross','Cigna','UnitedHealth','Humana','Medicare','Medicaid','Self-Pay')
      THEN 'INVALID_INSURANCE:' || coalesce(insurance_provider, 'None') END
  ], lambda x: x IS NOT NULL) AS issues
FROM o
"""

VALIDATE_SALES_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
    store_id ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
    transaction_date ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
    discount_pct ASC NULLS LAST, total_amount ASC NULLS LAST, payment_method ASC NULLS LAST,
    cashier_id ASC NULLS LAST, return_flag ASC NULLS LAST) AS occurrence
  FROM sales_transactions)
SELECT transaction_id, store_id, customer_id, product_id, transaction_date, quantity, unit_price,
  discount_pct, total_amount, payment_method, cashier_id, return_flag,
  list_filter([
    CASE WHEN occurrence > 1 THEN 'DUPLICATE_TRANSACTION_ID' END,
    CASE WHEN coalesce(transaction_id, '') = '' THEN 'NULL_TRANSACTION_ID' END,
    CASE WHEN coalesce(store_id, '') = '' THEN 'NULL_STORE_ID' END,
    CASE WHEN coalesce(product_id, '') = '' THEN 'NULL_PRODUCT_ID' END,
    CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'INVALID_QUANTITY' END,
    CASE WHEN unit_price IS NULL OR unit_price <= 0 THEN 'INVALID_PRICE' END,
    CASE WHEN total_amount IS NULL OR total_amount < 0 THEN 'INVALID_TOTAL_AMOUNT' END,
    CASE WHEN transaction_date > TIMESTAMP '2025-01-01 00:00:00' THEN 'FUTURE_TRANSACTION_DATE' END,
    CASE WHEN payment_method IS NULL OR payment_method NOT IN
      ('Credit Card','Debit Card','Cash','Store Rewards','Insurance')
      THEN 'INVALID_PAYMENT:' || coalesce(payment_method, 'None') END,
    CASE WHEN discount_pct < 0 OR discount_pct > 1 THEN 'INVALID_DISCOUNT' END
  ], lambda x: x IS NOT NULL) AS issues
FROM o
"""

VALIDATE_PRESCRIPTIONS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY rx_id ORDER BY
    store_id ASC NULLS LAST, customer_id ASC NULLS LAST, drug_name ASC NULLS LAST,
    condition ASC NULLS LAST, fill_date ASC NULLS LAST, days_supply ASC NULLS LAST,
    quantity_dispensed ASC NULLS LAST, prescriber_id ASC NULLS LAST,
    insurance_provider ASC NULLS LAST, copay_amount ASC NULLS LAST, retail_price ASC NULLS LAST,
    insurance_paid ASC NULLS LAST, refill_number ASC NULLS LAST, generic_flag ASC NULLS LAST,
    status ASC NULLS LAST) AS occurrence
  FROM prescription_fills)
SELECT rx_id, store_id, customer_id, drug_name, condition, fill_date, days_supply, quantity_dispensed,
  prescriber_id, insurance_provider, copay_amount, retail_price, insurance_paid, refill_number,
  generic_flag, status,
  list_filter([
    CASE WHEN occurrence > 1 THEN 'DUPLICATE_RX_ID' END,
    CASE WHEN coalesce(rx_id, '') = '' THEN 'NULL_RX_ID' END,
    CASE WHEN coalesce(store_id, '') = '' THEN 'NULL_STORE_ID' END,
    CASE WHEN coalesce(customer_id, '') = '' THEN 'NULL_CUSTOMER_ID' END,
    CASE WHEN coalesce(drug_name, '') = '' THEN 'NULL_DRUG_NAME' END,
    CASE WHEN fill_date > TIMESTAMP '2025-01-01 00:00:00' THEN 'FUTURE_FILL_DATE' END,
    CASE WHEN days_supply IS NULL OR days_supply NOT IN (30, 60, 90)
      THEN 'INVALID_DAYS_SUPPLY:' || coalesce(CAST(days_supply AS VARCHAR), 'None') END,
    CASE WHEN copay_amount IS NULL OR copay_amount < 0 THEN 'NEGATIVE_COPAY' END,
    CASE WHEN retail_price IS NULL OR retail_price <= 0 THEN 'INVALID_RETAIL_PRICE' END,
    CASE WHEN copay_amount <> 0 AND retail_price <> 0 AND copay_amount > retail_price
      THEN 'COPAY_EXCEEDS_RETAIL' END,
    CASE WHEN status IS NULL OR status NOT IN ('Filled','Pending','Cancelled')
      THEN 'INVALID_STATUS:' || coalesce(status, 'None') END
  ], lambda x: x IS NOT NULL) AS issues
FROM o
"""

VALIDATE_INVENTORY_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY
    store_id ASC NULLS LAST, product_id ASC NULLS LAST, snapshot_date ASC NULLS LAST,
    quantity_on_hand ASC NULLS LAST, reorder_point ASC NULLS LAST, reorder_quantity ASC NULLS LAST,
    units_sold_30d ASC NULLS LAST, units_received_30d ASC NULLS LAST, stockout_flag ASC NULLS LAST,
    low_stock_flag ASC NULLS LAST, last_restocked ASC NULLS LAST) AS occurrence
  FROM inventory_levels)
SELECT inventory_id, store_id, product_id, snapshot_date, quantity_on_hand, reorder_point,
  reorder_quantity, units_sold_30d, units_received_30d, stockout_flag, low_stock_flag, last_restocked,
  list_filter([
    CASE WHEN occurrence > 1 THEN 'DUPLICATE_INVENTORY_ID' END,
    CASE WHEN coalesce(inventory_id, '') = '' THEN 'NULL_INVENTORY_ID' END,
    CASE WHEN coalesce(store_id, '') = '' THEN 'NULL_STORE_ID' END,
    CASE WHEN coalesce(product_id, '') = '' THEN 'NULL_PRODUCT_ID' END,
    CASE WHEN quantity_on_hand IS NULL OR quantity_on_hand < 0 THEN 'NEGATIVE_QUANTITY' END,
    CASE WHEN reorder_point IS NULL OR reorder_point < 0 THEN 'INVALID_REORDER_POINT' END
  ], lambda x: x IS NOT NULL) AS issues
FROM o
"""

# Raw table name -> its validator's reference query.
VALIDATE_SQL = {
    "store_locations": VALIDATE_STORES_SQL,
    "products": VALIDATE_PRODUCTS_SQL,
    "customers": VALIDATE_CUSTOMERS_SQL,
    "sales_transactions": VALIDATE_SALES_SQL,
    "prescription_fills": VALIDATE_PRESCRIPTIONS_SQL,
    "inventory_levels": VALIDATE_INVENTORY_SQL,
}


def _staged_cte(name: str, sql: str) -> str:
    return f"stg_{name} AS (SELECT * EXCLUDE (issues) FROM ({sql}) WHERE len(issues) = 0)"


# Common table expressions stg_<table> for the six staged tables; a
# reference query is "WITH " + STAGED_VIEWS_SQL + " SELECT ...".
STAGED_VIEWS_SQL = ",\n".join(_staged_cte(name, sql) for name, sql in VALIDATE_SQL.items())
