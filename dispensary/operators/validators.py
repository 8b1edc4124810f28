"""The six table validators and the 45 rules they apply.

Each table has a :class:`TableSpec`: its declared schema, key and an ordered
rule list.  ``validate`` adds the ``issues`` array to every row (repeats kept,
one row out per row in); ``stage`` keeps the rows with no issue and leaves
their columns unchanged.  The rule order is the order of codes in ``issues``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dispensary import schemas
from dispensary.functions.time import as_of_timestamp, as_of_value
from dispensary.operators.rules import (
    REPEAT_FLAG,
    Keep,
    Rule,
    any_failed,
    annotate_issues,
    as_is,
    check_age,
    check_column_order,
    check_domain,
    check_duplicate,
    check_lower_bound,
    check_not_future,
    check_range,
    check_required,
    first_rows,
    flag_repeated_keys,
    mark_possible_repeats,
)


@dataclass(frozen=True)
class TableSpec:
    """How one raw table is checked."""

    table: str
    schema: StructType
    key: str
    duplicate_code: str
    # as_of -> rules after the duplicate rule, in issue order
    row_rules: Callable[[datetime | str | None], list[Rule]]

    def rules(self, as_of: datetime | str | None = None) -> list[Rule]:
        return [check_duplicate(self.duplicate_code)] + self.row_rules(as_of)


def _store_rules(as_of) -> list[Rule]:
    return [
        check_required("store_id", "NULL_STORE_ID"),
        check_required("store_name", "NULL_STORE_NAME"),
        check_domain("state", schemas.STATES, "INVALID_STATE"),
        check_domain("region", schemas.REGIONS, "INVALID_REGION"),
    ]


def _product_rules(as_of) -> list[Rule]:
    return [
        check_required("product_id", "NULL_PRODUCT_ID"),
        check_required("product_name", "NULL_PRODUCT_NAME"),
        check_lower_bound("unit_price", 0, "INVALID_UNIT_PRICE", strict=True),
        check_lower_bound("cost_price", 0, "INVALID_COST_PRICE", strict=True),
        check_column_order("cost_price", "unit_price", "COST_EXCEEDS_PRICE", allow_equal=False),
    ]


def _customer_rules(as_of) -> list[Rule]:
    return [
        check_required("customer_id", "NULL_CUSTOMER_ID"),
        *check_age("date_of_birth", as_of_value(as_of).date(), "UNDERAGE_CUSTOMER", "INVALID_AGE",
                   "NULL_DATE_OF_BIRTH"),
        check_domain("gender", schemas.GENDERS, "INVALID_GENDER"),
        check_domain("insurance_provider", schemas.INSURERS, "INVALID_INSURANCE"),
    ]


def _sale_rules(as_of) -> list[Rule]:
    return [
        check_required("transaction_id", "NULL_TRANSACTION_ID"),
        check_required("store_id", "NULL_STORE_ID"),
        check_required("product_id", "NULL_PRODUCT_ID"),
        check_lower_bound("quantity", 0, "INVALID_QUANTITY", strict=True),
        check_lower_bound("unit_price", 0, "INVALID_PRICE", strict=True),
        check_lower_bound("total_amount", 0, "INVALID_TOTAL_AMOUNT", strict=False),
        check_not_future("transaction_date", as_of_value(as_of), "FUTURE_TRANSACTION_DATE"),
        check_domain("payment_method", schemas.PAYMENTS, "INVALID_PAYMENT"),
        check_range("discount_pct", 0, 1, "INVALID_DISCOUNT"),
    ]


def _prescription_rules(as_of) -> list[Rule]:
    return [
        check_required("rx_id", "NULL_RX_ID"),
        check_required("store_id", "NULL_STORE_ID"),
        check_required("customer_id", "NULL_CUSTOMER_ID"),
        check_required("drug_name", "NULL_DRUG_NAME"),
        check_not_future("fill_date", as_of_value(as_of), "FUTURE_FILL_DATE"),
        check_domain("days_supply", schemas.DAYS_SUPPLY, "INVALID_DAYS_SUPPLY"),
        check_lower_bound("copay_amount", 0, "NEGATIVE_COPAY", strict=False),
        check_lower_bound("retail_price", 0, "INVALID_RETAIL_PRICE", strict=True),
        check_column_order("copay_amount", "retail_price", "COPAY_EXCEEDS_RETAIL", allow_equal=True),
        check_domain("status", schemas.STATUSES, "INVALID_STATUS"),
    ]


def _inventory_rules(as_of) -> list[Rule]:
    return [
        check_required("inventory_id", "NULL_INVENTORY_ID"),
        check_required("store_id", "NULL_STORE_ID"),
        check_required("product_id", "NULL_PRODUCT_ID"),
        check_lower_bound("quantity_on_hand", 0, "NEGATIVE_QUANTITY", strict=False),
        check_lower_bound("reorder_point", 0, "INVALID_REORDER_POINT", strict=False),
    ]


STORES = TableSpec("store_locations", schemas.STORES, "store_id", "DUPLICATE_STORE_ID", _store_rules)
PRODUCTS = TableSpec("products", schemas.PRODUCTS, "product_id", "DUPLICATE_PRODUCT_ID", _product_rules)
CUSTOMERS = TableSpec("customers", schemas.CUSTOMERS, "customer_id", "DUPLICATE_CUSTOMER_ID",
                      _customer_rules)
SALES = TableSpec("sales_transactions", schemas.SALES, "transaction_id", "DUPLICATE_TRANSACTION_ID",
                  _sale_rules)
PRESCRIPTIONS = TableSpec("prescription_fills", schemas.PRESCRIPTIONS, "rx_id", "DUPLICATE_RX_ID",
                          _prescription_rules)
INVENTORY = TableSpec("inventory_levels", schemas.INVENTORY, "inventory_id", "DUPLICATE_INVENTORY_ID",
                      _inventory_rules)

# Raw table name -> spec, in staging order.
SPECS: dict[str, TableSpec] = {s.table: s for s in (STORES, PRODUCTS, CUSTOMERS, SALES, PRESCRIPTIONS,
                                                    INVENTORY)}


def validate(df: DataFrame, spec: TableSpec, as_of: datetime | str | None = None,
             order_by: Sequence[str] | None = None, keep: Keep = as_is) -> DataFrame:
    """Every input row with ``issues``: all failed codes in rule order, empty if valid.

    ``keep`` as in :func:`~dispensary.operators.rules.flag_repeated_keys`.
    """
    return annotate_issues(flag_repeated_keys(df, spec.key, order_by, keep=keep), spec.rules(as_of))


def stage(df: DataFrame, spec: TableSpec, as_of: datetime | str | None = None,
          order_by: Sequence[str] | None = None) -> DataFrame:
    """The rows that pass every rule, columns unchanged.

    A valid row is always the first of its key, and nearly all keys occur
    once.  Rows that share their key with none pass straight from the scan,
    with the columns that the query needs.  The others go through one
    aggregation by key, before the row rules: an invalid first row still makes
    later rows of its key duplicates.
    """
    passes = ~any_failed(spec.row_rules(as_of))
    marked = mark_possible_repeats(df, spec.key)
    alone = marked.where(~F.col(REPEAT_FLAG)).where(passes).drop(REPEAT_FLAG)
    firsts = first_rows(marked.where(REPEAT_FLAG).drop(REPEAT_FLAG), spec.key, order_by).where(passes)
    return alone.unionByName(firsts)


def passing_rows(df: DataFrame, spec: TableSpec, as_of: datetime | str | None = None) -> DataFrame:
    """The rows that pass every rule about the row itself; repeated keys stay."""
    return df.where(~any_failed(spec.row_rules(as_of)))


def validate_stores(df: DataFrame, as_of=None, order_by=None) -> DataFrame:
    """Five store rules: duplicate id, missing id or name, unknown state or region."""
    return validate(df, STORES, as_of, order_by)


def validate_products(df: DataFrame, as_of=None, order_by=None) -> DataFrame:
    """Six catalog rules: duplicate id, missing id or name, bad prices, cost at or above price."""
    return validate(df, PRODUCTS, as_of, order_by)


def validate_customers(df: DataFrame, as_of=None, order_by=None) -> DataFrame:
    """Seven customer rules: duplicate or missing id, age limits, gender, insurer."""
    return validate(df, CUSTOMERS, as_of, order_by)


def validate_sales(df: DataFrame, as_of=None, order_by=None) -> DataFrame:
    """Ten sale rules: ids, quantity, price, total, future time, payment, discount."""
    return validate(df, SALES, as_of, order_by)


def validate_prescriptions(df: DataFrame, as_of=None, order_by=None) -> DataFrame:
    """Eleven fill rules: ids, drug, future time, supply, copay, retail, status."""
    return validate(df, PRESCRIPTIONS, as_of, order_by)


def validate_inventory(df: DataFrame, as_of=None, order_by=None) -> DataFrame:
    """Six stock rules: duplicate or missing ids, negative quantity or reorder point."""
    return validate(df, INVENTORY, as_of, order_by)


def with_load_columns(valid: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Valid rows as staged: ``etl_load_date`` = ``as_of`` and ``etl_status`` = ``'VALID'``."""
    return valid.withColumns({"etl_load_date": as_of_timestamp(as_of), "etl_status": F.lit("VALID")})
