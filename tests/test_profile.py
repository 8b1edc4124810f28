"""Column profiles with values worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from dispensary.plans.profile import column_profile


def test_values_sort_by_type_and_empty_tables_have_rows(spark):
    schema = "name string, price decimal(10,2), stock int, day date, at timestamp_ntz"
    rows = [("b", Decimal("-5.99"), 9, date(2024, 1, 9), datetime(2024, 1, 1, 0, 0, 0, 7)),
            ("", Decimal("12.00"), 30, date(1969, 12, 31), datetime(1960, 1, 1)),
            ("B", Decimal("12.00"), None, None, None), (None, None, 30, None, None), ("é", None, -1, None, None)]
    profile = column_profile({"full": spark.createDataFrame(rows, schema), "none": spark.createDataFrame([], schema)})
    assert {tuple(r) for r in profile.collect()} == {
        ("full", "name", 5, 1, 1, 4, "", "é"), ("full", "price", 5, 2, 0, 2, "-5.99", "12.00"), ("full", "stock", 5, 1, 0, 3, "-1", "30"),
        ("full", "day", 5, 3, 0, 2, "1969-12-31", "2024-01-09"),
        ("full", "at", 5, 3, 0, 2, "1960-01-01 00:00:00.000000", "2024-01-01 00:00:00.000007"),
        *[("none", c, 0, 0, 0, 0, None, None) for c in ("name", "price", "stock", "day", "at")]}


def test_unknown_types_are_an_error(spark):
    with pytest.raises(TypeError, match="cannot profile x"):
        column_profile({"t": spark.sql("select 1.5D as x")})
