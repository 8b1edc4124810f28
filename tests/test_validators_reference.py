"""The six validators against their reference SQL, on generated and odd tables."""

import pytest

from dispensary.operators import validators
from dispensary.operators.validation_sql import VALIDATE_SQL
from dispensary.schemas import RAW_TABLES
from dispensary.sources.tables import read_raw

from .conftest import assert_same_rows


@pytest.mark.parametrize("table", RAW_TABLES)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_validator_matches_reference(spark, request, folder, table):
    source = request.getfixturevalue(folder)
    annotated = validators.validate(read_raw(spark, source, table), validators.SPECS[table])
    assert_same_rows(annotated, VALIDATE_SQL[table], source)


@pytest.mark.parametrize("table", RAW_TABLES)
def test_stage_equals_valid_annotated_rows(spark, odd_dir, table):
    raw = read_raw(spark, odd_dir, table)
    spec = validators.SPECS[table]
    staged = validators.stage(raw, spec)
    annotated = validators.validate(raw, spec)
    valid = annotated.where("size(issues) = 0").drop("issues")
    assert sorted(map(tuple, staged.collect()), key=repr) == sorted(map(tuple, valid.collect()), key=repr)


def test_same_rows_without_broadcasts(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "sales_transactions")
    result = lambda: sorted(map(tuple, validators.validate(raw, validators.SALES).collect()), key=repr)
    chosen = result()
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    try:
        for name in names:
            spark.conf.set(name, "-1")
        assert result() == chosen
    finally:
        for name in names:
            spark.conf.unset(name)
