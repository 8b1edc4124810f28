"""Repair of rejected rows, and the run that stages them, on built stores."""

import os

from dispensary.jobs import staging
from dispensary.operators import validators
from dispensary.operators.rules import repair_issues
from dispensary.schemas import RAW_SCHEMAS, RAW_TABLES


def store(id, state, region, name="Main"):
    return (id, name, "Austin", state, "01234", region, "Standalone", None, "MGR001")


ROWS = [store("A", " tx\n", "WEST"), store("B", "Texas", "West"), store("C", "TX", "So uth"), store("D", "fl", "east"),
        store("E", "TX", "West"), store("E", "tx", "West"), store("F", "tx", "West", name=""), store("G", None, "\tmidwest"),
        store("H", "ca", "Midwest"), store("I", "O\u212a", "West")]


def test_repairs_touch_only_case_and_outer_white_space(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMAS["store_locations"])
    spec = validators.STORES
    fixed = repair_issues(validators.validate(raw, spec), spec.rules())
    assert {(r.store_id, r.state, r.region, tuple(r.issues), r.repaired) for r in fixed.collect()} == {
        ("A", "TX", "West", (), True), ("B", "Texas", "West", ("INVALID_STATE:Texas",), False),
        ("C", "TX", "So uth", ("INVALID_REGION:So uth",), False), ("D", "FL", "east", ("INVALID_REGION:east",), False),
        ("E", "TX", "West", (), False), ("E", "TX", "West", ("DUPLICATE_STORE_ID",), False),
        ("F", "TX", "West", ("NULL_STORE_NAME",), False), ("G", None, "Midwest", ("INVALID_STATE:None",), False),
        ("H", "CA", "Midwest", (), True), ("I", "O\u212a", "West", ("INVALID_STATE:O\u212a",), False)}


def test_recovered_rows_are_in_the_latest_run(spark, tmp_path):
    raw = {t: spark.createDataFrame(ROWS if t == "store_locations" else [], RAW_SCHEMAS[t]) for t in RAW_TABLES}
    target = str(tmp_path / "staging")
    staging.refresh_staging(spark, raw, target)
    assert staging.read_staged(spark, target, "store_locations").count() == 1
    counts = {r.table_name: tuple(r[1:]) for r in staging.repair_rejected_rows(spark, raw, target, run_id="later").collect()}
    assert counts == {t: (9, 2, 7) if t == "store_locations" else (0, 0, 0) for t in RAW_TABLES}
    assert staging.latest_run(spark, target) == "later" and len(os.listdir(os.path.join(target, "runs"))) == 2
    staged = {r.store_id: r.etl_status for r in staging.read_staged(spark, target, "store_locations").collect()}
    assert staged == {"A": "REPAIRED", "E": "VALID", "H": "REPAIRED"}
    rejected = staging.read_rejected(spark, target, "store_locations")
    assert rejected.count() == 7 and set(rejected.columns) == {*raw["store_locations"].columns, "issues"}
    # Asked again, the finished run gives the same counts.
    again = staging.repair_rejected_rows(spark, raw, target, run_id="later").collect()
    assert {r.table_name: tuple(r[1:]) for r in again} == counts


def test_repaired_rows_are_counted_while_they_are_written(spark, tmp_path, monkeypatch):
    """The staged tables aren't read again for it."""
    raw = {t: spark.createDataFrame(ROWS if t == "store_locations" else [], RAW_SCHEMAS[t]) for t in RAW_TABLES}
    monkeypatch.delattr(staging, "read_staged")
    counts = {r.table_name: r.recovered_rows for r in staging.repair_rejected_rows(spark, raw, str(tmp_path)).collect()}
    assert counts == {t: 2 if t == "store_locations" else 0 for t in RAW_TABLES}
