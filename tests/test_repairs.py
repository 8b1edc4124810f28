"""Gaps in supply, empty tables and tables stored as folders, with values worked out by hand."""

import os
from datetime import datetime, timedelta

from dispensary.plans import pharmacy, quality
from dispensary.schemas import RAW_SCHEMAS, RAW_TABLES
from dispensary.streaming.staging import read_table_stream


def test_a_gap_in_supply_stays_a_gap(spark):
    start = datetime(2024, 1, 1)
    fills = [("a", "x", day, 30) for day in (0, 60, 61, 90)] + [("b", "x", day, 30) for day in (0, 25, 55)]
    rows = [(f"RX{i}", c, d, start + timedelta(days=day), s, "Filled") for i, (c, d, day, s) in enumerate(fills)]
    frame = spark.createDataFrame(
        rows, "rx_id string, customer_id string, drug_name string, fill_date timestamp_ntz, days_supply int, status string")
    found = {r.customer_id: (str(r.pdc), r.adherent) for r in pharmacy.refill_adherence(frame).collect()}
    assert found == {"a": ("0.67", False), "b": ("1.00", True)}


def test_running_supply_is_summed_over_days(spark):
    rows = [(f"RX{i}", "a", "x", datetime(2024, 1, 1 + i % 2 * 30, i % 24), 30, "Filled") for i in range(1000)]
    frame = spark.createDataFrame(
        rows, "rx_id string, customer_id string, drug_name string, fill_date timestamp_ntz, days_supply int, status string")
    found = pharmacy.refill_adherence(frame)
    row = found.first()
    assert (row.fills, row.days_in_period, row.days_supplied, str(row.pdc)) == (1000, 30, 29_970, "1.00")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    window = plan[plan.index("Window ["):]
    assert "Aggregate [customer_id" in window  # the window reads grouped rows


def test_empty_tables_are_counted(spark):
    raw = {t: spark.createDataFrame([], "id string") for t in RAW_TABLES}
    raw["products"] = spark.createDataFrame([("good",), ("bad",)], "id string")
    valid = {**raw, "products": raw["products"].where("id = 'good'")}
    rows = {r.table_name: (r.extracted, r.valid, r.rejected) for r in quality.validation_counts(raw, valid).collect()}
    assert rows == {**{t: (0, 0, 0) for t in RAW_TABLES}, "products": (2, 1, 1), "TOTAL": (2, 1, 1)}


def test_stream_of_a_table_in_part_files(spark, sf_tiny, tmp_path):
    name = "inventory_levels"
    table = spark.read.schema(RAW_SCHEMAS[name]).parquet(os.path.join(sf_tiny, f"{name}.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for folder in (str(tmp_path), sf_tiny):
        query = (read_table_stream(spark, folder, name).writeStream.format("memory").queryName("parts")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table("parts").count() == table.count()
