"""Jobs and streams: staging runs, audit, extracts, reorder flow, inventory upsert, JDBC, streaming."""

import csv
import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dispensary import queries
from dispensary.jobs import staging as staging_jobs
from dispensary.jobs.inventory import committed_version, merge_current_inventory, read_current_inventory
from dispensary.operators import validators
from dispensary.plans.inventory import latest_per_inventory_id
from dispensary.plans.staged import Staged
from dispensary.schemas import RAW_TABLES
from dispensary.sources.files import export_csv, read_csv_extract
from dispensary.sources.tables import read_raw
from dispensary.streaming.inventory import start_inventory_merge_stream
from dispensary.streaming.staging import read_stream_quarantine, read_stream_staged, stage_stream_batch, start_staging_stream

from .conftest import spark_rows


def _rows(df):
    return sorted(spark_rows(df), key=repr)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="dispensary-job-")


def test_refresh_staging_writes_valid_and_rejected_rows(spark, odd_dir, scratch):
    st = Staged.from_folder(spark, odd_dir)
    counts = queries.refresh_staging(spark, odd_dir, target=scratch, run_id="run-1")
    by_table = {r["table_name"]: r for r in counts.collect()}
    assert set(by_table) == set(RAW_TABLES)
    for table in RAW_TABLES:
        row = by_table[table]
        assert row["extracted"] == row["valid"] + row["rejected"] == st.raw(table).count()
        staged = staging_jobs.read_staged(spark, scratch, table)
        assert staged.columns == st.raw(table).columns + ["etl_load_date", "etl_status"]
        assert _rows(staged.drop("etl_load_date", "etl_status")) == _rows(st.valid(table))
        assert staged.where("etl_status <> 'VALID' OR etl_load_date <> TIMESTAMP_NTZ '2025-01-01 00:00:00'").count() == 0
        rejected = staging_jobs.read_rejected(spark, scratch, table)
        assert rejected.count() == row["rejected"]
        assert rejected.where(F.size("issues") == 0).count() == 0


def test_rerun_gives_same_tables_and_audit_grows(spark, odd_dir, scratch):
    queries.refresh_staging(spark, odd_dir, target=scratch, run_id="first")
    first = _rows(staging_jobs.read_staged(spark, scratch, "sales_transactions", "first"))
    audit = queries.append_run_audit(spark, odd_dir, target=scratch, run_id="second")
    assert staging_jobs.latest_run(spark, scratch) == "second"
    assert _rows(staging_jobs.read_staged(spark, scratch, "sales_transactions")) == first
    rows = audit.collect()
    assert len(rows) == 12
    assert {r["run_id"] for r in rows} == {"first", "second"}
    assert all(r["started_at"] <= r["finished_at"] for r in rows)


def test_a_finished_run_never_changes(spark, odd_dir, scratch):
    raw = {t: read_raw(spark, odd_dir, t) for t in RAW_TABLES}
    counts = _rows(staging_jobs.refresh_staging(spark, raw, scratch, run_id="only"))
    staged = _rows(staging_jobs.read_staged(spark, scratch, "products"))
    fewer = {t: df.limit(1) for t, df in raw.items()}
    assert _rows(staging_jobs.refresh_staging(spark, fewer, scratch, run_id="only")) == counts
    assert _rows(staging_jobs.read_staged(spark, scratch, "products")) == staged
    assert staging_jobs.read_audit(spark, scratch).count() == len(RAW_TABLES)


def test_empty_table_still_gets_a_staging_table(spark, odd_dir, scratch):
    raw = {t: read_raw(spark, odd_dir, t) for t in RAW_TABLES}
    raw["products"] = raw["products"].where("1 = 0")
    staging_jobs.refresh_staging(spark, raw, scratch, run_id="empty")
    staged = staging_jobs.read_staged(spark, scratch, "products")
    assert staged.count() == 0
    assert "etl_status" in staged.columns


@pytest.mark.parametrize("streamed", [False, True])
def test_rows_with_a_key_of_their_own_are_not_stored_between_writes(spark, scratch, monkeypatch, streamed):
    ids = spark.range(100).selectExpr("format_string('STR%04d', id) AS store_id").unionByName(spark.sql("SELECT 'STR0007' AS store_id"))
    stores = ids.select("store_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in validators.STORES.schema if f.name != "store_id"])
    stored, persist = [], type(stores).persist
    monkeypatch.setattr(type(stores), "persist", lambda df, *level: stored.append(df) or persist(df, *level))
    if streamed:
        stage_stream_batch(spark, stores, 0, "store_locations", scratch)
        rejected = read_stream_quarantine(spark, scratch)
    else:
        assert staging_jobs.stage_table(stores, "store_locations", scratch) == (0, 101)
        rejected = spark.read.parquet(os.path.join(scratch, "rejected_store_locations"))
    assert rejected.count() == 101
    assert rejected.where("array_contains(issues, 'DUPLICATE_STORE_ID')").count() == 1
    assert sorted(df.count() for df in stored) == [1, 2]


def test_csv_keeps_text_unchanged(spark, scratch):
    texts = ["a\nb", "a\r\nb", "a\rb", 'say "hi"', "a,b", "", None, " padded ", "back\\slash", "é\n\n"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "id int, first string, last string").coalesce(2)
    path = os.path.join(scratch, "texts")
    assert export_csv(df, path) == len(texts)
    assert _rows(read_csv_extract(spark, path, df.schema)) == _rows(df)
    rows = []
    for part in (f for f in os.listdir(path) if f.startswith("part-")):
        with open(os.path.join(path, part), newline="", encoding="utf-8") as handle:
            head, *body = csv.reader(handle)
        assert head == ["ID", "FIRST", "LAST"]
        rows += body
    assert sorted(rows) == sorted([str(i), t or "", t or ""] for i, t in enumerate(texts))
    assert export_csv(df.limit(0), path) == 0
    assert read_csv_extract(spark, path, df.schema).count() == 0


def test_inventory_merge_is_order_independent(spark, odd_dir, scratch):
    candidates = validators.passing_rows(read_raw(spark, odd_dir, "inventory_levels"), validators.INVENTORY)
    expected = _rows(latest_per_inventory_id(candidates))
    older = candidates.where("snapshot_date < DATE '2024-12-31' OR snapshot_date IS NULL")
    newer = candidates.where("snapshot_date >= DATE '2024-12-31'")
    for first, second in ((older, newer), (newer, older)):
        root = os.path.join(scratch, uuid.uuid4().hex)
        merge_current_inventory(spark, first, root)
        merge_current_inventory(spark, second, root)
        assert _rows(read_current_inventory(spark, root)) == expected
        merge_current_inventory(spark, second, root)
        assert _rows(read_current_inventory(spark, root)) == expected


def test_stream_merges_into_an_existing_table(spark, odd_dir, scratch):
    candidates = validators.passing_rows(read_raw(spark, odd_dir, "inventory_levels"), validators.INVENTORY)
    row = candidates.where("inventory_id is not null").limit(1).withColumn("inventory_id", F.lit("only in the table"))
    root, checkpoint = (os.path.join(scratch, uuid.uuid4().hex) for _ in range(2))
    for _ in range(2):
        merge_current_inventory(spark, row, root)
    expected = _rows(latest_per_inventory_id(candidates.unionByName(read_current_inventory(spark, root))))
    for _ in range(2):
        start_inventory_merge_stream(spark, odd_dir, root, checkpoint).awaitTermination()
        assert _rows(read_current_inventory(spark, root)) == expected


def test_updates_of_one_source_are_merged_once(spark, odd_dir, scratch):
    rows = read_raw(spark, odd_dir, "inventory_levels")
    root = os.path.join(scratch, uuid.uuid4().hex)
    merge_current_inventory(spark, rows.limit(3), root, source="a/0")
    merge_current_inventory(spark, rows.limit(3), root, source="a/0")
    assert committed_version(spark, root) == 0
    merge_current_inventory(spark, rows.limit(3), root, source="a/1")
    assert committed_version(spark, root) == 1


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, odd_dir, scratch):
    rows = validators.passing_rows(read_raw(spark, odd_dir, "inventory_levels"), validators.INVENTORY)
    root = os.path.join(scratch, uuid.uuid4().hex)
    before = _rows(merge_current_inventory(spark, rows, root))
    one = rows.where("inventory_id is not null").orderBy("inventory_id").limit(1)
    assert _rows(merge_current_inventory(spark, one, root)) == before
    assert len([f for f in os.listdir(os.path.join(root, "version=1")) if f.startswith("bucket=")]) == 1
    assert _rows(merge_current_inventory(spark, rows.limit(0), root, source="empty")) == before
    assert committed_version(spark, root) == 2


def _split_table(source_dir, table, target, parts):
    whole = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    size = -(-whole.num_rows // parts)
    for i in range(parts):
        pq.write_table(whole.slice(i * size, size), os.path.join(target, f"{table}_{i}.parquet"))


def test_stream_staging_in_one_batch_equals_batch_staging(spark, odd_dir, scratch):
    root, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    start_staging_stream(spark, odd_dir, "sales_transactions", root, checkpoint).awaitTermination()
    staged = read_stream_staged(spark, root, "sales_transactions").drop("etl_load_date", "etl_status")
    assert _rows(staged) == _rows(Staged.from_folder(spark, odd_dir).sales)


@pytest.mark.parametrize("keys_epoch", [100, 2])
def test_stream_restart_loses_and_doubles_nothing(spark, odd_dir, scratch, keys_epoch):
    files = os.path.join(scratch, "files")
    os.makedirs(files)
    _split_table(odd_dir, "sales_transactions", files, 5)
    # Uninterrupted: one file per micro-batch.
    full = os.path.join(scratch, "full")
    start_staging_stream(spark, files, "sales_transactions", full, full + "-ck",
                         max_files_per_trigger=1, keys_epoch=keys_epoch).awaitTermination()
    # Interrupted: the first two files, then a restart from the checkpoint sees all four.
    partial_files = os.path.join(scratch, "partial_files")
    os.makedirs(partial_files)
    for i in range(2):
        os.link(os.path.join(files, f"sales_transactions_{i}.parquet"),
                os.path.join(partial_files, f"sales_transactions_{i}.parquet"))
    resumed = os.path.join(scratch, "resumed")
    start_staging_stream(spark, partial_files, "sales_transactions", resumed, resumed + "-ck",
                         max_files_per_trigger=1, keys_epoch=keys_epoch).awaitTermination()
    for i in range(2, 5):
        os.link(os.path.join(files, f"sales_transactions_{i}.parquet"),
                os.path.join(partial_files, f"sales_transactions_{i}.parquet"))
    start_staging_stream(spark, partial_files, "sales_transactions", resumed, resumed + "-ck",
                         max_files_per_trigger=1, keys_epoch=keys_epoch).awaitTermination()
    assert _rows(read_stream_staged(spark, resumed, "sales_transactions")) == \
        _rows(read_stream_staged(spark, full, "sales_transactions"))
    staged = read_stream_staged(spark, full, "sales_transactions")
    quarantined = read_stream_quarantine(spark, full)
    raw = read_raw(spark, odd_dir, "sales_transactions")
    assert staged.count() + quarantined.count() == raw.count()
    assert staged.groupBy("transaction_id").count().where("count > 1").count() == 0


def test_stream_monthly_matches_staged_rows(spark, odd_dir, scratch):
    from dispensary.plans.sales import monthly_sales

    monthly = queries.stream_monthly_sales(spark, odd_dir, root=os.path.join(scratch, "m"))
    assert _rows(monthly) == _rows(monthly_sales(Staged.from_folder(spark, odd_dir).sales))


def test_stream_inventory_merge_matches_batch_merge(spark, odd_dir, scratch):
    files = os.path.join(scratch, "inv")
    os.makedirs(files)
    _split_table(odd_dir, "inventory_levels", files, 3)
    streamed = queries.stream_inventory_merge(spark, files, root=os.path.join(scratch, "cur"),
                                              max_files_per_trigger=1)
    batch = queries.current_inventory(spark, odd_dir)
    assert _rows(streamed) == _rows(batch)


def test_queries_over_a_staging_run_match_queries_over_raw_tables(spark, odd_dir, scratch):
    from dispensary.plans import quality, sales

    queries.refresh_staging(spark, odd_dir, target=scratch)
    run = Staged.from_staging_run(spark, scratch)
    fresh = Staged.from_folder(spark, odd_dir)
    assert _rows(sales.store_revenue_rank(run.sales, run.stores)) == \
        _rows(sales.store_revenue_rank(fresh.sales, fresh.stores))
    counts = quality.validation_counts({t: run.annotated(t) for t in RAW_TABLES}, {t: run.valid(t) for t in RAW_TABLES})
    assert _rows(counts) == _rows(quality.validation_counts(
        {t: fresh.raw(t) for t in RAW_TABLES}, {t: fresh.valid(t) for t in RAW_TABLES}))


def test_audit_append_is_idempotent_per_run(spark, scratch):
    counts = spark.createDataFrame([(t, 3, 2, 1) for t in RAW_TABLES], staging_jobs.COUNTS_SCHEMA)
    assert staging_jobs.latest_run(spark, scratch) is None
    when = staging_jobs.utc_now()
    staging_jobs.append_run_audit(spark, counts, scratch, "r1", when, when)
    history = staging_jobs.append_run_audit(spark, counts, scratch, "r1", when, when)
    assert history.count() == len(RAW_TABLES)
    assert staging_jobs.latest_run(spark, scratch) == "r1"


def test_stream_takes_new_keys_from_the_rows_it_wrote(spark, scratch):
    """Each key is stored once, a missing or rejected one too; later rows with it are duplicates."""
    def batch(*ids):
        known = {"store_name": "Main", "state": "TX", "region": "West"}
        return spark.createDataFrame([(i,) for i in ids], "store_id string").select(
            "store_id", *[F.lit(known.get(f.name)).cast(f.dataType).alias(f.name) for f in validators.STORES.schema if f.name != "store_id"])

    def keys(batch_id):
        return sorted((r.store_id for r in spark.read.parquet(os.path.join(scratch, "seen_keys", "epoch=0", f"batch={batch_id}")).collect()), key=str)

    stage_stream_batch(spark, batch("A", "A", "B", None, None, ""), 0, "store_locations", scratch)
    assert keys(0) == ["", "A", "B", None]
    stage_stream_batch(spark, batch("A", "C", None, ""), 1, "store_locations", scratch)
    assert keys(1) == ["C"]
    rejected = read_stream_quarantine(spark, scratch).where("array_contains(issues, 'DUPLICATE_STORE_ID')")
    assert sorted((r.store_id for r in rejected.collect()), key=str) == ["", "A", "A", None, None]
    assert sorted(r.store_id for r in read_stream_staged(spark, scratch, "store_locations").collect()) == ["A", "B", "C"]
