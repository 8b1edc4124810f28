"""Named queries over a folder of raw tables.

Each function takes a Spark session and a folder holding the six raw tables
as ``<table>.parquet``, validates the tables it needs with the default clock
(or ``as_of``), and returns the query's lazy DataFrame.  They are the entry
points a scheduler or notebook calls; the DataFrame-level functions they use
live in ``dispensary.plans`` and ``dispensary.operators`` and can be applied
to tables from any source.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dispensary.operators import validators
from dispensary.plans import arrivals as arrival_plans
from dispensary.plans import baskets as basket_plans
from dispensary.plans import inventory as inventory_plans
from dispensary.plans import pharmacy as pharmacy_plans
from dispensary.plans import profile as profile_plans
from dispensary.plans import purchasing as purchasing_plans
from dispensary.plans import quality as quality_plans
from dispensary.plans import research as research_plans
from dispensary.plans import sales as sales_plans
from dispensary.plans import stores as store_plans
from dispensary.plans import therapy as therapy_plans
from dispensary.plans import tills as till_plans
from dispensary.plans import transfers as transfer_plans
from dispensary.plans.staged import Staged
from dispensary.schemas import ARRIVALS, RAW_TABLES
from dispensary.sources.tables import conform_schema, read_raw, scan_table, table_path

Clock = datetime | str | None


def _staged(spark: SparkSession, source_dir: str, as_of: Clock) -> Staged:
    """Staged tables from ``source_dir``."""
    return Staged.from_folder(spark, source_dir, as_of)


# Validation

def validate_stores(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Every raw store row with the codes of the store rules it fails."""
    return validators.validate_stores(read_raw(spark, source_dir, "store_locations"), as_of)


def validate_products(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Every raw product row with the codes of the catalog rules it fails."""
    return validators.validate_products(read_raw(spark, source_dir, "products"), as_of)


def validate_customers(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Every raw customer row with the codes of the customer rules it fails."""
    return validators.validate_customers(read_raw(spark, source_dir, "customers"), as_of)


def validate_sales(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Every raw sale row with the codes of the sale rules it fails."""
    return validators.validate_sales(read_raw(spark, source_dir, "sales_transactions"), as_of)


def validate_prescriptions(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Every raw fill with the codes of the fill rules it fails."""
    return validators.validate_prescriptions(read_raw(spark, source_dir, "prescription_fills"), as_of)


def validate_inventory(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Every raw inventory row with the codes of the stock rules it fails."""
    return validators.validate_inventory(read_raw(spark, source_dir, "inventory_levels"), as_of)


def validation_counts(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Extracted, valid and rejected rows per raw table and in total."""
    st = _staged(spark, source_dir, as_of)
    return quality_plans.validation_counts({t: st.raw(t) for t in RAW_TABLES}, {t: st.valid(t) for t in RAW_TABLES})


def issue_code_counts(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Failing rows and distinct offending values per table and rule."""
    return quality_plans.issue_code_counts({t: read_raw(spark, source_dir, t) for t in RAW_TABLES}, as_of)


def orphan_references(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Staged references to stores, products or customers that are not staged."""
    st = _staged(spark, source_dir, as_of)
    return quality_plans.orphan_references({t: st.valid(t) for t in RAW_TABLES})


def id_format_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ids that break the business-key format of their table."""
    return quality_plans.id_format_audit(
        {t: read_raw(spark, source_dir, t) for t in ("store_locations", "products", "customers",
                                                     "prescription_fills")})


def flag_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw Y/N flag values that are neither Y nor N."""
    return quality_plans.flag_value_audit(
        {t: read_raw(spark, source_dir, t) for t in ("prescription_fills", "customers")})


def sale_total_reconciliation(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Staged sales with recomputed totals and catalog prices."""
    st = _staged(spark, source_dir, as_of)
    return quality_plans.sale_total_reconciliation(st.sales, st.products)


# Sales

def store_revenue_rank(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Stores ranked by staged sales revenue."""
    st = _staged(spark, source_dir, as_of)
    return sales_plans.store_revenue_rank(st.sales, st.stores)


def store_rank_in_region(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Store revenue ranks within each region."""
    st = _staged(spark, source_dir, as_of)
    return sales_plans.store_rank_in_region(st.sales, st.stores)


def monthly_sales_trend(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Monthly revenue with running total and month-over-month change."""
    return sales_plans.monthly_sales_trend(_staged(spark, source_dir, as_of).sales)


def top_categories(spark: SparkSession, source_dir: str, as_of: Clock = None, k: int = 5) -> DataFrame:
    """The top product categories by revenue."""
    st = _staged(spark, source_dir, as_of)
    return sales_plans.top_categories(st.sales, st.products, k)


def payment_mix(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Transactions, revenue and share per payment method."""
    return sales_plans.payment_mix(_staged(spark, source_dir, as_of).sales)


def sales_by_store(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Dashboard extract of sales per store."""
    st = _staged(spark, source_dir, as_of)
    return sales_plans.sales_by_store(st.sales, st.stores)


def monthly_sales(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Dashboard extract of sales per month."""
    return sales_plans.monthly_sales(_staged(spark, source_dir, as_of).sales)


def revenue_by_state(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Revenue per state of the selling store."""
    st = _staged(spark, source_dir, as_of)
    return sales_plans.revenue_by_state(st.sales, st.stores)


def report_top_stores(spark: SparkSession, source_dir: str, as_of: Clock = None, k: int = 5) -> DataFrame:
    """Console report of the highest-revenue stores."""
    st = _staged(spark, source_dir, as_of)
    return sales_plans.report_top_stores(st.sales, st.stores, k)


def headline_kpis(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Total revenue and total prescriptions."""
    st = _staged(spark, source_dir, as_of)
    return sales_plans.headline_kpis(st.sales, st.prescriptions)


# Pharmacy

def top_drugs(spark: SparkSession, source_dir: str, as_of: Clock = None, k: int = 10) -> DataFrame:
    """The most dispensed drugs."""
    return pharmacy_plans.top_drugs(_staged(spark, source_dir, as_of).prescriptions, k)


def generic_fill_rate(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Generic against brand-name fills."""
    return pharmacy_plans.generic_fill_rate(_staged(spark, source_dir, as_of).prescriptions)


def insurer_rank(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Insurers ranked by claims."""
    return pharmacy_plans.insurer_rank(_staged(spark, source_dir, as_of).prescriptions)


def monthly_prescriptions(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Monthly fills, generic and brand, with a running retail total."""
    return pharmacy_plans.monthly_prescriptions(_staged(spark, source_dir, as_of).prescriptions)


def prescription_status_mix(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Fills and share per status."""
    return pharmacy_plans.prescription_status_mix(_staged(spark, source_dir, as_of).prescriptions)


def prescription_by_drug(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Dashboard extract of fills per drug."""
    return pharmacy_plans.prescription_by_drug(_staged(spark, source_dir, as_of).prescriptions)


def insurance_analysis(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Dashboard extract of claims per insurer."""
    return pharmacy_plans.insurance_analysis(_staged(spark, source_dir, as_of).prescriptions)


def insurer_claim_share(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Each insurer's share of claims."""
    return pharmacy_plans.insurer_claim_share(_staged(spark, source_dir, as_of).prescriptions)


def report_generic_rate(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Console report of fills by drug type."""
    return pharmacy_plans.report_generic_rate(_staged(spark, source_dir, as_of).prescriptions)


def prescription_insurance_split(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Stored insurer shares checked against retail − copay."""
    return pharmacy_plans.prescription_insurance_split(_staged(spark, source_dir, as_of).prescriptions)


def refill_adherence(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Proportion of days covered by refills per customer and drug."""
    return pharmacy_plans.refill_adherence(_staged(spark, source_dir, as_of).prescriptions)


def rejected_rows_by_store(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Rejected sales, fills and inventory rows per store and rule."""
    st = _staged(spark, source_dir, as_of)
    return quality_plans.rejected_rows_by_store({
        t: st.annotated(t) for t in ("sales_transactions", "prescription_fills", "inventory_levels")})


def insurer_copay_trend(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Monthly copay and insurer share per insurer."""
    return pharmacy_plans.insurer_copay_trend(_staged(spark, source_dir, as_of).prescriptions)


def category_stock_turnover(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Stock on hand against 30-day sales per store and category."""
    st = _staged(spark, source_dir, as_of)
    return inventory_plans.category_stock_turnover(st.current_inventory(), st.products)


def refill_gap_analysis(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Days between refills against the previous fill's supply."""
    return pharmacy_plans.refill_gaps(_staged(spark, source_dir, as_of).prescriptions)


# Inventory

def stockout_by_store(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Stockouts and low stock per store."""
    st = _staged(spark, source_dir, as_of)
    return inventory_plans.stockout_by_store(st.inventory, st.stores)


def stockout_by_region(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Regions ranked by stockout rate."""
    st = _staged(spark, source_dir, as_of)
    return inventory_plans.stockout_by_region(st.inventory, st.stores)


def report_region_stockouts(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Console report of stockouts per region."""
    st = _staged(spark, source_dir, as_of)
    return inventory_plans.report_region_stockouts(st.inventory, st.stores)


def reorder_alerts(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Out-of-stock and low-stock products with stock cover."""
    st = _staged(spark, source_dir, as_of)
    return inventory_plans.reorder_alerts(st.inventory, st.products)


def inventory_status(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Dashboard extract of every staged inventory row with names."""
    st = _staged(spark, source_dir, as_of)
    return inventory_plans.inventory_status(st.inventory, st.stores, st.products)


def inventory_stock_flags(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Recomputed stock flags against the stored ones."""
    return inventory_plans.inventory_stock_flags(_staged(spark, source_dir, as_of).inventory)


def store_product_grid(spark: SparkSession, source_dir: str, as_of: Clock = None,
                       snapshot_date: str = "2024-12-31") -> DataFrame:
    """Every staged store paired with every staged product."""
    st = _staged(spark, source_dir, as_of)
    return inventory_plans.store_product_grid(st.stores, st.products, snapshot_date)


# Customers and stores


def store_scorecard(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Sales, fills and stock health per staged store."""
    st = _staged(spark, source_dir, as_of)
    return store_plans.store_scorecard(st.stores, st.sales, st.prescriptions, st.inventory)


def current_inventory(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """The latest snapshot per inventory id among rows whose only issue is a repeated id."""
    st = _staged(spark, source_dir, as_of)
    return st.current_inventory()


# Jobs: these write their outputs; where the caller gives no location they
# go to a new folder under the session's spark.checkpoint.dir.

def refresh_staging(spark: SparkSession, source_dir: str, target: str | None = None, as_of: Clock = None,
                    run_id: str | None = None) -> DataFrame:
    """Stage the six raw tables as a new run; returns per-table extracted, valid and rejected counts."""
    from dispensary.jobs.staging import refresh_staging as run
    from dispensary.session import scratch_folder

    target = target or scratch_folder(spark, "staging")
    return run(spark, lambda table: read_raw(spark, source_dir, table), target, as_of, run_id)


def append_run_audit(spark: SparkSession, source_dir: str, target: str | None = None, as_of: Clock = None,
                     run_id: str | None = None) -> DataFrame:
    """Run a staging refresh and return the audit history it appended to."""
    from dispensary.jobs.staging import read_audit
    from dispensary.session import scratch_folder

    target = target or scratch_folder(spark, "staging")
    refresh_staging(spark, source_dir, target, as_of, run_id)
    return read_audit(spark, target)


def current_inventory_merge(spark: SparkSession, source_dir: str, table_root: str | None = None,
                            as_of: Clock = None) -> DataFrame:
    """Upsert the raw inventory rows into the current-inventory table; returns the table."""
    from dispensary.jobs.inventory import merge_current_inventory
    from dispensary.session import scratch_folder

    table_root = table_root or scratch_folder(spark, "current_inventory")
    st = _staged(spark, source_dir, as_of)
    return merge_current_inventory(spark, st.current_inventory(), table_root)


# Streams: run until the files present are consumed, then return the result.

def _run_stream(start, spark: SparkSession, purpose: str, root: str | None, checkpoint: str | None):
    from dispensary.session import scratch_folder

    root = root or scratch_folder(spark, purpose)
    checkpoint = checkpoint or root + "-checkpoint"
    query = start(root, checkpoint)
    query.awaitTermination()
    return root


def stream_sales_staging(spark: SparkSession, source_dir: str, root: str | None = None,
                         checkpoint: str | None = None, as_of: Clock = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage arriving sales as a stream; returns the staged rows once the available files are done."""
    from dispensary.streaming.staging import read_stream_staged, start_staging_stream

    root = _run_stream(lambda r, c: start_staging_stream(
        spark, source_dir, "sales_transactions", r, c, as_of, max_files_per_trigger=max_files_per_trigger),
        spark, "stream_sales", root, checkpoint)
    return read_stream_staged(spark, root, "sales_transactions")


def stream_prescription_staging(spark: SparkSession, source_dir: str, root: str | None = None,
                                checkpoint: str | None = None, as_of: Clock = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage arriving fills as a stream; returns the staged rows once the available files are done."""
    from dispensary.streaming.staging import read_stream_staged, start_staging_stream

    root = _run_stream(lambda r, c: start_staging_stream(
        spark, source_dir, "prescription_fills", r, c, as_of, max_files_per_trigger=max_files_per_trigger),
        spark, "stream_prescriptions", root, checkpoint)
    return read_stream_staged(spark, root, "prescription_fills")


def stream_monthly_sales(spark: SparkSession, source_dir: str, root: str | None = None,
                         checkpoint: str | None = None, as_of: Clock = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly sales totals kept current from the sales stream."""
    from dispensary.streaming.staging import read_stream_monthly, start_staging_stream

    root = _run_stream(lambda r, c: start_staging_stream(
        spark, source_dir, "sales_transactions", r, c, as_of, max_files_per_trigger=max_files_per_trigger,
        with_monthly=True), spark, "stream_monthly", root, checkpoint)
    return read_stream_monthly(spark, root)


def stream_inventory_merge(spark: SparkSession, source_dir: str, root: str | None = None,
                           checkpoint: str | None = None, as_of: Clock = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The current-inventory table kept up to date from the inventory stream."""
    from dispensary.jobs.inventory import read_current_inventory
    from dispensary.streaming.inventory import start_inventory_merge_stream

    root = _run_stream(lambda r, c: start_inventory_merge_stream(
        spark, source_dir, r, c, as_of, max_files_per_trigger=max_files_per_trigger),
        spark, "stream_inventory", root, checkpoint)
    return read_current_inventory(spark, root)


def late_sales_report(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Sales that arrived after later-dated sales of their store, per store and month, to reopen closed months knowingly."""
    arrivals = conform_schema(scan_table(spark, table_path(source_dir, "sales_arrivals")), ARRIVALS)
    return arrival_plans.late_sales_report(_staged(spark, source_dir, as_of).sales, arrivals)


def stock_transfer_plan(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Spare stock to move to stores of the same region that have run out, before anything is reordered."""
    st = _staged(spark, source_dir, as_of)
    return transfer_plans.stock_transfer_plan(st.current_inventory(), st.stores)


def product_affinity(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """How often customers buy two products on the same day, compared with chance."""
    st = _staged(spark, source_dir, as_of)
    return basket_plans.product_affinity(st.sales, st.customers)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, distinct values and range of every column of the raw tables."""
    return profile_plans.column_profile({table: read_raw(spark, source_dir, table) for table in RAW_TABLES})


def repair_rejected_rows(spark: SparkSession, source_dir: str, target: str | None = None, as_of: Clock = None,
                         run_id: str | None = None) -> DataFrame:
    """Stage the raw tables as a new run that recovers rows with misspelt case or white space; returns counts per table."""
    from dispensary.jobs.staging import repair_rejected_rows as run
    from dispensary.session import scratch_folder

    return run(spark, lambda t: read_raw(spark, source_dir, t), target or scratch_folder(spark, "staging"), as_of, run_id)


def supplier_purchase_orders(spark: SparkSession, source_dir: str, target: str | None = None, as_of: Clock = None) -> DataFrame:
    """Orders for low and empty stock, written as CSV with a folder for each supplier; returns all of them."""
    from dispensary.session import scratch_folder
    from dispensary.sources.files import export_csv_by, read_csv_by

    st = _staged(spark, source_dir, as_of)
    orders = purchasing_plans.supplier_purchase_orders(st.current_inventory(), st.products)
    target = target or scratch_folder(spark, "purchase_orders")
    export_csv_by(orders, target, "supplier_id")
    return read_csv_by(spark, target, orders.schema)


def gross_margin(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """What sales leave after the catalog cost of the goods, per store and category."""
    st = _staged(spark, source_dir, as_of)
    return sales_plans.gross_margin(st.sales, st.products)


def refill_reminders(spark: SparkSession, source_dir: str, as_of: Clock = None, horizon_days: int = 7) -> DataFrame:
    """Patients whose supply of a drug runs out within a week, to remind them."""
    return pharmacy_plans.refill_reminders(_staged(spark, source_dir, as_of).prescriptions, as_of, horizon_days)


def therapy_overlap(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """Patients supplied with two drugs for one condition at the same time, for a pharmacist to check."""
    return therapy_plans.therapy_overlap(_staged(spark, source_dir, as_of).prescriptions)


def unusual_store_days(spark: SparkSession, source_dir: str, as_of: Clock = None, factor: float = 2.0) -> DataFrame:
    """Days on which a store sent far fewer or far more sales than usual, to chase lost or doubled data."""
    return till_plans.unusual_store_days(read_raw(spark, source_dir, "sales_transactions"), as_of, factor)


def units_sold_check(spark: SparkSession, source_dir: str, as_of: Clock = None) -> DataFrame:
    """The 30-day sales that the stock system reports against those of the tills."""
    st = _staged(spark, source_dir, as_of)
    return till_plans.units_sold_check(st.current_inventory(), st.sales)


def deidentified_fills(spark: SparkSession, source_dir: str, as_of: Clock = None, k: int = 11,
                       secret: bytes | None = None) -> DataFrame:
    """Fills for outside research, without ids or dates and with no patient who stands out."""
    st = _staged(spark, source_dir, as_of)
    return research_plans.deidentified_fills(st.prescriptions, st.customers, as_of, k, secret)
