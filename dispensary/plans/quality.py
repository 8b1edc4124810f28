"""Data-quality reports: validation counts, rule failures, orphans, formats, flags, totals.

These read the raw or the staged tables.  Counting is done with partial aggregation before any shuffle;
orphan detection aggregates the child column to distinct values before the
anti-join with the parent keys, so a hot reference value is one row.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.operators.rules import check_flag, check_id_format, issues_column
from dispensary.operators.validation_sql import STAGED_VIEWS_SQL, VALIDATE_SQL
from dispensary.operators.validators import SPECS
from dispensary.schemas import GUEST, RAW_TABLES

# (child table, child column, parent table, parent key) of every reference between tables.
RELATIONSHIPS = (
    ("sales_transactions", "store_id", "store_locations", "store_id"),
    ("prescription_fills", "store_id", "store_locations", "store_id"),
    ("inventory_levels", "store_id", "store_locations", "store_id"),
    ("customers", "preferred_store", "store_locations", "store_id"),
    ("sales_transactions", "product_id", "products", "product_id"),
    ("inventory_levels", "product_id", "products", "product_id"),
    ("sales_transactions", "customer_id", "customers", "customer_id"),
    ("prescription_fills", "customer_id", "customers", "customer_id"),
)

# (table, id column, prefix, length) of the business-key formats.
ID_FORMATS = (
    ("store_locations", "store_id", "STR", 7),
    ("products", "product_id", "PRD", 7),
    ("customers", "customer_id", "CUST", 9),
    ("prescription_fills", "rx_id", "RX", 9),
)

# (table, column) of the Y/N flags.
FLAG_COLUMNS = (
    ("prescription_fills", "generic_flag"),
    ("customers", "loyalty_member"),
)


def _n() -> Column:
    return F.count(F.lit(1))


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def validation_counts(raw: Mapping[str, DataFrame], valid: Mapping[str, DataFrame]) -> DataFrame:
    """Extracted, valid and rejected rows per raw table, plus a ``TOTAL`` row.

    All tables feed one rollup aggregation; each raw and each valid row counts
    once, partially aggregated before the shuffle.  A row that counts for
    nothing stands for each table, so that empty ones are reported too.
    """
    tables = [t for t in RAW_TABLES if t in raw]
    rows = [df[t].select(F.lit(t).alias("table_name"), F.lit(extracted).alias("extracted"), F.lit(1 - extracted).alias("valid"))
            for t in tables for df, extracted in ((raw, 1), (valid, 0))]
    names = rows[0].sparkSession.createDataFrame([(t, 0, 0) for t in tables], "table_name string, extracted int, valid int")
    counts = _stack([*rows, names]).rollup("table_name").agg(
        F.sum("extracted").alias("extracted"), F.sum("valid").alias("valid"))
    order = F.when(F.col("table_name").isNull(), len(RAW_TABLES))
    for i, t in enumerate(RAW_TABLES):
        order = order.when(F.col("table_name") == t, i)
    return (
        counts.select(F.coalesce("table_name", F.lit("TOTAL")).alias("table_name"), "extracted", "valid",
                      (F.col("extracted") - F.col("valid")).alias("rejected"), order.alias("_order"))
        .orderBy("_order").drop("_order")
    )


def issue_code_counts(raw: Mapping[str, DataFrame], as_of: datetime | str | None = None) -> DataFrame:
    """Per table and rule that fails at least once: failing rows and distinct offending values.

    ``rule`` is the code up to its first ``:``.  Codes are counted per exact
    text first, so the distinct values of a rule are the distinct texts.  All
    codes but that of repeated keys depend on the row alone; rows with a
    repeated key are those beyond the number of keys.  So no row is shuffled.
    """
    frames = []
    for table in [t for t in RAW_TABLES if t in raw]:
        spec, name = SPECS[table], F.lit(table).alias("table_name")
        codes = raw[table].select(name, F.explode(issues_column(spec.row_rules(as_of))).alias("code"))
        per_key = raw[table].groupBy(spec.key).agg(_n().alias("n"))
        repeats = per_key.agg(F.sum(F.col("n") - 1).alias("n")).where("n > 0")
        frames += [codes.groupBy("table_name", "code").agg(_n().alias("n")),
                   repeats.select(name, F.lit(spec.duplicate_code).alias("code"), "n")]
    return _stack(frames).groupBy("table_name", F.substring_index("code", ":", 1).alias("rule")).agg(
        F.sum("n").cast("long").alias("failed_rows"), _n().alias("distinct_values"))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, key: str,
                      exempt: tuple[str, ...] = ()) -> DataFrame:
    """Values of ``child.column`` with no match in ``parent.key``, with their row counts.

    NULL references and the ``exempt`` values pass; matching is exact.  The
    child column is reduced to distinct values (partially aggregated) before
    the anti-join, so a value referenced by many rows is one row here.
    """
    refs = child.where(F.col(column).isNotNull())
    if exempt:
        refs = refs.where(~F.col(column).isin(list(exempt)))
    values = refs.groupBy(F.col(column).alias("orphan_value")).agg(_n().alias("orphan_rows"))
    parents = parent.select(F.col(key).alias("orphan_value")).distinct()
    return values.join(parents, "orphan_value", "left_anti")


def _tagged(df: DataFrame, tagged_columns: list[tuple[int, str]]) -> DataFrame:
    """``(rel, value)`` rows: each listed column of ``df`` tagged with its relationship number."""
    pairs = F.explode(F.array(*[F.struct(F.lit(rel).alias("rel"), F.col(c).alias("value"))
                                for rel, c in tagged_columns]))
    return df.select(pairs.alias("p")).select("p.rel", "p.value")


def orphan_references(staged: Mapping[str, DataFrame], guest: str = GUEST) -> DataFrame:
    """Staged child rows whose reference matches no staged parent row, per value.

    NULL references and the sales sentinel ``guest`` are exempt; matching is
    exact.  Each child table is read once for all of its references and each
    parent table once for all relationships that point at it: references
    become (relationship, value) pairs, counted with partial aggregation and
    anti-joined with the tagged parent keys.
    """
    by_child: dict[str, list[tuple[int, str]]] = {}
    by_parent: dict[str, list[tuple[int, str]]] = {}
    for rel, (child, column, parent, key) in enumerate(RELATIONSHIPS):
        by_child.setdefault(child, []).append((rel, column))
        by_parent.setdefault(parent, []).append((rel, key))
    refs = _stack([_tagged(staged[child], cols) for child, cols in by_child.items()])
    exempt_rel = [rel for rel, (child, column, _, _) in enumerate(RELATIONSHIPS)
                  if (child, column) == ("sales_transactions", "customer_id")]
    refs = refs.where(F.col("value").isNotNull() & ~(F.col("rel").isin(exempt_rel) & (F.col("value") == guest)))
    counted = refs.groupBy("rel", "value").agg(_n().alias("orphan_rows"))
    parents = _stack([_tagged(staged[parent], keys) for parent, keys in by_parent.items()]).distinct()
    orphans = counted.join(parents, ["rel", "value"], "left_anti")
    child_of = F.element_at(F.array(*[F.lit(r[0]) for r in RELATIONSHIPS]), F.col("rel") + 1)
    column_of = F.element_at(F.array(*[F.lit(r[1]) for r in RELATIONSHIPS]), F.col("rel") + 1)
    return orphans.select(child_of.alias("child_table"), column_of.alias("child_column"),
                          F.col("value").alias("orphan_value"), "orphan_rows")


def id_format_audit(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Raw ids that break their table's prefix-and-length format, with their row counts."""
    frames = []
    for table, column, prefix, length in ID_FORMATS:
        bad = raw[table].where(check_id_format(column, prefix, length, "").fired())
        frames.append(bad.groupBy(F.col(column).alias("id_value")).agg(_n().alias("rows"))
                      .select(F.lit(table).alias("table_name"), "id_value", "rows"))
    return _stack(frames)


def flag_value_audit(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Raw values of the Y/N flags that are neither Y nor N (NULL included), with row counts."""
    frames = []
    for table, column in FLAG_COLUMNS:
        bad = raw[table].where(check_flag(column, "").fired())
        frames.append(bad.groupBy(F.col(column).alias("flag_value")).agg(_n().alias("rows"))
                      .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                              "flag_value", "rows"))
    return _stack(frames)


def expected_sale_total(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """``quantity × unit_price × (1 − discount)`` exactly, half-up to the cent; NULL discount is 0."""
    exact = quantity.cast("decimal(10,0)") * unit_price * (F.lit(1) - F.coalesce(discount, F.lit(0)))
    return F.round(exact, 2).cast("decimal(20,2)")


def sale_total_reconciliation(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per staged sale: recomputed total against the stored one, and price against the catalog."""
    expected = expected_sale_total(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))
    catalog = products.select("product_id", F.col("unit_price").alias("catalog_unit_price"))
    return sales.join(catalog, "product_id", "left").select(
        "transaction_id", "quantity", "unit_price", "discount_pct", "total_amount",
        expected.alias("expected_total"),
        (expected == F.col("total_amount")).alias("total_matches"),
        "catalog_unit_price",
        (F.col("unit_price") == F.col("catalog_unit_price")).alias("price_matches_catalog"),
    )


def rejected_rows_by_store(annotated: Mapping[str, DataFrame]) -> DataFrame:
    """Rejected sales, fills and inventory rows per store, table and rule.

    Tells store managers which of their systems send bad rows.  ``store_id``
    is the raw value (NULL and ``''`` included); a row with several codes
    counts once under each rule.
    """
    codes = _stack([
        annotated[t].select(F.lit(t).alias("table_name"), "store_id", F.explode("issues").alias("code"))
        for t in ("sales_transactions", "prescription_fills", "inventory_levels") if t in annotated
    ])
    return codes.groupBy("store_id", "table_name", F.substring_index("code", ":", 1).alias("rule")).agg(
        _n().alias("rejected_rows"))


# Reference SQL (DuckDB, over the raw tables registered under their names).

VALIDATION_COUNTS_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT {i} AS o, '{t}' AS table_name, count(*) AS extracted, count(*) FILTER (WHERE len(issues) = 0) AS valid "
    f"FROM ({VALIDATE_SQL[t]})" for i, t in enumerate(RAW_TABLES)) + """)
SELECT table_name, extracted, valid, extracted - valid AS rejected FROM (
  SELECT o, table_name, extracted, valid FROM c
  UNION ALL SELECT 99, 'TOTAL', sum(extracted), sum(valid) FROM c) ORDER BY o
"""

ISSUE_CODE_COUNTS_SQL = "WITH codes AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, unnest(issues) AS code FROM ({VALIDATE_SQL[t]})" for t in RAW_TABLES) + """)
SELECT table_name, split_part(code, ':', 1) AS rule, count(*) AS failed_rows,
       count(DISTINCT code) AS distinct_values
FROM codes GROUP BY ALL
"""

ORPHAN_REFERENCES_SQL = f"WITH {STAGED_VIEWS_SQL} " + " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{column}' AS child_column, c.{column} AS orphan_value, "
    f"count(*) AS orphan_rows FROM stg_{child} c WHERE c.{column} IS NOT NULL "
    + ("AND c.customer_id <> 'GUEST' " if (child, column) == ("sales_transactions", "customer_id") else "")
    + f"AND NOT EXISTS (SELECT 1 FROM stg_{parent} p WHERE p.{key} = c.{column}) GROUP BY c.{column}"
    for child, column, parent, key in RELATIONSHIPS)

ID_FORMAT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {c} AS id_value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND NOT (starts_with({c}, '{p}') AND length({c}) = {n}) GROUP BY {c}"
    for t, c, p, n in ID_FORMATS)

FLAG_VALUE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS flag_value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NULL OR {c} NOT IN ('Y', 'N') GROUP BY {c}"
    for t, c in FLAG_COLUMNS)

SALE_TOTAL_RECONCILIATION_SQL = f"""WITH {STAGED_VIEWS_SQL}, e AS (
  SELECT s.*, CAST(round(CAST(s.quantity AS DECIMAL(10,0)) * s.unit_price * (1 - coalesce(s.discount_pct, 0)), 2)
                   AS DECIMAL(20,2)) AS expected_total, p.unit_price AS catalog_unit_price
  FROM stg_sales_transactions s LEFT JOIN stg_products p ON s.product_id = p.product_id)
SELECT transaction_id, quantity, unit_price, discount_pct, total_amount, expected_total,
       expected_total = total_amount AS total_matches, catalog_unit_price,
       unit_price = catalog_unit_price AS price_matches_catalog
FROM e
"""

REJECTED_ROWS_BY_STORE_SQL = "WITH codes AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, store_id, unnest(issues) AS code FROM ({VALIDATE_SQL[t]})"
    for t in ("sales_transactions", "prescription_fills", "inventory_levels")) + """)
SELECT store_id, table_name, split_part(code, ':', 1) AS rule, count(*) AS rejected_rows
FROM codes GROUP BY ALL
"""
