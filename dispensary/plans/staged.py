"""The staged view of the six raw tables.

``Staged`` validates each raw table once per instance and hands out its valid
rows.  Queries that need a table twice get the same DataFrame, so Spark can
reuse its exchanges.  Nothing is computed until a query's result is used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dispensary.operators import validators
from dispensary.plans.inventory import latest_per_inventory_id
from dispensary.sources.tables import read_raw


class Staged:
    """Raw and staged tables for one clock.

    ``raw`` maps a raw table name to a DataFrame, or is a function that loads
    it by name.
    """

    def __init__(self, raw: Mapping[str, DataFrame] | Callable[[str], DataFrame],
                 as_of: datetime | str | None = None):
        self._load = raw.__getitem__ if isinstance(raw, Mapping) else raw
        self.as_of = as_of
        self._raw: dict[str, DataFrame] = {}
        self._valid: dict[str, DataFrame] = {}
        self._annotated: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str, as_of: datetime | str | None = None) -> "Staged":
        """Raw tables read from ``<source_dir>/<table>.parquet``."""
        return cls(lambda table: read_raw(spark, source_dir, table), as_of)

    @classmethod
    def from_staging_run(cls, spark: SparkSession, target: str, run_id: str | None = None) -> "StagedRun":
        """The tables of a finished staging run (by default the latest), without validating again."""
        return StagedRun(spark, target, run_id)

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = self._load(table)
        return self._raw[table]

    def annotated(self, table: str) -> DataFrame:
        """Every raw row with its ``issues``."""
        if table not in self._annotated:
            self._annotated[table] = validators.validate(
                self.raw(table), validators.SPECS[table], self.as_of)
        return self._annotated[table]

    def valid(self, table: str) -> DataFrame:
        """The rows of ``table`` that pass its validator, columns unchanged."""
        if table not in self._valid:
            self._valid[table] = validators.stage(
                self.raw(table), validators.SPECS[table], self.as_of)
        return self._valid[table]

    def current_inventory(self) -> DataFrame:
        """The latest snapshot of each inventory id among the rows that pass the stock rules."""
        return latest_per_inventory_id(
            validators.passing_rows(self.raw("inventory_levels"), validators.INVENTORY, self.as_of))

    @property
    def stores(self) -> DataFrame:
        return self.valid("store_locations")

    @property
    def products(self) -> DataFrame:
        return self.valid("products")

    @property
    def customers(self) -> DataFrame:
        return self.valid("customers")

    @property
    def sales(self) -> DataFrame:
        return self.valid("sales_transactions")

    @property
    def prescriptions(self) -> DataFrame:
        return self.valid("prescription_fills")

    @property
    def inventory(self) -> DataFrame:
        return self.valid("inventory_levels")


class StagedRun(Staged):
    """Staged and rejected tables read back from a finished staging run.

    Analytic queries over the same data can share one run instead of each
    validating the raw tables again: ``valid`` reads ``stg_<table>`` without
    the load columns and ``annotated`` puts the staged rows (no issues) and
    the rejected rows back together.
    """

    def __init__(self, spark: SparkSession, target: str, run_id: str | None = None):
        from dispensary.jobs import staging

        run_id = run_id or staging.latest_run(spark, target)
        if run_id is None:
            raise FileNotFoundError(f"no finished staging run under {target}")
        self._spark, self._target, self.run_id = spark, target, run_id
        super().__init__(self._annotated_from_run)

    def _annotated_from_run(self, table: str) -> DataFrame:
        from pyspark.sql import functions as F

        valid = self.valid(table).withColumn("issues", F.array().cast("array<string>"))
        return valid.unionByName(self._read("rejected", table))

    def _read(self, kind: str, table: str) -> DataFrame:
        from dispensary.jobs import staging

        reader = staging.read_staged if kind == "stg" else staging.read_rejected
        return reader(self._spark, self._target, table, self.run_id)

    def raw(self, table: str) -> DataFrame:
        raise NotImplementedError("a staging run keeps staged and rejected rows, not the raw tables")

    def annotated(self, table: str) -> DataFrame:
        if table not in self._annotated:
            self._annotated[table] = self._annotated_from_run(table)
        return self._annotated[table]

    def valid(self, table: str) -> DataFrame:
        if table not in self._valid:
            self._valid[table] = self._read("stg", table).drop("etl_load_date", "etl_status")
        return self._valid[table]
