"""The warehouse: raw feeds plus lazily derived facts, shared by every report.

A ``Warehouse`` holds named DataFrames and the reporting date. Derived tables
are built on first use and memoised on the instance, so every report in one
plan reuses the same logical sub-plans (Spark then reuses their exchanges).
Nothing is collected and nothing is computed until an action runs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from claimflow import policy
from claimflow.operators import derive
from claimflow.sources.feeds import MissingTablesError, dataset_path, read_table
from claimflow.sources.schemas import OPTIONAL_TABLES
from claimflow.sources.schemas import RAW_TABLES


def as_date(d: _dt.date | str | None, default: _dt.date) -> _dt.date:
    if d is None:
        return default
    if isinstance(d, str):
        return _dt.date.fromisoformat(d)
    return d


class LazyTables(dict):
    """Raw tables by name, each read (with its declared schema) on first use."""

    def __init__(self, spark: SparkSession, paths: dict[str, str], fmt: str):
        super().__init__()
        self._spark, self._paths, self._fmt = spark, dict(paths), fmt

    def __contains__(self, name) -> bool:
        return name in self._paths or super().__contains__(name)

    def __missing__(self, name: str) -> DataFrame:
        if name not in self._paths:
            raise KeyError(name)
        df = read_table(self._spark, self._paths[name], name, self._fmt)
        self[name] = df
        return df

    def get(self, name, default=None):
        return self[name] if name in self else default

    def keys(self):
        return list(self._paths)

    def __iter__(self):
        return iter(self._paths)

    def copy_with(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        merged = {name: self[name] for name in self._paths}
        merged.update(tables)
        return merged


class Warehouse:
    """Raw tables by name, the reporting date and memoised derived tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables: dict[str, DataFrame],
        as_of: _dt.date | str | None = None,
        start: _dt.date | str | None = None,
    ):
        self.spark = spark
        self.raw = tables if isinstance(tables, LazyTables) else dict(tables)
        self.as_of = as_date(as_of, policy.DEFAULT_AS_OF)
        self.start = as_date(start, policy.DEFAULT_START)
        self._memo: dict[str, DataFrame] = {}
        self._persisted: list[DataFrame] = []

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        as_of: _dt.date | str | None = None,
        start: _dt.date | str | None = None,
        fmt: str = "parquet",
        names: tuple[str, ...] = RAW_TABLES,
    ) -> Warehouse:
        paths, missing = {}, []
        for name in names:
            path = dataset_path(spark, folder, name, fmt)
            if path is not None:
                paths[name] = path
            elif name not in OPTIONAL_TABLES:
                missing.append(name)
        if missing:
            raise MissingTablesError(missing, folder)
        return cls(spark, LazyTables(spark, paths, fmt), as_of=as_of, start=start)

    def materialize(self, *keys: str) -> Warehouse:
        """Write derived tables once as Parquet below the checkpoint folder and read them back.

        Jobs that combine many reports call this so every branch of their plan
        reads the stored rows (with column pruning and filter push-down) instead
        of re-deriving them, and a lost executor only re-reads files instead of
        replaying the lineage.
        """
        from claimflow.session import work_dir

        root = work_dir(self.spark, "stored-facts")
        for key in keys:
            df = self._memo[key] if key in self._memo else getattr(self, key)
            path = f"{root}/{key}"
            df.write.mode("errorifexists").parquet(path)
            self._memo[key] = self.spark.read.parquet(path)
        return self

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        """A new warehouse with some raw tables replaced (derived tables rebuilt)."""
        if isinstance(self.raw, LazyTables):
            merged = self.raw.copy_with(tables)
        else:
            merged = dict(self.raw)
            merged.update(tables)
        return Warehouse(self.spark, merged, as_of=self.as_of, start=self.start)

    def with_derived(self, **tables: DataFrame) -> Warehouse:
        """The same warehouse with some derived tables given, such as those stored by a refresh."""
        ready = self.with_as_of(self.as_of)
        ready._memo.update(self._memo, **tables)
        return ready

    def with_as_of(self, as_of) -> Warehouse:
        return Warehouse(self.spark, self.raw, as_of=as_of, start=self.start)

    def table(self, name: str) -> DataFrame:
        if name not in self.raw:
            raise KeyError(f"table {name!r} is not loaded")
        return self.raw[name]

    def has(self, name: str) -> bool:
        return name in self.raw

    def memo(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def persist(self, *keys: str) -> None:
        """Opt-in materialisation of derived tables that many reports read."""
        for key in keys:
            df = getattr(self, key).persist(StorageLevel.MEMORY_AND_DISK)
            self._memo[key] = df
            self._persisted.append(df)

    def release(self) -> None:
        """Unpersist every cached intermediate this warehouse created."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # Raw tables ---------------------------------------------------------
    @property
    def payers(self) -> DataFrame:
        return self.table("payers")

    @property
    def payer_terms(self) -> DataFrame:
        return self.table("payer_terms")

    @property
    def facilities(self) -> DataFrame:
        return self.table("facilities")

    @property
    def denial_reasons(self) -> DataFrame:
        return self.table("denial_reasons")

    @property
    def service_lines(self) -> DataFrame:
        return self.table("service_lines")

    @property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @property
    def tasks(self) -> DataFrame | None:
        """Follow-up tasks as given; None when the feed is absent."""
        return self.raw.get("followup_tasks")

    # Derived tables -----------------------------------------------------
    @property
    def current_claims(self) -> DataFrame:
        return self.memo("current_claims", lambda: derive.current_claims(self.table("claims")))

    @property
    def claim_base(self) -> DataFrame:
        """Claims submitted by as_of with allowed amount and pre-appeal flags."""
        return self.memo(
            "claim_base",
            lambda: derive.claim_base(self.current_claims, self.payer_terms, self.as_of),
        )

    @property
    def financials(self) -> DataFrame:
        return self.memo("financials", lambda: derive.claim_financials(self.claim_base))

    @property
    def claims_with_notice(self) -> DataFrame:
        return self.memo(
            "claims_with_notice",
            lambda: derive.claims_with_notice(self.claim_base, self.table("denial_notices")),
        )

    @property
    def posted(self) -> DataFrame:
        """Claims with outcomes posted and their denial record as ``_r_`` columns."""
        return self.memo("posted", lambda: derive.posted_claims(self.claims_with_notice, self.as_of))

    @property
    def denial_facts(self) -> DataFrame:
        """Denial records without their business key (enough for most reports)."""
        return self.memo("denial_facts", lambda: derive.denial_facts(self.posted))

    @property
    def denied_claims(self) -> DataFrame:
        """Denial records with the columns of their claim, for reports on both."""
        return self.memo("denied_claims", lambda: derive.denied_claims(self.posted))

    @property
    def denials(self) -> DataFrame:
        return self.memo("denials", lambda: derive.denial_records(self.denial_facts))

    @property
    def claims(self) -> DataFrame:
        """The warehouse claims fact, appeal outcomes posted."""
        return self.memo(
            "claims", lambda: derive.warehouse_claims(self.posted)
        )

    @property
    def payment_facts(self) -> DataFrame:
        return self.memo(
            "payment_facts",
            lambda: derive.payment_facts(self.claims, self.table("remittances"), self.as_of),
        )

    @property
    def payments(self) -> DataFrame:
        return self.memo("payments", lambda: derive.payment_ledger(self.payment_facts))

    @property
    def snapshot_facts(self) -> DataFrame:
        return self.memo(
            "snapshot_facts", lambda: derive.snapshot_facts(self.claims, self.start, self.as_of)
        )

    @property
    def snapshots(self) -> DataFrame:
        return self.memo("snapshots", lambda: derive.ar_snapshots(self.snapshot_facts))

    @property
    def providers(self) -> DataFrame:
        """The provider directory with the change feed applied."""
        def build():
            if self.has("provider_updates"):
                return derive.provider_directory_upsert(
                    self.table("providers"), self.table("provider_updates")
                )
            return self.table("providers")

        return self.memo("providers", build)

    @property
    def calendar(self) -> DataFrame:
        return self.memo(
            "calendar",
            lambda: derive.calendar_dimension(
                self.spark, self.raw.get("claims"), self.start, self.as_of
            ),
        )

    @property
    def patient_ages(self) -> DataFrame:
        return self.memo("patient_ages", lambda: derive.patient_age_groups(self.patients, self.as_of))
