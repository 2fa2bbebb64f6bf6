"""Reading raw inputs with their declared schemas.

``read_table`` checks that every declared column is present, then selects the
declared columns cast to their declared types. Selecting by name keeps column
pruning and filter pushdown intact: Catalyst removes the no-op casts and pushes
predicates written on top of the result down to the Parquet scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.sources.schemas import ALL_TABLES, TableSpec
from ledgerlink.sources.sinks import quoted

# Inputs that the data warehouse holds; the others are staged from the source systems.
WAREHOUSE_TABLES = ("worker_profile", "business_unit", "erp_invoice_history")


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns that the jobs read."""


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Check ``df`` against ``spec`` and return its declared columns, cast.

    Error messages name the table and columns only, never row values, because the
    inputs carry personal data.
    """
    present = set(df.columns)
    missing = [c for c in spec.column_names if c not in present]
    if missing:
        raise MissingColumnsError(f"{spec.name} lacks columns: {', '.join(missing)}")
    current = dict(df.dtypes)
    cols = []
    for name, dtype in spec.columns:
        col = F.col(name)
        if current[name] != dtype.simpleString():
            col = col.cast(dtype)
        cols.append(col.alias(name))
    return df.select(*cols)


_FILE_TYPES: dict[tuple[str, int], dict[str, str]] = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hpath).getModificationTime())


def _file_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Column types stored at ``path``; read again only when the path was rewritten."""
    key = (path, _modified(spark, path))
    if key not in _FILE_TYPES:
        _FILE_TYPES[key] = dict(spark.read.parquet(path).dtypes)
    return _FILE_TYPES[key]


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one Parquet input and conform it to its declared schema.

    When the stored types already equal the declared ones, the files are read with
    the declared schema directly (no schema inference on later reads); otherwise
    they are read as stored and cast.
    """
    stored = _file_types(spark, path)
    missing = [c for c in spec.column_names if c not in stored]
    if missing:
        raise MissingColumnsError(f"{spec.name} lacks columns: {', '.join(missing)}")
    if all(stored[c] == t.simpleString() for c, t in spec.columns):
        return spark.read.schema(spec.schema).parquet(path)
    return conform(spark.read.parquet(path), spec)


class Tables:
    """Lazily loaded inputs of one source folder holding ``<table>.parquet`` files.

    Each table is read at most once per ``Tables`` object; the DataFrames are lazy,
    so only the columns and rows a job uses are scanned.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.source_dir, f"{name}.parquet")

    def has(self, name: str) -> bool:
        """Whether the source holds the table."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), ALL_TABLES[name])
        return self._cache[name]

    @cached_property
    def worker_profile(self) -> DataFrame:
        return self.get("worker_profile")

    @cached_property
    def business_unit(self) -> DataFrame:
        return self.get("business_unit")

    @cached_property
    def hr_worker(self) -> DataFrame:
        return self.get("hr_worker")

    @cached_property
    def hr_applicant(self) -> DataFrame:
        return self.get("hr_applicant")

    @cached_property
    def portal_log(self) -> DataFrame:
        return self.get("portal_log")

    @cached_property
    def internal_record(self) -> DataFrame:
        return self.get("internal_record")

    @cached_property
    def bank_account(self) -> DataFrame:
        return self.get("bank_account")

    @cached_property
    def document_info(self) -> DataFrame:
        return self.get("document_info")

    @cached_property
    def address(self) -> DataFrame:
        return self.get("address")

    @cached_property
    def portal_invoice(self) -> DataFrame:
        return self.get("portal_invoice")

    @cached_property
    def erp_invoice_history(self) -> DataFrame:
        return self.get("erp_invoice_history")

    @cached_property
    def erp_invoice_pending(self) -> DataFrame:
        return self.get("erp_invoice_pending")

    @cached_property
    def code_lookup(self) -> DataFrame:
        return self.get("code_lookup")


class CatalogTables(Tables):
    """Inputs read by name from two databases of the session's catalog.

    ``warehouse_tables`` lie in the ``warehouse`` database, all others in ``staging``. The
    batch jobs take this in place of a source folder.
    """

    def __init__(
        self, spark: SparkSession, warehouse: str, staging: str, warehouse_tables: tuple[str, ...] = WAREHOUSE_TABLES
    ):
        super().__init__(spark, "")
        self.warehouse, self.staging, self.warehouse_tables = warehouse, staging, warehouse_tables

    def name(self, table: str) -> str:
        return quoted(self.warehouse if table in self.warehouse_tables else self.staging, table)

    def path(self, name: str) -> str:
        raise ValueError(f"{name} is read from the catalog; streams need a source folder")

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.name(name))

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = conform(self.spark.table(self.name(name)), ALL_TABLES[name])
        return self._cache[name]


def register_folder(spark: SparkSession, source_dir: str, warehouse: str, staging: str) -> CatalogTables:
    """Give the Parquet tables of a folder names in two databases, to read them by name.

    The names are views of the files, and are renewed if they exist.
    """
    folder, named = Tables(spark, source_dir), CatalogTables(spark, warehouse, staging)
    for database in (warehouse, staging):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for table in ALL_TABLES:
        if folder.has(table):
            spark.sql(f"CREATE OR REPLACE VIEW {named.name(table)} AS SELECT * FROM parquet.{quoted(folder.path(table))}")
    return named
