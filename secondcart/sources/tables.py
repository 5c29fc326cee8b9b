"""A catalog of the marketplace tables that jobs can pass around."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from secondcart.sources import files
from secondcart.sources.csv_files import read_csv
from secondcart.sources.schemas import ANALYSIS_TABLES, TABLES
from secondcart.sources.stored import Store, StoredTable


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name.parquet``, ``name.csv`` or a stored table with its declared schema."""
    base_path = f"{folder.rstrip('/')}/{name}"
    if files.exists(spark, f"{base_path}.parquet"):
        return spark.read.schema(TABLES[name].ddl).parquet(f"{base_path}.parquet")
    if files.exists(spark, f"{base_path}.csv"):
        return read_csv(spark, f"{base_path}.csv", TABLES[name].ddl)
    table = StoredTable(spark, base_path)
    if not table.exists():
        raise FileNotFoundError(
            f"{folder} holds no table {name} (Parquet, CSV or stored)"
        )
    return table.read()


class ShopTables:
    """A catalog of source tables, accessed by name and loaded lazily."""

    def __init__(
        self, load_table: Callable[[str], DataFrame], store: Store | None = None
    ) -> None:
        self._open = functools.cache(load_table)
        self._home = store
        self.derived: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> ShopTables:
        """Create a catalog of the tables in ``folder``."""
        return cls(
            functools.partial(read_table, spark, str(folder)), Store(spark, str(folder))
        )

    def replacing(self, **overrides: DataFrame) -> ShopTables:
        """Return a catalog with some tables overridden, e.g. by a stream or a single delivery."""
        return ShopTables(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    def with_derived(self, name: str, df: DataFrame) -> ShopTables:
        """Return a copy with a derived DataFrame registered for reuse across a job's steps."""
        tables = ShopTables(self._open, self._home)
        tables.derived = {**self.derived, name: df}
        return tables

    def origin(self, *settings: object) -> dict[str, str | None]:
        """Return provenance metadata for a derived table. Call this before reading the sources."""
        folder = self._home and self._home.root
        fingerprint = folder and _compute_source_fingerprint(self._home.spark, folder)
        return {"settings": repr(settings), "folder": folder, "sources": fingerprint}

    def published(self, name: str, *settings: object) -> DataFrame | None:
        """Return a stored derived table if its settings and source files are unchanged, else None.

        If this folder has no source tables, check the folder that the table was built from.
        """
        table = self._home and self._home.table(name)
        origin = table and table.exists() and table.manifest()["origin"]
        if not isinstance(origin, dict) or origin["settings"] != repr(settings):
            return None
        fingerprint = self.origin()["sources"]
        if not fingerprint and origin["folder"]:
            fingerprint = _compute_source_fingerprint(table.spark, origin["folder"])
        return table.read() if fingerprint == origin["sources"] else None

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)


def _compute_source_fingerprint(spark: SparkSession, folder: str) -> str | None:
    """Hash the analysis tables' file metadata to detect changes. Return None if none exist."""
    file_metadata = {}
    entries = set(files.list_names(spark, folder))
    for name in ANALYSIS_TABLES:
        for entry in sorted(entries & {f"{name}.parquet", f"{name}.csv"}):
            file_metadata[entry] = files.describe_files(spark, f"{folder}/{entry}")
        table = StoredTable(spark, f"{folder}/{name}")
        if name in entries and table.exists():
            file_metadata[name] = files.describe_files(
                spark, table.folder(table.latest())
            )
    return (
        hashlib.sha256(repr(file_metadata).encode()).hexdigest()
        if file_metadata
        else None
    )
