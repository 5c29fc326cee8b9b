"""Versioned Parquet output tables, so that a failed job never corrupts the last successful build.

Every write goes to a new ``version=N`` folder and is committed once its manifest exists. Nothing
is overwritten or deleted: readers see only committed versions, a table can be rebuilt from its own
rows, and cleanup of superseded versions is left to the storage retention policy. Each table
supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from secondcart.operators.joins import prefilter_by_keys
from secondcart.sources import files
from secondcart.sources.scratch import new_scratch_path

VERSION = "version"
MANIFEST = "_manifest.json"

# Compact a keyed table once a read would have to merge this many versions.
MAX_LIVE_VERSIONS = 16


class VersionedFolder:
    """A folder of numbered versions, each committed by writing its manifest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._highest_seen: int | None = None

    def folder(self, version: int) -> str:
        """Return the path of a version's folder."""
        return f"{self.path}/{VERSION}={version}"

    def next_version(self) -> int:
        """Return the next version number not used by any write, committed or not."""
        return self._highest_started() + 1

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next(
            filter(self.is_complete, range(self._highest_started(), 0, -1)), None
        )

    def is_complete(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return files.exists(self.spark, f"{self.folder(version)}/{MANIFEST}")

    def exists(self) -> bool:
        """Return whether any committed version exists."""
        return self.latest() is not None

    def commit(self, version: int, manifest: dict[str, Any]) -> None:
        """Write the manifest, making a fully written version visible to readers."""
        files.write_json(self.spark, f"{self.folder(version)}/{MANIFEST}", manifest)

    def manifest(self, version: int | None = None) -> dict[str, Any]:
        """Read a version's manifest, defaulting to the latest committed version."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        return files.read_json(self.spark, f"{self.folder(version)}/{MANIFEST}")

    def _highest_started(self) -> int:
        """Return the highest version number, including uncommitted versions.

        The folder is listed only once because a long-running stream creates many versions.
        """
        if self._highest_seen is None:
            entries = (
                name.partition("=") for name in files.list_names(self.spark, self.path)
            )
            versions = [
                int(number) for prefix, _, number in entries if prefix == VERSION
            ]
            self._highest_seen = max(versions, default=0)
        while files.exists(self.spark, self.folder(self._highest_seen + 1)):
            self._highest_seen += 1
        return self._highest_seen


class StoredTable(VersionedFolder):
    """A Parquet table whose latest manifest lists the folders in its current snapshot."""

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan().drop(VERSION)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], object] | None = None,
        origin: Any = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored result.

        ``check`` validates the staged data before the commit. If it raises, the table is left
        unchanged. ``origin`` is any JSON value and records the data's provenance.
        """
        version = self._write(df, partition_by)
        if check:
            staged_df = self.spark.read.schema(df.schema).parquet(self.folder(version))
            check(staged_df.select(*df.columns))
        self._publish(version, df, [f"{VERSION}={version}"], origin)
        return self.read()

    def append(self, df: DataFrame, origin: str | None = None) -> None:
        """Append ``df`` unless the last write had the same ``origin`` (e.g. a replayed batch)."""
        if origin and self.comes_from(origin):
            return
        version = self._write(df)
        self._publish(version, df, [*self._live(), f"{VERSION}={version}"], origin)

    def comes_from(self, origin: str) -> bool:
        """Return whether the table exists and its latest commit recorded ``origin``."""
        return self.exists() and self.manifest()["origin"] == origin

    def replace_partitions(
        self, df: DataFrame, column: str, days: Collection[date]
    ) -> None:
        """Replace the date partitions for ``days`` with ``df``, leaving all others unchanged."""
        version = self._write(df, [column])
        replaced = tuple(f"{column}={day}" for day in days)
        written = set(replaced).intersection(
            files.list_names(self.spark, self.folder(version))
        )
        retained_folders = [
            folder for folder in self._live() if not folder.endswith(replaced)
        ]
        new_folders = [f"{VERSION}={version}/{name}" for name in sorted(written)]
        self._publish(version, df, retained_folders + new_folders)

    def partitions(self) -> set[date]:
        """Return the dates of the partitions stored by ``replace_partitions``."""
        return {
            date.fromisoformat(folder.rpartition("=")[2]) for folder in self._live()
        }

    def _live(self) -> list[str]:
        return self.manifest()["folders"] if self.exists() else []

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        version = self.next_version()
        df.write.parquet(self.folder(version), partitionBy=list(partition_by))
        return version

    def _publish(
        self, version: int, df: DataFrame, folders: list[str], origin: Any = None
    ) -> None:
        schema = df.schema.jsonValue()
        self.commit(version, {"folders": folders, "origin": origin, "schema": schema})

    def _scan(self) -> DataFrame:
        manifest = self.manifest()
        schema = StructType.fromJson(manifest["schema"]).add(VERSION, "long")
        paths = [f"{self.path}/{folder}" for folder in manifest["folders"]]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)


class KeyedTable(StoredTable):
    """A merge-on-read table that keeps the latest row per key. Upserts write only changed rows."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._scan())

    def revisions(self) -> DataFrame:
        """Scan all live versions without deduplicating, so superseded rows are included."""
        return super().read()

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in the stored table ``keys_df``, and possibly others.

        Versions are prefiltered before merging, so a small key set needs only a small shuffle.
        """
        return self._newest(prefilter_by_keys(self._scan(), keys_df, *self.keys))

    def upsert(self, df: DataFrame, origin: str | None = None) -> None:
        """Idempotently insert or update the rows of ``df``, which must have unique keys."""
        self.append(df, origin)
        if len(self._live()) >= MAX_LIVE_VERSIONS:
            self.replace(self.read(), origin=origin)

    def _newest(self, df: DataFrame) -> DataFrame:
        if len(self._live()) <= 1:
            return df.drop(VERSION)
        row = F.struct(*df.drop(VERSION).columns)
        return (
            df.groupBy(self.keys)
            .agg(F.max_by(row, VERSION).alias("row"))
            .select("row.*")
        )


class Store:
    """The root folder for jobs' tables, models, logs and streaming checkpoints.

    If ``root`` is omitted, a new scratch folder is used, which suits one-off runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "store")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the store root."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return a handle to the table ``name``, which may not exist yet."""
        return StoredTable(self.spark, self.path(name))

    def part(self, name: str) -> Store:
        """Return a nested store, to avoid table name collisions between jobs."""
        return Store(self.spark, self.path(name))

    def keyed_table(self, name: str, *keys: str) -> KeyedTable:
        """Return a handle to the table ``name``, maintained by upserts on ``keys``."""
        return KeyedTable(self.spark, self.path(name), keys)
