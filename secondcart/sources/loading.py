"""Load CSV extracts into stored tables, rejecting extracts with nulls in required columns."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.sources.csv_files import read_csv
from secondcart.sources.schemas import TABLES
from secondcart.sources.stored import Store

logger = logging.getLogger(__name__)


class ExtractValidationError(ValueError):
    """Raised when an extract has nulls in a required column."""


@dataclass(frozen=True)
class ExtractValidationResult:
    """A table's record count and the null count of each required column."""

    table: str
    n_records: int
    n_empty: Mapping[str, int]

    @classmethod
    def of(cls, table: str, df: DataFrame) -> ExtractValidationResult:
        """Compute the record count and null counts in a single pass."""
        required = TABLES[table].required
        n_records, *n_non_null = df.agg(F.count("*"), *map(F.count, required)).first()
        return cls(
            table,
            n_records,
            {name: n_records - n for name, n in zip(required, n_non_null)},
        )

    @property
    def faults(self) -> list[str]:
        """One error message for each required column that contains nulls."""
        null_counts = self.n_empty.items()
        return [
            f"{self.table}.{name} is empty in {n} records"
            for name, n in null_counts
            if n
        ]


def load_extract(
    store: Store,
    data_dir: str,
    name: str,
    delivery: int | None = None,
    lenient: bool = False,
) -> ExtractValidationResult:
    """Replace a stored table with ``<name>.csv``, parsing it once and validating the written data.

    If validation fails, the table is left unchanged unless ``lenient`` is set.
    """
    results = []

    def validate(staged_df: DataFrame) -> None:
        results.append(result := ExtractValidationResult.of(name, staged_df))
        if result.faults and not lenient:
            logger.warning("extract refused: %s", "; ".join(result.faults))
            raise ExtractValidationError(name)

    extract_df = read_csv(store.spark, f"{data_dir}/{name}.csv", TABLES[name].ddl)
    with suppress(ExtractValidationError):
        store.table(name).replace(extract_df, check=validate, origin=delivery)
    return results[0]
