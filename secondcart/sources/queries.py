"""Entry points for ingesting a delivery of CSV extracts."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from secondcart.concurrency import map_concurrently
from secondcart.operators.reshape import create_report_df
from secondcart.sources.csv_files import read_csv_inferred
from secondcart.sources.loading import (
    ExtractValidationError,
    ExtractValidationResult,
    load_extract,
)
from secondcart.sources.schemas import EXTRACT_TABLES, TABLES
from secondcart.sources.stored import Store


def reload_extracts(
    spark: SparkSession, data_dir: str, *, delivery: int = 1, store: str | None = None
) -> DataFrame:
    """Ingest a numbered delivery, rejecting any extract with nulls in a required column.

    The report compares incoming counts with post-load counts for each table and required column.
    """
    target = Store(spark, store)

    def reload_table(name: str) -> list[tuple]:
        incoming = load_extract(target, data_dir, name, delivery)
        table = target.table(name)
        origin, stored = None, ExtractValidationResult(
            name, 0, dict.fromkeys(incoming.n_empty, 0)
        )
        if table.exists():
            origin, stored = table.manifest()["origin"], ExtractValidationResult.of(
                name, table.read()
            )
        return [
            (
                delivery,
                name,
                column,
                incoming.n_records,
                null_count,
                not incoming.faults,
            )
            + (origin, stored.n_records - stored.n_empty[column])
            for column, null_count in incoming.n_empty.items()
        ]

    return create_report_df(
        spark,
        itertools.chain(*map_concurrently(spark, reload_table, EXTRACT_TABLES)),
        "delivery int, table_name string, column_name string, n_records bigint, n_empty bigint, "
        "accepted boolean, stored_delivery int, n_stored bigint",
    )
