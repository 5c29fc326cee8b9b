"""Helpers for reading a table as a file stream and running checkpointed streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from secondcart.sources.schemas import TABLES
from secondcart.sources.stored import Store

# Caps the micro-batch size, which limits the data reprocessed after a restart.
MAX_BATCH_BYTES = 2**40


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files at ``<name>.parquet`` using the table's declared schema."""
    reader = spark.readStream.schema(TABLES[name].ddl)
    # Use a glob pattern so that the path can be either a single file or a folder.
    pattern = f"{str(folder).rstrip('/')}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)


def run_available_now(writer: DataStreamWriter, store: Store, name: str) -> None:
    """Resume a query from its checkpoint in the store, process all available data and stop."""
    checkpoint = store.path(f"checkpoints/{name}")
    query = (
        writer.trigger(availableNow=True)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
