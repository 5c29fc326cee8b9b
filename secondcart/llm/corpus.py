"""Shared helpers for corpus operators: table reads, text normalization and ID handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.operators.joins import broadcast_if_small
from secondcart.operators.sampling import uniform
from secondcart.sources.scratch import materialize

# IDs take about 20x more space in a hash table than in Parquet.
MAX_BROADCAST_ID_BYTES = 4 * 2**20


def corpus_table_path(data_dir: str, name: str) -> str:
    """Return the path of a Parquet table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system that Spark supports."""
    return spark.read.parquet(corpus_table_path(data_dir, name))


def whole_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per ID, for operators that join or compare rows by ID.

    Rows with a null ID are dropped. Duplicates are resolved by content hash, so the result is
    deterministic. If the IDs are already unique, only the ID column is shuffled to verify that.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    row = F.struct("*")
    selected_row = F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
    return non_null_df.groupBy(key).agg(selected_row).select("row.*")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join, which has few rows per key.

    It is broadcast if its files are small enough. Otherwise both sides are plain shuffles, which
    lets AQE split skewed keys; AQE cannot do that while one side is still being aggregated.
    """
    return broadcast_if_small(materialize(df, "lookup"), MAX_BROADCAST_ID_BYTES)


def join_on_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Join wide rows to a single column of IDs, avoiding a shuffle if the IDs can be broadcast."""
    lookup_df, (key,) = materialize_lookup(ids), ids.columns
    return (
        docs.select(key, F.struct("*").alias("row"))
        .join(lookup_df, key, how)
        .select("row.*")
    )


def bounded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a deterministic uniform sample of at most ``size`` rows.

    Rows are pre-filtered so that only a small subset needs sorting.
    """
    random_value = uniform(seed, key)
    fraction = (2 * size + 20) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value, key).limit(size)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, which is also the useful limit for salting a hot key."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
