"""Helpers to union, unpivot and reshape DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def melt(
    df: DataFrame,
    value_exprs: Mapping[str, Column],
    variable_col: str,
    value_col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``value_exprs`` to long format, storing each entry's key in ``variable_col``."""
    if not value_exprs:
        return melt(df, {"none": F.lit(0.0)}, variable_col, value_col, keep).where(
            F.lit(False)
        )
    aliased_cols = [column.alias(name) for name, column in value_exprs.items()]
    return df.unpivot(list(keep), aliased_cols, variable_col, value_col)


def explode_records(df: DataFrame, records: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Explode each row into one row per record. A record maps names to columns or literals.

    Used to reshape a single-row global aggregate into a report with a fixed set of rows.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return df.select(F.inline(F.array(*structs)))


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame of results, e.g. one row per feature or trial."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def global_window() -> WindowSpec:
    """Return a single-partition window. Use only for reports that do not grow with the data."""
    return Window.partitionBy(F.lit(0))
