"""Element-wise summation of arrays computed per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PartitionAggregator = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# On clusters with more cores than this, partitions are pre-aggregated in groups of this size.
FAN_IN = 64


def sum_over_partitions(
    rows: DataFrame, kernel: PartitionAggregator, shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``kernel`` to each partition and sum the partial results into a matrix.

    The kernel yields records with a matrix row index, ``line``, and its partial ``sums``. Spark
    aggregates them, so only the final matrix reaches the driver, regardless of the number of tasks.
    """
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums"))))
    partial_sums_df = rows.mapInArrow(kernel, "line long, sums array<double>")
    if rows.sparkSession.sparkContext.defaultParallelism > FAN_IN:
        grouped_df = partial_sums_df.withColumn(
            "group", F.floor(F.spark_partition_id() / FAN_IN)
        )
        partial_sums_df = grouped_df.groupBy("line", "group").agg(
            vector_sum.alias("sums")
        )
    matrix = np.zeros(shape)
    for row_index, sums in partial_sums_df.groupBy("line").agg(vector_sum).collect():
        matrix[row_index] = sums
    return matrix
