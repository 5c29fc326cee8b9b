"""Test that pipeline stages resume after a failure and never return stale results."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from secondcart.llm.stages import resume_stages


def test_reruns_only_incomplete_or_stale_stages(spark, store, tmp_path):
    def append_documents(*bounds):
        docs_df = spark.range(*bounds, numPartitions=1).selectExpr(
            "id AS doc_id", "'own' AS version"
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet", mode="append")

    def run_stages(settings=None, **conditions):
        executed_stages = []

        def make_stage(name):
            def apply_filter(spark, docs_df, data_dir):
                executed_stages.append(name)
                return docs_df.filter(conditions[name])

            return name, apply_filter

        result_df = resume_stages(
            store, str(tmp_path), [*map(make_stage, conditions)], settings
        )
        return executed_stages, dict(result_df.collect())

    is_even, is_large = "doc_id % 2 = 0", "doc_id > 2"
    append_documents(0, 6)
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up outage"):
        run_stages(
            first=is_even,
            second=F.assert_true(F.col("doc_id") < 0, "made-up outage").isNull(),
        )
    assert run_stages(first=is_even, second=is_large) == (["second"], {4: "own"})
    assert run_stages(first=is_even, second=is_large) == ([], {4: "own"})
    assert store.table("first").manifest()["n_rows"] == 3

    append_documents(6, 8)
    assert run_stages(first=is_even, second=is_large) == (
        ["first", "second"],
        {4: "own", 6: "own"},
    )
    assert run_stages(second=is_large) == (
        ["second"],
        dict.fromkeys(range(3, 8), "own"),
    )
    assert run_stages("stricter", second="doc_id > 9") == (["second"], {})
