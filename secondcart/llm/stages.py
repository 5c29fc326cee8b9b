"""Run a pipeline of corpus stages with checkpoints, so that an interrupted job can resume.

Spark recovers from executor loss, but not from application termination. Each stage's output is
therefore written to a store, with a manifest recording its lineage digest and row count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from secondcart.llm.corpus import corpus_table_path, read_corpus_table
from secondcart.sources import files
from secondcart.sources.stored import Store, VersionedFolder

# Tables in the data directory that stages may read.
INPUT_TABLES = ("documents", "labels")

# A stage takes the session, the current documents and the data directory, and returns its output.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def resume_stages(
    store: Store,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    settings: object = None,
) -> DataFrame:
    """Apply named stages to the documents in ``data_dir``, skipping those already checkpointed.

    A checkpoint is reused only if its write completed and the input files, ``settings`` and stage
    names up to that point are unchanged. Code changes are not detected and require a new store.
    """
    spark = store.spark
    paths = [corpus_table_path(data_dir, name) for name in INPUT_TABLES]
    lineage = _digest(
        settings, {path: files.describe_files(spark, path) for path in paths}
    )
    docs = read_corpus_table(spark, data_dir)
    for name, stage in stages:
        checkpoints = VersionedFolder(spark, store.path(name))
        lineage = _digest(lineage, name)
        version = checkpoints.latest()
        if version is None or checkpoints.manifest(version)["origin"] != lineage:
            version = checkpoints.next_version()
            stage(spark, docs, data_dir).write.parquet(checkpoints.folder(version))
            n_rows = spark.read.parquet(checkpoints.folder(version)).count()
            checkpoints.commit(version, {"origin": lineage, "n_rows": n_rows})
        docs = spark.read.parquet(checkpoints.folder(version))
    return docs


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()
