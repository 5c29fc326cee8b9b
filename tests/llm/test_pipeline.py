"""Test each corpus pipeline stage on sample data with injected edge cases."""

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

import corpus_pipeline
from secondcart.llm import byte_bpe, queries
from secondcart.llm.corpus import read_corpus_table
from secondcart.llm.vocabularies import vocabulary_path
from secondcart.sources.scratch import materialize
from tests.llm.made_up import table
from tests.support import collect_by_key, get_sample_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark):
    data_dir = get_sample_dir("sf0.01")
    sample = collect_by_key(read_corpus_table(spark, data_dir), "doc_id")
    labels = dict(
        read_corpus_table(spark, data_dir, "labels")["doc_id", "quality"].collect()
    )
    high_quality_text = next(
        sample[i].text for i in sorted(labels) if labels[i] and sample[i].n_chars > 3000
    )
    reversed_text = " ".join(reversed(high_quality_text.split()))
    injected_rows = [
        (-1, reversed_text),
        (-2, f"{reversed_text} end"),
        (-2, f"{reversed_text} end"),
        (-3, None),
        (None, ""),
    ]
    docs_df = table(
        spark,
        [*sample.values(), *[(*row, None, None, None) for row in injected_rows]],
        SCHEMA,
    )

    outputs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir), name))
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    filtered = {row.doc_id: row for row in outputs[1].collect()}
    cleaned, deduplicated, sampled = (
        collect_by_key(output, "doc_id") for output in outputs[2:5]
    )

    assert sum((i in filtered) == label for i, label in labels.items()) >= 0.98 * len(
        labels
    )
    assert set(cleaned) == set(filtered) - {None}
    lines = [
        line for row in cleaned.values() for line in set((row.text or "").split("\n"))
    ]
    long_lines = [line for line in lines if len(line.strip()) >= 10]
    assert len(long_lines) == len(set(long_lines))
    assert {-1, -2} <= set(cleaned) and {-1, -2} & set(deduplicated) == {-2}
    assert sampled.items() < deduplicated.items() < cleaned.items()
    n_words_before, n_words_after = (
        sum(len((row.text or "").split()) for row in rows_by_id.values())
        for rows_by_id in (deduplicated, sampled)
    )
    assert 0.8 <= n_words_after / n_words_before < 0.9
    decoded_df = byte_bpe.decode(outputs[-1], vocabulary_path(queries.ENCODING_RANKS))
    texts = decoded_df.select("doc_id", F.col("decoded").cast("string")).collect()
    assert dict(texts) == {doc_id: row.text for doc_id, row in sampled.items()}


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    for name in ("documents", "labels"):
        empty_df = read_corpus_table(spark, get_sample_dir("sf0.001"), name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.columns == ["doc_id", "ids", "n_tokens"] and encoded_df.isEmpty()


def test_results_are_unchanged_after_shuffle_loss_and_restart(spark, store):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    data_dir = get_sample_dir("sf0.001")
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def run_pipeline(*store_args):
        return collect_by_key(
            corpus_pipeline.run(spark, data_dir, *store_args), "doc_id"
        )

    faulted_jobs = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_pipeline, store.root)
        while not future.done():
            if (
                target_jobs := {
                    job for job in status_tracker.getActiveJobsIds() if job % 3 == 0
                }
                - faulted_jobs
            ):
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                faulted_jobs |= target_jobs
            time.sleep(0.005)
    stages = [
        status_tracker.getStageInfo(i)
        for job in faulted_jobs
        for i in status_tracker.getJobInfo(job).stageIds
    ]
    assert any(stage.currentAttemptId > 0 for stage in stages if stage)

    assert future.result() == run_pipeline() == run_pipeline(store.root)
    assert {store.table(name).latest() for name, _ in corpus_pipeline.STAGES} == {1}
