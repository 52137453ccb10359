"""Test that results are unchanged after shuffle file loss or a mid-pipeline failure."""

from __future__ import annotations

import json
from fractions import Fraction
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from playmart.llm.fingerprints import fingerprint_texts
from playmart.llm.lines import remove_repeated_lines
from playmart.llm.search import quantise, search_top_k
from playmart.llm.shingles import build_ordered_shingle_sets
from playmart.llm.stages import run_stages
from playmart.llm.substrings import remove_repeated_passages
from tests.llm.corpus import generate_corpus
from tests.support import bag, create_df, measured, settings


def shingle_sets(docs):
    return build_ordered_shingle_sets(
        docs, 4, Fraction(17, 20), orders=3, block_bytes=40_000
    )


def best_matches(docs):
    embedding_expr = "array(length(text) % 7, doc_id % 5, hash(text) % 3) AS embedding"
    vectors = quantise(docs.selectExpr("doc_id AS vec_id", embedding_expr))
    return search_top_k(vectors, vectors, 3, rows_per_block=40)


OPERATORS = {
    "lines": partial(remove_repeated_lines, block_bytes=40_000),
    "passages": partial(remove_repeated_passages, block_bytes=40_000),
    "shingles": shingle_sets,
    "fingerprints": partial(fingerprint_texts, samples=4),
    "search": best_matches,
}


def lose_every_other_map_output(spark, shuffle_ids):
    """Unregister half of each shuffle's map outputs to simulate losing one of two executors."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    executor = spark_env.blockManager().blockManagerId()
    for shuffle_id in filter(tracker.containsShuffle, shuffle_ids):
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, executor)


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_partial_shuffle_recomputation(spark, name):
    docs = create_df(spark, "doc_id bigint, text string", generate_corpus(0).items())
    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
    }
    next_shuffle_id = spark._jsc.sc().newShuffleId
    with settings(spark, multi_partition_conf):
        result_df = OPERATORS[name](docs)
        first_shuffle_id = next_shuffle_id()
        baseline = bag(result_df)
        lose_every_other_map_output(spark, range(first_shuffle_id, next_shuffle_id()))
        with measured(spark) as metrics:
            assert bag(result_df) == baseline
    assert metrics.shuffled > 0


def test_failed_pipeline_resumes_after_last_completed_stage(spark, tmp_path):
    source, other_source, run_dir = (
        str(tmp_path / name) for name in ("source", "other", "the run")
    )
    spark.range(10).write.parquet(source)
    filter_evens = Mock(side_effect=lambda df: df.filter("id % 2 = 0"))

    def failing_stage(df):
        return df.filter(F.assert_true(F.col("id") < 8).isNull())

    with pytest.raises(Exception, match="is not true"):
        run_stages(
            spark, source, [("evens", filter_evens), ("last", failing_stage)], run_dir
        )
    stages = [("evens", filter_evens), ("last", lambda df: df.filter("id > 2"))]
    output_path = run_stages(spark, source, stages, run_dir)

    assert filter_evens.call_count == 1
    assert bag(spark.read.parquet(output_path)) == bag([(4,), (6,), (8,)])
    assert json.loads((tmp_path / "the run" / "evens.json").read_text())["rows"] == 5
    with pytest.raises(ValueError, match="was made from"):
        run_stages(spark, other_source, stages, run_dir)
