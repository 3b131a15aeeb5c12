import zlib

import numpy as np
import pytest

import corpus_pipeline
from postflow.session import work_folder
from tests.llm.corpora import (
    documents,
    edited,
    prose,
    load_tokenizer,
    with_edge_case_rows,
)
from tests.running import spark_run

BENCHMARK_ITEM = prose(100, 30)

# The password is a fake test credential.
ROWS = with_edge_case_rows(
    [
        *map(prose, range(5)),
        f"{prose(5)} password = hunter22 {prose(6, 20)}",
        f"{prose(7)} {edited(BENCHMARK_ITEM, 1, 1)}",
        edited(prose(1), 1, 2),
        prose(2),
        prose(8).replace(" ", " | "),
    ]
)
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [0, *range(9)],
    "near_dedup": list(range(7)),
    "decontamination": list(range(6)),
    "secret_scan": list(range(6)),
}


def write_corpus(spark, rows):
    corpus_dir = work_folder(spark, "test-corpus")
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = documents(spark, [(0, BENCHMARK_ITEM)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return corpus_dir


@spark_run
def stage_results(spark):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, ROWS))
    output_dir = result_df.inputFiles()[0].rsplit("/", 2)[0]
    stage_dfs = {
        name: spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    stage_dfs["input"] = documents(spark, ROWS[:1])
    return {
        name: sorted(df.collect(), key=lambda row: row.doc_id)
        for name, df in stage_dfs.items()
    }


@spark_run
def sequences_of_nothing(spark):
    return corpus_pipeline.run(spark, write_corpus(spark, [])).collect()


@pytest.mark.parametrize("stage", EXPECTED_IDS_BY_STAGE)
def test_each_stage_drops_expected_rows_and_preserves_clean_rows(stage_results, stage):
    assert [row.doc_id for row in stage_results[stage]] == EXPECTED_IDS_BY_STAGE[stage]
    assert stage_results[stage][0].asDict() == stage_results["input"][0].asDict()


def test_packing_uses_redacted_text(stage_results):
    text = f"{prose(5)} [REDACTED] {prose(6, 20)}"
    ids = np.array([*load_tokenizer("byte_bpe_50k.json").encode(text).ids, 0], "<u4")
    assert stage_results["secret_scan"][5].text == text
    assert stage_results["packing"][5].ids_crc32 == zlib.crc32(ids)


def test_pipeline_handles_empty_corpus(sequences_of_nothing):
    assert sequences_of_nothing == []
