"""Test that each corpus pipeline stage removes only the content it targets."""

import hashlib
import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventgate.llm.frames import stored
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    random_text,
)

BENCHMARK_ITEM = (
    "which of these ten words would a careful reader remember after one whole week"
)
# Columns added by the operators that the pipeline stages call.
OUTPUT_COLUMNS = (
    "score",
    "predicted",
    "hits",
    "n_words",
    "kept_text",
    "n_dropped",
    "fingerprint",
    "contaminated",
    "decoded",
)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(0, 0), (1, 0), (2, None), (None, 1), (20, 1)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    rng = random.Random(9)
    bodies = [random_text(rng, 3000 if doc_id else 60_000) for doc_id in range(12)]
    rows = [(doc_id, f"{body}\nShare this page") for doc_id, body in enumerate(bodies)]
    # The insults are synthetic test data.
    rows += [
        (20, "you stupid idiot"),
        (21, f"{random_text(rng, 40)} pathetic moron"),
        (30, bodies[1].upper()),
    ]
    rows += [
        (31, f"{bodies[0]} more"),
        (40, f"{random_text(rng, 30)} {BENCHMARK_ITEM.title()}?"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows).withColumns(
        {"n_chars": F.length("text"), **{name: F.lit(name) for name in OUTPUT_COLUMNS}}
    )
    dropped_ids, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        previous_df, docs_df = docs_df, stored(stage(spark, docs_df, folder))
        dropped_ids.append(
            {
                row.doc_id
                for row in previous_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            }
        )
    assert dropped_ids == [
        {20, 21},
        set(),
        {30, 31, 9002, 9003, 9005, None},
        {40},
        set(),
    ]

    output_rows = collect_and_check_passthrough(docs_df, len(rows) - 9)
    assert {row.doc_id: row.text for row in output_rows}.items() >= {
        *enumerate(bodies),
        (9001, None),
    }
    for row in output_rows:
        assert row.n_chars == (row.text and len(row.text)) and all(
            row[name] == name for name in OUTPUT_COLUMNS
        )
        assert (
            row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
        )


def test_resumes_after_failure_and_recomputes_downstream_of_incomplete_stage(
    spark, folder, monkeypatch
):
    calls = []

    def append_tag(tag, spark, docs_df, sf_dir):
        calls.append(tag)
        suffix = (
            F.raise_error("Stopped for the test.")
            if calls == ["a", "b"]
            else F.lit(tag)
        )
        return docs_df.withColumn("text", F.concat("text", suffix))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(tag, partial(append_tag, tag)) for tag in "abc"]
    )
    documents(spark, [(1, "")]).write.parquet(f"{folder}/documents.parquet")
    run_pipeline = partial(
        corpus_pipeline.write_stages, spark, folder, f"{folder}/work"
    )
    with pytest.raises(Exception, match="Stopped for the test"):
        run_pipeline()
    paths = run_pipeline()
    assert run_pipeline() == paths and calls == [*"abbc"]
    Path(paths["b"].removeprefix("file:"), "_SUCCESS").unlink()
    assert spark.read.parquet(run_pipeline()["c"]).first().text == "abc" and calls == [
        *"abbcbc"
    ]


def test_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    collect_and_check_passthrough(result, 0)
    assert result.columns[-3:] == ["token_ids", "n_tokens", "decoded_sha256"]
