"""Pipeline that cleans and tokenizes raw documents into a training corpus.

``sf_dir`` is a directory with the Parquet datasets ``documents``, ``labels`` and ``benchmark``. Each stage consumes the
previous stage's output. Outputs are materialized to shared storage and read back, so losing an executor only reruns
its active tasks, and an interrupted job resumes after the last completed stage::

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR WORK_DIR

In every stage, null text is treated as empty, rows are never dropped just for a null or duplicate id, other columns
pass through regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm import bpe
from eventgate.llm.decontamination import decontaminate
from eventgate.llm.frames import materialize_once
from eventgate.llm.lines import drop_repeated_lines
from eventgate.llm.queries import rank_file, train_toxicity_model
from eventgate.llm.simhash import drop_near_duplicates
from eventgate.llm.toxicity import score_toxicity
from eventgate.queries.datasets import read
from eventgate.session import build_session, new_scratch_path
from eventgate.sources.storage import HadoopPath


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labels and drop documents scoring 0.5 or higher. Empty documents are kept."""
    scored_df = score_toxicity(
        _pack_row_struct(docs), train_toxicity_model(docs, sf_dir)
    )
    return scored_df.filter(F.col("predicted") == 0).select("document.*")


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents and update ``n_chars``. Documents left empty are kept."""
    has_dropped_lines = F.col("n_dropped") > 0
    document = F.col("document").withField(
        "text", F.when(has_dropped_lines, F.col("kept_text")).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars",
            F.when(has_dropped_lines, n_chars).otherwise(F.col("document.n_chars")),
        )
    deduplicated_df = drop_repeated_lines(_pack_row_struct(docs), min_documents=10)
    return deduplicated_df.select(document.alias("document")).select("document.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster. Duplicate rows share a cluster, as do all empty texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, since the surrounding text may also leak it."""
    flagged_df = decontaminate(
        _pack_row_struct(docs), read(spark, sf_dir, "benchmark"), window_words=10
    )
    return flagged_df.filter(~F.col("contaminated")).select("document.*")


def with_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` and ``decoded_sha256`` (the hash of the decoded text)."""
    tokenized_df = bpe.round_trip(_pack_row_struct(docs), rank_file())
    token_columns = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("bigint"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    passthrough_columns = {
        name: F.col("document")[name]
        for name in docs.columns
        if name.lower() not in token_columns
    }
    return tokenized_df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | token_columns).items()
        )
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("byte_level_bpe", with_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the remaining documents with their tokens."""
    *_, tokenized_path = write_stages(spark, sf_dir, new_scratch_path(spark)).values()
    return spark.read.parquet(tokenized_path)


def write_stages(spark: SparkSession, sf_dir: str, work_dir: str) -> dict[str, str]:
    """Write each stage's output under ``work_dir`` and return the paths keyed by stage name.

    Stages already completed there for the same input path are skipped. Use a new ``work_dir`` if the data changes.
    """
    docs = read(spark, sf_dir, "documents")
    source_path = sf_dir
    stage_paths = {}
    for name, stage in STAGES:
        source_path = materialize_once(
            HadoopPath(spark, work_dir) / name,
            source_path,
            partial(stage, spark, docs, sf_dir),
        )
        docs, stage_paths[name] = spark.read.parquet(source_path), source_path
    return stage_paths


def main() -> None:
    """Run or resume the pipeline, and print how many documents each stage kept and where they are."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument(
        "work_dir",
        help="a folder that all executors share, for the result of each stage",
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    args = parser.parse_args()
    spark = build_session(args.master)
    for name, path in write_stages(spark, args.data_dir, args.work_dir).items():
        print(f"{name}: {spark.read.parquet(path).count()} documents in {path}")


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside ``text`` to avoid name collisions with an operator's output columns."""
    return docs.select(F.struct("*").alias("document"), "text")


if __name__ == "__main__":
    main()
