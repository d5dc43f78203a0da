"""Predefined queries that run the corpus operators on a directory of Parquet datasets, with large outputs hashed."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm import bpe
from eventgate.llm.decontamination import decontaminate
from eventgate.llm.extraction import extract_main_text, fit_default_extractor
from eventgate.llm.frames import utf8_bytes
from eventgate.llm.licenses import scan_licenses
from eventgate.llm.lines import drop_repeated_lines
from eventgate.llm.repeats import remove_repeats
from eventgate.llm.simhash import near_duplicate_groups
from eventgate.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from eventgate.llm.urls import ALLOW, BLOCK, judge_urls
from eventgate.queries.datasets import read

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Return the path to the 50,000-token rank file. The directory defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.tiktoken."
        )
    return str(Path(tokenizer_dir) / "byte_bpe_50k.tiktoken")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    return fit_toxicity(
        documents,
        read(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes across the corpus and report per-document removal statistics."""
    result = remove_repeats(read(spark, data_dir, "documents"), min_length=100)
    n_bytes = F.octet_length(utf8_bytes("text")).cast("bigint")
    return result.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with BPE and decode the tokens back to text."""
    return bpe.round_trip(read(spark, data_dir, "documents"), rank_file()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and group near-duplicates within Hamming distance 3."""
    groups = near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page as allowed or blocked using the longest rule in ``URL_RULES`` that matches its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id, row_number() OVER () AS page,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) r(host, path, verdict)
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(r.host || r.path) DESC) = 1
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    result = decontaminate(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "benchmark"),
        window_words=10,
    )
    return result.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    pages = read(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_default_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in at least ten documents and report per-document removal statistics."""
    result = drop_repeated_lines(read(spark, data_dir, "documents"), min_documents=10)
    return result.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, row_number() OVER () AS document, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, translate(trim(line, e' \t\n\f\r' || chr(11)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, document, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)),
judged AS (SELECT *, key <> '' AND count(DISTINCT document) OVER (PARTITION BY key) >= 10 AS dropped FROM lines)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id, document
"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the template coverage of the best match."""
    return scan_licenses(read(spark, data_dir, "documents"), min_coverage=0.8).select(
        "doc_id",
        "license",
        "category",
        "coverage",
        F.size("notices").cast("bigint").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    documents = read(spark, data_dir, "documents")
    return score_toxicity(documents, train_toxicity_model(documents, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.size("hits").cast("bigint").alias("n_hits"),
    )
